"""A weighted finite-state grammar for abusive clauses, composed of five small transducers.

The first two match insults and threats. The other three reweight those matches by context:
a preceding negation, reported speech, and whether the clause targets a person.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

SYMBOLS = range(11)
WORD, PAUSE, INSULT, BOOSTER, INTENT, HARM, PERSON, NEGATION, SPEECH, ABUSE, THREAT = (
    SYMBOLS
)

# The grammar's closed word classes, in English, German, French and Spanish.
CLASS_WORDS = {
    BOOSTER: "absolute complete damn fucking such total utter verdammter sale espèce maldito",
    INTENT: "will i'll we'll gonna going should werde werden vais allons voy vamos",
    HARM: "kill murder shoot stab strangle hurt töten umbringen tuer égorger matar apuñalar",
    PERSON: "you your you're yourself u du dich dir euch tu te toi vous tú ti eres usted",
    NEGATION: "not no never isn't aren't don't won't nicht kein keine nie pas jamais nunca",
    SPEECH: "said says wrote called calls told quoted sagte nannte dit traité dijo llamó",
}

_BOOST = 1.25
_AIMED = 1.5
_NEGATED = 0.1
_REPORTED = 0.15
_NEGATION_SCOPE = 3

TransitionFn = Callable[[int, int], tuple[int, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer with start state 0, indexed by state and input symbol."""

    target: np.ndarray
    output: np.ndarray
    weight: np.ndarray
    final_weight: np.ndarray

    @classmethod
    def tabulate(
        cls, transition: TransitionFn, final_weights: Sequence[float]
    ) -> Transducer:
        """Build the tables from a function that returns an arc's target, output and weight."""
        states = range(len(final_weights))
        arcs = np.array(
            [[transition(state, symbol) for symbol in SYMBOLS] for state in states]
        )
        target, output, weight = np.moveaxis(arcs, -1, 0)
        return cls(
            target.astype(int), output.astype(int), weight, np.array(final_weights)
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, feeding it this transducer's output and multiplying the weights."""
        n_other_states = len(other.final_weight)
        arc_index = np.arange(n_other_states)[None, :, None], self.output[:, None, :]
        tables = (
            self.target[:, None, :] * n_other_states + other.target[arc_index],
            other.output[arc_index],
            self.weight[:, None, :] * other.weight[arc_index],
        )
        final_weights = np.outer(self.final_weight, other.final_weight).ravel()
        return Transducer(
            *(table.reshape(-1, len(SYMBOLS)) for table in tables), final_weights
        )

    def weigh(self, clause: Iterable[tuple[int, float]], threat_weight: float) -> float:
        """Return the total weight of all matches in a clause of (symbol, lexical weight) pairs."""
        state, total = 0, 0.0
        for symbol, lexical_weight in clause:
            match_weight = {ABUSE: lexical_weight, THREAT: threat_weight}.get(
                self.output[state, symbol], 0.0
            )
            total += match_weight * self.weight[state, symbol]
            state = self.target[state, symbol]
        return total * self.final_weight[state]


def _insult_transition(boosted: int, symbol: int) -> tuple[int, int, float]:
    """Match an insult, with a higher weight if it follows a booster or another insult."""
    if symbol == INSULT:
        return 1, ABUSE, _BOOST if boosted else 1.0
    return int(symbol == BOOSTER), symbol, 1.0


def _threat_transition(seen: int, symbol: int) -> tuple[int, int, float]:
    """Match intent followed by harm and a person in either order, as word order varies by language."""
    intent_bit, harm_bit, person_bit = 1, 2, 4
    if symbol == INTENT:
        return intent_bit, symbol, 1.0
    if not seen or symbol == PAUSE or (seen & harm_bit and symbol != PERSON):
        return 0, symbol, 1.0
    seen = (
        seen | {HARM: harm_bit, PERSON: person_bit}[symbol]
        if symbol in (HARM, PERSON)
        else intent_bit
    )
    return (
        (0, THREAT, 1.0)
        if seen == intent_bit | harm_bit | person_bit
        else (seen, symbol, 1.0)
    )


def _target_transition(aimed: int, symbol: int) -> tuple[int, int, float]:
    """Track whether the clause targets a person; the final weight applies the multiplier."""
    return int(aimed or symbol in (PERSON, THREAT)), symbol, 1.0


def _negation_transition(reach: int, symbol: int) -> tuple[int, int, float]:
    """Downweight up to ``_NEGATION_SCOPE`` words after a negation, stopping at a comma."""
    if symbol in (NEGATION, PAUSE):
        return _NEGATION_SCOPE * (symbol == NEGATION), symbol, 1.0
    return max(reach - 1, 0), symbol, _NEGATED if reach else 1.0


def _reported_speech_transition(quoting: int, symbol: int) -> tuple[int, int, float]:
    """Downweight the rest of the clause after a reporting verb."""
    return int(quoting or symbol == SPEECH), symbol, _REPORTED if quoting else 1.0


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one that scores a clause with one lookup per word."""
    cascade = [
        Transducer.tabulate(_insult_transition, [1.0] * 2),
        Transducer.tabulate(_threat_transition, [1.0] * 6),
        Transducer.tabulate(_target_transition, [1.0, _AIMED]),
        Transducer.tabulate(_negation_transition, [1.0] * (_NEGATION_SCOPE + 1)),
        Transducer.tabulate(_reported_speech_transition, [1.0] * 2),
    ]
    return reduce(Transducer.then, cascade)
