"""Clause-level toxicity scoring with a weighted finite-state grammar and a learned insult lexicon.

The lexicon maps *terms* to weights. A term is a stem, such as ``"idiot"``, or a whole word followed
by a space. Matches are treated as independent causes of toxicity (noisy-OR), so weights are summed
and a document with total weight ``w`` scores ``1 - exp(-w)``. Scoring is one pass with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, inline

from daybook.llm.batches import (
    select_id_and_text,
    lookup_values,
    map_rows,
    lengths_to_offsets,
    index_in,
    slice_batches,
)
from daybook.llm.grammar import (
    CLASS_WORDS,
    HARM,
    INSULT,
    PAUSE,
    WORD,
    build_abuse_grammar,
)
from daybook.llm.samples import labelled_sample
from daybook.llm.words import Words, byte_class

Lexicon = Mapping[str, float]

_SEED_CHANCE, _MOST_CHANCE = 0.7, 0.9
_THREAT_WEIGHT = -math.log(1 - _MOST_CHANCE)
# Common insults that are scored even without labelled data.
_SEED_INSULTS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag"
    " arschloch dummkopf trottel abruti connard imbécile gilipollas idiota imbécil"
)
SEED_LEXICON: Lexicon = {
    f"{word} ": -math.log(1 - _SEED_CHANCE) for word in _SEED_INSULTS.split()
}

_STEM_LENGTHS = range(3, 8)
_WORD_BYTES = ~byte_class(
    (string.punctuation.replace("'", "") + string.whitespace).encode()
)
_CLAUSE_END_BYTES = byte_class(b".!?;\n")
_STRIP_CHARS = "'‘’“”„«»¡¿…–—"
_LEAST_SUPPORT, _LEAST_PRECISION = 4, 0.8
_DISCOUNT, _EXPLAINING_WORDS = 2, 3
_CANDIDATE_SCALES = [0.9**step for step in range(12)]


def _tokenise(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Return the words and their vocabulary, lowercased and stripped of quotation marks."""
    words = Words(texts, _WORD_BYTES)
    trimmed = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.cast(pa.string())), _STRIP_CHARS
    )
    return words, pc.replace_substring(trimmed, "’", "'")


def _generate_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word terms, then the stems of each length (null if a word is too short)."""
    yield pc.binary_join_element_wise(vocabulary, "", " ")
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = pd.unique((rows.astype(np.int64) << 32 | codes)[codes >= 0])
    return pairs >> 32, pairs.astype(np.int32)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each term's document frequency per batch slice, overall and in toxic documents."""
    for batch in slice_batches(batches):
        words, vocabulary = _tokenise(batch["text"])
        rows, codes = _distinct_pairs(words.rows, words.codes)
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        for terms in _generate_terms(vocabulary):
            distinct_terms = terms.drop_null().unique()
            doc_indices, term_indices = _distinct_pairs(
                rows, index_in(terms, distinct_terms)[codes]
            )
            n_toxic = np.bincount(
                term_indices[is_toxic[doc_indices]], minlength=len(distinct_terms)
            )
            yield pa.record_batch(
                {
                    "term": distinct_terms,
                    "n": np.bincount(term_indices),
                    "n_toxic": n_toxic,
                }
            )


def _find_term_occurrences(
    examples: DataFrame, terms: list[str]
) -> dict[str, set[tuple[int, int]]]:
    """Map each term to the distinct ``(doc_id, word code)`` pairs it matches in the examples."""

    def match_terms(texts: pa.Array) -> dict[str, pa.Array]:
        words, vocabulary = _tokenise(texts)
        rows, codes = _distinct_pairs(
            words.rows, index_in(vocabulary, vocabulary)[words.codes]
        )
        term_indices = np.column_stack(
            [index_in(t, terms) for t in _generate_terms(vocabulary)]
        )[codes]
        pair_indices, _ = np.nonzero(term_indices >= 0)
        matches = pa.StructArray.from_arrays(
            [term_indices[term_indices >= 0], codes[pair_indices]], ["place", "word"]
        )
        offsets = lengths_to_offsets(
            np.bincount(rows[pair_indices], minlength=len(texts))
        )
        return {"matches": pa.ListArray.from_arrays(offsets, matches)}

    matches_df = map_rows(
        examples, match_terms, "matches array<struct<place: int, word: int>>"
    )
    occurrences = {term: set() for term in terms}
    for doc_id, term_index, word_code in (
        matches_df.select("doc_id", inline("matches")).distinct().collect()
    ):
        occurrences[terms[term_index]].add((doc_id, word_code))
    return occurrences


def _select_best_scale(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the largest weight scale that minimises misclassifications at a 0.5 threshold."""
    scored_df = score_toxicity(examples, lexicon, keep=["label"])
    predictions = (F.pow(1 - col("score"), scale) <= 0.5 for scale in _CANDIDATE_SCALES)
    error_counts = scored_df.agg(
        *(count_if(prediction != col("label")) for prediction in predictions)
    ).first()
    return _CANDIDATE_SCALES[np.argmin(error_counts)]


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn up to ``max_terms`` terms from at most ``max_examples`` documents labelled ``toxic``.

    Candidates are terms that occur almost only in toxic examples, considered greedily in descending
    order of precision. A term is selected if it matches a new word in an example that the selected
    terms don't yet explain, which excludes terms that merely co-occur with insults. Its weight is
    derived from its precision, discounted for selection bias and calibrated on the examples.
    Returns the seed lexicon if there are no usable labels.
    """
    examples = labelled_sample(docs, labels, "toxic", max_examples)
    candidates = (
        examples.mapInArrow(_count_terms, "term string, n long, n_toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where(f"n_toxic >= greatest({_LEAST_SUPPORT}, n * {_LEAST_PRECISION})")
        .select("term", expr(f"(n_toxic - {_DISCOUNT}) / (n + {_DISCOUNT}) AS chance"))
        .orderBy(desc("chance"), desc("term"))
        .limit(max_terms)
    )
    precisions = dict(candidates.collect())
    learned_weights = {}
    covered_by_doc = defaultdict(set)
    for term, matches in _find_term_occurrences(
        examples.where("label"), list(precisions)
    ).items():
        match_coverage = (
            (covered_by_doc[doc_id], word_code) for doc_id, word_code in matches
        )
        if any(
            len(covered) < _EXPLAINING_WORDS and word_code not in covered
            for covered, word_code in match_coverage
        ):
            learned_weights[term] = -math.log1p(-min(precisions[term], _MOST_CHANCE))
            for doc_id, word_code in matches:
                covered_by_doc[doc_id].add(word_code)
    scale = _select_best_scale(examples, learned_weights) if learned_weights else 1.0
    return {
        **SEED_LEXICON,
        **{term: scale * weight for term, weight in learned_weights.items()},
    }


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the toxicity of each document.

    Returns one row per input row: the ``keep`` columns, a ``score`` from 0 to 1, the number of
    matched clauses ``n_clauses``, and the highest-weighted clause ``worst_clause``.

    Clauses end at ``.!?;`` and line breaks. Texts are never truncated, and ties for the worst
    clause go to the first. A null or empty text scores 0 and has a null worst clause. Each row is
    scored independently, including duplicates and null ids. Empty input gives an empty result.
    """
    grammar = build_abuse_grammar()
    symbol_by_word = {
        word: symbol for symbol, words in CLASS_WORDS.items() for word in words.split()
    }

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray | list]:
        words, vocabulary = _tokenise(texts)
        terms = pa.array(list(lexicon), pa.string())
        term_weights = list(lexicon.values())
        weights = np.max(
            [
                lookup_values(t, terms, term_weights, 0.0)
                for t in _generate_terms(vocabulary)
            ],
            axis=0,
        )
        symbols = lookup_values(
            vocabulary, list(symbol_by_word), list(symbol_by_word.values()), WORD
        )
        symbols[(symbols == WORD) & (weights > 0)] = INSULT

        def iter_clause_symbols(start: int, stop: int) -> Iterator[tuple[int, float]]:
            for code, end in zip(words.codes[start:stop], words.ends[start:stop]):
                yield symbols[code], weights[code]
                if words.data[end] == ord(","):
                    yield PAUSE, 0.0

        # Only clauses with an INSULT or HARM word can reach a matching transition; skip the rest.
        clause_ends = np.flatnonzero(_CLAUSE_END_BYTES[words.data])
        clause_offsets = np.append(0, np.searchsorted(words.starts, clause_ends))
        trigger_indices = np.flatnonzero(np.isin(symbols, (INSULT, HARM))[words.codes])
        total_weights = np.zeros(len(texts))
        max_weights = np.zeros(len(texts))
        worst_clauses = [None] * len(texts)
        n_clauses = np.zeros(len(texts), int)
        for clause in np.unique(
            np.searchsorted(clause_offsets, trigger_indices, "right")
        ):
            start, stop = clause_offsets[clause - 1], clause_offsets[clause]
            row = words.rows[start]
            weight = grammar.weigh(iter_clause_symbols(start, stop), _THREAT_WEIGHT)
            total_weights[row] += weight
            n_clauses[row] += weight > 0
            if weight > max_weights[row]:
                max_weights[row] = weight
                worst_clauses[row] = words.data[
                    words.starts[start] : words.ends[stop - 1]
                ].tobytes()
        return {
            "score": 1 - np.exp(-total_weights),
            "n_clauses": n_clauses,
            "worst_clause": worst_clauses,
        }

    output_schema = "score double, n_clauses long, worst_clause string"
    return map_rows(
        select_id_and_text(docs, keep), score_batch, output_schema, keep=keep
    )
