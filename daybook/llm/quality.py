"""Quality filtering by word and repetition counts and a conditional random field (CRF) over lines.

Each non-blank line is labelled content or boilerplate by Viterbi decoding of its document's full
line sequence, so short or unusual lines are classified in context. A document is kept if enough
of it is content. Evaluation is a single pass without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode, xxhash64

from daybook.llm.batches import (
    select_id_and_text,
    map_rows,
    lengths_to_offsets,
    run_start_mask,
)
from daybook.llm.crf import LinearChainCRF
from daybook.llm.samples import labelled_sample
from daybook.llm.words import (
    RollingHash,
    Words,
    byte_class,
    coverage_mask,
    to_string_array,
)

BOILERPLATE, CONTENT = 0, 1

# Line features and their prior weights before training. Positive weights favour content.
FEATURE_PRIORS = {
    "constant": -1.5,
    "length": 3.0,
    "ends_sentence": 1.5,
    "seen_before": -1.5,
    "symbol_share": -10.0,
    "exclamation_share": -6.0,
    "capital_share": -4.0,
    "digit_share": -2.0,
    "letterless_word_share": -6.0,
    "stutter_share": -6.0,
}
DEFAULT_LINE_MODEL = LinearChainCRF(
    np.outer(list(FEATURE_PRIORS.values()), [0.0, 1.0]), np.eye(2)
)

_SYMBOL_BYTES = byte_class(b"#*$%&|<>")
_UPPERCASE_BYTES = byte_class(string.ascii_uppercase.encode())
_DIGIT_BYTES = byte_class(string.digits.encode())
_LETTER_BYTES = byte_class(string.ascii_letters.encode() + bytes(range(128, 256)))
_UTF8_START_BYTES = ~byte_class(bytes(range(0x80, 0xC0)))
_SENTENCE_END_BYTES = byte_class(b".?!\"')")
_FULL_LINE_CHARS = 80
_RUN_LINES, _CHAIN_LINES = 4, 16
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds for keeping a document: at least ``min_words`` words, at most
    ``max_repeat_percent`` of them in duplicated windows of ``repeat_window`` words, and at least
    ``min_content_share`` of its characters in content lines.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


class _Lines:
    """The non-blank lines of a batch of texts, in text order, with their features."""

    def __init__(self, words: Words) -> None:
        line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        word_offsets = np.searchsorted(words.starts, line_offsets)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        starts = word_offsets[non_blank]
        stops = word_offsets[non_blank + 1]
        self.rows = words.rows[starts]
        self.counts = np.bincount(self.rows, minlength=len(words.counts))
        self.numbers = (
            non_blank - np.searchsorted(line_offsets, words.text_offsets)[self.rows]
        )

        _, offsets, vocab_bytes = words.vocabulary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words.vocabulary) + 1)
        vocab_bytes = np.frombuffer(vocab_bytes, np.uint8, offsets[-1])

        def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                byte_mask[vocab_bytes], offsets[:-1], dtype=np.int32
            )[words.codes]

        def sum_per_line(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts, dtype=np.int64)

        line_codes = (
            to_string_array(words.data, line_offsets)
            .dictionary_encode()
            .indices.to_numpy()[non_blank]
        )
        self.seen_before = pd.Index(
            self.rows.astype(np.int64) << 32 | line_codes
        ).duplicated()
        self.chars = sum_per_line(count_per_word(_UTF8_START_BYTES))
        self.symbols = sum_per_line(count_per_word(_SYMBOL_BYTES))
        repeats_previous = ~run_start_mask(words.codes)
        repeats_previous[starts] = False
        n_chars = np.maximum(self.chars, 1)
        n_words = stops - starts
        features = {
            "constant": np.ones(len(non_blank)),
            "length": np.minimum(n_chars / _FULL_LINE_CHARS, 1),
            "ends_sentence": _SENTENCE_END_BYTES[words.data[words.ends[stops - 1] - 1]],
            "seen_before": self.seen_before,
            "symbol_share": self.symbols / n_chars,
            "exclamation_share": sum_per_line(count_per_word(byte_class(b"!")))
            / n_chars,
            "capital_share": sum_per_line(count_per_word(_UPPERCASE_BYTES)) / n_chars,
            "digit_share": sum_per_line(count_per_word(_DIGIT_BYTES)) / n_chars,
            "letterless_word_share": sum_per_line(count_per_word(_LETTER_BYTES) == 0)
            / n_words,
            "stutter_share": sum_per_line(repeats_previous) / n_words,
        }
        self.features = np.column_stack([features[name] for name in FEATURE_PRIORS])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, len(self.counts)).astype(np.int64)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_lines: int = 40_000,
) -> LinearChainCRF:
    """Train on at most ``max_lines`` lines of ``max_examples`` documents with a ``quality`` label.

    Lines inherit their document's label. Short runs of lines from different documents are
    concatenated into training sequences so that the CRF also learns label transitions. Returns
    :data:`DEFAULT_LINE_MODEL` unless both labels occur.
    """

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        lines = _Lines(Words(texts))
        vectors = pa.FixedSizeListArray.from_arrays(
            lines.features.ravel(), len(FEATURE_PRIORS)
        )
        return {
            "lines": pa.ListArray.from_arrays(lengths_to_offsets(lines.counts), vectors)
        }

    examples = labelled_sample(docs, labels, "quality", max_examples)
    train_rows = (
        map_rows(
            examples,
            extract_features,
            "lines array<array<double>>",
            keep=("doc_id", "label"),
        )
        .select("doc_id", "label", posexplode("lines").alias("line", "features"))
        .orderBy(xxhash64("doc_id", expr(f"line div {_RUN_LINES}")), "line", "features")
        .limit(max_lines)
        .collect()
    )
    train_rows = train_rows[: len(train_rows) // _CHAIN_LINES * _CHAIN_LINES]
    if len({row.label for row in train_rows}) < 2:
        return DEFAULT_LINE_MODEL
    line_labels = np.array(
        [CONTENT if row.label else BOILERPLATE for row in train_rows]
    )
    features = np.array([row.features for row in train_rows])
    chain_indices = np.arange(len(train_rows)).reshape(-1, _CHAIN_LINES).T.copy()
    return DEFAULT_LINE_MODEL.fit(features[chain_indices], line_labels[chain_indices])


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF = DEFAULT_LINE_MODEL,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, five counts, two filter flags and the line labelling per row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    those among ``#*$%&|<>``, ``n_dup_lines`` non-blank lines that duplicate an earlier one, and
    ``n_repeat_words`` words in repeated windows. ``base_failed`` flags rows that fail the count
    rules; ``kept`` also requires enough ``content_share``. ``boilerplate_lines`` is zero-based.

    Texts are never truncated. A null or blank text has all counts 0 and is not kept. Rows are
    evaluated independently, including duplicates and rows with a null id. A result column
    overwrites a ``keep`` column of the same name. Empty input gives an empty result.
    """

    def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = Words(texts)
        window_starts = words.window_sites(rules.repeat_window)
        window_hashes = (
            RollingHash(words)(window_starts, rules.repeat_window)
            + words.rows[window_starts]
        )
        repeat_starts = window_starts[pd.Index(window_hashes).duplicated(keep=False)]
        n_repeat_words = words.per_text(
            coverage_mask(repeat_starts, rules.repeat_window, len(words))
        )
        base_failed = (words.counts < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * words.counts
        )

        lines = _Lines(words)
        is_content = model.decode(lines.features, lines.counts) == CONTENT
        word_chars = lines.per_text(lines.chars)
        content_share = lines.per_text(lines.chars * is_content) / np.maximum(
            word_chars, 1
        )
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": lines.per_text(lines.symbols),
            "n_dup_lines": lines.per_text(lines.seen_before),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= rules.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": pa.ListArray.from_arrays(
                lengths_to_offsets(lines.per_text(~is_content)),
                lines.numbers[~is_content],
            ),
        }

    return map_rows(
        select_id_and_text(docs, keep), evaluate_batch, _RESULT_SCHEMA, keep=keep
    )
