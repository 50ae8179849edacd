"""Train a neural language model on a full corpus and score texts with it.

Tokens are the words of a text, with A to Z lower-cased, followed by one end token. The network
(:mod:`daybook.llm.log_bilinear`) predicts *symbols*: a shortlist of the most frequent words, plus
spelling-based classes for all other words. Within a class, probability is proportional to the
smoothed count, so the probabilities of all known words and one unknown word per class sum to 1.

The counts cover every training token and stay in a DataFrame that is joined, never collected. The
network has a fixed size. In each round, tasks train local copies on a new split of the documents
and the copies are averaged, so training makes a single pass over the tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, pmod, xxhash64

from daybook.functions.formulas import named_exprs
from daybook.llm.batches import (
    select_id_and_text,
    lookup_values,
    map_rows,
    index_in,
    slice_batches,
)
from daybook.llm.log_bilinear import LogBilinear
from daybook.llm.scratch import materialize
from daybook.llm.shards import SHARD_BYTES, ShardLayout, get_group_id
from daybook.llm.words import Words

# End-of-text token (symbol 0). Words are never empty, so it cannot collide with one.
END = ""
SMOOTHING = 0.5
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class _Tokens:
    """Tokenized texts: the ``vocabulary``, each token's index in it, and text start offsets."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(pc.ascii_lower(texts))
        self.vocabulary = pa.concat_arrays(
            [pa.array([END]), words.vocabulary.cast(pa.string())]
        )
        self.codes = np.insert(words.codes + 1, words.offsets[1:], 0)
        self.starts = words.offsets[:-1] + np.arange(len(texts))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


@dataclass(frozen=True)
class Alphabet:
    """The shortlist of words with their own symbol, and the number of classes for other words."""

    shortlist: list[str]
    classes: int

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Map tokens to symbol ids. Classes hash a token's first two characters and its last."""
        affixes = pc.utf8_slice_codeunits(tokens, 0, 2), pc.utf8_slice_codeunits(
            tokens, -1
        )
        keys = (
            pc.binary_join_element_wise(*affixes, "")
            .cast(pa.binary())
            .dictionary_encode()
        )
        hashes = np.fromiter(map(zlib.crc32, keys.dictionary.to_pylist()), np.int64)
        class_ids = len(self.shortlist) + hashes[keys.indices.to_numpy()] % self.classes
        shortlist_ids = index_in(tokens, self.shortlist)
        return np.where(shortlist_ids >= 0, shortlist_ids, class_ids).astype(np.int32)


def _trigrams(symbols: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each symbol, padding the start of a text with end symbols."""
    previous = np.roll(symbols, 1)
    return np.column_stack(
        [np.where(previous == 0, 0, np.roll(symbols, 2)), previous, symbols]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Token counts (``token``, ``n``), their totals, smoothed symbol counts and the network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    masses: np.ndarray
    network: LogBilinear


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = _Tokens(batch["text"])
        yield pa.record_batch(
            {"token": tokens.vocabulary, "n": np.bincount(tokens.codes)}
        )


def _train_round(
    texts: DataFrame, alphabet: Alphabet, network: LogBilinear, seed: int
) -> LogBilinear:
    """Train a copy of the network per partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.copy()
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        n_tokens = 0
        for batch in slice_batches(batches):
            tokens = _Tokens(batch["text"])
            replica.train(
                _trigrams(alphabet.symbols(tokens.vocabulary)[tokens.codes]), rng
            )
            n_tokens += len(tokens.codes)
        if n_tokens:
            indices = np.arange(len(replica.weights))
            columns = [
                indices,
                np.full_like(indices, n_tokens),
                replica.weights,
                replica.squares,
            ]
            yield pa.record_batch(columns, names=["place", "n", "weights", "squares"])

    means = named_exprs(
        **{name: f"float(sum(n * {name}) / sum(n))" for name in ("weights", "squares")}
    )
    replicas = texts.mapInArrow(
        train_partition, "place long, n long, weights float, squares float"
    )
    averaged = replicas.groupBy("place").agg(*means).toArrow().sort_by("place")
    if not len(averaged):
        return network
    return replace(
        network, **{name: averaged[name].to_numpy() for name in ("weights", "squares")}
    )


def train_language_model(
    docs: DataFrame,
    shortlist: int = 1536,
    classes: int = 512,
    dimension: int = 16,
    rounds: int = 3,
) -> LanguageModel:
    """Count tokens and train a network of ``shortlist + classes`` symbols on all of ``docs``.

    A null text is treated as empty and yields only an end token. Duplicate rows count each time.
    Empty input gives a model with no known tokens and a uniform distribution over symbols.
    """
    texts = select_id_and_text(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token string, n long"
    )
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    ranked_words = counts.filter(col("token") != END).orderBy(desc("n"), "token")
    alphabet = Alphabet(
        [END, *(row.token for row in ranked_words.take(shortlist - 1))], classes
    )

    symbol_counts = map_rows(
        counts,
        lambda tokens: {"symbol": alphabet.symbols(tokens)},
        "symbol int",
        ["token"],
        ["n"],
    )
    symbol_totals = (
        symbol_counts.groupBy("symbol").agg(F.sum("n"), count("*")).collect()
    )
    n_tokens, n_distinct = np.zeros((2, len(alphabet.shortlist) + classes), np.int64)
    for symbol, token_count, distinct_count in symbol_totals:
        n_tokens[symbol], n_distinct[symbol] = token_count, distinct_count
    has_unknown = np.arange(len(n_tokens)) >= len(alphabet.shortlist)
    masses = n_tokens + SMOOTHING * np.maximum(n_distinct + has_unknown, 1)

    network = LogBilinear.initial(masses / masses.sum(), dimension)
    for round_index in range(rounds):
        round_texts = texts.filter(pmod(xxhash64("doc_id"), rounds) == round_index)
        network = _train_round(
            round_texts.select("text"), alphabet, network, round_index
        )
    corpus_totals = int(n_tokens.sum()), int(n_distinct.sum())
    return LanguageModel(counts, *corpus_totals, alphabet, masses, network)


def score_texts(
    docs: DataFrame, model: LanguageModel, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

    ``base_score`` uses only smoothed unigram counts; ``score`` uses the full model. Tokens are
    deduplicated per shard before the join with the counts, so frequent words cause no key skew.

    Texts are never truncated, and a null text is treated as empty. Rows are scored independently,
    including duplicates and rows with a null id. Empty input gives an empty result.
    """
    texts = select_id_and_text(docs)
    layout = ShardLayout.of(texts, shard_bytes)
    alphabet = model.alphabet
    masses = model.masses
    network = model.network
    log_normalisers = network.log_normalisers()
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)

    def get_distinct_tokens(rows: pa.Table) -> pa.Table:
        tokens = _Tokens(rows["text"].combine_chunks()).vocabulary
        return pa.table(
            {
                "shard": np.full(len(tokens), get_group_id(rows, "shard")),
                "token": tokens,
            }
        )

    def score_shard(rows: pa.Table, lookup: pa.Table) -> pa.Table:
        tokens = _Tokens(rows["text"].combine_chunks())
        counts = lookup_values(
            tokens.vocabulary, lookup["token"].combine_chunks(), lookup["n"], 0
        )
        symbols = alphabet.symbols(tokens.vocabulary)
        smoothed = counts + SMOOTHING
        ln_p_symbol = network.log_probabilities(
            _trigrams(symbols[tokens.codes]), log_normalisers
        )
        log10_p_in_class = np.log10(smoothed / masses[symbols])[tokens.codes]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": np.diff(tokens.starts, append=len(tokens.codes)),
                "n_known": tokens.per_text(np.sign(counts)[tokens.codes]),
                "base_score": tokens.per_text(
                    np.log10(smoothed / total_mass)[tokens.codes]
                ),
                "score": tokens.per_text(ln_p_symbol / np.log(10) + log10_p_in_class),
            }
        )

    shard_tokens = layout.group(texts).applyInArrow(
        get_distinct_tokens, "shard int, token string"
    )
    shard_counts = materialize(
        shard_tokens.join(model.counts.hint("shuffle_hash"), "token")
    )
    return (
        layout.group(texts)
        .cogroup(shard_counts.groupBy("shard"))
        .applyInArrow(score_shard, _SCORES_SCHEMA)
    )
