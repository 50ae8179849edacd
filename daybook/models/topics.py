"""Topic modelling of participants' notes, using a smoothed model over hashed word features.

Words are hashed into a fixed number of buckets (``slots``), so the model size is independent of the
vocabulary size. Each expectation-maximisation (EM) iteration scans all notes, and only per-bucket
sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    transform,
)

from daybook.functions.text import has_text, words
from daybook.operators.phases import filter_to_phase_windows, get_valid_phase_windows
from daybook.operators.skew import COPY_COUNT_COL, deduplicate_with_counts
from daybook.operators.surveys import get_expected_surveys
from daybook.protocol import PARTICIPANT_PHASE_KEY, PHASE_DAY_KEY
from daybook.session import materialize, register_pickle_by_value
from daybook.sources.study import Source, read_study
from daybook.sources.tables import create_small_table

register_pickle_by_value(__name__)

MAX_PASSES = 500
_HASH_BUCKETS = 1 << 17
_WORDS_PER_TOPIC = 8
_NOTE_SMOOTHING, _WORD_SMOOTHING = 0.05, 1e-3
_STEPS_PER_NOTE = 20


@dataclass(frozen=True)
class _TopicModel:
    """The probability of each hash bucket given each topic, as a buckets x topics matrix."""

    chances: np.ndarray

    def _infer(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return per-note topic mixtures and per-word buckets, note indices and joint probabilities."""
        buckets = batch["slots"].flatten().to_numpy()
        note_indices = pc.list_parent_indices(batch["slots"]).to_numpy()
        nonempty_notes, offsets = np.unique(note_indices, return_index=True)
        joint = word_probs = self.chances[buckets]
        for _ in range(_STEPS_PER_NOTE):
            mixtures = np.full((len(batch), word_probs.shape[1]), _NOTE_SMOOTHING)
            mixtures[nonempty_notes] += np.add.reduceat(
                joint / joint.sum(axis=1, keepdims=True), offsets
            )
            mixtures /= mixtures.sum(axis=1, keepdims=True)
            joint = word_probs * mixtures[note_indices]
        return mixtures, buckets, note_indices, joint

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's per-bucket sums: expected word count per topic, then log-likelihood."""
        sums = np.zeros((_HASH_BUCKETS, self.chances.shape[1] + 1))
        for batch in batches:
            _, buckets, note_indices, joint = self._infer(batch)
            marginal = joint.sum(axis=1, keepdims=True)
            weights = batch[COPY_COUNT_COL].to_numpy()[note_indices, None]
            np.add.at(
                sums, buckets, weights * np.hstack([joint / marginal, np.log(marginal)])
            )
        used_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"slot": used_buckets}
            | {f"sum{i}": s for i, s in enumerate(sums[used_buckets].T)}
        )

    def with_mixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixtures = pa.array(list(self._infer(batch)[0]))
            yield batch.drop_columns("slots").append_column("mix", mixtures)


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_HASH_BUCKETS))


def _fit_topic_model(
    notes: DataFrame, n_topics: int, tolerance: float, seed: int
) -> tuple[_TopicModel, np.ndarray]:
    """Run EM until the log-likelihood converges, and return the model and its expected counts."""
    counts = np.random.default_rng(seed).gamma(10, size=(_HASH_BUCKETS, n_topics))
    log_likelihood = -np.inf
    sum_cols = [f"sum{i}" for i in range(n_topics + 1)]
    schema = ", ".join(["slot long", *(f"{name} double" for name in sum_cols)])
    for _ in range(MAX_PASSES):
        model = _TopicModel(
            (counts + _WORD_SMOOTHING) / (counts + _WORD_SMOOTHING).sum(axis=0)
        )
        partial_sums = notes.select("slots", COPY_COUNT_COL).mapInArrow(
            model.expected_counts, schema
        )
        buckets, *sums = partial_sums.groupBy("slot").sum(*sum_cols).toArrow().columns
        counts = np.zeros_like(counts)
        counts[buckets.to_numpy()] = np.column_stack(sums[:-1])
        prev_log_likelihood = log_likelihood
        log_likelihood = sums[-1].to_numpy().sum()
        if abs(log_likelihood - prev_log_likelihood) <= tolerance * abs(log_likelihood):
            return model, counts
    raise RuntimeError(f"the topics did not settle within {MAX_PASSES} passes")


def _top_words(notes: DataFrame, counts: np.ndarray) -> list[str]:
    """Return each topic's most probable words, splitting word counts by their bucket's topic shares."""
    used_buckets = np.flatnonzero(counts.any(axis=1))
    shares = zip(
        used_buckets.tolist(),
        (
            counts[used_buckets] / counts[used_buckets].sum(axis=1, keepdims=True)
        ).tolist(),
    )
    bucket_shares = create_small_table(
        notes.sparkSession, list(shares), "slot int, shares array<double>"
    )
    rank_window = Window.partitionBy("topic").orderBy(
        -col("uses") * col("share"), "word"
    )
    top_words = (
        notes.select(explode("words").alias("word"), COPY_COUNT_COL)
        .groupBy("word")
        .agg(
            F.sum(COPY_COUNT_COL).alias("uses"), _hash_bucket(col("word")).alias("slot")
        )
        .join(broadcast(bucket_shares), "slot")
        .select("word", "uses", posexplode("shares").alias("topic", "share"))
        .select(row_number().over(rank_window).alias("rank"), "topic", "word")
        .filter(col("rank") <= _WORDS_PER_TOPIC)
    )
    ranked_rows = sorted(top_words.collect())
    topic_ids = range(counts.shape[1])
    return [
        " ".join(row.word for row in ranked_rows if row.topic == topic)
        for topic in topic_ids
    ]


def note_topics(
    spark: SparkSession,
    source: Source,
    n_topics: int = 8,
    tolerance: float = 2e-3,
    seed: int = 0,
) -> DataFrame:
    """Fit topics to morning plans and evening notes, and return their shares by participant and phase.

    Each note within a phase gets a topic mixture, which is averaged per participant and phase.
    Duplicate notes are weighted by their count, both in the fit and in the average. A note with no
    words left after stop word removal gets a uniform mixture.
    """
    study = read_study(spark, source)
    distinct_notes = deduplicate_with_counts(
        get_expected_surveys(study.responses)
        .filter(has_text("note"))
        .select(*PHASE_DAY_KEY, "note")
    )
    tokenized = filter_to_phase_windows(
        distinct_notes, get_valid_phase_windows(study.phases)
    ).withColumn("all_words", words("note"))
    notes = materialize(
        StopWordsRemover(inputCol="all_words", outputCol="words", caseSensitive=True)
        .transform(tokenized)
        .select(
            *PARTICIPANT_PHASE_KEY,
            COPY_COUNT_COL,
            "words",
            transform("words", _hash_bucket).alias("slots"),
        )
    )
    model, counts = _fit_topic_model(notes, n_topics, tolerance, seed)
    mixtures = notes.drop("words").mapInArrow(
        model.with_mixes,
        f"pId string, phaseId string, {COPY_COUNT_COL} long, mix array<double>",
    )
    return (
        mixtures.select("*", posexplode("mix").alias("topic", "share"))
        .groupBy(*PARTICIPANT_PHASE_KEY, "topic")
        .agg(
            get(lit(_top_words(notes, counts)), "topic").alias("top_words"),
            F.sum(COPY_COUNT_COL).alias("n_notes"),
            (F.sum(col("share") * col(COPY_COUNT_COL)) / F.sum(COPY_COUNT_COL)).alias(
                "share"
            ),
        )
    )
