"""Substring deduplication: remove passages seen earlier in the corpus, using fixed-block anchors.

1. Each document is split into non-overlapping blocks of half a window, which form the index. Every
   window contains a full block, so probing the index at every word position finds every repeat.
2. Each hit is extended in both directions to the windows that contain it. All hits are compared at
   once by grouping those windows on a 96-bit fingerprint within their bucket, so the cost is
   linear rather than quadratic in the number of copies of a passage.
3. Consecutive windows that match the same source are merged into maximal repeats and removed.

Only step 1 processes every position, and it shuffles four bytes per position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from daybook.llm.batches import (
    arrow_schema,
    select_id_and_text,
    lengths_to_offsets,
    index_in,
    run_start_mask,
)
from daybook.llm.scratch import scratch, materialize
from daybook.llm.shards import (
    SHARD_BYTES,
    ShardLayout,
    unpack_column,
    combine_keys,
    get_group_id,
    pack_entries,
    split_keys,
)
from daybook.llm.words import (
    HASH_BASES,
    RollingHash,
    Words,
    coverage_mask,
    to_string_array,
)

_PROBES_SCHEMA = "bucket int, shard int, is_block boolean, tag array<int>"
_HITS_SCHEMA = "shard int, bucket int, tag array<int>"
_EXTENSIONS_SCHEMA = (
    "bucket int, shard int, tag array<int>, digest array<long>, doc_id array<long>,"
    " site array<int>, repeated array<boolean>"
)
_SOURCES_SCHEMA = (
    "shard int, site array<int>, source_id array<long>, source_site array<int>"
)
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, length: long, source_id: long>>"
)


class _Shard:
    """A shard's documents in corpus order, so word indices (*sites*) are stable across steps."""

    def __init__(self, docs: pa.Table) -> None:
        self.number = get_group_id(docs, "shard")
        self.rows = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = self.rows["text"].combine_chunks()
        self.words = Words(self.texts)
        self._ids = self.rows["doc_id"].drop_null().to_numpy()

    def sites(self, length: int) -> np.ndarray:
        """Return the start indices of ``length``-word windows, skipping null ids (sorted last)."""
        window_starts = self.words.window_sites(length)
        return window_starts[window_starts < self.words.offsets[len(self._ids)]]

    def ids(self, word_indices: np.ndarray) -> np.ndarray:
        return self._ids[self.words.rows[word_indices]]

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        return word_indices - self.words.offsets[self.words.rows[word_indices]]

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed."""
        words = self.words
        text_ends = words.text_offsets[1:] - 1
        span_ends = np.minimum(
            np.append(words.starts, len(words.data))[1:], text_ends[words.rows]
        )
        deltas = np.zeros(len(words.data), np.int8)
        deltas[words.starts[remove_mask]] += 1
        deltas[span_ends[remove_mask]] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[text_ends] = False
        lengths = np.add.reduceat(keep_mask, words.text_offsets[:-1], dtype=np.int32)
        remaining = to_string_array(words.data[keep_mask], lengths_to_offsets(lengths))
        return pc.if_else(self.texts.is_valid(), remaining, None)


@dataclass(frozen=True)
class _RepeatSearch:
    """The per-shard steps of the repeat search."""

    layout: ShardLayout
    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index_and_probe(self, docs: pa.Table) -> pa.Table:
        """Return the shard's block and probe keys. Two probes per key suffice to find a repeat."""
        shard = _Shard(docs)
        probe_starts = shard.sites(self.block)
        keys = self.layout.keys(RollingHash(shard.words)(probe_starts, self.block))
        blocks = np.sort(keys[shard.positions(probe_starts) % self.block == 0])
        probes = np.sort(keys)
        first_two_mask = np.append(probes[:2] >= 0, probes[2:] != probes[:-2])
        tables = []
        for is_block, selected_keys in (
            (True, blocks[run_start_mask(blocks)]),
            (False, probes[first_two_mask]),
        ):
            bucket, tag = split_keys(selected_keys)
            key_columns = {
                "bucket": bucket,
                "shard": shard.number,
                "is_block": np.bool_(is_block),
            }
            tables.append(pack_entries(key_columns, tag=tag))
        return pa.concat_tables(tables)

    def extend(self, docs: pa.Table, hits: pa.Table) -> pa.Table:
        """Return the distinct windows around the hits, with their first occurrence in the shard."""
        shard = _Shard(docs)
        rolling_hash = RollingHash(shard.words)
        probe_starts = shard.sites(self.block)
        hit_indices = index_in(
            self.layout.keys(rolling_hash(probe_starts, self.block)), combine_keys(hits)
        )
        candidate_mask = coverage_mask(
            probe_starts[hit_indices >= 0] - self.block + 1,
            self.block,
            len(shard.words),
        )
        window_starts = shard.sites(self.window)
        window_starts = window_starts[candidate_mask[window_starts]]
        bucket, tag = split_keys(
            self.layout.keys(rolling_hash(window_starts, self.window))
        )
        digest = RollingHash(shard.words, HASH_BASES[1])(window_starts, self.window)

        order = np.lexsort((tag, digest))
        run_starts = np.flatnonzero(run_start_mask(digest[order], tag[order]))
        counts = np.zeros(len(window_starts), np.int32)
        counts[order[run_starts]] = np.diff(run_starts, append=len(window_starts))
        first_indices = np.flatnonzero(counts)
        first_indices = first_indices[np.argsort(bucket[first_indices], kind="stable")]
        return pack_entries(
            {"bucket": bucket[first_indices], "shard": shard.number},
            tag=tag[first_indices],
            digest=digest[first_indices],
            doc_id=shard.ids(window_starts[first_indices]),
            site=window_starts[first_indices].astype(np.int32),
            repeated=counts[first_indices] > 1,
        )

    def later_windows(self, shard: _Shard, sources: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the start index, source id and source start index of each window seen earlier."""
        window_starts = shard.sites(self.window)
        matched_starts = unpack_column(sources, "site")
        rolling_hash = RollingHash(shard.words, HASH_BASES[1])
        match_indices = index_in(
            rolling_hash(window_starts, self.window),
            rolling_hash(matched_starts, self.window),
        )
        window_starts = window_starts[match_indices >= 0]
        match_indices = match_indices[match_indices >= 0]
        source_ids = unpack_column(sources, "source_id")[match_indices]
        source_starts = unpack_column(sources, "source_site")[match_indices]
        is_repeat = (source_ids != shard.ids(window_starts)) | (
            source_starts != window_starts
        )
        codes = shard.words.codes
        first_starts = matched_starts[match_indices]
        for offset in range(self.window):
            is_repeat &= codes[window_starts + offset] == codes[first_starts + offset]
        return window_starts[is_repeat], source_ids[is_repeat], source_starts[is_repeat]

    def cut(self, shard: _Shard, sources: pa.Table) -> dict[str, Sequence]:
        """Merge repeated windows into maximal repeats and remove their words from the texts."""
        words = shard.words
        window_starts, source_ids, source_starts = self.later_windows(shard, sources)
        run_keys = window_starts - np.arange(len(window_starts))
        source_offsets = source_starts - window_starts
        run_starts = np.flatnonzero(
            run_start_mask(
                words.rows[window_starts], run_keys, source_ids, source_offsets
            )
        )
        repeats = pa.StructArray.from_arrays(
            [
                shard.positions(window_starts[run_starts]),
                np.diff(run_starts, append=len(window_starts)) + self.window - 1,
                source_ids[run_starts],
            ],
            ["start", "length", "source_id"],
        )
        remove_mask = coverage_mask(window_starts, self.window, len(words))
        return {
            "text": shard.without(remove_mask),
            "n_words": words.counts,
            "n_removed": words.per_text(remove_mask),
            "repeats": pa.ListArray.from_arrays(
                lengths_to_offsets(words.per_text(window_starts[run_starts])), repeats
            ),
        }


def _find_hits(cells: pa.Table) -> pa.Table:
    """Return each shard's probes that match a block, ignoring blocks that only match themselves."""
    probes = cells.filter(pc.invert(cells["is_block"]))
    tags = unpack_column(probes, "tag")
    block_indices = index_in(
        tags, unpack_column(cells.filter(cells["is_block"]), "tag")
    )
    is_hit = (block_indices >= 0) & (
        np.bincount(block_indices + 1)[block_indices + 1] > 1
    )
    key_columns = {
        "shard": unpack_column(probes, "shard")[is_hit],
        "bucket": get_group_id(cells, "bucket"),
    }
    return pack_entries(key_columns, tag=tags[is_hit])


def _find_sources(cells: pa.Table) -> pa.Table:
    """Return the first occurrence in the corpus of each shard's repeated windows."""
    tag, digest, doc_id, site = (
        unpack_column(cells, name) for name in ("tag", "digest", "doc_id", "site")
    )
    order = np.lexsort((doc_id, tag, digest))
    is_run_start = run_start_mask(digest[order], tag[order])
    source_indices = np.empty_like(order)
    source_indices[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    is_repeated = (source_indices != np.arange(len(order))) | unpack_column(
        cells, "repeated"
    )
    return pack_entries(
        {"shard": unpack_column(cells, "shard")[is_repeated]},
        site=site[is_repeated],
        source_id=doc_id[source_indices[is_repeated]],
        source_site=site[source_indices[is_repeated]],
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    keep: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Earlier means a smaller
    ``doc_id`` or an earlier start in the same text, evaluated on the original input.

    Returns one row per input row: ``doc_id``, the ``keep`` columns, the remaining ``text``,
    ``n_words`` (of the input), ``n_removed`` and ``repeats``. Each repeat has its zero-based start
    position, its length and the document where its windows first occur; repeats with different
    sources may overlap. Whitespace after a removed word is removed too; all else is preserved.

    A null text stays null and has no words. Texts are never truncated. A row with a null id cannot
    be ordered, so it is returned unchanged and never used as a source. Rows with the same id are
    ordered by text, so the second of two identical rows is a repeat. A result column replaces a
    ``keep`` column of the same name, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    texts = select_id_and_text(docs)
    layout = ShardLayout.of(texts, shard_bytes)
    search = _RepeatSearch(layout, window)
    with scratch(docs.sparkSession) as materialize_temp:
        shards = layout.group(texts)
        probes = shards.applyInArrow(
            lambda shard_docs: search.index_and_probe(shard_docs), _PROBES_SCHEMA
        )
        hits = materialize_temp(
            probes.groupBy("bucket").applyInArrow(_find_hits, _HITS_SCHEMA)
        )
        extensions = shards.cogroup(hits.groupBy("shard")).applyInArrow(
            lambda shard_docs, shard_hits: search.extend(shard_docs, shard_hits),
            _EXTENSIONS_SCHEMA,
        )
        sources = materialize(
            extensions.groupBy("bucket").applyInArrow(_find_sources, _SOURCES_SCHEMA)
        )

    result_schema = arrow_schema(_RESULT_SCHEMA)
    selected_df = select_id_and_text(
        docs, [name for name in keep if name.lower() not in result_schema.names]
    )
    nested_df = selected_df.select(
        "doc_id", "text", struct(selected_df.drop("text").columns).alias("kept")
    )

    def deduplicate_shard(shard_docs: pa.Table, shard_sources: pa.Table) -> pa.Table:
        shard = _Shard(shard_docs)
        result = pa.table(search.cut(shard, shard_sources), schema=result_schema)
        return result.append_column("kept", shard.rows["kept"])

    schema = StructType([*StructType.fromDDL(_RESULT_SCHEMA), nested_df.schema["kept"]])
    deduplicated_df = (
        layout.group(nested_df)
        .cogroup(sources.groupBy("shard"))
        .applyInArrow(deduplicate_shard, schema)
    )
    return deduplicated_df.select("kept.*", *result_schema.names)
