"""An exact Jaccard self-join on word shingles, with prefix filtering under multiple orderings.

Under any global ordering of shingles, two sets with similarity of at least ``t`` must share a
shingle among the first ``n - ceil(t * n) + 1`` of each. A pair is therefore verified only if it
passes the prefix filter under every ordering (Rong et al., 2013). The first ordering is by
ascending document frequency and determines which sets are grouped; the rest are pseudo-random.

Candidate pairs are never materialized. For each prefix shingle, one of its sets is chosen as the
*pivot*, and all its sets are assigned to that pivot's block (the ``arena`` column). Each block is
split into tiles of bounded size, where the filters are intersected and the candidates verified.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit, when, xxhash64
from xxhash import xxh3_128_digest

from daybook.functions.formulas import named_exprs
from daybook.llm.batches import (
    arrow_schema,
    select_id_and_text,
    lookup_values,
    lengths_to_offsets,
)
from daybook.llm.components import component_labels, relabel_by_min_node
from daybook.llm.scratch import Materializer, scratch, materialize
from daybook.llm.shards import (
    SHARD_BYTES,
    ShardLayout,
    unpack_column,
    combine_keys,
    get_group_id,
    pack_entries,
    split_keys,
)
from daybook.llm.words import RollingHash, Words, mix64
from daybook.operators.skew import salted_join

_COUNTS_SCHEMA = "bucket int, shard int, tag array<int>, n_docs array<int>"
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, set_key binary, centrality double, rare_prefix array<long>,"
    " shingles binary, in_prefixes binary"
)
_LINKS_SCHEMA = "left_id long, right_id long, similarity double"
# Fixed per-set overhead when sizing a tile, measured in shingles.
_SET_OVERHEAD = 100


@dataclass(frozen=True)
class JaccardJoin:
    """Settings and executor-side steps of the Jaccard join.

    Attributes:
        threshold: minimum Jaccard similarity for two sets to match.
        shingle_words: number of consecutive words in a shingle.
        orders: number of global orderings, from 1 to 8.
        tile_shingles: approximate number of shingles on each side of a tile.
        shard_bytes: approximate amount of text that a task shingles at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    orders: int = 3
    tile_shingles: int = 1_000_000
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 1 <= self.orders <= 8
            and self.shingle_words >= 1
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's distinct shingle fingerprints as a flat array with row offsets."""
        words = Words(pc.ascii_lower(rows["text"].combine_chunks()))
        is_short = (words.counts > 0) & (words.counts < self.shingle_words)
        starts = np.append(
            words.window_sites(self.shingle_words), words.offsets[:-1][is_short]
        )
        starts.sort(kind="stable")
        row_indices = words.rows[starts]
        shingles = RollingHash(words)(
            starts, np.minimum(words.counts, self.shingle_words)[row_indices]
        )
        is_first = ~pd.Index(shingles + row_indices).duplicated()
        return shingles[is_first], lengths_to_offsets(words.per_text(starts[is_first]))

    def describe(
        self, shingles: np.ndarray, n_docs: np.ndarray, min_overlap: int
    ) -> dict:
        """Encode a set and its prefixes for ``min_overlap``, omitting shingles unique to this row."""
        prefix_size = len(shingles) - min_overlap + 1
        prefixes = [np.lexsort((shingles, n_docs))[:prefix_size]]
        prefixes += [
            mix64(shingles, k).argsort()[:prefix_size] for k in range(1, self.orders)
        ]
        in_prefixes = np.zeros(len(shingles), np.uint8)
        is_shared = n_docs > 1
        for order, prefix in enumerate(prefixes):
            in_prefixes[prefix] |= 1 << order
        return {
            "set_key": xxh3_128_digest(np.sort(shingles).tobytes()),
            "centrality": np.log(n_docs).mean(),
            "rare_prefix": shingles[prefixes[0][is_shared[prefixes[0]]]],
            "shingles": shingles[is_shared].tobytes(),
            "in_prefixes": in_prefixes[is_shared].tobytes(),
        }

    def prefixes(self, row: dict) -> list[list[int]]:
        """Return an encoded set's prefix under each ordering."""
        shingles = np.frombuffer(row["shingles"], np.int64)
        in_prefixes = np.frombuffer(row["in_prefixes"], np.uint8)
        return [
            shingles[in_prefixes & 1 << order > 0].tolist()
            for order in range(self.orders)
        ]

    def links(self, probes: list[dict], members: list[dict]) -> list[dict]:
        """Match a tile's probes against its members, returning one edge per connected label pair."""
        inverted_indexes = [defaultdict(int) for _ in range(self.orders)]
        for member_idx, member in enumerate(members):
            for index, prefix in zip(inverted_indexes, self.prefixes(member)):
                for shingle in prefix:
                    index[shingle] |= 1 << member_idx

        sizes = np.array([member["n_shingles"] for member in members])
        shared_counts = np.array([len(member["in_prefixes"]) for member in members])
        numerator, denominator = self.ratio.as_integer_ratio()
        edges = {}
        for probe in probes:
            bitmaps = (
                reduce(or_, (index.get(shingle, 0) for shingle in prefix), 0)
                for index, prefix in zip(inverted_indexes, self.prefixes(probe))
            )
            min_overlaps = -(
                -numerator * (sizes + probe["n_shingles"]) // (numerator + denominator)
            )
            size_mask = (
                np.minimum(shared_counts, len(probe["in_prefixes"])) >= min_overlaps
            )
            probe_shingles = set(memoryview(probe["shingles"]).cast("q"))
            for member_idx in np.flatnonzero(
                _to_bit_mask(reduce(and_, bitmaps), len(members)) & size_mask
            ):
                member = members[member_idx]
                labels = frozenset((probe["label"], member["label"]))
                if len(labels) == 1 or labels in edges:
                    continue
                overlap = len(
                    probe_shingles.intersection(
                        memoryview(member["shingles"]).cast("q")
                    )
                )
                if overlap >= min_overlaps[member_idx]:
                    left, right = sorted((probe["doc_id"], member["doc_id"]))
                    similarity = overlap / (
                        probe["n_shingles"] + member["n_shingles"] - overlap
                    )
                    edges[labels] = {
                        "left_id": left,
                        "right_id": right,
                        "similarity": similarity,
                    }
        return list(edges.values())


def _to_bit_mask(bitmap: int, size: int) -> np.ndarray:
    packed = np.frombuffer(bitmap.to_bytes(size // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=size, bitorder="little").view(bool)


def _sum_counts(cells: pa.Table) -> pa.Table:
    """Return each shard's shingles with their global document frequency, where it exceeds 1."""
    tags = unpack_column(cells, "tag")
    codes, _ = pd.factorize(tags)
    totals = np.bincount(codes, unpack_column(cells, "n_docs"))
    n_docs = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)[codes]
    is_shared = n_docs > 1
    group_keys = {
        "bucket": get_group_id(cells, "bucket"),
        "shard": unpack_column(cells, "shard")[is_shared],
    }
    return pack_entries(group_keys, tag=tags[is_shared], n_docs=n_docs[is_shared])


def _build_shingle_sets(
    docs: DataFrame, config: JaccardJoin, store: Materializer
) -> DataFrame:
    """Return each row's set size, plus the encoded set if it has enough shared shingles to match."""
    texts = select_id_and_text(docs)
    layout = ShardLayout.of(texts, config.shard_bytes)
    schema = arrow_schema(_SETS_SCHEMA)
    ratio = config.ratio

    def count_shingles(rows: pa.Table) -> pa.Table:
        keys, n_docs = np.unique(
            layout.keys(config.shingle_sets(rows)[0]), return_counts=True
        )
        bucket, tag = split_keys(keys)
        group_keys = {"bucket": bucket, "shard": get_group_id(rows, "shard")}
        return pack_entries(group_keys, tag=tag, n_docs=n_docs.astype(np.int32))

    def encode_sets(rows: pa.Table, counts: pa.Table) -> pa.Table:
        shingles, offsets = config.shingle_sets(rows)
        n_docs = lookup_values(
            layout.keys(shingles),
            combine_keys(counts),
            unpack_column(counts, "n_docs"),
            1,
        )
        records = []
        for doc_id, start, stop in zip(
            rows["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            row = {"doc_id": doc_id, "n_shingles": int(stop - start)}
            min_overlap = math.ceil(ratio * row["n_shingles"])
            if doc_id is not None and 0 < min_overlap <= np.count_nonzero(
                n_docs[start:stop] > 1
            ):
                row |= config.describe(
                    shingles[start:stop], n_docs[start:stop], min_overlap
                )
            records.append(row)
        return pa.Table.from_pylist(records, schema)

    with scratch(docs.sparkSession) as store_temp:
        counts = layout.group(texts).applyInArrow(count_shingles, _COUNTS_SCHEMA)
        totals = store_temp(
            counts.groupBy("bucket").applyInArrow(_sum_counts, _COUNTS_SCHEMA)
        )
        shards = layout.group(texts).cogroup(totals.groupBy("shard"))
        return store(shards.applyInArrow(encode_sets, _SETS_SCHEMA))


def _assign_representatives(sets: DataFrame) -> DataFrame:
    """Map each encoded ``doc_id`` to ``representative_id``, the smallest id with an identical set."""
    set_keys = sets.where("set_key IS NOT NULL").select("doc_id", "set_key")
    min_ids = set_keys.groupBy("set_key").agg(
        F.min("doc_id").alias("representative_id")
    )
    return salted_join(set_keys, min_ids, ["set_key"], xxhash64("doc_id")).drop(
        "set_key"
    )


def _build_prefix_index(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Pair each distinct set's ``doc_id`` with the ``pivot`` of each shingle in ``rare_prefix``."""
    representative_ids = representatives.where("doc_id = representative_id").hint(
        "shuffle_hash"
    )
    postings = (
        sets.where("rare_prefix IS NOT NULL")
        .join(representative_ids, "doc_id", "left_semi")
        .select("doc_id", "centrality", explode("rare_prefix").alias("shingle"))
    )
    pivots = (
        postings.groupBy("shingle")
        .agg(
            *named_exprs(
                pivot="max(struct(centrality, doc_id)).doc_id", n_sets="count(*)"
            )
        )
        .where("n_sets > 1")
    )
    doc_pivots = salted_join(postings, pivots, ["shingle"], xxhash64("doc_id"))
    return doc_pivots.select("doc_id", "pivot").distinct()


def _verify_candidates(
    assignments: DataFrame, sets: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the verified edges between each block's probes and members.

    ``assignments`` must have ``arena``, ``doc_id``, ``label``, ``n_shingles`` and ``is_probe``.
    """
    cost = col("n_shingles") + _SET_OVERHEAD
    grids = (
        assignments.groupBy("arena")
        .agg(
            ceil(F.sum(when(col("is_probe"), cost)) / config.tile_shingles).alias(
                "height"
            ),
            ceil(F.sum(when(~col("is_probe"), cost)) / config.tile_shingles).alias(
                "width"
            ),
        )
        .dropna()
    )
    tile_ids = expr(
        "if(is_probe,"
        " transform(sequence(0, width - 1), x -> pmod(xxhash64(doc_id), height) * width + x),"
        " transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(doc_id), width)))"
    )
    grid_assignments = salted_join(
        assignments, grids, ["arena"], xxhash64("doc_id")
    ).hint("shuffle_hash")
    encoded_sets = sets.where("shingles IS NOT NULL").select(
        "doc_id", "shingles", "in_prefixes"
    )
    tiled = encoded_sets.join(grid_assignments, "doc_id").withColumn(
        "tile", explode(tile_ids)
    )
    schema = arrow_schema(_LINKS_SCHEMA)

    def verify_tile(tile: pa.Table) -> pa.Table:
        rows = tile.to_pylist()
        probes = [row for row in rows if row["is_probe"]]
        members = [row for row in rows if not row["is_probe"]]
        return pa.Table.from_pylist(config.links(probes, members), schema)

    return (
        tiled.drop("height", "width")
        .groupBy("arena", "tile")
        .applyInArrow(verify_tile, _LINKS_SCHEMA)
    )


def _prepare_join_inputs(
    docs: DataFrame, config: JaccardJoin, store: Materializer
) -> tuple[DataFrame, ...]:
    """Materialize the shingle sets, their representatives, and the prefix index with set sizes."""
    sets = _build_shingle_sets(docs, config, store)
    representatives = store(_assign_representatives(sets))
    sizes = sets.where("set_key IS NOT NULL").select("doc_id", "n_shingles")
    return (
        sets,
        representatives,
        store(_build_prefix_index(sets, representatives).join(sizes, "doc_id")),
    )


def _assign_block_roles(blocks: DataFrame) -> DataFrame:
    """Emit every set as a member, and also as a probe if its label differs from its block's."""
    roles = expr("explode(if(label = arena, array(false), array(false, true)))")
    return blocks.select(
        "arena", "doc_id", "label", "n_shingles", roles.alias("is_probe")
    )


def similar_pairs(docs: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return all matching pairs as ``left_id`` < ``right_id`` with their ``similarity``.

    Documents with identical sets are represented by their smallest id; each of the others appears
    once, paired with that id. Edge cases are handled as in :func:`similarity_classes`. Prefer that
    function for large near-duplicate clusters, where the number of pairs can be quadratic.
    """
    with scratch(docs.sparkSession) as store:
        sets, representatives, prefix_index = _prepare_join_inputs(docs, config, store)
        blocks = prefix_index.selectExpr("*", "pivot AS arena", "doc_id AS label")
        duplicates = representatives.where("doc_id != representative_id")
        edges = _verify_candidates(_assign_block_roles(blocks), sets, config).union(
            duplicates.select("representative_id", "doc_id", lit(1.0))
        )
        max_similarity = F.max("similarity").alias("similarity")
        return materialize(edges.groupBy("left_id", "right_id").agg(max_similarity))


def similarity_classes(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the row's connected component. Only A-Z are lowercased,
    and words are split on ASCII whitespace. A text shorter than a shingle is treated as one
    shingle. Texts are never truncated.

    Each set is first compared only with its pivots, which connects most of a large cluster in
    linear time. Sets left outside their pivot's component are then compared with the rest of the
    block, so no edge that could merge two components is missed.

    Null or blank text has no shingles and forms its own component. A row with a null id matches
    nothing and has a null ``component_id``. Rows that share an id are treated as one document with
    the edges of all its texts, and each gets an output row. Empty input produces no rows.
    """
    with scratch(docs.sparkSession) as store:
        sets, representatives, prefix_index = _prepare_join_inputs(docs, config, store)
        pivot_assignments = prefix_index.selectExpr(
            "*", "pivot AS arena", "doc_id AS label", "doc_id = pivot AS is_probe"
        )
        initial_labels = component_labels(
            store(
                _verify_candidates(pivot_assignments, sets, config).drop("similarity")
            ),
            store,
        )

        labeled_index = salted_join(
            prefix_index,
            initial_labels.toDF("pivot", "arena"),
            ["pivot"],
            xxhash64("doc_id"),
            "left",
        )
        blocks = labeled_index.join(
            initial_labels.toDF("doc_id", "label"), "doc_id", "left"
        ).selectExpr(
            "nvl(arena, pivot) AS arena",
            "doc_id",
            "nvl(label, doc_id) AS label",
            "n_shingles",
        )
        cross_edges = _verify_candidates(
            store(_assign_block_roles(blocks.distinct())), sets, config
        ).drop("similarity")
        duplicates = representatives.where("doc_id != representative_id")
        labels = component_labels(
            store(cross_edges.union(initial_labels).union(duplicates)), store
        )

        min_id_labels = relabel_by_min_node(labels).toDF("doc_id", "label")
        labeled_docs = sets.select("doc_id", "n_shingles").join(
            min_id_labels, "doc_id", "left"
        )
        return materialize(
            labeled_docs.selectExpr(
                "doc_id", "n_shingles", "nvl(label, doc_id) AS component_id"
            )
        )
