"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree whose nodes are the regions they share. A node's importance
reflects how much its presentation or content varies across pages, both measured by entropy.
Low-importance subtrees are treated as the site template and pruned from each page.

The tree is a table aggregated by node and never collected per host, so hosts can be of any size.
Variation alone cannot identify reader comments, or any boilerplate on a single-page host, so
importance is also weighted by markup heuristics and link density.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    struct,
    xxhash64,
)

from daybook.llm.batches import map_rows
from daybook.llm.dom import Page, Region, fingerprint
from daybook.llm.scratch import scratch, materialize
from daybook.operators.skew import salted_join

_OUTLINE_SCHEMA = (
    "regions array<struct<node: long, style: long, blocks: map<long, int>>>"
)
_OUTSIDE_ARTICLE_WEIGHT = 0.4


def _parse_page(markup: str | None, url: str | None, page_key: int) -> Page:
    """Parse a page, treating it as its own site if the URL has no host."""
    host_match = re.match(
        r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", (url or "").lower()
    )
    return Page(markup, host_match[1] if host_match else f"page {page_key}")


def _with_page_key(pages: DataFrame) -> DataFrame:
    typed_pages = pages.select(
        "page_id", col("url").cast("string"), col("html").cast("string")
    )
    return typed_pages.withColumn("page_key", xxhash64("page_id", "url", "html"))


def _extract_outlines(keyed_pages: DataFrame) -> DataFrame:
    """Return one row per page region with its ``node``, ``style`` and text block sizes."""

    def build_outline(page: Page) -> list[tuple]:
        block_sizes = [Counter() for _ in page.regions]
        for region_idx, text in page.blocks:
            block_sizes[region_idx][fingerprint(text)] += len(text)
        return [
            (r.key, fingerprint(*r.style), [*s.items()])
            for r, s in zip(page.regions, block_sizes)
        ]

    def process_batch(*columns: pa.Array) -> dict[str, list]:
        rows = zip(*(column.to_pylist() for column in columns))
        return {"regions": [build_outline(_parse_page(*row)) for row in rows]}

    outlines = map_rows(
        keyed_pages,
        process_batch,
        _OUTLINE_SCHEMA,
        ("html", "url", "page_key"),
        keep=("page_key",),
    )
    return outlines.select("page_key", inline("regions"))


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute the ``importance``, from 0 to 1, of each ``node`` shared by multiple pages.

    Entropies use the node's page count as the log base. Presentation diversity is the entropy of
    the node's styles. Content diversity is high when its blocks, weighted by size, rarely repeat
    across pages. A low page count is weak evidence, so importance is smoothed toward 1.
    """
    style_stats = (
        outlines.groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum("count").alias("pages"),
            expr("sum(count * ln(count)) AS concentration"),
        )
        .filter("pages > 1")
        .withColumn("style_entropy", expr("1 - concentration / (pages * ln(pages))"))
    )
    content_stats = (
        outlines.select("node", explode("blocks").alias("block", "chars"))
        .groupBy("node", "block")
        .agg(count("*").alias("holders"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(expr("sum(chars * ln(holders)) / sum(chars) AS spread"))
    )
    uniformity = "(1 - style_entropy) * nvl(spread / ln(pages), 1)"
    return style_stats.join(content_stats, "node", "left").select(
        "node",
        expr(
            f"round(1 - {uniformity} * (pages - 1) / (pages - 0.5D), 9) AS importance"
        ),
    )


def _subtree_totals(regions: list[Region], values: list[float]) -> list[float]:
    totals = list(values)
    for idx in range(len(regions) - 1, 0, -1):
        totals[regions[idx].parent] += totals[idx]
    return totals


def _markup_weights(regions: list[Region]) -> list[float]:
    """Weight each region by its markup, penalizing link density and text outside an article.

    Boilerplate subtrees get 0, unless they wrap the headline and most of the page's text.
    """
    subtree_chars = _subtree_totals(regions, [region.chars for region in regions])
    subtree_headlines = _subtree_totals(
        regions, [region.has_headline for region in regions]
    )
    content_mask = [True]
    for idx, region in enumerate(regions[1:], start=1):
        wraps_page = (
            subtree_headlines[idx] > 0 and 2 * subtree_chars[idx] > subtree_chars[0]
        )
        content_mask.append(
            content_mask[region.parent] and (wraps_page or not region.is_furniture)
        )
    return [
        is_content
        * (1 if region.in_article else _OUTSIDE_ARTICLE_WEIGHT)
        * max(1 - (region.link_chars / max(region.chars, 1)) ** 2, 0)
        for region, is_content in zip(regions, content_mask)
    ]


def _select_main_text(
    page: Page, importance: Mapping[int, float], threshold: float
) -> str:
    """Return the text of regions scoring at least ``threshold`` times the main region's score.

    The main region is the one with the highest score-weighted character count.
    """
    regions = page.regions
    weights = _markup_weights(page.regions)
    scores = [
        importance.get(region.key, 1.0) * weight
        for region, weight in zip(regions, weights)
    ]
    weighted_chars = [score * region.chars for region, score in zip(regions, scores)]
    if not any(weighted_chars):
        return ""
    main_path = set()
    main_idx = weighted_chars.index(max(weighted_chars))
    cutoff = threshold * scores[main_idx]
    while main_idx >= 0:
        main_path.add(main_idx)
        main_idx = regions[main_idx].parent

    # Prune entire subtrees far below the cutoff, including small varying parts such as dates.
    subtree_weighted_chars = _subtree_totals(regions, weighted_chars)
    subtree_chars = _subtree_totals(
        regions, [r.chars * (w > 0) for r, w in zip(regions, weights)]
    )
    keep_mask = []
    for idx, region in enumerate(regions):
        is_important = subtree_weighted_chars[idx] >= cutoff / 2 * subtree_chars[idx]
        keep_mask.append(
            idx in main_path or (keep_mask[region.parent] and is_important)
        )
    return " ".join(
        text for idx, text in page.blocks if keep_mask[idx] and scores[idx] >= cutoff
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    A region is kept if its importance is at least ``threshold`` times that of the page's main
    region; ties for the main region go to the first. Character references are decoded, and
    whitespace runs and block boundaries are collapsed to a single space.

    Pages are never truncated, regardless of size or depth. Null or empty html produces empty text,
    and a page with a null or hostless URL is scored on its markup alone. Every row gets a result,
    even if its id is null; duplicate rows count as additional pages. Empty input produces no rows.
    """
    keyed_pages = _with_page_key(pages)
    with scratch(pages.sparkSession) as store:
        outlines = store(_extract_outlines(keyed_pages))
        nodes = outlines.select("page_key", "node")
        scored_nodes = salted_join(
            nodes, _build_style_tree(outlines), ["node"], col("page_key")
        )
        importances_agg = collect_set(struct("node", "importance")).alias("importances")
        importances = materialize(scored_nodes.groupBy("page_key").agg(importances_agg))

    def process_batch(*columns: pa.Array) -> dict[str, list[str]]:
        texts = []
        for *page_fields, entries in zip(*(column.to_pylist() for column in columns)):
            importance = {entry["node"]: entry["importance"] for entry in entries or ()}
            texts.append(
                _select_main_text(_parse_page(*page_fields), importance, threshold)
            )
        return {"text": texts}

    # Use a shuffle hash join, built on the small side, to avoid sorting the HTML.
    joined = keyed_pages.join(importances.hint("shuffle_hash"), "page_key", "left")
    input_cols = ("html", "url", "page_key", "importances")
    return map_rows(
        joined, process_batch, "text string", input_cols, keep=("page_id", "url")
    )
