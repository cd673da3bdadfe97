"""Extract the main text of web pages by removing each site's template.

The first scan hashes every page's subtrees, and Spark counts how many of a host's pages contain
each one. The second scan removes the recurring subtrees. Counts are keyed by subtree rather than
host to avoid skew: even a host with a third of all pages is distributed across all tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from remitlens.llm.batches import pieces, lookup_indices, to_utf8_bytes
from remitlens.llm.html_tree import Page
from remitlens.llm.main_text import extract_main_text, get_block_subtrees
from remitlens.llm.sharing import broadcast
from remitlens.sources import scratch

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:(?i)www\.)?([^/?#:\s]+)"
)
_EXTRACTED_SCHEMA = "page_id bigint, url string, text string, template_chars bigint"


def extract_text(
    pages: DataFrame,
    min_pages: int = 3,
    site_wide_share: float = 0.8,
    max_broadcast_subtrees: int = 4_000_000,
) -> DataFrame:
    """Extract the main `text` for each input row of `page_id`, `url` and `html`.

    A subtree is removed if it appears on at least `min_pages` distinct pages of the host. Inside
    the article, it must also appear on at least `site_wide_share` of the host's pages. Scripts,
    styles and boilerplate identified by markup are also removed. Blocks are joined with newlines,
    character references are decoded and whitespace is collapsed. `template_chars` is the number of
    characters removed as template content.

    Up to `max_broadcast_subtrees` recurring subtrees (9 bytes each) are broadcast. Above that,
    each page is joined to its own subtrees, which shuffles the pages once for the same result.

    Null or empty HTML returns empty text, and malformed HTML is parsed on a best-effort basis. A
    page whose URL has no host has no template. Duplicate pages are counted once, but each still
    produces an output row. Long pages are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    site = xxhash64(extract_host(col("url"))).alias("site")
    keyed_pages = pages.select(col("page_id").cast("bigint"), "url", "html", site)
    keyed_pages = keyed_pages.withColumn("page", xxhash64("site", "html"))
    distinct_pages = scratch.materialize(
        _compute_page_digests(keyed_pages.filter(extract_host(col("url")) != ""))
    )
    recurring = scratch.save(
        _find_recurring_subtrees(distinct_pages, min_pages, site_wide_share)
    )

    broadcast_index = None
    if recurring.row_count <= max_broadcast_subtrees:
        broadcast_index = broadcast(
            pages.sparkSession, _TemplateIndex(recurring.rows.toArrow())
        )
    else:
        page_digests = distinct_pages.select("page", explode("digests").alias("digest"))
        page_templates = page_digests.join(recurring.rows, "digest").groupBy("page")
        page_templates = page_templates.agg(
            collect_list(struct("digest", "is_site_wide")).alias("templates")
        )
        keyed_pages = keyed_pages.join(
            scratch.materialize(page_templates), "page", "left"
        )
        keyed_pages = keyed_pages.withColumn(
            "templates", coalesce("templates", array())
        )

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            if broadcast_index:
                templates = [broadcast_index.value] * len(batch)
            else:
                subtree_lists = batch["templates"]
                templates = [
                    _TemplateIndex(pa.Table.from_struct_array(subtrees.values))
                    for subtrees in subtree_lists
                ]
            texts, removed_chars = zip(
                *map(_TemplateIndex.remove_from, templates, _parse_pages(batch))
            )
            id_columns = {name: batch[name] for name in ("page_id", "url")}
            yield pa.record_batch(
                id_columns | {"text": texts, "template_chars": removed_chars}
            )

    return keyed_pages.mapInArrow(extract_batches, _EXTRACTED_SCHEMA)


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without `www.`, or an empty string if it has none."""
    return lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1))


class _TemplateIndex:
    """Recurring subtrees by digest. Digests are seeded by host, so hosts can share one table."""

    def __init__(self, recurring: pa.Table):
        sorted_subtrees = recurring.sort_by("digest")
        self._digests = sorted_subtrees["digest"].to_numpy()
        self._is_site_wide = sorted_subtrees["is_site_wide"].to_numpy()

    def remove_from(self, page: Page) -> tuple[str, int]:
        indices = lookup_indices(self._digests, np.array(_digests(page), np.int64))
        indices = indices[indices >= 0]
        matched = self._digests[indices]
        return extract_main_text(
            page,
            set(matched.tolist()),
            set(matched[self._is_site_wide[indices]].tolist()),
        )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    for html, site in zip(to_utf8_bytes(batch["html"]), batch["site"].to_pylist()):
        yield Page(html.decode("utf-8-sig", errors="replace"), site % (1 << 64))


def _digests(page: Page) -> list[int]:
    return list({element.digest for element in get_block_subtrees(page)})


def _compute_page_digests(keyed_pages: DataFrame) -> DataFrame:
    def hash_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            digests = pa.array(
                [_digests(page) for page in _parse_pages(batch)], pa.list_(pa.int64())
            )
            yield batch.select(["site", "page"]).append_column("digests", digests)

    schema = "site bigint, page bigint, digests array<bigint>"
    return (
        keyed_pages.select("site", "page", "html")
        .mapInArrow(hash_subtrees, schema)
        .dropDuplicates(["page"])
    )


def _find_recurring_subtrees(
    pages: DataFrame, min_pages: int, site_wide_share: float
) -> DataFrame:
    subtree_counts = pages.select("site", explode("digests").alias("digest")).groupBy(
        "site", "digest"
    )
    subtree_counts = scratch.materialize(
        subtree_counts.count().filter(col("count") >= min_pages)
    )
    site_page_counts = scratch.materialize(
        pages.groupBy("site").agg(count("*").alias("site_pages"))
    )
    is_site_wide = col("count") >= site_wide_share * col("site_pages")
    return subtree_counts.join(site_page_counts, "site").select(
        "digest", is_site_wide.alias("is_site_wide")
    )
