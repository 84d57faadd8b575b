"""Extract the main text of web pages by comparing each page with its neighbours on the same host.

Pages are sorted by URL path within each host, and lines in the longest common subsequence (LCS) of
neighbouring pages are removed. A site may interleave several templates across its paths, so pages
with the same first line are grouped together in the sort order.

A markup-based pass then corrects two kinds of error. The comparison removes paragraphs that two
articles legitimately share, and it misses boilerplate that varies between pages (such as comments)
or appears on a page with no neighbours.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lower, regexp_extract, xxhash64
from xxhash import xxh3_64_intdigest

from postflow.llm.alignment import find_lcs_positions
from postflow.llm.arrays import iter_bounded_slices
from postflow.llm.corpus import configure_for_long_rows, coerce_text
from postflow.llm.page_lines import UNMARKED, Line, page_lines
from postflow.operators.joins import balanced_join
from postflow.operators.ordering import number_rows
from postflow.storage import materialize

# Number of consecutive pages (a "stretch") that a task compares at a time, regardless of host size.
PAGES_PER_STRETCH = 128

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, with one HTML block per line.

    ``n_shared`` counts the lines removed by the comparison, and ``n_furniture`` counts those removed
    as boilerplate based on markup alone. Set ``use_markup`` to false to skip the markup-based pass.

    Returns one row per input row, even if its id or URL is null or duplicated. A null or empty page
    yields empty text. A page without a host has no neighbours. Pages on the same host with
    identical lines are compared as one page, at their first path, so duplicates do not remove each
    other's content. Ties on path are broken by a hash of the lines. Long pages are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    keyed_pages = (
        configure_for_long_rows(pages)
        .select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            coerce_text("html").alias("html"),
            lower(regexp_extract(coerce_text("url"), _URL, 1)).alias("host"),
            regexp_extract(coerce_text("url"), _URL, 2).alias("path"),
        )
        .withColumn("page", xxhash64("host", "html"))
    )
    # Sort and compare only the line hashes, at the cost of reading the pages a second time.
    hashed_pages = materialize(
        keyed_pages.select("page", "host", "path", "html")
        .mapInArrow(
            _hash_page_lines, "page long, host string, path string, lines array<long>"
        )
        .withColumns({"outline": xxhash64("host", "lines"), "opening": get("lines", 0)})
    )
    shared_lines = _find_shared_lines(
        hashed_pages.filter("host != '' AND size(lines) > 0")
    )
    page_counts = hashed_pages.groupBy("page", "outline").count()
    shared_by_page = balanced_join(page_counts, shared_lines, "outline", "left").drop(
        "outline"
    )
    joined = balanced_join(
        keyed_pages, shared_by_page, "page", "left", counted_in="count"
    )
    return joined.select("page_id", "url", "html", "shared").mapInArrow(
        partial(_extract_articles, use_markup),
        "page_id long, url string, text string, n_shared long, n_furniture long",
    )


def _find_shared_lines(hashed_pages: DataFrame) -> DataFrame:
    """Return each ``outline`` hash with the positions of the lines ``shared`` with neighbours."""
    unique_pages = hashed_pages.groupBy("host", "opening", "outline").agg(
        expr("min(path) AS path"), expr("first(lines) AS lines")
    )
    templates = (
        hashed_pages.groupBy("host", "opening")
        .agg(expr("min(outline) != max(outline) AS repeated"))
        .filter("repeated")
        .selectExpr("host", "opening", "opening AS template")
    )
    grouped = balanced_join(unique_pages, templates, ["host", "opening"], "left").drop(
        "opening"
    )
    # Replicate boundary pages into the adjacent stretch, where they are needed as neighbours.
    stretch_expr = f"""explode(array_distinct(array(
        (place - 1) div {PAGES_PER_STRETCH}, (place + 1) div {PAGES_PER_STRETCH}
    ))) AS stretch"""
    return (
        number_rows(grouped, ["host"], "place", order=["template", "path", "outline"])
        .selectExpr("host", "outline", "lines", "place", stretch_expr)
        .groupBy("host", "stretch")
        .applyInArrow(_compare_neighbours, "outline long, shared array<int>")
    )


def _hash_page_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in _parse_pages(batches):
        hashes = [
            [xxh3_64_intdigest(line.text.encode()) >> 1 for line in page]
            for page in pages
        ]
        line_hashes = pa.array(hashes, pa.list_(pa.int64()))
        yield batch.drop_columns("html").append_column("lines", line_hashes)


def _compare_neighbours(stretch: pa.Table) -> pa.Table:
    """Find the lines each page shares with both neighbours, or with either if none match both."""
    lines = dict(zip(stretch["place"].to_pylist(), stretch["lines"].to_pylist()))
    in_stretch = (
        stretch["place"].to_numpy() // PAGES_PER_STRETCH
        == stretch["stretch"].to_numpy()
    )
    shared = []
    for idx in stretch["place"].filter(in_stretch).to_pylist():
        prev_matches, next_matches = (
            set(find_lcs_positions(lines[idx], lines.get(idx + offset, [])))
            for offset in (-1, 1)
        )
        shared.append(
            sorted(prev_matches & next_matches or prev_matches | next_matches)
        )
    positions = pa.array(shared, pa.list_(pa.int32()))
    return pa.table(
        {"outline": stretch["outline"].filter(in_stretch), "shared": positions}
    )


def _extract_articles(
    use_markup: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, pages in _parse_pages(batches):
        articles, counts = [], []
        for lines, shared in zip(pages, batch["shared"].to_pylist()):
            shared = set(shared or ())
            unshared = [idx for idx in range(len(lines)) if idx not in shared]
            retained = (
                _refine_article_lines(lines, unshared) if use_markup else unshared
            )
            articles.append("\n".join(lines[idx].text for idx in retained))
            counts.append(
                (
                    len(shared.difference(retained)),
                    len(set(unshared).difference(retained)),
                )
            )
        columns = [batch["page_id"], batch["url"], articles, *np.array(counts).T]
        yield pa.record_batch(
            columns, ["page_id", "url", "text", "n_shared", "n_furniture"]
        )


def _refine_article_lines(
    lines: Sequence[Line], unshared_positions: Sequence[int]
) -> list[int]:
    """Return the positions of the article lines, using markup to refine the comparison result.

    Only lines in the page's highest-ranked zone are eligible. A shared line is restored if it lies
    between two unshared non-link lines in the same container. If the zone is marked as content, it
    is restored anywhere in a container with such a line, or in the largest container. Other
    containers, including those whose unshared lines are all links, are dropped.
    """
    best_zone = max([UNMARKED, *(line.zone for line in lines)])
    eligible = {idx: line for idx, line in enumerate(lines) if line.zone == best_zone}
    unshared = eligible.keys() & unshared_positions
    ranges: dict[int, range] = {}
    for idx in sorted(unshared):
        if not lines[idx].is_link:
            container = lines[idx].container
            ranges[container] = range(
                ranges[container].start if container in ranges else idx, idx + 1
            )
    if best_zone > UNMARKED:
        sizes = Counter()
        for line in eligible.values():
            sizes[line.container] += len(line.text)
        ranges = dict.fromkeys([*ranges, max(sizes, key=sizes.get)], range(len(lines)))
    return [
        idx
        for idx, line in eligible.items()
        if line.container in ranges
        and (idx in unshared or idx in ranges[line.container])
    ]


def _parse_pages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["html"]):
            yield batch[row_slice], map(
                page_lines, batch["html"][row_slice].to_pylist()
            )
