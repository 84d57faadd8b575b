"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given the document-shingle matrix ``A``, the product of ``A`` and its transpose contains all
pairwise overlaps. Only blocks that can reach the threshold are computed. By the prefix filtering
bounds of Bayardo, Ma and Srikant (2007), two similar documents share one of their few rarest
columns. For each such column, one document containing it is chosen as the pivot. All documents
with one of a pivot's columns in their prefix form a candidate block.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first

from postflow.llm.arrays import Lists
from postflow.llm.incidence import build_incidence_matrix
from postflow.llm.linking import (
    compare_in_tiles,
    find_tile_components,
    assign_component_min,
    get_tile_sides,
)
from postflow.operators.joins import balanced_join
from postflow.storage import materialize

# When sizing tiles, this many entries in a row count as one additional row of load.
ENTRIES_PER_LOAD_UNIT = 1000

# Use dense multiplication for columns that contribute to more than this fraction of a tile's pairs.
DENSITY_THRESHOLD = 1 / 256
COLUMNS_PER_PANEL = 512


class JaccardJoin:
    """Match documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. A shingle is a run of
    ``width`` consecutive words; a shorter text is a single shingle. A text that is null or has no
    words has an empty set and matches nothing. Long texts are not truncated, and nothing is sampled
    or capped. Shingles and sets are identified by 64-bit hashes.

    Every input row is a document, even if its id is null or duplicated. Identical sets are
    deduplicated into one node, so exact duplicates are never paired with each other.
    Other columns are ignored, and empty input returns no rows.
    """

    def __init__(self, documents: DataFrame, width: int = 5, percent: int = 80):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        self._percent = percent
        self._rows = materialize(build_incidence_matrix(documents, width, percent))
        matrix_cols = (
            "n_shingles",
            "columns",
            "weights",
            "n_leading",
            "n_opening",
            "commonness",
        )
        self._nodes = materialize(
            self._rows.filter("node IS NOT NULL")
            .groupBy("node")
            .agg(
                expr(
                    "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS least"
                ),
                *(first(name).alias(name) for name in matrix_cols),
            )
        )
        self._members = materialize(_build_candidate_blocks(self._nodes))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per row.

        ``component_id`` is the minimum id in the row's connected component, with nulls sorted last.
        The row with that id is marked ``kept``; ties are broken by the smallest ``text_hash``.

        Each block is compared with its pivot first. Rows that match the pivot need not be compared
        with each other, so a large cluster of near-duplicates takes linear time.
        """
        pivot_sides = self._members.selectExpr(
            "pivot AS group",
            "node",
            "load",
            "node = pivot AS left",
            "node != pivot AS right",
        )
        pivot_edges = materialize(self._multiply(pivot_sides, _find_tile_edges))
        matched = pivot_edges.selectExpr(
            "src AS pivot", "dst AS node", "true AS linked"
        )
        non_pivots = self._members.filter("node != pivot").join(
            matched, ["pivot", "node"], "left"
        )
        other_edges = self._multiply(
            materialize(_assign_join_sides(non_pivots, "linked IS NULL")),
            _find_spanning_edges,
        )
        edges = pivot_edges.select("src", "dst").union(other_edges.select("src", "dst"))
        clusters = assign_component_min(self._nodes.select("node", "least"), edges)
        return self._placed(clusters, "component_id")

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct sets, with its ``overlap`` and ``union`` sizes.

        ``doc_id`` and the larger ``other_id`` are the sets' representatives; see :meth:`membership`.
        """
        edges = self._multiply(
            _assign_join_sides(self._members, "true"), _find_tile_edges
        ).filter("src < dst")
        endpoints = [
            self._nodes.selectExpr(
                f"node AS {side}", f"(least, n_shingles) AS {side}_set"
            )
            for side in ("src", "dst")
        ]
        edges_with_src = balanced_join(
            materialize(edges.distinct()), endpoints[0], "src"
        )
        return balanced_join(edges_with_src, endpoints[1], "dst").selectExpr(
            "least(src_set, dst_set).least.doc_id AS doc_id",
            "greatest(src_set, dst_set).least.doc_id AS other_id",
            "overlap",
            "src_set.n_shingles + dst_set.n_shingles - overlap AS union",
        )

    def membership(self) -> DataFrame:
        """Like :meth:`components`, with the minimum id per identical set as ``representative_id``."""
        return self._placed(self._nodes.select("node", "least"), "representative_id")

    def _placed(self, clusters: DataFrame, output_col: str) -> DataFrame:
        rows = self._rows.select("doc_id", "text_hash", "n_shingles", "node")
        empty_docs = rows.filter("node IS NULL").selectExpr(
            "doc_id",
            "n_shingles",
            f"doc_id AS {output_col}",
            "true AS kept",
            "text_hash",
        )
        kept_expr = "doc_id <=> least.doc_id AND text_hash = least.text_hash"
        clustered_docs = balanced_join(
            rows.filter("node IS NOT NULL"), clusters, "node"
        )
        return empty_docs.union(
            clustered_docs.selectExpr(
                "doc_id", "n_shingles", "least.doc_id", kept_expr, "text_hash"
            )
        )

    def _multiply(
        self, members: DataFrame, find_edges: Callable[..., pa.Table]
    ) -> DataFrame:
        matrix = self._nodes.select("node", "n_shingles", "columns", "weights")
        compare = partial(find_edges, percent=self._percent)
        return compare_in_tiles(
            members, matrix, compare, "src long, dst long, overlap long"
        )


def _build_candidate_blocks(nodes: DataFrame) -> DataFrame:
    """Return one row for each ``pivot`` and each ``node`` in its candidate block.

    ``opens`` is true if the node can be the smaller set of a matching pair.
    """
    prefix_entries = nodes.selectExpr(
        "node",
        "commonness",
        "n_opening",
        f"1 + size(columns) / {ENTRIES_PER_LOAD_UNIT} AS load",
        "posexplode(slice(columns, 1, int(n_leading))) AS (place, column)",
    ).withColumn("opens", expr("place < n_opening"))
    # Pivot on the node with the most frequent shingles: it is the likeliest original in a cluster.
    pivots = (
        prefix_entries.groupBy("column")
        .agg(
            expr("max(struct(commonness, node)).node AS pivot"),
            expr("count(*) > 1 AND bool_or(opens) AS needed"),
        )
        .filter("needed")
    )
    return (
        balanced_join(prefix_entries, pivots, "column")
        .groupBy("pivot", "node", "load")
        .agg(expr("bool_or(opens) AS opens"))
    )


def _assign_join_sides(members: DataFrame, condition: str) -> DataFrame:
    """Assign join sides so that members matching ``condition`` are compared with their block.

    A pair is compared only if ``opens`` is true for at least one of its nodes.
    """
    return members.selectExpr(
        "node",
        "load",
        f"""stack(2,
            (pivot AS pivot, true AS opens), {condition} AND opens, true,
            (pivot AS pivot, false AS opens), {condition} AND NOT opens, opens
        ) AS (group, left, right)""",
    ).filter("left OR right")


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return an edge for every matching pair of left and right rows in a tile."""
    nodes = tile["node"].to_numpy()
    src_idx, dst_idx, overlap = _find_similar_rows(tile, percent)
    return pa.table({"src": nodes[src_idx], "dst": nodes[dst_idx], "overlap": overlap})


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return at most one edge per row, preserving the tile's connected components."""
    nodes = tile["node"].to_numpy()
    roots = find_tile_components(nodes, *_find_similar_rows(tile, percent)[:2])
    edges = pa.table(
        {"src": roots, "dst": nodes, "overlap": pa.nulls(len(nodes), pa.int64())}
    )
    return edges.filter(roots != nodes)


def _find_similar_rows(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left, right = get_tile_sides(tile)
    sizes = tile["n_shingles"].to_numpy()
    overlaps = sparse_product(
        Lists.of(tile["columns"]), Lists.of(tile["weights"]), left, right
    )
    bounds = percent * (sizes[left, None] + sizes[right])
    i, j = np.nonzero(((100 + percent) * overlaps >= bounds) & (left[:, None] != right))
    return left[i], right[j], overlaps[i, j]


def sparse_product(
    columns: Lists, weights: Lists, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the total weight of the shared columns for each pair of left and right rows."""
    _, first_idx, col_idx = np.unique(
        columns.values, return_index=True, return_inverse=True
    )
    col_weights = weights.values[first_idx].astype(float)
    rows = Lists(col_idx, columns.lengths)
    left_t, right_t = (
        _transpose(rows.take(side), len(col_weights)) for side in (left, right)
    )
    pair_counts = left_t.lengths * right_t.lengths
    is_dense = pair_counts > DENSITY_THRESHOLD * len(left) * len(right)
    overlaps = np.zeros((len(left), len(right)))

    for panel in _split_into_panels(is_dense):
        indicators = [np.zeros((len(panel), len(side))) for side in (left, right)]
        for matrix, postings in zip(
            indicators, (left_t.take(panel), right_t.take(panel))
        ):
            matrix[postings.owners(), postings.values] = 1
        overlaps += (indicators[0].T * col_weights[panel]) @ indicators[1]

    for panel in _split_into_panels(~is_dense & (pair_counts > 0)):
        left_rows = left_t.take(panel)
        entry_cols = np.repeat(panel, left_rows.lengths)
        right_rows = right_t.take(entry_cols)
        flat_idx = (
            np.repeat(left_rows.values * len(right), right_rows.lengths)
            + right_rows.values
        )
        np.add.at(
            overlaps.ravel(),
            flat_idx,
            np.repeat(col_weights[entry_cols], right_rows.lengths),
        )
    return overlaps.astype(np.int64)


def _transpose(rows: Lists, width: int) -> Lists:
    return Lists(
        rows.owners()[np.argsort(rows.values)],
        np.bincount(rows.values, minlength=width),
    )


def _split_into_panels(column_mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(column_mask)
    return [
        indices[start:][:COLUMNS_PER_PANEL]
        for start in range(0, len(indices), COLUMNS_PER_PANEL)
    ]
