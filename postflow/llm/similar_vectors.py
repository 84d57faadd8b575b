"""Find near-duplicate embeddings with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table projects
the vectors onto random Gaussian directions and quantises every projection into cells. Vectors that
share all cells of a table are candidate pairs, which are verified by exact cosine similarity.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from postflow.llm.arrays import Lists
from postflow.llm.linking import (
    compare_in_tiles,
    find_tile_components,
    assign_component_min,
    get_tile_sides,
)
from postflow.operators.joins import balanced_join
from postflow.storage import Saved, materialize

# Cell width as a multiple of the search radius.
CELL_WIDTH_IN_RADII = 6
MIN_PROJECTIONS = 4

# Projections are added until a vector collides with about this many unrelated vectors per table.
TARGET_FALSE_CANDIDATES = 256

# Buckets with more vectors than this are checked for cliques before pairwise comparison.
CROWDED = 4096

VECTORS_PER_SLICE = 1024

# Hash inputs are rounded to multiples of this, so sums are exact and all tasks get the same cells.
_QUANTISATION_STEP = 2.0**-20


@dataclass(frozen=True)
class StableHashes:
    """``tables`` hash functions, each made of ``projections`` quantised random projections."""

    cell_width: float
    projections: int
    tables: int
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def planned(
        cls, threshold: float, miss_rate: float, num_vectors: int
    ) -> "StableHashes":
        """Choose the fewest tables with a false negative rate within ``miss_rate`` at the threshold."""
        width = CELL_WIDTH_IN_RADII * math.sqrt(2 - 2 * threshold)
        p_near = _collision_probability(CELL_WIDTH_IN_RADII)
        p_unrelated = _collision_probability(width / math.sqrt(2))
        required_projections = math.ceil(
            math.log(TARGET_FALSE_CANDIDATES / max(num_vectors, 1), p_unrelated)
        )
        projections = max(MIN_PROJECTIONS, required_projections)
        return cls(
            width, projections, math.ceil(math.log(miss_rate, 1 - p_near**projections))
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every hash table."""
        directions, offsets, multipliers = self._draw(unit_vectors.shape[1])
        cells = np.floor(
            _quantise(unit_vectors) @ directions / self.cell_width + offsets
        ).astype(np.int64)
        return (
            cells.reshape(len(unit_vectors), self.tables, self.projections)
            @ multipliers
        )

    def _draw(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.RandomState(self.seed)
            total_projections = self.tables * self.projections
            self._drawn[dimensions] = (
                _quantise(rng.standard_normal((dimensions, total_projections))),
                rng.random_sample(total_projections),
                rng.randint(1 << 62, size=self.projections, dtype=np.int64),
            )
        return self._drawn[dimensions]


def link_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.93, miss_rate: float = 0.0001
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``
    is at least ``threshold`` (between 0 and 1). There are no false positives. Regardless of table
    size, a pair at the threshold is missed with probability ``miss_rate``, and closer pairs far
    less often.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Every row counts as a
    vector, even if its id is null or duplicated. ``component_id`` is the minimum id in the
    connected component (null if all its ids are null), and ``kept`` flags the rows with that id.
    Other columns are ignored, and empty input returns no rows.
    """
    is_valid_sql = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        expr("xxhash64(label, size(embedding)) AS space"),
        expr(f"if({is_valid_sql}, xxhash64(label, embedding), NULL) AS node"),
    )
    # Deduplicate identical vectors into a single node.
    nodes = materialize(
        vectors.filter("node IS NOT NULL")
        .groupBy("node", "space")
        .agg(
            expr("first(embedding) AS embedding"),
            expr("count(*) AS copies"),
            expr("min(vec_id) AS least"),
        )
    )
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    matches = _search_lsh_buckets(
        nodes, StableHashes.planned(threshold, miss_rate, max_space_size), threshold
    )

    edges = (
        matches.filter("node != root")
        .selectExpr("root AS src", "node AS dst")
        .distinct()
    )
    link_counts = nodes.join(
        matches.groupBy("node").agg(expr("sum(links) AS links")), "node", "left"
    )
    link_counts = link_counts.selectExpr(
        "node", "least", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    valid_vectors = vectors.filter("node IS NOT NULL").select("vec_id", "node")
    return (
        balanced_join(valid_vectors, assign_component_min(link_counts, edges), "node")
        .selectExpr("vec_id", "n_links", "least AS component_id")
        .union(vectors.filter("node IS NULL").selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _search_lsh_buckets(
    nodes: DataFrame, hashes: StableHashes, threshold: float
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` in its component and a partial ``links`` count."""
    hashed = nodes.select("node", "space", "embedding").mapInArrow(
        partial(_hash_vectors, hashes), "node long, space long, buckets array<long>"
    )
    members = (
        materialize(hashed)
        .selectExpr("node", "space", "posexplode(buckets) AS (table, bucket)")
        .selectExpr(
            "node",
            "struct(space, table, bucket) AS group",
            "1 AS load",
            "true AS right",
        )
    )
    cliques = _resolve_cliques(members, nodes, threshold)
    if cliques is None:
        members = members.selectExpr("*", "bigint(NULL) AS clique", "true AS left")
    else:
        # Put each bucket's largest clique on the right side only, to avoid comparing it with itself.
        members = members.join(
            cliques.selectExpr("node", "root AS clique"), "node", "left"
        )
        clique_sizes = (
            members.filter("clique IS NOT NULL").groupBy("group", "clique").count()
        )
        largest_cliques = clique_sizes.groupBy("group").agg(
            expr("max(struct(count, clique)).clique AS core")
        )
        members = materialize(
            balanced_join(members, largest_cliques, "group", "left")
            .withColumn("left", expr("(clique = core) IS NOT TRUE"))
            .drop("core")
        )
    tile_links = compare_in_tiles(
        members,
        nodes.select("node", "embedding", "copies"),
        partial(_count_tile_links, hashes, threshold),
        "node long, root long, links long",
    )
    return materialize(
        tile_links if cliques is None else tile_links.unionByName(cliques)
    )


def _resolve_cliques(
    members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame | None:
    """Count the links within cliques in oversized buckets without pairwise comparison.

    Vectors within half the threshold angle of a ``root`` are all within the full angle of each
    other, so ``links`` follows from the clique size. Returns None if no bucket is oversized.
    """
    bucket_stats = expr("struct(count(*) AS size, min(node) AS root) AS crowd")
    oversized_buckets = Saved(
        members.groupBy("group").agg(bucket_stats).filter(col("crowd.size") > CROWDED)
    )
    if not oversized_buckets.count:
        return None
    candidates = materialize(
        balanced_join(members, oversized_buckets, "group")
        .groupBy("node")
        .agg(expr("max(crowd).root AS root"))
    )
    roots = nodes.selectExpr("node AS root", "embedding AS centre").join(
        candidates.select("root").distinct(), "root"
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    clique_members = materialize(
        balanced_join(candidates.join(nodes, "node"), roots, "root")
        .select("node", "root", "copies", "embedding", "centre")
        .mapInArrow(
            partial(_filter_near_centre, half_angle_cosine),
            "node long, root long, copies long",
        )
    )
    clique_sizes = clique_members.groupBy("root").agg(expr("sum(copies) AS total"))
    members_with_size = balanced_join(clique_members, clique_sizes, "root")
    return members_with_size.selectExpr("node", "root", "total - copies AS links")


def _hash_vectors(
    hashes: StableHashes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _group_by_dimension(batches):
        buckets = hashes.buckets(_to_unit_vectors(batch["embedding"]))
        bucket_lists = Lists(
            buckets.ravel(), np.full(batch.num_rows, hashes.tables)
        ).to_arrow()
        yield batch.select(["node", "space"]).append_column("buckets", bucket_lists)


def _filter_near_centre(
    cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _group_by_dimension(batches):
        is_near = (
            _to_unit_vectors(batch["embedding"]) * _to_unit_vectors(batch["centre"])
        ).sum(axis=1) >= cosine
        yield batch.select(["node", "root", "copies"]).filter(is_near)


def _count_tile_links(
    hashes: StableHashes, threshold: float, tile: pa.Table
) -> pa.Table:
    """Count the links in a tile. A pair is counted only in the first hash table where it collides."""
    left, right = get_tile_sides(tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cliques = tile["clique"].fill_null(tile["node"]).to_numpy()
    unit_vectors = _to_unit_vectors(tile["embedding"])
    i, j = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
    is_cross_clique = cliques[left[i]] != cliques[right[j]]
    src = left[i[is_cross_clique]]
    dst = right[j[is_cross_clique]]
    if len(src):
        for earlier_buckets in hashes.buckets(unit_vectors).T[
            : tile["group"][0]["table"].as_py()
        ]:
            is_new_pair = earlier_buckets[src] != earlier_buckets[dst]
            src, dst = src[is_new_pair], dst[is_new_pair]

    # A vector's links are counted in the tiles where it is on the left, unless it is right-only.
    is_right_only = ~tile["left"].to_numpy()[dst]
    links = np.bincount(src, copies[dst], len(nodes))
    links = links + np.bincount(
        dst[is_right_only], copies[src[is_right_only]], len(nodes)
    )
    roots = find_tile_components(nodes, src, dst)
    result = pa.table({"node": nodes, "root": roots, "links": links.astype(np.int64)})
    return result.filter((links > 0) | (roots != nodes))


def _group_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_PER_SLICE):
            batch_slice = batch.slice(start, VECTORS_PER_SLICE)
            dimensions = batch_slice["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                yield batch_slice.filter(dimensions == dimension)


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = Lists.of(column).values.astype(np.float64).reshape(len(column), -1)
    # Scale first to avoid overflow and underflow when the elements are squared.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.round(values / _QUANTISATION_STEP) * _QUANTISATION_STEP


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a cell of width ``ratio`` times their distance."""
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - boundary_term
