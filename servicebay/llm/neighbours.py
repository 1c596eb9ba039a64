"""Approximate nearest neighbour search using Gaussian random projections (SRS; Sun et al., VLDB 2014).

With ``m`` projections, the squared projected distance is the original squared distance times a chi-square variable
with ``m`` degrees of freedom. The search reads candidates from a kd-tree in order of projected distance and computes
their exact distances. It terminates early once any point closer than the current k-th neighbour would already have
been seen with probability ``confidence``. Each true neighbour is therefore found with at least that probability.

The top levels of the kd-tree are fitted on a sample. Each leaf is hash-partitioned into index partitions of bounded
size (the ``piece`` column), which spreads skewed data across tasks even if a third of all rows coincide. Each task
builds a local tree for its partition. A query first searches its home partition, one of those in its own leaf, and
then every other partition that the termination test cannot prune. Pruning depends on the data: when all distances
are nearly equal, the search approaches a full scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from servicebay.functions.text import column
from servicebay.llm.arrays import expand_counts, mix64, lengths_to_offsets
from servicebay.llm.kd_tree import KdTree
from servicebay.llm.tasks import (
    Columns,
    bounded_sample,
    map_partitions,
    store,
    make_table_builder,
)

_LEAF_SIZE = 64
_MIN_SAMPLES_PER_LEAF = 16

# Projections of identical vectors can differ slightly due to floating-point rounding.
_ROUNDING_TOLERANCE = 1e-24

_PARTITIONED_VECTOR_SCHEMA = "id long, vector array<double>, piece long"
_ROUTED_QUERY_SCHEMA = "id long, vector array<double>, bound double, to array<long>"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class _ProjectionIndex:
    projection: np.ndarray
    top: KdTree
    pieces: np.ndarray
    stretch: float

    def home_pieces(self, ids: np.ndarray, projected: np.ndarray) -> np.ndarray:
        leaf = self.top.leaf_of(projected)
        return (
            lengths_to_offsets(self.pieces)[leaf]
            + mix64(ids.astype(np.uint64)).view(np.int64) % self.pieces[leaf]
        )

    def horizon(self, projected: np.ndarray, kth_distance: float) -> float:
        """Return the squared search radius in projected space, given the distance to the k-th neighbour."""
        return self.stretch * kth_distance * kth_distance + _ROUNDING_TOLERANCE * (
            projected @ projected
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.98,
    num_projections: int = 8,
    piece_size: int = 2**14,
    query_block: int = 2**12,
    sample_size: int = 2**16,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours by Euclidean distance, excluding its own id.

    The output columns are ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``, the
    exact distance in double precision. Every row is indexed; ``sample_size`` only limits the sample used to fit the
    top levels of the tree. Each task holds about ``piece_size`` rows and ``query_block`` queries at a time.

    Rows with a null id are dropped, as are vectors that are null, are all zeros, contain a null or non-finite value,
    or do not have the most common dimension. Rows are deduplicated by id, keeping the first vector in sort order.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    vectors_df, queries_df = (
        store(_prepare_vectors(df, id_column, vector_column))
        for df in (vectors, queries)
    )
    mode_row = (
        vectors_df.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if mode_row is None:
        return _select_top_k(
            vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), k
        )
    dimension, row_count = mode_row
    vectors_df, queries_df = (
        df.filter(size("vector") == dimension) for df in (vectors_df, queries_df)
    )

    projection = np.random.default_rng(seed).standard_normal(
        (dimension, num_projections)
    )
    sample = _projected_sample(vectors_df, projection, sample_size)
    rows_per_sample = row_count / len(sample)
    top_tree = KdTree(
        sample, max(int(piece_size / rows_per_sample), _MIN_SAMPLES_PER_LEAF)
    )
    estimated_leaf_rows = (
        np.bincount(top_tree.leaf_of(sample), minlength=len(top_tree.leaves))
        * rows_per_sample
    )
    partitions_per_leaf = (
        np.ceil(estimated_leaf_rows / piece_size).astype(np.int64).clip(min=1)
    )
    index = _ProjectionIndex(
        projection,
        top_tree,
        partitions_per_leaf,
        chi_square_quantile(num_projections, confidence),
    )

    indexed_df = store(
        map_partitions(
            vectors_df, partial(_assign_partitions, index), _PARTITIONED_VECTOR_SCHEMA
        )
    )
    search = partial(_search_partitions, indexed_df, index, k, query_block)
    home_queries_df = map_partitions(
        queries_df, partial(_assign_partitions, index), _PARTITIONED_VECTOR_SCHEMA
    )
    first_pass_df = store(search(home_queries_df.withColumn("bound", lit(math.inf))))

    kth_distance = when(count("*") >= k, F.max("score")).alias("bound")
    bounded_df = queries_df.join(
        first_pass_df.groupBy(col("query_id").alias("id")).agg(kth_distance),
        "id",
        "left",
    ).fillna(math.inf, "bound")
    routed_df = map_partitions(
        bounded_df, partial(_route_queries, index), _ROUTED_QUERY_SCHEMA
    )
    return _select_top_k(
        first_pass_df.unionByName(
            search(routed_df.withColumn("piece", explode("to")).drop("to"))
        ),
        k,
    )


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(x: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(x) + 100))
        return sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = column(vector_column).cast("array<double>").alias("vector")
    vectors_df = df.select(column(id_column).cast("long").alias("id"), vector)
    all_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = vectors_df.filter(
        col("id").isNotNull() & all_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, dimension)


def _projected_sample(
    vectors_df: DataFrame, projection: np.ndarray, sample_size: int
) -> np.ndarray:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (batch["id"], list(_to_matrix(batch, len(projection)) @ projection))
            for batch in batches
        )

    sampled_df = vectors_df.join(
        broadcast(bounded_sample(vectors_df.select("id"), "id", sample_size)), "id"
    )
    sample = (
        map_partitions(sampled_df, project, "id long, vector array<double>")
        .toArrow()
        .sort_by("id")
    )
    return _to_matrix(sample, projection.shape[1])


def _assign_partitions(
    index: _ProjectionIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        projected = _to_matrix(batch, len(index.projection)) @ index.projection
        yield batch["id"], batch["vector"], index.home_pieces(
            batch["id"].to_numpy(), projected
        )


def _route_queries(
    index: _ProjectionIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Route each query to the partitions whose leaves are within its search radius, excluding its home partition."""
    partition_to_leaf, _ = expand_counts(index.pieces)
    for batch in batches:
        projected = _to_matrix(batch, len(index.projection)) @ index.projection
        home_partitions = index.home_pieces(batch["id"].to_numpy(), projected)
        routes = []
        for point, bound, home_partition in zip(
            projected, batch["bound"].to_numpy(), home_partitions, strict=True
        ):
            partitions = np.flatnonzero(
                index.top.gaps(point)[partition_to_leaf] <= index.horizon(point, bound)
            )
            routes.append(partitions[partitions != home_partition])
        yield batch["id"], batch["vector"], batch["bound"], routes


def _search_partitions(
    placed: DataFrame,
    index: _ProjectionIndex,
    k: int,
    query_block: int,
    visits: DataFrame,
) -> DataFrame:
    """Search the partitions each query is routed to. Each partition is replicated once per block of its queries."""
    visits = store(visits)
    build_table = make_table_builder(_NEIGHBOUR_SCHEMA)
    block_counts_df = store(
        visits.groupBy("piece").agg(ceil(count("*") / query_block).alias("blocks"))
    )
    block_id = pmod(xxhash64("id"), "blocks")
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    queries_df = (
        visits.join(block_counts_df, "piece")
        .withColumn("block", block_id)
        .drop("blocks")
    )
    vectors_df = (
        placed.join(block_counts_df, "piece")
        .withColumn("block", all_block_ids)
        .drop("blocks")
    )

    def search_block(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return build_table(
            _search_partition(index, k, queries, rows)
            if len(queries) and len(rows)
            else []
        )

    return (
        queries_df.groupBy("piece", "block")
        .cogroup(vectors_df.groupBy("piece", "block"))
        .applyInArrow(search_block, _NEIGHBOUR_SCHEMA)
    )


def _search_partition(
    index: _ProjectionIndex, k: int, queries: pa.Table, rows: pa.Table
) -> Columns:
    rows = rows.sort_by("id")
    dimension = len(index.projection)
    ids = rows["id"].to_numpy()
    vectors = _to_matrix(rows, dimension)
    tree = KdTree(vectors @ index.projection, _LEAF_SIZE)

    def search(
        query_id: int, vector: np.ndarray, bound: float
    ) -> tuple[np.ndarray, ...]:
        point = vector @ index.projection
        neighbour_ids = ids[:0]
        scores = np.empty(0)
        for candidates, projected_distances in tree.nearest_first(point):
            within_radius = projected_distances <= index.horizon(point, bound)
            candidates = candidates[within_radius & (ids[candidates] != query_id)]
            differences = vectors[candidates]
            differences -= vector
            distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
            within_bound = distances <= bound
            if within_bound.any():
                neighbour_ids = np.append(neighbour_ids, ids[candidates[within_bound]])
                scores = np.append(scores, distances[within_bound])
                top_k = np.lexsort((neighbour_ids, scores))[:k]
                neighbour_ids = neighbour_ids[top_k]
                scores = scores[top_k]
                bound = scores[-1] if len(top_k) == k else bound
            if not within_radius[-1]:
                break
        return np.full(len(neighbour_ids), query_id), neighbour_ids, scores

    results = map(
        search,
        queries["id"].to_numpy(),
        _to_matrix(queries, dimension),
        queries["bound"].to_numpy(),
    )
    return [np.concatenate(values) for values in zip(*results, strict=True)]


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
