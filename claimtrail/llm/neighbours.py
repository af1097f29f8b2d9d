"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

The design follows Chen et al., "SPANN: highly-efficient billion-scale approximate nearest neighbor search", 2021.
Only the centroids and their graph are held in memory. Each vector is stored in the posting list of its nearest
centroid, and boundary vectors are replicated to a few more. A query scans the lists whose centroid distance is
within a pruning ratio of the minimum.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from claimtrail.llm.batches import Columns, map_groups, map_slices
from claimtrail.llm.centroids import CentroidGraph, fit_balanced_centroids
from claimtrail.llm.ragged import Ragged, lengths_to_offsets
from claimtrail.llm.vectors import to_scaled_matrix, find_nearest_rows, normalize_rows
from claimtrail.relational.ordering import first_per_key
from claimtrail.sources.storage import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_LIST = 8
_OVERFULL_RATIO = 4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a vector index.

    Centroids are fitted on a sample of at most ``sample_values`` vector components, but every row is indexed.
    A vector is assigned to up to ``max_replicas`` lists within ``replica_ratio`` of its minimum centroid distance.
    The pruning ratio is calibrated to the smallest value that reaches ``target_recall`` on the true ``k`` nearest
    neighbours of ``probes`` sampled vectors. A task compares about ``block_rows`` queries with as many vectors
    at a time.
    """

    sample_values: int = 1 << 23
    max_replicas: int = 4
    replica_ratio: float = 1.2
    k: int = 5
    probes: int = 256
    target_recall: float = 0.98
    block_rows: int = 2048


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index. ``postings`` has ``vec_id``, ``embedding`` and the assigned ``lists``, home list first."""

    settings: IndexSettings
    postings: DataFrame
    graph: CentroidGraph
    home_sizes: np.ndarray
    pruning_ratio: float


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    vectors = df.select(col("vec_id").cast("long").alias("vec_id"), "embedding").dropna(
        subset="vec_id"
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return vectors.where(is_finite & exists("embedding", lambda value: value != 0))


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Index the vectors that pass `filter_valid_vectors`, or return None if there are none.

    Only vectors of the most common dimension are indexed, with ties going to the smallest dimension. Duplicate
    ids, both here and in queries, are resolved by keeping the vector that sorts first.
    """
    vectors = filter_valid_vectors(embeddings)
    dimension_counts = vectors.groupBy(array_size("embedding").alias("size")).count()
    most_common = dimension_counts.orderBy(desc("count"), "size").first()
    if most_common is None:
        return None
    dimensions, count = most_common
    vectors = vectors.where(array_size("embedding") == dimensions)
    sample = _sample_vectors(
        vectors, count, max(settings.sample_values // dimensions, 1)
    )
    n_lists = max(min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
    graph = CentroidGraph(
        fit_balanced_centroids(
            normalize_rows(to_scaled_matrix(sample["embedding"])), n_lists
        )
    )
    broadcast_graph = embeddings.sparkSession.sparkContext.broadcast(graph)

    def assign_lists(batch: pa.RecordBatch) -> Columns:
        unit_vectors = normalize_rows(to_scaled_matrix(batch["embedding"]))
        nearest, is_assigned = broadcast_graph.value.assign(
            unit_vectors, settings.max_replicas, settings.replica_ratio
        )
        return (
            *batch.columns,
            Ragged(
                nearest[is_assigned], lengths_to_offsets(is_assigned.sum(axis=1))
            ).to_lists(),
        )

    postings = materialize(
        map_slices(
            _deduplicate_by_id(vectors),
            assign_lists,
            _build_postings_schema(vectors),
            "embedding",
        )
    )
    home_sizes = _count_rows_per_list(postings, col("lists")[0], len(graph))
    ratio = _calibrate_pruning_ratio(
        postings,
        graph,
        sample.take(np.arange(min(settings.probes, len(sample)))),
        settings,
    )
    return VectorIndex(settings, postings, graph, home_sizes, ratio)


def search_index(index: VectorIndex | None, queries: DataFrame) -> DataFrame:
    """Find the approximate nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    Queries have ``vec_id`` and ``embedding``; those that are invalid or don't match the index dimension return no
    rows. A query never matches its own id, and otherwise returns ``k`` rows if there are enough vectors. Ties go to
    the smaller ``vec_id``. Large or hot posting lists are split into tiles, so no task gets more than two blocks.
    """
    spark = queries.sparkSession
    if index is None:
        return _rank_top_k(spark.createDataFrame([], _MATCH_SCHEMA), 0)
    k = index.settings.k
    block_rows = index.settings.block_rows
    routed = materialize(_route_queries(filter_valid_vectors(queries), index))
    candidates = _prune_duplicate_postings(index)
    sizes = (
        _count_rows_per_list(df, explode("lists"), len(index.graph))
        for df in (routed, candidates)
    )
    block_counts = [
        (list_id, math.ceil(n_queries / block_rows), math.ceil(n_vectors / block_rows))
        for list_id, (n_queries, n_vectors) in enumerate(zip(*sizes))
        if n_queries and n_vectors
    ]
    # Small enough to broadcast: at most one row per centroid.
    grid = broadcast(
        spark.createDataFrame(
            block_counts, "list long, query_blocks long, vector_blocks long"
        )
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        exploded = df.select(
            "vec_id", "embedding", explode("lists").alias("list")
        ).join(grid, "list")
        return exploded.select(
            "list",
            pmod(xxhash64("vec_id", "list"), col(f"{side}_blocks")).alias(
                f"{side}_block"
            ),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            lit(side == "query").alias("is_query"),
            "vec_id",
            "embedding",
        )

    def search_tile(tile: pa.RecordBatch) -> Columns:
        ids = tile["vec_id"].to_numpy()
        vectors = to_scaled_matrix(tile["embedding"])
        is_query = np.array(tile["is_query"])
        if is_query.all():
            return [], [], []
        query_ids, indices, cosines = find_nearest_rows(
            ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
        )
        return query_ids, ids[~is_query][indices], cosines

    tiles = assign_tiles(routed, "query", "vector").unionByName(
        assign_tiles(candidates, "vector", "query")
    )
    return _rank_top_k(
        map_groups(
            tiles, ["list", "query_block", "vector_block"], search_tile, _MATCH_SCHEMA
        ).distinct(),
        k,
    )


def _prune_duplicate_postings(index: VectorIndex) -> DataFrame:
    """Drop duplicate vectors in overfull lists that can't be in the top ``k`` of any query.

    Clustering can't separate identical vectors, so many copies of one skew its list. They tie for every query, so
    only the ``k`` smallest ids can match, plus one more if the query is among them. Each task applies that limit
    before the shuffle, and queries that are themselves copies aren't compared with every other copy.
    """
    overfull = np.flatnonzero(
        index.home_sizes > _OVERFULL_RATIO * index.home_sizes.mean()
    )
    is_in_overfull = col("lists")[0].isin(overfull.tolist())
    rank = row_number().over(Window.partitionBy("lists", "embedding").orderBy("vec_id"))
    pruned = (
        index.postings.where(is_in_overfull)
        .withColumn("place", rank)
        .where(f"place <= {index.settings.k + 1}")
    )
    return index.postings.where(~is_in_overfull).unionByName(pruned.drop("place"))


def _count_rows_per_list(
    df: DataFrame, list_column: Column, n_lists: int
) -> np.ndarray:
    sizes = np.zeros(n_lists, np.int64)
    for list_id, count in (
        df.select(list_column.alias("list")).groupBy("list").count().collect()
    ):
        sizes[list_id] = count
    return sizes


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return first_per_key(vectors, ["vec_id"], ["embedding"])


def _build_postings_schema(vectors: DataFrame) -> str:
    return f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, lists array<long>"


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), *matches.columns[1:]).where(
        col("rank") <= k
    )


def _sample_vectors(vectors: DataFrame, count: int, size: int) -> pa.RecordBatch:
    """Sample at most ``size`` vectors in deterministic hash order. Filtering first keeps each task's sort small."""
    sample_key = pmod(xxhash64("vec_id"), lit(count))
    sample = (
        vectors.where(sample_key < 2 * size)
        .orderBy(sample_key, *vectors.columns)
        .limit(size)
        .toArrow()
    )
    return pa.concat_batches(
        (
            sample if len(sample) else vectors.orderBy("vec_id").limit(1).toArrow()
        ).to_batches()
    )


def _calibrate_pruning_ratio(
    postings: DataFrame,
    graph: CentroidGraph,
    probes: pa.RecordBatch,
    settings: IndexSettings,
) -> float:
    """Run an exact search for the probes and return the smallest pruning ratio that reaches the target recall."""
    ids = probes["vec_id"].to_numpy()
    vectors = to_scaled_matrix(probes["embedding"])

    def brute_force_search(batch: pa.RecordBatch) -> Columns:
        candidates = batch["vec_id"].to_numpy(), to_scaled_matrix(batch["embedding"])
        query_ids, indices, cosines = find_nearest_rows(
            ids, vectors, *candidates, settings.k
        )
        return (
            query_ids,
            batch["vec_id"].take(indices),
            cosines,
            batch["lists"].take(indices),
        )

    matches = map_slices(
        postings, brute_force_search, f"{_MATCH_SCHEMA}, lists array<long>", "embedding"
    )
    ground_truth = _rank_top_k(matches, settings.k).collect()
    distances = dict(zip(ids.tolist(), graph.distances(normalize_rows(vectors))))
    ratios = [
        distances[row.query_id][row.lists].min() / distances[row.query_id].min()
        for row in ground_truth
    ]
    return (
        float(np.quantile(ratios, settings.target_recall, method="higher")) * (1 + 1e-6)
        if ratios
        else 1.0
    )


def _route_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    """Add the ``lists`` each query scans: those within the pruning ratio, or more if they have too few vectors."""
    broadcast_routing = queries.sparkSession.sparkContext.broadcast(
        (index.graph, index.home_sizes)
    )
    ratio, k = index.pruning_ratio, index.settings.k

    def select_lists(query: np.ndarray) -> np.ndarray:
        graph, home_sizes = broadcast_routing.value
        nearest, n_within_ratio = graph.search(query, ratio)
        min_lists = int(np.searchsorted(np.cumsum(home_sizes[nearest]), k + 1)) + 1
        return (
            nearest[: max(n_within_ratio, min_lists)]
            if min_lists <= len(nearest)
            else np.arange(len(graph))
        )

    def route(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, [
            select_lists(query)
            for query in normalize_rows(to_scaled_matrix(batch["embedding"]))
        ]

    valid_queries = queries.where(
        array_size("embedding") == index.graph.centroids.shape[1]
    )
    return map_slices(
        _deduplicate_by_id(valid_queries),
        route,
        _build_postings_schema(queries),
        "embedding",
    )
