"""Connected components of records linked by shared identifiers, with no limit on path length.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Each iteration merges every node into the lowest-ranked node of its neighbourhood. Re-ranking on each
iteration shrinks even a long chain by a constant factor, and fully contracted components leave the edge list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from claimtrail.relational.lookups import join_lookup
from claimtrail.sources.storage import materialize


def build_shared_identifier_edges(
    identifiers: DataFrame, max_nodes: int | None = None
) -> DataFrame:
    """Build edges (``node``, ``neighbour``) that connect all nodes sharing an ``identifier``.

    Each node is linked to the identifier's minimum node, giving one edge per node rather than one per pair.
    An identifier shared by more than ``max_nodes`` nodes is treated as a placeholder and produces no edges.
    """
    node_count = col("holders")
    hubs = (
        identifiers.groupBy("identifier")
        .agg(F.min("node").alias("neighbour"), count("*").alias("holders"))
        .where(
            node_count > 1 if max_nodes is None else node_count.between(2, max_nodes)
        )
    )
    return join_lookup(identifiers, hubs, ["identifier"], "inner").select(
        "node", "neighbour"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes`` that identifies each connected component by one of its members.

    ``nodes`` has an integer column ``node``; ``edges`` has ``node`` and ``neighbour``.
    """
    labelled = nodes.withColumn("component", col("node"))
    mapping = _contract_graph(edges)
    return labelled if mapping is None else _remap_nodes(labelled, "component", mapping)


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node of its connected component as ``component``."""
    mapping = _contract_graph(edges)
    if mapping is None:
        return edges.select("node", col("neighbour").alias("component")).limit(0)
    mapping = materialize(mapping)
    min_nodes = mapping.groupBy("target").agg(F.min("source").alias("component"))
    return materialize(
        join_lookup(mapping, min_nodes, ["target"]).select(
            col("source").alias("node"), "component"
        )
    )


def _contract_graph(edges: DataFrame) -> DataFrame | None:
    """Map each non-isolated ``source`` node to its component's representative ``target``; None if there are none."""
    mappings = []
    edges = materialize(_canonicalize_edges(edges))
    while not edges.isEmpty():
        merges = _choose_merge_targets(edges, seed=len(mappings))
        mappings.append(merges)
        edges = materialize(
            _canonicalize_edges(
                _remap_nodes(_remap_nodes(edges, "node", merges), "neighbour", merges)
            )
        )

    if not mappings:
        return None
    # Later mappings are smaller, so composing them in reverse processes the full node list only once.
    composed = mappings.pop()
    for merges in reversed(mappings):
        composed = _remap_nodes(merges, "target", composed)
    return composed


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = greatest("node", "neighbour").alias("node"), least(
        "node", "neighbour"
    ).alias("neighbour")
    return edges.where(col("node") != col("neighbour")).select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``source`` node with an edge to the ``target`` it merges into, which may be itself."""

    def rank(column: str) -> Column:
        # Edges link to each identifier's minimum node, so ranking by ID first contracts most components at once.
        return xxhash64(lit(seed), column) if seed else col(column)

    lower_ranked = when(rank("node") < rank("neighbour"), col("node")).otherwise(
        col("neighbour")
    )
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("source"), lower_ranked.alias("offer")
    )
    return candidates.groupBy("source").agg(
        min_by("offer", rank("offer")).alias("target")
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = join_lookup(
        df, mapping.select("source", "target").toDF(column, "merged_into"), [column]
    )
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
