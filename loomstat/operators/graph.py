"""Operators on undirected graphs represented as edge tables."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    posexplode,
    size,
    when,
)

from loomstat.functions.numbers import zero_if_null, ratio_or_zero
from loomstat.operators.batches import rebatch
from loomstat.operators.joins import Lookup, join_lookup, with_group_aggregates
from loomstat.workspace import materialize

_EDGE_SCHEMA = "low bigint, high bigint"
_BATCH_EDGES = 1_000_000
# Node tables are rebuilt every iteration and joined only once, so only tiny ones are worth broadcasting.
_BROADCAST_THRESHOLD_BYTES = 256 << 10


def undirected_edges(df: DataFrame, source: str, target: str) -> DataFrame:
    """Materialize the distinct edges between integer nodes as ``low`` <= ``high``, for use by the operators below."""
    endpoints = df.select(
        col(source).cast("bigint"), col(target).cast("bigint")
    ).dropna()
    ordered = endpoints.select(
        least(source, target).alias("low"), greatest(source, target).alias("high")
    )
    return materialize(ordered.distinct())


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Compute ``degree`` (excluding self-loops), ``has_loop``, ``n_triangles`` and local ``clustering`` per node."""
    is_loop = col("low") == col("high")
    endpoints = edges.select(
        explode(array("low", "high")).alias("node"), is_loop.alias("is_loop")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            count_if(~col("is_loop")).alias("degree"),
            bool_or("is_loop").alias("has_loop"),
        )
    )
    stats = nodes.join(
        _triangles_per_node(edges.filter(~is_loop), nodes), "node", "left"
    ).fillna(0, ["n_triangles"])
    degree = col("degree").cast("double")
    return stats.withColumn(
        "clustering", ratio_or_zero(2 * col("n_triangles"), degree * (degree - 1))
    )


def _triangles_per_node(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the triangles that each node belongs to.

    Each edge is directed toward its higher-degree endpoint, which bounds the out-degree by sqrt(2m) for m edges.
    A triangle is then found once, as a common out-neighbour of an edge's endpoints; a hub's neighbours are never
    paired.
    """
    degrees = Lookup(nodes.select("node", "degree"), ["node"])
    for end in ("low", "high"):
        links = degrees.join(links.withColumn("node", col(end))).withColumnRenamed(
            "degree", f"{end}_degree"
        )
    is_low_to_high = col("low_degree") <= col("high_degree")
    directed_edges = links.select(
        when(is_low_to_high, col("low")).otherwise(col("high")).alias("node"),
        when(is_low_to_high, col("high")).otherwise(col("low")).alias("target"),
    )
    adjacency = materialize(
        directed_edges.groupBy("node").agg(collect_list("target").alias("targets"))
    )
    candidate_edges = adjacency.filter(size("targets") > 1).select(
        col("node").alias("origin"),
        col("targets").alias("origin_targets"),
        explode("targets").alias("node"),
    )
    triangles = join_lookup(candidate_edges, adjacency, ["node"]).select(
        "origin",
        "node",
        explode(array_intersect("origin_targets", "targets")).alias("third"),
    )
    triangle_nodes = triangles.select(
        explode(array("origin", "node", "third")).alias("node")
    )
    return triangle_nodes.groupBy("node").agg(count("*").alias("n_triangles"))


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row with node, edge and triangle counts, and the mean degree and clustering over all nodes.

    A self-loop adds 2 to its node's degree.
    """
    degree_with_loops = col("degree") + 2 * col("has_loop").cast("int")
    totals = clustering_coefficients(edges).agg(
        count("*").alias("n_nodes"),
        zero_if_null(F.sum(degree_with_loops)).alias("ends"),
        avg(degree_with_loops).alias("avg_degree"),
        zero_if_null(F.sum("n_triangles")).alias("corners"),
        avg("clustering").alias("avg_clustering"),
    )
    return totals.selectExpr(
        "n_nodes",
        "ends div 2 AS n_edges",
        "avg_degree",
        "corners div 3 AS n_triangles",
        "avg_clustering",
    )


def connected_components(
    edges: DataFrame, batch_edges: int = _BATCH_EDGES
) -> DataFrame:
    """Return the ``component`` (minimum reachable node ID), ``component_size`` and ``n_components`` per ``node``."""
    nodes = component_labels(edges, batch_edges)
    with_sizes = with_group_aggregates(nodes, ["component"], component_size=count("*"))
    return with_sizes.withColumn(
        "n_components", nodes.agg(count_if(col("node") == col("component"))).scalar()
    )


def component_labels(edges: DataFrame, batch_edges: int = _BATCH_EDGES) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum reachable node ID.

    Large-star and small-star steps (Kiveris et al., 2014) rewire the edges until every component is a star around
    its minimum node, which takes O(log^2 n) iterations at worst. Between iterations each task also contracts its own
    edges, ``batch_edges`` at a time, which eliminates most iterations.
    """
    contracted = materialize(_contract_locally(edges.filter("low < high"), batch_edges))
    while not _is_star_forest(contracted):
        contracted = materialize(
            _contract_locally(
                _small_star(materialize(_large_star(contracted))), batch_edges
            )
        )
    members = contracted.select(
        col("high").alias("node"), col("low").alias("component")
    )
    self_labels = edges.select(col("low").alias("node"), col("low").alias("component"))
    return materialize(
        members.unionByName(self_labels)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` (a 2 x m array) into the union-find ``roots`` and return each node's minimum reachable node."""
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _lowest_neighbours(links: DataFrame, join_key: str) -> Lookup:
    min_neighbours = links.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return Lookup(
        min_neighbours.toDF(join_key, "lowest"), [join_key], _BROADCAST_THRESHOLD_BYTES
    )


def _large_star(links: DataFrame) -> DataFrame:
    joined = _lowest_neighbours(links, "low").join(links, "left")
    return joined.select(coalesce("lowest", "low").alias("low"), "high")


def _small_star(links: DataFrame) -> DataFrame:
    joined = _lowest_neighbours(links, "high").join(links)
    member = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(col("lowest").alias("low"), member.alias("high")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_member"), count("*").alias("n_links")
    )
    return node_stats.filter("is_member = 1 AND n_links > 1").isEmpty()


def _contract_locally(links: DataFrame, batch_edges: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, batch_edges):
            nodes, edges = np.unique(
                np.stack([table["low"], table["high"]]), return_inverse=True
            )
            roots = merge_roots(np.arange(len(nodes)), edges)
            is_non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"low": nodes[roots][is_non_root], "high": nodes[is_non_root]}
            )

    return links.mapInArrow(contract_batches, _EDGE_SCHEMA)
