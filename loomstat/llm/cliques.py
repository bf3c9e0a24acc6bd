"""Detect cliques of near duplicates without pairwise comparisons.

Two sets that contain a and b of a core's c shingles overlap in at least a + b - c. Checking this bound against the
similarity threshold reduces to one condition per set, so the sets that satisfy it form a clique whose edges can be
counted in linear time. The bound holds for any core; a better core only yields a larger clique.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct

from loomstat.llm.tables import (
    skew_aware_join,
    with_join_hint,
    checkpoint_and_clean_shuffle,
)
from loomstat.sizing import create_literal_df

_MEMBER_SCHEMA = "node bigint, root bigint, n_links bigint"


def find_cliques(
    shingle_sets: DataFrame, node_buckets: DataFrame, min_percent: int, crowd: int
) -> DataFrame:
    """Return each clique ``node``, the clique's smallest node as ``root``, and its ``n_links`` within the clique.

    ``shingle_sets`` has the ``size``, ``shingles`` and ``copies`` of every node. ``node_buckets`` assigns some nodes
    one of their shingles as a bucket key (``home``). Each bucket with more than ``crowd`` sets defines a core: the
    shingles found in a majority of its sets. Each set is tested against a single core: of the cores that contain its
    bucket key, the one from the largest bucket.
    """
    bucket_counts = checkpoint_and_clean_shuffle(node_buckets.groupBy("home").count())
    hot_buckets = bucket_counts.filter(col("count") > crowd)
    if hot_buckets.isEmpty():
        return create_literal_df(shingle_sets.sparkSession, [], _MEMBER_SCHEMA)

    def build_postings(buckets: DataFrame) -> DataFrame:
        nodes = with_join_hint(
            checkpoint_and_clean_shuffle(
                skew_aware_join(node_buckets, buckets, ["home"])
            )
        )
        return (
            shingle_sets.join(nodes, "node")
            .withColumn("shingle", explode("shingles"))
            .drop("shingles")
        )

    cores = checkpoint_and_clean_shuffle(
        _find_core_shingles(build_postings(hot_buckets))
    )
    best_cores = cores.groupBy(col("shingle").alias("home")).agg(
        F.max(struct("n_sets", "core"))["core"].alias("core")
    )
    candidates = build_postings(
        checkpoint_and_clean_shuffle(bucket_counts.join(best_cores, "home"))
    ).drop("count")
    matches = skew_aware_join(candidates, cores, ["core", "shingle"]).groupBy(
        "core", "core_size", "node", "size", "copies"
    )
    meets_threshold = (100 + min_percent) * (
        2 * col("n_held") - col("core_size")
    ) >= 2 * min_percent * col("size")
    members = checkpoint_and_clean_shuffle(
        matches.agg(count("*").alias("n_held"))
        .filter(meets_threshold)
        .select("core", "node", "copies")
    )
    clique_stats = members.groupBy("core").agg(
        count("*").alias("count"),
        F.min("node").alias("root"),
        F.sum("copies").alias("n_rows"),
    )
    return skew_aware_join(
        members, checkpoint_and_clean_shuffle(clique_stats), ["core"]
    ).selectExpr("node", "root", "n_rows - copies AS n_links")


def _find_core_shingles(postings: DataFrame) -> DataFrame:
    """Return each ``shingle`` of a ``core`` with the ``count`` of sets that contain it.

    A core is always smaller than twice the mean set size in its bucket.
    """
    counts = postings.groupBy(
        col("home").alias("core"), col("count").alias("n_sets"), "shingle"
    ).count()
    return counts.filter("2 * count > n_sets").withColumn(
        "core_size", count("*").over(Window.partitionBy("core"))
    )
