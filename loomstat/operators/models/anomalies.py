"""Anomaly scoring for points with ``id`` and ``vector`` columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, explode, greatest, lit, sequence
from pyspark.sql.types import DoubleType

from loomstat.functions.hashing import DEFAULT_SEED, uniform
from loomstat.functions.numbers import round_for_ranking
from loomstat.operators.batches import to_matrix
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import top_k_per_group, with_row_number
from loomstat.operators.sampling import compute_sampling_fraction, is_in_first_fraction
from loomstat.operators.search.neighbors import nearest_neighbors
from loomstat.parallel import spread
from loomstat.workspace import materialize, materialize_unless_scan

# Keeps the density finite when all of a point's neighbours are duplicates of it.
_REACHABILITY_EPSILON = 1e-10


def isolation_forest(
    points: DataFrame,
    contamination: float = 0.1,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each point's isolation ``score`` (Liu et al., 2008).

    The top ``contamination`` fraction is flagged ``is_anomaly``. Each tree is fitted in a task on its own sample of
    the whole table. The forest, whose size is fixed by the hyperparameters, is then sent to the executors to score
    the points. Cached input is not repartitioned.
    """
    points = materialize_unless_scan(points)
    n_rows = points.count()
    points = points if points.is_cached else spread(points)
    sample_size = max(min(sample_size, n_rows), 1)
    depth = max(math.ceil(math.log2(sample_size)), 1)
    draws = points.withColumn("tree", explode(sequence(lit(1), lit(n_trees))))
    draws = draws.withColumn("draw", uniform("id", "tree", seed=seed))
    candidates = draws.filter(
        col("draw") < compute_sampling_fraction(sample_size, n_rows)
    )

    def fit_tree(key: tuple, sample: pa.Table) -> pa.Table:
        tree = _grow_tree(
            to_matrix(sample["vector"]),
            depth,
            np.random.default_rng([seed, key[0].as_py()]),
        )
        return pa.table(
            {"tree": [key[0].as_py()]}
            | {name: [values] for name, values in tree.items()}
        )

    samples = top_k_per_group(
        candidates, ["tree"], ["draw", "id"], sample_size
    ).groupBy("tree")
    forest = samples.applyInArrow(
        fit_tree,
        "tree bigint, axis array<bigint>, cut array<double>, length array<double>",
    )
    score = (
        _isolation_score(forest.toArrow().sort_by("tree"), depth, sample_size)
        if n_rows
        else lit(0.0)
    )
    return _flag_anomalies(
        materialize(points.select("id", score.alias("score"))),
        col("score"),
        contamination,
    )


def _average_path_length(n: int) -> float:
    return (
        2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else float(n == 2)
    )


def _grow_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build an isolation tree, stored as a full binary tree in 1-based heap order.

    Split thresholds at and below a leaf are infinite, so traversal always continues left from there.
    """
    width = 2**depth
    tree = {
        "axis": np.zeros(width, int),
        "cut": np.full(width, np.inf),
        "length": np.zeros(width),
    }
    stack = [(1, 0, sample)]
    while stack:
        node, level, rows = stack.pop()
        splittable_axes = (
            np.flatnonzero(np.ptp(rows, axis=0)) if level < depth and len(rows) else []
        )
        if not len(splittable_axes):
            tree["length"][(node << (depth - level)) - width] = (
                level + _average_path_length(len(rows))
            )
            continue
        axis = tree["axis"][node] = splittable_axes[rng.integers(len(splittable_axes))]
        threshold = tree["cut"][node] = rng.uniform(
            rows[:, axis].min(), rows[:, axis].max()
        )
        is_right = rows[:, axis] > threshold
        stack += [
            (2 * node, level + 1, rows[~is_right]),
            (2 * node + 1, level + 1, rows[is_right]),
        ]
    return tree


def _isolation_score(forest: pa.Table, depth: int, sample_size: int) -> Column:
    trees = list(
        zip(
            to_matrix(forest["axis"], np.intp),
            to_matrix(forest["cut"]),
            to_matrix(forest["length"]),
        )
    )
    expected_length = _average_path_length(sample_size) or 1.0

    @arrow_udf(DoubleType())
    def score(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_length = np.zeros(len(points))
        for axes, thresholds, path_lengths in trees:
            node = np.ones(len(points), np.intp)
            for _ in range(depth):
                node = 2 * node + (
                    points.take(row_offsets + axes[node]) > thresholds[node]
                )
            total_length += path_lengths[node - len(path_lengths)]
        return pa.array(2 ** (-total_length / len(trees) / expected_length))

    return score("vector")


def local_outlier_factors(
    points: DataFrame, k: int = 20, contamination: float = 0.1
) -> DataFrame:
    """Compute each point's ``k_distance`` and local outlier factor ``lof`` (Breunig et al., 2000).

    Uses exact nearest neighbours. The top ``contamination`` fraction is flagged ``is_anomaly``.
    """
    knn_edges = materialize(
        nearest_neighbors(points, k, decimals=None).select("id", "neighbor_id", "score")
    )

    def join_neighbor_metric(metrics: DataFrame, name: str) -> DataFrame:
        return join_lookup(
            knn_edges,
            metrics.select(col("id").alias("neighbor_id"), name),
            ["neighbor_id"],
        )

    k_distances = knn_edges.groupBy("id").agg(F.max("score").alias("reach"))
    density = 1 / (avg(greatest("score", "reach")) + _REACHABILITY_EPSILON)
    densities = materialize(
        join_neighbor_metric(k_distances, "reach")
        .groupBy("id")
        .agg(F.max("score").alias("k_distance"), density.alias("density"))
    )
    neighbor_densities = (
        join_neighbor_metric(densities, "density")
        .groupBy("id")
        .agg(avg("density").alias("around"))
    )
    joined = (
        points.select("id")
        .join(densities, "id", "left")
        .join(neighbor_densities, "id", "left")
    )
    scored = joined.select(
        "id", "k_distance", (col("around") / col("density")).alias("lof")
    )
    return _flag_anomalies(scored, round_for_ranking("lof"), contamination)


def _flag_anomalies(scored: DataFrame, score: Column, fraction: float) -> DataFrame:
    return with_row_number(scored, [score.desc(), "id"]).select(
        *scored.columns, is_in_first_fraction(fraction).alias("is_anomaly")
    )
