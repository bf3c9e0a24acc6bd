"""Tests for decision trees, random forests and cross-validation."""

import pytest
from pyspark.sql.functions import col, when, xxhash64
from loomstat.operators.models.tuning import build_param_grid


@pytest.fixture
def planted(spark):
    """Return rows labeled 'yes' if ``colour`` is red, else 'no'. Every tenth colour is unique; ``noise`` has nulls."""
    colour = (
        when(col("id") % 10 == 9, col("id").cast("string"))
        .when(col("id") % 3 == 0, "red")
        .otherwise("blue")
    )
    noise = when(col("id") % 7 != 0, xxhash64("id") % 100)
    return spark.range(600).select(
        colour.alias("colour"),
        noise.alias("noise"),
        when(colour == "red", "yes").otherwise("no").alias("answer"),
    )


def test_random_search_samples_distinct_params_deterministically():
    search_space = {"depth": range(5), "trees": [10, 20]}
    trials = build_param_grid(search_space, n_trials=4)
    assert (
        trials == build_param_grid(search_space, n_trials=4)
        and len({tuple(trial.values()) for trial in trials}) == 4
    )
    assert len(build_param_grid(search_space)) == 10
