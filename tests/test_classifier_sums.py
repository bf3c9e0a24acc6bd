"""Tests for the sums a text classifier collects in each pass, using synthetic data."""

import numpy as np

from loomstat.operators.batches import Passes


def test_sums_long_vector_in_blocks(spark):
    passes = Passes.over(spark.range(100, numPartitions=5).filter("id >= 30"))
    total = passes.sum_in_blocks(lambda batch: batch.num_rows * np.arange(100_001.0))
    assert np.array_equal(total, 70 * np.arange(100_001.0))
