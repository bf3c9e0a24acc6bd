"""Tests for dataset splits, class balancing, random sampling and synthetic tables."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from loomstat.operators import sampling
from loomstat.operators.ordering import find_quantile_boundaries
from loomstat.plans.credit.exploration import class_rebalance, numeric_training_table
from loomstat.plans.quality.profiles import synthetic_table
from loomstat.plans.usage.activity import sample_eligible_users
from tests.support import (
    to_sorted_pandas,
    collect_sorted_rows,
    read_pandas_table,
    table,
)


@pytest.fixture
def labelled(spark):
    return spark.range(101).withColumn(
        "label",
        when(col("id") < 10, "rare").when(col("id") < 100, "common").otherwise("lone"),
    )


def test_split_sizes_are_exact_regardless_of_row_order(labelled, either_size):
    stratified = sampling.split_stratified(labelled, "id", "label", 0.7)
    assert collect_sorted_rows(
        stratified.where("is_train").groupBy("label").count()
    ) == [("common", 63), ("lone", 1), ("rare", 7)]
    assert collect_sorted_rows(stratified) == collect_sorted_rows(
        sampling.split_stratified(
            labelled.orderBy(desc("id")).repartition(5), "id", "label", 0.7
        )
    )
    assert sampling.split_exact(labelled, "id", 0.7).where("is_train").count() == 70


def test_ordered_split_and_folds(labelled, either_size):
    assert [
        split
        for _, split in collect_sorted_rows(
            sampling.split_ordered(labelled, "id"), "id", "split"
        )
    ] == ["train"] * 70 + ["validation"] * 10 + ["test"] * 21
    folds = [
        fold
        for _, fold in collect_sorted_rows(
            sampling.assign_folds(labelled, ["id"], "label", 3), "id", "fold"
        )
    ]
    assert folds == [index % 3 for size in (10, 90, 1) for index in range(size)]


@pytest.mark.parametrize(
    "dtype, values",
    [
        ("bigint", [n * n for n in range(20_000)]),
        ("bigint", [None] * 40 + [2**62 + n // 3 for n in range(61)]),
        ("string", list("thequickbrownfox")),
        ("double", []),
    ],
)
def test_quantile_boundaries_match_full_sort(dtype, values):
    quantiles = [Fraction(tenths, 10) for tenths in (0, 1, 7, 8, 10)]
    sorted_values = [None] * (values.count(None) + 1) + sorted(
        value for value in values if value is not None
    )
    actual = find_quantile_boundaries(
        table(f"zone {dtype}", *zip(values)), "zone", quantiles
    )
    assert actual == [
        sorted_values[int(quantile * len(values))] for quantile in quantiles
    ]


def test_class_rebalance_equalizes_class_sizes(spark, odd_dir, either_size):
    counts = read_pandas_table(odd_dir, "credit_applicants").response.value_counts()
    resampled = to_sorted_pandas(class_rebalance(spark, odd_dir), "copy_no")
    undersampled, oversampled = (
        resampled[resampled.strategy == strategy] for strategy in ("under", "over")
    )
    assert (
        undersampled.response.value_counts().tolist() == [counts.min()] * len(counts)
        and undersampled.obs_id.is_unique
    )
    assert (
        oversampled.response.value_counts().tolist() == [counts.max()] * len(counts)
        and oversampled.obs_id.nunique() == counts.sum()
    )
    assert (oversampled.copy_no == oversampled.groupby("obs_id").cumcount() + 1).all()
    assert (
        oversampled.groupby(["response", "obs_id"])
        .size()
        .groupby("response")
        .agg(np.ptp)
        .max()
        <= 1
    )


def test_oversampling_single_row_class_spans_multiple_blocks(spark):
    minority_df = sampling.oversample(
        spark.range(25_001).withColumn("label", col("id") == 0), "id", "label"
    ).where("label")
    assert collect_sorted_rows(minority_df, "copy_no") == [
        (copy_no,) for copy_no in range(1, 25_001)
    ]


def test_user_sampling_is_not_biased_by_activity(spark, medium_dir):
    counts = read_pandas_table(medium_dir, "interactions").user_id.value_counts()
    eligible = counts[counts >= 5]
    sample = to_sorted_pandas(
        sample_eligible_users(spark, medium_dir, n=400), "draw_no"
    )
    assert (
        sample.n_eligible == len(eligible)
    ).all() and sample.n_interactions.tolist() == eligible[sample.user_id].tolist()
    assert eligible.rank(pct=True)[sample.user_id].mean() == pytest.approx(
        0.5, abs=0.05
    )
    assert sample_eligible_users(spark, medium_dir).first().user_id == sample.user_id[0]


def test_synthetic_columns_are_uniform_and_independent(spark, medium_dir):
    real = read_pandas_table(medium_dir, "starred_repos")
    synthetic = to_sorted_pandas(synthetic_table(spark, medium_dir), "row_no")
    n = len(real)
    assert synthetic.row_no.tolist() == list(range(1, n + 1)) and abs(
        synthetic.stars.corr(synthetic.forks)
    ) < 4 / math.sqrt(n)
    for column in ("stars", "forks", "created_at"):
        scaled = np.sort(
            (synthetic[column] - real[column].min())
            / (real[column].max() - real[column].min())
        )
        assert (
            0 <= scaled[0]
            and scaled[-1] <= 1
            and np.abs(scaled - np.linspace(0, 1, n)).max() < 2 / math.sqrt(n)
        )
    language_counts = Counter(synthetic.repo_language)
    assert set(language_counts) == set(real.repo_language) and max(
        language_counts.values()
    ) < 2 * n / len(language_counts)


def test_numeric_training_table_is_standardized_without_nulls_or_leakage(
    spark, medium_dir, tmp_path
):
    prepared = to_sorted_pandas(numeric_training_table(spark, medium_dir), "obs_id")
    scaled = prepared.drop(columns=["obs_id", "response", "is_train"])
    train = scaled[prepared.is_train]
    assert (
        not scaled.isna().any().any()
        and np.allclose(train.mean(), 0)
        and np.allclose(train.std(ddof=0), 1)
    )
    assert prepared.is_train.mean() == pytest.approx(0.8, abs=0.03)

    is_test = col("obs_id").isin(prepared.obs_id[~prepared.is_train].tolist())
    applicants_df = spark.read.parquet(f"{medium_dir}/credit_applicants.parquet")
    modified_df = applicants_df.withColumn(
        "amount", when(is_test, 10**8).otherwise(col("amount"))
    )
    modified_df.write.parquet(f"{tmp_path}/credit_applicants.parquet")
    rerun = to_sorted_pandas(numeric_training_table(spark, str(tmp_path)), "obs_id")
    assert rerun.obs_id.equals(prepared.obs_id) and np.allclose(
        rerun[scaled.columns][rerun.is_train], train
    )
