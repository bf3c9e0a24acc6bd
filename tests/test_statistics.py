"""Check profiling, cleaning, significance tests, drift and time series against hand-computed values and NumPy."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, length

from loomstat.operators import cleaning, features
from loomstat.operators.drift import (
    categorical_drift,
    ks_drift,
    schema_drift,
    table_drift,
)
from loomstat.operators.timeseries import (
    kaplan_meier,
    resample_daily,
    seasonal_decompose,
)
from loomstat.operators.validation import validate_rows
from loomstat.plans.credit.exploration import crosstab_chi_square
from loomstat.plans.housing import exploration
from loomstat.plans.quality.listings import NUMBER_TYPES, dataset_drift_report
from loomstat.plans.quality.profiles import approximate_profile
from loomstat.plans.usage.activity import run_ab_latency_t_test
from tests.support import (
    to_sorted_pandas,
    collect_sorted_rows,
    read_pandas_table,
    table,
)


def integrate_tail_probability(log_density, lower_bound):
    points = lower_bound + np.linspace(0, 60, 600_001) ** 2
    return np.trapezoid(np.exp(log_density(points)), points)


def student_t_p_value(t, dof):
    log_normalizer = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * integrate_tail_probability(
        lambda x: log_normalizer - (dof + 1) / 2 * np.log1p(x * x / dof), abs(t)
    )


def chi_square(observed):
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    statistic = (
        np.maximum(np.abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
    ).sum()
    log_normalizer = math.lgamma(dof / 2) + dof / 2 * math.log(2)
    return (
        expected,
        statistic,
        integrate_tail_probability(
            lambda x: (dof / 2 - 1) * np.log(x) - x / 2 - log_normalizer, statistic
        ),
    )


def test_approximate_profile_is_within_error_bounds(spark, medium_dir):
    interactions_pdf = read_pandas_table(medium_dir, "interactions")
    for row in approximate_profile(spark, medium_dir).collect():
        values = np.sort(interactions_pdf[row.column_name].dropna().to_numpy(float))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.02)
        for quartile, prob in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert (
                quartile
                in values[
                    int((prob - 0.005) * len(values)) : int(
                        (prob + 0.005) * len(values)
                    )
                ]
            )


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 4), ("median", 2), ("mode", 1)]
)
def test_imputation(strategy, fill):
    df = table(
        "x double, name string, gone int",
        *zip(
            [1, 1, 3, 11, None, math.nan], ["b", "a", "b", "a", None, "c"], [None] * 6
        ),
    )
    imputed_rows = collect_sorted_rows(
        cleaning.impute_missing(df, df.columns, strategy)
    )
    assert imputed_rows == sorted(
        [
            (1, "a", None),
            (1, "b", None),
            (3, "b", None),
            (11, "a", None),
            (fill, "a", None),
            (fill, "c", None),
        ]
    )


def test_outliers_are_clipped_or_dropped():
    df = table("x double", 1, 2, 3, 4, 100, None)
    assert collect_sorted_rows(cleaning.treat_outliers(df, ["x"], "clip")) == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
    ]
    assert collect_sorted_rows(cleaning.treat_outliers(df, ["x"], "drop")) == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_simple_cleaning_steps():
    df = table(
        "id int, x double, name string",
        (3, math.nan, " a\t"),
        (1, math.nan, " a\t"),
        (2, 1.0, None),
    )
    assert cleaning.select_by_type(df, "number", exclude=["id"]).columns == ["x"]
    assert collect_sorted_rows(cleaning.dedupe_rows(df, "id"), "id", "copies") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(cleaning.fill_missing(df, {"x": "N/A"}), "x") == [
        ("1.0",),
        ("N/A",),
        ("N/A",),
    ]
    assert collect_sorted_rows(
        cleaning.normalize_strings(df, ["name"], case="upper"), "name"
    ) == [(None,), ("A",), ("A",)]
    assert cleaning.drop_missing(df).isEmpty()
    rules = {"name": length("name") > 0, "id": col("id") < 2}
    assert collect_sorted_rows(validate_rows(df, rules), "id", "reason") == [
        (1, None),
        (2, "name"),
        (3, "id"),
    ]


def test_scaling_and_encoding(either_size):
    df = table(
        "x double, flat double, level string",
        (1, 0.1, "b"),
        (3, 0.1, "B"),
        (math.inf, None, None),
    )
    assert collect_sorted_rows(
        features.standardize(df, ["x", "flat"]), "x", "flat"
    ) == [(None, None), (-1, 0), (1, 0)]
    assert collect_sorted_rows(
        features.minmax_scale(df, ["x", "flat"]), "x", "flat"
    ) == [(None, None), (0, 0), (1, 0)]
    encoded_df = features.one_hot(
        features.label_encode(df, "level", "code"), "level", "flags", ["a", "b"]
    )
    assert collect_sorted_rows(encoded_df, "level", "code", "flags") == [
        (None, None, [0, 0]),
        ("B", 0, [0, 0]),
        ("b", 1, [0, 1]),
    ]


def test_correlations_match_pandas(spark, odd_dir):
    blocks_pdf = read_pandas_table(odd_dir, "housing_blocks")
    correlations = exploration.correlation_tests(spark, odd_dir).collect()
    assert len(correlations) == 36
    for row in correlations:
        pair_pdf = blocks_pdf[[row.column_a, row.column_b]].dropna()
        r = pair_pdf.corr().iloc[0, 1]
        p_value = student_t_p_value(
            r * math.sqrt((len(pair_pdf) - 2) / (1 - r * r)), len(pair_pdf) - 2
        )
        assert row[2:] == pytest.approx(
            (len(pair_pdf), r, p_value, abs(r) > 0.5, abs(r) > 0.8), abs=1e-7
        )


def test_ab_latency_t_test_matches_numpy(spark, medium_dir):
    interactions_pdf = read_pandas_table(medium_dir, "interactions").dropna(
        subset=["test_name", "test_variant", "latency_s"]
    )
    two_variant_results = (
        run_ab_latency_t_test(spark, medium_dir).where("n_groups = 2").collect()
    )
    assert two_variant_results
    for row in two_variant_results:
        a, b = (
            latencies
            for _, latencies in interactions_pdf[
                interactions_pdf.test_name == row.test_name
            ]
            .groupby("test_variant")
            .latency_s
        )
        dof = len(a) + len(b) - 2
        t = (a.mean() - b.mean()) / math.sqrt(
            (a.var() * (len(a) - 1) + b.var() * (len(b) - 1))
            / dof
            * (1 / len(a) + 1 / len(b))
        )
        assert row[2:] == pytest.approx(
            (len(a), len(b), a.mean(), b.mean(), t, student_t_p_value(t, dof)), abs=1e-7
        )


def test_crosstabs_match_pandas(spark, medium_dir, either_size):
    applicants_pdf = read_pandas_table(medium_dir, "credit_applicants")
    for variable, cells_pdf in to_sorted_pandas(
        crosstab_chi_square(spark, medium_dir), "level", "response"
    ).groupby("variable"):
        observed = pd.crosstab(
            applicants_pdf[variable], applicants_pdf.response
        ).to_numpy()
        expected, statistic, p_value = chi_square(observed)
        assert cells_pdf.observed.tolist() == observed.ravel().tolist()
        assert np.allclose(cells_pdf.expected, expected.ravel()) and np.allclose(
            cells_pdf[["chi_square", "p_value"]], [statistic, p_value]
        )


def test_drift_statistics_match_known_values(either_size):
    assert (
        ks_drift(table("x int", 1, 2, 3, 4), table("x int", 3, 4, 5, 6), ["x"])
        .first()
        .statistic
        == 0.5
    )
    old_df = table("c string", *"a" * 30, *"b" * 10)
    new_df = table("c string", *"a" * 10, *"b" * 30)
    assert categorical_drift(old_df, new_df, ["c"]).first().statistic == pytest.approx(
        18.05
    )


def test_drift_reports_schema_changes():
    old_df = table("gone int, same string, blank int", (1, "a", None))
    new_df = table("same string, blank int, fresh string", ("a", None, ""))
    assert collect_sorted_rows(
        schema_drift(old_df, new_df).where("old_type IS NULL OR new_type IS NULL")
    ) == [
        ("fresh", None, "string"),
        ("gone", "int", None),
    ]
    assert collect_sorted_rows(table_drift(old_df, new_df)) == [
        ("blank", "empty", 0, 0, None, None, None, False),
        ("fresh", "added", 0, 1, None, None, None, False),
        ("gone", "removed", 1, 0, None, None, None, False),
        ("same", "categorical", 1, 1, 0, 1, False, False),
    ]


def test_crawl_drift_matches_numpy(spark, medium_dir, either_size):
    listings_pdf = read_pandas_table(medium_dir, "product_listings")
    report = dataset_drift_report(spark, medium_dir).collect()
    assert {row.column_name: row.kind for row in report if row.statistic is None} == {
        "seller": "added",
        "image_url": "removed",
    }
    for row in (row for row in report if row.statistic is not None):
        if row.column_name in NUMBER_TYPES:
            old, new = (
                np.sort(pd.to_numeric(raw_values, errors="coerce").dropna())
                for _, raw_values in listings_pdf.groupby("crawl")[row.column_name]
            )
            statistic = max(
                abs(np.mean(old <= x) - np.mean(new <= x)) for x in {*old, *new}
            )
            scaled_ks_squared = (
                statistic**2 * len(old) * len(new) / (len(old) + len(new))
            )
            p_value = 2 * sum(
                (-1) ** (k - 1) * math.exp(-2 * k * k * scaled_ks_squared)
                for k in range(1, 500)
            )
        else:
            _, statistic, p_value = chi_square(
                pd.crosstab(
                    listings_pdf[row.column_name], listings_pdf.crawl
                ).to_numpy()
            )
        assert (row.statistic, row.p_value) == pytest.approx(
            (statistic, p_value), abs=1e-6
        )
        assert row.table_drifted == any(
            other.kind == "numeric" and other.p_value < 0.05 / 4 for other in report
        )


def test_resampling_fills_date_gaps():
    df = table(
        "at timestamp_ntz, x double",
        (datetime(2024, 1, 1, 5), 1),
        (datetime(2024, 1, 1, 23), 3),
        (datetime(2024, 1, 3), 5),
    )
    assert collect_sorted_rows(resample_daily(df, "at", "x")) == [
        (date(2024, 1, 1), 2, 2),
        (date(2024, 1, 2), 0, None),
        (date(2024, 1, 3), 1, 5),
    ]


@pytest.mark.parametrize("pattern", [[3, -1, -2], [1, -1, 2, -2]])
def test_decomposition_recovers_known_seasonality(pattern):
    rows = [
        (date(2024, 1, 1) + timedelta(day), 0.5 * day + pattern[day % len(pattern)])
        for day in range(24)
    ]
    components_pdf = to_sorted_pandas(
        seasonal_decompose(table("day date, mean_value double", *rows), len(pattern)),
        "day",
    )
    assert (
        np.allclose(components_pdf.seasonal, pattern * (24 // len(pattern)))
        and (components_pdf.residual.dropna() == 0).all()
    )


def test_kaplan_meier_matches_known_values(either_size):
    df = table(
        "arm string, days int, event int",
        ("a", 1, 1),
        ("a", 2, 0),
        ("a", 3, 1),
        ("a", 4, 1),
        (None, 9, 0),
    )
    curve_pdf = to_sorted_pandas(kaplan_meier(df, "days", "event", ["arm"]), "days")
    assert np.allclose(
        curve_pdf.survival, [0.75, 0.75, 0.375, 0, 1]
    ) and curve_pdf.days[curve_pdf.is_median].tolist() == [3]
