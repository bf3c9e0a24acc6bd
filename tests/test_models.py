"""Test regression, curve fitting, clustering and anomaly detection against NumPy references on the full table."""

import numpy as np
import pandas as pd
import pytest

from loomstat.operators.models.anomalies import isolation_forest
from loomstat.operators.models.curves import fit_curves, fit_polynomials
from loomstat.operators.models.regression import (
    estimate_treatment_effect,
    fit_logistic_glm,
    fit_logistic_glms,
)
from loomstat.operators.models.softmax import fit_softmax_regression
from loomstat.plans.credit.applicants import CORE_NUMBERS
from loomstat.plans.credit.exploration import treatment_effect
from loomstat.plans.credit.scores import (
    LOGISTIC_MODELS,
    applicant_probabilities,
    logistic_coefficients,
    logistic_cutoff_study,
)
from loomstat.plans.housing import exploration, models
from loomstat.plans.housing.blocks import NUMBERS
from tests.support import (
    to_sorted_pandas,
    read_report_rows,
    collect_sorted_rows,
    read_pandas_table,
    table,
)


def read_complete_housing_blocks(data_dir):
    return (
        read_pandas_table(data_dir, "housing_blocks")
        .set_index("block_id")[list(NUMBERS)]
        .dropna()
        .sort_index()
    )


def standardize(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


def add_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def fit_reference_logistic(data_dir, cols):
    applicants = read_pandas_table(data_dir, "credit_applicants").dropna(
        subset=[*CORE_NUMBERS, "response"]
    )
    x = add_intercept(applicants[list(cols)])
    y = applicants.response.to_numpy()
    weights = np.zeros(len(cols) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x * weights).sum(axis=1)))
        covariance = np.linalg.inv(x.T * (p * (1 - p)) @ x)
        weights += covariance @ x.T @ (y - p)
    return weights, np.sqrt(np.diag(covariance)), p, y


def softmax_gradient(weights, x, y, c):
    exp_logits = np.exp(x @ weights.T)
    residuals = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(len(weights))[y]
    )
    return c * residuals.T @ x + weights * (np.arange(x.shape[1]) < x.shape[1] - 1)


def test_logistic_coefficients(spark, medium_dir):
    actual = to_sorted_pandas(
        logistic_coefficients(spark, medium_dir), "model"
    ).set_index(["model", "term"])
    predictions = to_sorted_pandas(
        applicant_probabilities(spark, medium_dir), "obs_id"
    ).merge(read_pandas_table(medium_dir, "credit_applicants"))
    for model, feature_cols in LOGISTIC_MODELS.items():
        coefs, std_errors, _, _ = fit_reference_logistic(medium_dir, feature_cols)
        terms = actual.loc[model].loc[["intercept", *feature_cols]]
        assert np.allclose(
            terms[["estimate", "std_error", "z_value"]].T,
            [coefs, std_errors, coefs / std_errors],
            rtol=1e-7,
            atol=0,
        )
        assert np.allclose(
            predictions[f"{model}_probability"],
            1 / (1 + np.exp(-add_intercept(predictions[list(feature_cols)]) @ coefs)),
            equal_nan=True,
        )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 5, 0), (2, 3, 0), (3, 9, 1), (4, 1, 1)],
        [(1, 5, 0), (2, 3, 0), (2, 3, 1), (2, 7, 0), (2, 7, 1), (4, 1, 1)],
        [(1, 2, 0), (2, 4, 1), (3, 6, 0), (4, 8, 1)],
    ],
    ids=["separable", "almost separable", "collinear"],
)
def test_logistic_fit_has_no_estimates_for_separable_or_collinear_data(rows):
    assert (
        fit_logistic_glm(
            table("a int, b int, y int", *rows).coalesce(1), "y", ["a", "b"]
        ).estimates
        is None
    )


def test_single_outlier_is_not_treated_as_separation():
    rows = [(x, int(x * 7 % 10 < x)) for x in range(10)] * 3 + [(2, 1), (7, 0)]
    baseline_fit, outlier_fit = (
        fit_logistic_glm(table("x int, y int", *rows, *extra).coalesce(1), "y", ["x"])
        for extra in ([], [(10**6, 1)])
    )
    assert outlier_fit.estimates == pytest.approx(baseline_fit.estimates)


def test_logistic_fits_with_shared_scans_terminate_independently():
    observations = [(0, 1)] * 2 + [(0, 0)] * 6 + [(1, 1)] * 6 + [(1, 0)] * 3
    df = table(
        "x int, leak int, same int, y int", *((x, y, 4, y) for x, y in observations)
    ).coalesce(1)
    fits = fit_logistic_glms(
        df,
        "y",
        {"separable": ["leak"], "constant": ["same", "x"], "odds": ["x"], "prior": []},
    )
    assert fits["separable"].estimates is None and fits["constant"].estimates is None
    assert fits["odds"].estimates == pytest.approx(np.log([2 / 6, 6]))
    assert fits["odds"].std_errors[1] == pytest.approx(
        np.sqrt(1 / 2 + 1 / 6 + 1 / 6 + 1 / 3)
    )
    assert fits["prior"].estimates == pytest.approx([np.log(8 / 9)])


def test_cutoff_study(spark, medium_dir, tmp_path):
    for row in logistic_cutoff_study(spark, medium_dir, str(tmp_path)).collect():
        _, _, p, y = fit_reference_logistic(medium_dir, LOGISTIC_MODELS[row.model])
        p_pos, p_neg = p[y == 1], p[y == 0]
        costs = [
            4 * (p_neg > cutoff / 100).sum() + (p_pos <= cutoff / 100).sum()
            for cutoff in range(101)
        ]
        youden = max((p_pos > cutoff).mean() - (p_neg > cutoff).mean() for cutoff in p)
        assert (row.n, row.auc, row.youden) == pytest.approx(
            (len(y), (np.sign(p_pos[:, None] - p_neg).mean() + 1) / 2, youden)
        )
        assert (p_pos > row.best_cutoff).mean() - (
            p_neg > row.best_cutoff
        ).mean() == pytest.approx(youden)
        assert row[5:] == pytest.approx(
            (
                ((p > 0.7) == y).mean(),
                (p_pos > 0.7).mean(),
                (p_neg <= 0.7).mean(),
                min(costs),
                np.argmin(costs) / 100,
            )
        )
    assert [
        len(read_report_rows(tmp_path / name))
        for name in ("coefficients", "cutoff_costs", "model_measures")
    ] == [9, 202, 3]


def test_treatment_effect(spark, medium_dir):
    pdf = read_pandas_table(medium_dir, "credit_applicants")[
        ["own_res", "amount", "age", "duration"]
    ].dropna()
    treated = pdf[["own_res"]].to_numpy()
    centred = (pdf - pdf.mean())[["age", "duration"]].to_numpy()
    x = add_intercept(np.hstack([treated, centred, treated * centred]))
    x_pinv = np.linalg.pinv(x)
    effect = (x_pinv @ pdf.amount)[1]
    se = np.linalg.norm(x_pinv[1] * (pdf.amount - x @ x_pinv @ pdf.amount))
    expected = (
        treated.sum(),
        len(pdf) - treated.sum(),
        effect,
        se,
        effect - 1.96 * se,
        effect + 1.96 * se,
    )
    assert tuple(treatment_effect(spark, medium_dir).first()) == pytest.approx(expected)
    all_treated_df = table("d int, y int, x int", *((1, x * x, x) for x in range(9)))
    assert collect_sorted_rows(
        estimate_treatment_effect(all_treated_df, "d", "y", ["x"])
    ) == [(9, 0, None, None, None, None)]


def test_polynomial_fits(spark, small_dir, either_size):
    blocks = read_pandas_table(small_dir, "housing_blocks").dropna(
        subset=["area_type", "median_income", "median_house_value"]
    )
    for row in models.polynomial_fits(spark, small_dir).collect():
        x, y = (
            blocks[blocks.area_type == row.area_type][
                ["median_income", "median_house_value"]
            ]
            .to_numpy()
            .T
        )
        fit = np.polynomial.Polynomial.fit(x, y, row.degree).convert()
        assert row[2:] == pytest.approx(
            (len(x), *[*fit.coef, 0][:3], np.mean((fit(x) - y) ** 2))
        )


def test_quadratic_fit_is_accurate_with_high_leverage_point():
    points_df = table(
        "x double, y double", *((x, 1 + 2 * x + 3 * x * x) for x in (0, 1, 2, 3, 1e6))
    )
    assert fit_polynomials(points_df, "x", "y").where(
        "degree = 2"
    ).first().c2 == pytest.approx(3, rel=1e-8)


def test_polynomial_fits_require_enough_points_and_handle_large_offsets():
    linear_fit, quadratic_fit = collect_sorted_rows(
        fit_polynomials(
            table("x double, y double", *((1e8 + x, 2 * x) for x in (0, 1, 1, 2))),
            "x",
            "y",
        )
    )
    assert linear_fit == pytest.approx((1, 4, -2e8, 2, 0, 0)) and quadratic_fit == (
        2,
        4,
        None,
        None,
        None,
        None,
    )


@pytest.mark.parametrize(
    ("steps", "rate"), [(100, 0.01), (400, 0.4)], ids=["default", "steep"]
)
def test_single_pass_gradient_descent_matches_multi_pass_reference(steps, rate):
    x = np.random.default_rng(0).uniform(-3, 2, 500)
    y = 7 * np.sign(x + 0.5)
    history = to_sorted_pandas(
        fit_curves(
            table("x double, y double", *zip(x, y), (np.nan, 1)),
            "x",
            "y",
            steps=steps,
            learning_rate=rate,
        ),
        "step",
    )
    x, y = x / np.abs(x).max(), y / 7
    for model, actual in history.groupby("model"):
        features = np.stack([x, x * x * (model == "quadratic"), x**0])
        params = np.zeros(3)
        expected = []
        for _ in range(steps):
            fitted = (
                np.tanh(params @ features) if model == "tanh" else params @ features
            )
            params = params - rate * 2 * features @ (
                (fitted - y) * (1 - fitted**2 * (model == "tanh"))
            ) / len(x)
            expected.append([np.mean((fitted - y) ** 2), *params])
        assert np.allclose(
            actual[["mse", "m1", "m2", "c"]].fillna(0), expected, rtol=1e-9, atol=1e-12
        )


@pytest.mark.parametrize("n_features", [2, 200], ids=["newton", "quasi-newton"])
def test_softmax_regression_converges_to_optimum(n_features):
    rng = np.random.default_rng(0)
    y = rng.integers(3, size=150)
    x = (
        rng.normal(size=(150, n_features)) / np.sqrt(n_features)
        + np.eye(3, n_features)[y]
    )
    model = fit_softmax_regression(
        table("features array<double>, y bigint", *zip(x.tolist(), y * 10)),
        "y",
        n_features,
        c=0.5,
    )
    assert model.classes == [0, 10, 20]
    assert (
        np.abs(
            softmax_gradient(model.weights, np.column_stack([x, np.ones(150)]), y, 0.5)
        ).max()
        < 0.02
    )


def test_grid_search_matches_separate_fits(spark, medium_dir, tmp_path):
    actual = to_sorted_pandas(
        models.softmax_grid_search(spark, medium_dir, str(tmp_path)), "trial", "fold"
    )
    blocks = (
        read_pandas_table(medium_dir, "housing_blocks")
        .dropna(subset=["area_type", *models.AREA_FEATURES])
        .sort_values("block_id")
    )
    x = np.column_stack(
        [standardize(blocks[list(models.AREA_FEATURES)]), np.ones(len(blocks))]
    )
    y = pd.factorize(blocks.area_type)[0]
    is_test = blocks.block_id % 5 == 0
    fold = np.where(is_test, -1, blocks.groupby(["area_type", is_test]).cumcount() % 5)

    def compute_holdout_accuracy(c, holdout_fold):
        is_train = (fold != holdout_fold) & (fold >= 0)
        weights = np.zeros((y.max() + 1, 4))
        preconditioner = np.linalg.inv(
            c * x[is_train].T @ x[is_train] / 2 + np.diag([1, 1, 1, 0])
        )
        for _ in range(1000):
            weights -= (
                softmax_gradient(weights, x[is_train], y[is_train], c) @ preconditioner
            )
        return (
            (x[fold == holdout_fold] @ weights.T).argmax(axis=1)
            == y[fold == holdout_fold]
        ).mean()

    for row in actual.iloc[::7].itertuples():
        assert (row.n_rows, row.accuracy) == pytest.approx(
            ((fold == row.fold).sum(), compute_holdout_accuracy(row.c, row.fold)),
            abs=0.004,
        )
    best = actual[actual.is_best].iloc[0]
    assert best.trial == actual.groupby("trial").accuracy.mean().idxmax()
    assert best.test_accuracy == pytest.approx(
        compute_holdout_accuracy(best.c, -1), abs=0.004
    )
    assert len(pd.read_parquet(tmp_path / "examples")) == len(blocks)


def test_principal_components(spark, small_dir):
    points = standardize(read_complete_housing_blocks(small_dir))
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    components = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:2]
    ]
    actual = to_sorted_pandas(
        exploration.principal_components(spark, small_dir), "block_id"
    )
    assert np.allclose(actual[["pc1", "pc2"]], points @ np.transpose(components))
    assert np.allclose(
        actual[["ratio1", "ratio2"]],
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )


def test_kmeans_converges_to_near_optimal_clusters(spark, medium_dir, tmp_path):
    points = standardize(read_complete_housing_blocks(medium_dir))
    actual = to_sorted_pandas(
        exploration.kmeans_clusters(spark, medium_dir, str(tmp_path)), "block_id"
    )

    def compute_centroid_distances(labels):
        return np.linalg.norm(
            points[:, None]
            - [points[labels == label].mean(axis=0) for label in range(3)],
            axis=2,
        )

    def compute_reference_inertia(seed):
        labels = np.random.default_rng(seed).integers(3, size=len(points))
        for _ in range(50):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return (compute_centroid_distances(labels).min(axis=1) ** 2).sum()

    distances = compute_centroid_distances(actual.cluster)
    assert (
        actual.cluster.unique().tolist() == [0, 1, 2]
        and (
            actual.cluster_size == actual.groupby("cluster").cluster.transform("size")
        ).all()
    )
    assert (
        np.allclose(actual.distance, distances[actual.index, actual.cluster])
        and (distances.argmin(axis=1) == actual.cluster).mean() > 0.995
    )
    assert (actual.distance**2).sum() < 1.02 * min(
        map(compute_reference_inertia, range(10))
    )
    assert len(read_report_rows(tmp_path / "centres")) == 27


def test_isolation_forest_flags_outliers(spark, medium_dir):
    actual = to_sorted_pandas(
        exploration.isolation_forest_anomalies(spark, medium_dir), "block_id"
    )
    distance_from_mean = np.linalg.norm(
        standardize(read_complete_housing_blocks(medium_dir)), axis=1
    )
    assert (
        actual.is_anomaly.sum() == len(actual) // 10
        and actual.score[actual.is_anomaly].min()
        >= actual.score[~actual.is_anomaly].max()
    )
    assert (
        actual.score.between(0.2, 0.9).all()
        and distance_from_mean[actual.is_anomaly].mean()
        > 1.5 * distance_from_mean[~actual.is_anomaly].mean()
    )


def test_isolation_forest_gives_identical_points_neutral_scores():
    actual = to_sorted_pandas(
        isolation_forest(
            table("id bigint, vector array<double>", *enumerate([[1.0, 2.0]] * 25))
        ),
        "id",
    )
    assert np.allclose(actual.score, 0.5) and actual.id[actual.is_anomaly].tolist() == [
        0,
        1,
    ]


def test_local_outlier_factor(spark, small_dir, either_size):
    points = read_complete_housing_blocks(small_dir).to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(len(points), np.inf)
    )
    neighbours = np.argsort(distances, axis=1, kind="stable")[:, :20]
    knn_distances = np.take_along_axis(distances, neighbours, axis=1)
    density = 1 / (
        np.maximum(knn_distances, knn_distances[:, -1][neighbours]).mean(axis=1) + 1e-10
    )
    lof = density[neighbours].mean(axis=1) / density
    actual = to_sorted_pandas(
        exploration.local_outlier_factor(spark, small_dir), "block_id"
    )
    assert np.allclose(actual.k_distance, knn_distances[:, -1]) and np.allclose(
        actual.lof, lof
    )
    assert set(actual.index[actual.is_anomaly]) == set(
        np.argsort(-lof.round(9), kind="stable")[: len(points) // 10]
    )
