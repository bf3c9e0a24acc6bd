"""Tests that the reports written by each job are consistent with its results."""

import pandas as pd
import pytest
from loomstat.plans.housing.models import predict_house_values
from loomstat.plans.images.classifiers import image_linear_probe
from loomstat.plans.language.corpus import sentiment_scores
from loomstat.plans.recommender.similarity import build_preference_matrix
from loomstat.plans.search.listings import evaluate_semantic_search
from tests.support import to_sorted_pandas, read_report_rows, read_pandas_table


def test_examples_report_lists_first_correct_and_misclassified_images_per_class(
    spark, small_dir, tmp_path
):
    predictions = to_sorted_pandas(
        image_linear_probe(spark, small_dir, str(tmp_path)), "image_id"
    ).dropna()
    expected = predictions.groupby(
        [predictions.class_label, predictions.predicted == predictions.class_label]
    ).head(5)
    assert (
        sorted(row["image_id"] for row in read_report_rows(tmp_path / "examples"))
        == expected.image_id.tolist()
    )


def test_polarity_report_matches_score_distribution(spark, small_dir, tmp_path):
    scores = to_sorted_pandas(
        sentiment_scores(spark, small_dir, str(tmp_path)), "sentence_id"
    )
    shares = (
        pd.DataFrame(read_report_rows(tmp_path / "polarity_shares"))
        .set_index("polarity")
        .share
    )
    assert shares.sum() == pytest.approx(1) and shares[0] == pytest.approx(
        (scores.polarity.abs() < 1e-10).mean()
    )
    assert shares @ shares.index == pytest.approx(scores.polarity.mean())


def test_columns_report_matches_like_counts(spark, small_dir, tmp_path):
    matrix = to_sorted_pandas(
        build_preference_matrix(spark, small_dir, output_dir=str(tmp_path)), "user_id"
    )
    like_counts = (
        read_pandas_table(small_dir, "interactions")
        .query("rating >= 3.5")
        .groupby("content_id")
        .user_id.nunique()
    )
    report = read_report_rows(tmp_path / "columns")
    assert len(report) == matrix.shape[1] - 1
    assert all(
        matrix[row["column_name"]].sum()
        == row["n_users"]
        == like_counts[row["content_id"]]
        for row in report
    )


def test_search_report_matches_mean_metrics(spark, small_dir, tmp_path):
    metrics = to_sorted_pandas(
        evaluate_semantic_search(spark, small_dir, output_dir=str(tmp_path)), "query"
    )
    expected = metrics[["precision", "recall", "f1", "ndcg"]].mean().to_dict()
    assert read_report_rows(tmp_path / "means") == [pytest.approx(expected)]


def test_housing_report_counts_missing_values(spark, small_dir, tmp_path):
    blocks = read_pandas_table(small_dir, "housing_blocks").head(300)
    blocks.to_csv(tmp_path / "blocks.csv", index=False)
    predict_house_values(spark, f"{tmp_path}/blocks.csv", str(tmp_path), max_depth=2)
    null_counts = {
        row["column_name"]: row["n_missing"]
        for row in read_report_rows(tmp_path / "missing_values")
    }
    assert null_counts == blocks.isna().sum().to_dict()
