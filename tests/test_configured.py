"""Tests for config-driven jobs."""

import json
from datetime import date

import numpy as np
import pytest

from loomstat.errors import InputError, StepError
from loomstat.operators.features import to_standardized_points
from loomstat.plans.configured import analysis
from loomstat.plans.configured.analysis import run_analyses
from loomstat.plans.configured.features import build_features
from loomstat.plans.configured.models import train_classifier
from loomstat.plans.configured.texts import annotate_texts
from loomstat.sources.sinks import sink_parquet
from tests.support import (
    with_read_counter,
    to_sorted_pandas,
    read_report_rows,
    collect_sorted_rows,
    read_pandas_table,
    table,
)


@pytest.fixture
def configured(tmp_path_factory):
    def write_config(**settings):
        config_path = tmp_path_factory.mktemp("settings") / "config.json"
        config_path.write_text(json.dumps(settings, default=str))
        return str(config_path)

    return write_config


def test_analyses_run_on_table_without_id_column(spark, tmp_path, configured):
    rows = [
        (date(2024, 1, 1 + 2 * (n >= 10)), "ab"[n % 2], float(n), 2.0 * n)
        for n in range(20)
    ] + [(None, None, None, 1.0)]
    table("day date, arm string, x double, y double", *rows).write.parquet(
        f"{tmp_path}/in"
    )
    roles = {"time": "day", "group": "arm", "drift_from": "2024-01-02"}
    dataset = {
        "name": "made_up",
        "path": tmp_path / "in",
        "file_type": "parquet",
        **roles,
    }
    metrics_df = run_analyses(
        spark, configured(datasets=[dataset], output_dir=tmp_path)
    )
    assert {(row.metric, row.subject): row.value for row in metrics_df.collect()} == {
        ("daily_mean", "2024-01-01"): 4.5,
        ("daily_mean", "2024-01-02"): None,
        ("daily_mean", "2024-01-03"): 14.5,
        ("drift", "x"): 1,
        ("drift", "y"): 1,
        ("t_statistic", "*"): pytest.approx(
            -1 / np.sqrt(np.var(range(0, 20, 2), ddof=1) / 5)
        ),
        ("p_value", "*"): pytest.approx(0.716, abs=1e-3),
        ("variance_ratio", "1"): pytest.approx(1),
        ("variance_ratio", "2"): pytest.approx(0),
        ("clusters", "*"): 3,
        ("anomalies", "*"): 2,
    }
    output_df, anomalies_df = (
        spark.read.parquet(f"{tmp_path}/made_up/{name}")
        for name in ("rows", "anomalies")
    )
    assert (
        output_df.columns == ["day", "arm", "x", "y", "pc1", "pc2", "cluster"]
        and output_df.count() == 20
    )
    assert collect_sorted_rows(anomalies_df, "x") == [(0,), (19,)]
    assert (
        sum(
            row["value"]
            for row in read_report_rows(tmp_path / "made_up/report")
            if row["metric"] == "cluster_size"
        )
        == 20
    )


def test_analyses_share_table_scans(spark, tmp_path, configured, monkeypatch):
    read_counters = []

    def sink_with_read_counter(df, path):
        stored_df, counter = with_read_counter(sink_parquet(df, path))
        read_counters.append(counter)
        return stored_df

    monkeypatch.setattr(analysis, "sink_parquet", sink_with_read_counter)
    rows = [
        (date(2024, 1, 1 + n % 3), "ab"[n % 2], float(n), float(n % 7))
        for n in range(40)
    ]
    table("day date, arm string, x double, y double", *rows).write.parquet(
        f"{tmp_path}/in"
    )
    roles = {"time": "day", "group": "arm", "drift_from": "2024-01-02"}
    dataset = {"name": "d", "path": tmp_path / "in", "file_type": "parquet", **roles}
    run_analyses(spark, configured(datasets=[dataset], output_dir=tmp_path))
    # Eight scans: scaling, feature vectors, time series, t-test, two drift samples and two output tables.
    assert [counter.value for counter in read_counters] == [8 * 40]


def test_analyses_run_on_table_without_complete_rows(spark, tmp_path, configured):
    table("x double, y double", (None, 1.0)).write.parquet(f"{tmp_path}/in")
    dataset = {"name": "d", "path": tmp_path / "in", "file_type": "parquet"}
    metrics_df = run_analyses(
        spark, configured(datasets=[dataset], output_dir=tmp_path)
    )
    assert collect_sorted_rows(metrics_df.dropna(), "metric", "value") == [
        ("anomalies", 0),
        ("clusters", 0),
    ]
    output_df = spark.read.parquet(f"{tmp_path}/d/rows")
    assert (
        output_df.columns == ["x", "y", "pc1", "pc2", "cluster"] and output_df.isEmpty()
    )


def test_drift_against_second_table_and_config_validation(spark, tmp_path, configured):
    (tmp_path / "old.csv").write_text("x\n1\n2\n3\n4\n")
    (tmp_path / "new.csv").write_text("x\n4\n5\n")
    dataset = {
        "name": "d",
        "path": tmp_path / "old.csv",
        "file_type": "csv",
        "new_path": tmp_path / "new.csv",
    }
    path = configured(
        datasets=[dataset],
        analyses=["drift", "t_test", "time_series"],
        output_dir=tmp_path,
    )
    assert collect_sorted_rows(run_analyses(spark, path)) == [("d", "drift", "x", 0.75)]
    with pytest.raises(StepError, match="d: load.*missing required columns: shift"):
        run_analyses(
            spark,
            configured(datasets=[dataset | {"group": "shift"}], output_dir=tmp_path),
        )
    with pytest.raises(InputError, match="unknown analyses: tarot"):
        run_analyses(
            spark,
            configured(datasets=[dataset], analyses=["tarot"], output_dir=tmp_path),
        )


def test_new_batch_is_transformed_with_saved_fit(spark, tmp_path, configured):
    (tmp_path / "first.csv").write_text(
        "id,x,day,colour,title\n1,1,2024-01-01,red,big shoe\n2,3,2024-03-03,blue,big hat\n"
    )
    (tmp_path / "later.csv").write_text(
        "id,x,day,colour,title\n3,5,2024-02-05,red,hat glove\n4,,,green,\n"
    )
    roles = {
        "numbers": ["x"],
        "times": ["day"],
        "categories": ["colour"],
        "texts": ["title"],
        "scaling": "minmax",
    }
    config = {
        "file_type": "csv",
        "id_columns": ["id"],
        "features": roles,
        "fit_dir": tmp_path / "fit",
    }
    for name in ("first", "later"):
        features_df = build_features(
            spark,
            configured(path=tmp_path / f"{name}.csv", output=tmp_path / name, **config),
        )
    seen = {
        "x": 2,
        "x^2": 3,
        "year": 0,
        "month": 0.5,
        "day": 2,
        "colour=red": 1,
        "day_of_week=0": 1,
        "term=hat": 1,
    }
    defaults = dict.fromkeys(["x", "x^2", "year", "month", "day"], 0)
    assert collect_sorted_rows(features_df) == sorted(
        [(3, *pair) for pair in seen.items()]
        + [(4, *pair) for pair in defaults.items()]
    )


@pytest.mark.parametrize(
    "steps",
    [
        {
            "balance": {"method": "weights"},
            "train": {"folds": 2, "settings": {"regParam": [0.01, 10.0]}},
        },
        {
            "select_features": {"n": 4},
            "reduce_dimensions": {"k": 3},
            "balance": {"method": "undersample"},
            "train": {"model_type": "forest", "folds": 2},
        },
    ],
)
def test_tuned_model_meets_min_recall_for_both_classes(
    spark, medium_dir, tmp_path, configured, steps
):
    source = {"path": f"{medium_dir}/credit_applicants.parquet", "file_type": "parquet"}
    path = configured(
        **source, id_column="obs_id", label="response", steps=steps, output_dir=tmp_path
    )
    scores = to_sorted_pandas(train_classifier(spark, path), "obs_id")
    assert (
        (scores.role == "unlabelled") == scores.response.isna()
    ).all() and scores.probability.between(0, 1).all()
    assert all(
        (rows.role == "train").sum() == np.ceil(4 * len(rows) / 5)
        for _, rows in scores.groupby("response")
    )
    test_set = scores[scores.role == "test"]
    recalls = (
        (test_set.predicted == test_set.response).groupby(test_set.response).mean()
    )
    assert recalls.min() >= 0.7 and scores.cv_score[0] == pytest.approx(
        recalls.mean(), abs=0.08
    )
    metrics = {
        row["label"]: row for row in read_report_rows(tmp_path / "test_measures")
    }
    assert metrics["macro"]["recall"] == pytest.approx(recalls.mean())
    assert sum(
        row["n"] for row in read_report_rows(tmp_path / "test_confusion")
    ) == len(test_set)
    assert (
        max(row["mean_score"] for row in read_report_rows(tmp_path / "trials"))
        == scores.cv_score[0]
    )


def test_annotated_topics_align_with_categories(
    spark, medium_dir, tmp_path, configured
):
    source = {
        "path": f"{medium_dir}/content_catalog.parquet",
        "file_type": "parquet",
        "id_column": "content_id",
    }
    path = configured(
        **source,
        text_column="description",
        lexicon=f"{medium_dir}/lexicon.parquet",
        output_dir=tmp_path,
    )
    items = to_sorted_pandas(annotate_texts(spark, path), "content_id").merge(
        read_pandas_table(medium_dir, "content_catalog"), "right"
    )
    assert (
        items.topic.isna() == (items.n_terms == 0)
    ).all() and items.summary.notna().all()
    assert (
        np.allclose(items.topic_shares.dropna().map(sum), 1)
        and len(read_report_rows(tmp_path / "topics")) == 50
    )
    assert read_report_rows(tmp_path / "mean_polarity") == [
        {"mean_polarity": pytest.approx(items.polarity.mean())}
    ]
    labelled_items = items.dropna(subset=["topic", "category"])
    pair_indices = np.triu_indices(len(labelled_items), 1)
    same_topic, same_category = (
        np.equal.outer(*[labelled_items[name].to_numpy()] * 2)[pair_indices]
        for name in ("topic", "category")
    )
    assert same_topic[same_category].mean() >= 2 * same_topic[~same_category].mean()
