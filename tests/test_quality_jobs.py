"""Tests for data quality reports and config-driven pipelines, using small synthetic files."""

import json

import pytest
import yaml
from pyspark.sql.functions import desc

from loomstat.cli import main
from loomstat.errors import InputError, StepError
from loomstat.plans.quality.listings import load_listings
from loomstat.plans.quality.processing import run_processing
from tests.support import collect_sorted_rows

SOURCE_CSV = """id,x,kind,day
1,1,a,2024-01-01
2,1,a,2024-01-01
3,3,,2024-01-02
4,,b,2024-01-03
5,5,a,2024-01-04
6,900,b,2024-01-07
"""


@pytest.fixture
def configure(tmp_path):
    (tmp_path / "source.csv").write_text(SOURCE_CSV)

    def write_config(*steps, **overrides):
        paths = {
            "source": f"{tmp_path}/source.csv",
            "work_dir": f"{tmp_path}/work",
            "output": f"{tmp_path}/output",
        }
        config = {
            **paths,
            "file_type": "csv",
            "id_column": "id",
            "steps": ["load", *steps, "write"],
            **overrides,
        }
        (tmp_path / "run.yaml").write_text(yaml.safe_dump(config))
        return f"{tmp_path}/run.yaml"

    return write_config


def test_failed_run_resumes_without_rerunning_completed_steps(
    spark, configure, tmp_path
):
    calls = []

    def flaky_step(df, id_column, name):
        calls.append(name)
        if calls == ["early", "late"]:
            raise OSError("power cut")
        return df

    config_path = configure(
        {"note": {"name": "early"}},
        "dedupe",
        "impute",
        {"note": {"name": "late"}},
        "clip",
        "scale",
    )
    with pytest.raises(StepError, match="step 'note' failed: power cut"):
        run_processing(spark, config_path, {"note": flaky_step})
    resumed, rerun = (
        collect_sorted_rows(
            run_processing(spark, config_path, {"note": flaky_step}).drop("day")
        )
        for _ in range(2)
    )
    assert (
        calls == ["early", "late", "late"]
        and len(list((tmp_path / "output").iterdir())) == 1
    )
    assert (
        resumed
        == rerun
        == [
            (1, 2, 0, "a"),
            (3, 1, 2 / 7, "a"),
            (4, 1, 3 / 7, "b"),
            (5, 1, 4 / 7, "a"),
            (6, 1, 1, "b"),
        ]
    )
    report = json.loads(next(tmp_path.glob("work/*-write-*/*/report.json")).read_text())
    assert (
        report["n_rows"],
        len(report["finished_steps"]),
        report["statistics"][0]["max_value"],
    ) == (5, 8, 1)


def test_preprocessing_steps_and_configured_plugin(spark, configure):
    steps = [
        *("drop_missing", "drop_outliers", "interactions", "encode"),
        {"time_features": {"column": "day"}},
        {"oversample": {"label": "x"}},
        {"split": {"train_share": 1.0}},
    ]
    result_df = run_processing(
        spark,
        configure(
            *steps, plugins={"split": "loomstat.operators.sampling:split_random"}
        ),
    )
    assert collect_sorted_rows(
        result_df, "id", "x_x", "kind_code", "day_day_of_week", "is_train"
    ) == [
        (1, 1, 0, 0, True),
        (2, 1, 0, 0, True),
        *[(5, 25, 0, 3, True)] * 2,
    ]


def test_feature_extraction_selection_and_reduction_steps(spark, configure):
    steps = [
        {"text_features": {"column": "kind"}},
        "interactions",
        {"select_features": {"label": "kind", "n": 2}},
        {"reduce_dimensions": {"k": 1}},
    ]
    result_df = run_processing(spark, configure(*steps))
    assert (
        result_df.columns == ["id", "kind", "day", "kind_summary", "pc1"]
        and result_df.count() == 6
    )
    assert result_df.orderBy(desc("pc1")).first().id == 6 and collect_sorted_rows(
        result_df.filter("pc1 IS NULL"), "id"
    ) == [(4,)]


def test_invalid_configs_fail_fast(spark, configure, tmp_path):
    with pytest.raises(InputError, match="unknown steps: polish"):
        run_processing(spark, configure("polish"))
    with pytest.raises(InputError, match="colour"):
        run_processing(spark, configure(colour="red"))
    with pytest.raises(
        StepError, match="step 'load' failed: missing required columns: price"
    ):
        run_processing(spark, configure("dedupe", required_columns=["x", "price"]))
    assert not (tmp_path / "work").exists()


def test_load_listings_raises_on_missing_columns(spark, tmp_path):
    (tmp_path / "listings.csv").write_text("listing_id,crawl\n1,1\n")
    with pytest.raises(InputError, match="product_name, main_category"):
        load_listings(spark, f"{tmp_path}/listings.csv", f"{tmp_path}/typed")


def test_cli_runs_jobs_and_reports_errors(spark, small_dir, tmp_path):
    main(
        [
            "most_active_users",
            small_dir,
            "--as-of",
            "2024-02-01",
            "--save",
            f"{tmp_path}/users",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/users").filter("is_top").count() == 1
    with pytest.raises(SystemExit, match="no input found"):
        main(["load_listings", f"{tmp_path}/absent", f"{tmp_path}/typed"])
