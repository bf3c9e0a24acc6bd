"""Tests for genotype validation and scoring on worked examples. All input lines are synthetic."""

import pandas as pd

from loomstat.operators import genotypes
from loomstat.plans.genotypes.cohort import (
    genotype_trait_report,
    genotype_validation_report,
    load_genotype_files,
    trait_findings,
)
from loomstat.session import create_session_with_defaults
from tests.support import read_report_rows, collect_sorted_rows, session_settings, table

MARKER_SCHEMA = "marker_id int, category string, trait string, rsid string, allele string, weight double"


def test_every_data_line_is_loaded_or_quarantined(spark, tmp_path):
    lines = [
        "# comment",
        " \t",
        *(
            f"rs1\t1\t5\t{genotype}"
            for genotype in ("AG", "--", "DI", " ag\r", "ID", "AGT")
        ),
        "rs1\t23\t0\tZ",
        "rs1",
    ]
    (tmp_path / "sample_4.txt").write_text("\n".join(lines))
    calls_df = load_genotype_files(spark, f"{tmp_path}/sample_4.txt", f"{tmp_path}/out")
    assert collect_sorted_rows(calls_df) == [
        (4, "rs1", "1", 5, genotype) for genotype in ("--", "AG", "AG", "DI")
    ]
    assert sorted(pd.read_parquet(tmp_path / "out/status=quarantined").reason) == [
        "chromosome",
        "fields",
        "genotype",
        "genotype",
    ]


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    contents = [
        "",
        "\n# only a comment\n",
        *["rs1\t1\t5\tAG\nrs1\t1\t5\tAG\nrs2\t1"] * 118,
    ]
    for sample, content in enumerate(contents):
        (tmp_path / f"raw/sample_id={sample}").mkdir(parents=True)
        (tmp_path / f"raw/sample_id={sample}/calls.txt").write_text(content)
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        calls_df = load_genotype_files(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_rows(calls_df) == [
        (sample, "rs1", "1", 5, "AG") for sample in range(2, 120) for _ in range(2)
    ]
    assert sorted(
        pd.read_parquet(tmp_path / "out/status=quarantined").sample_id
    ) == list(range(2, 120))
    assert spark.conf.getAll == original_conf and calls_df.sparkSession is spark
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("small files")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) < 30


def test_caller_settings_override_job_defaults(spark):
    overrides = {
        "spark.sql.files.openCostInBytes": "1m",
        "fs.example.endpoint": "nearby",
    }
    defaults = {
        "spark.sql.files.openCostInBytes": "2m",
        "spark.sql.maxConcurrentOutputFileWriters": "3",
    }
    with session_settings(spark, overrides):
        assert (
            create_session_with_defaults(spark, defaults).conf.getAll.items()
            >= (defaults | overrides).items()
        )


def test_trait_scores_match_worked_example(either_size):
    markers_df = table(
        MARKER_SCHEMA, (1, "c", "t", "rs1", "A", 1.0), (2, "c", "t", "rs2", "T", 0.8)
    )
    calls = [
        (1, 1, "rs1", "AA"),
        (1, 2, "rs2", "CC"),
        (2, 1, "rs2", "--"),
        (2, 2, "rs2", "TT"),
        (2, 3, "rs1", "AA"),
    ]
    scores_df = genotypes.trait_scores(
        table("sample_id int", 1, 2, 3),
        table("sample_id int, line_no int, rsid string, genotype string", *calls),
        markers_df,
    )
    assert collect_sorted_rows(scores_df.drop("category", "trait")) == [
        (1, 2, 0.5, "Moderate Risk", "High", ["rs1:AA:2", "rs2:CC:0"]),
        (2, 1, 0.5, "Moderate Risk", "Moderate", ["rs1:AA:2"]),
        (3, 0, 0, "Unknown", "Low", []),
    ]


def test_trait_report_has_one_record_per_sample(spark, small_dir, tmp_path):
    scores_df = genotype_trait_report(spark, small_dir, str(tmp_path))
    records = read_report_rows(tmp_path / "samples")
    validation = genotype_validation_report(spark, small_dir).collect()
    assert {record["sample_id"]: record["n_variants"] for record in records} == {
        row.sample_id: row.n_lines - row.n_invalid for row in validation
    }
    assert sum(
        len(record["traits"]) for record in records
    ) == scores_df.count() and all(record["findings"] for record in records)
    assert len(read_report_rows(tmp_path / "quarantine")) == sum(
        row.n_invalid for row in validation
    )


def test_trait_findings_apply_custom_rules(spark, small_dir):
    marker = (
        spark.read.parquet(f"{small_dir}/marker_panel.parquet")
        .where("panel = 'trait'")
        .first()
    )
    rules_df = table(
        genotypes.RULE_SCHEMA,
        (marker.category, marker.trait, "always", ">=", 0.0, None),
        (marker.category, marker.trait, "never", ">", None, marker.trait),
    )
    assert collect_sorted_rows(
        trait_findings(spark, small_dir, rules_df).select("trait", "finding").distinct()
    ) == [(marker.trait, "always")]
