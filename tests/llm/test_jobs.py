"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import hashlib
import inspect
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from loomstat.catalog import get_module_jobs
from loomstat.llm import jobs
from tests.llm import test_quality, test_repeats
from tests.llm.corpora import (
    conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_jobs_concurrently,
    run_sql,
    read_pandas_table,
    get_sql_path,
    table,
)

JOBS = {
    name: job
    for name, job in get_module_jobs(jobs).items()
    if "data_dir" in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def outcomes(spark, medium_dir):
    return run_jobs_concurrently(spark, JOBS, medium_dir)


@pytest.fixture(scope="module")
def docs(medium_dir):
    return read_pandas_table(medium_dir, "documents").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks before each checkpoint."""
    df_class = type(spark.range(0))
    spark_env = spark._jsc.sc().env()
    checkpoint = df_class.checkpoint

    def checkpoint_after_executor_loss(df):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in spark._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist()
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_after_executor_loss)


def get_job_result(outcomes, name):
    return (
        outcomes[name].result()[0].to_pandas().sort_values("doc_id", ignore_index=True)
    )


@pytest.mark.parametrize("name", JOBS)
def test_every_document_has_one_row(name, outcomes, docs):
    assert get_job_result(outcomes, name).doc_id.equals(docs.doc_id)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_sql_path(job).exists()]
)
def test_jobs_match_reference_sql(name, outcomes, medium_dir):
    assert_same_rows(
        outcomes[name].result()[0],
        run_sql(get_sql_path(JOBS[name]).read_text(), medium_dir),
    )


def test_repeated_passages_match_brute_force(outcomes, docs):
    reference_rows = test_repeats.brute_force_repeats(docs.text, 200)
    expected = [
        [
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        for _, spans, kept_bytes in reference_rows
    ]
    assert (
        get_job_result(outcomes, "repeated_passages")[
            ["n_removed", "n_spans", "kept_sha256"]
        ].values.tolist()
        == expected
    )


def test_quality_verdicts_match_reference_metrics_and_labels(
    outcomes, docs, medium_dir
):
    verdicts = get_job_result(outcomes, "quality_verdicts")
    expected_metrics = np.delete(
        [test_quality.by_counting(text) for text in docs.text], 3, axis=1
    )
    assert (verdicts.iloc[:, 1:6].values == expected_metrics).all() and not (
        verdicts.kept & verdicts.base_failed
    ).any()
    labelled = verdicts[~verdicts.base_failed].merge(
        read_pandas_table(medium_dir, "labels")
    )
    assert (
        labelled[labelled.quality == 1].kept.mean() > 0.95
        and labelled[labelled.quality == 0].kept.mean() < 0.05
    )


def test_source_mix_matches_weights(outcomes):
    by_source = get_job_result(outcomes, "source_mix").groupby("source")
    size = by_source["size"].sum()
    target = by_source.target.first()
    target_per_weight = target / np.resize(jobs.SOURCE_WEIGHTS, len(target))
    assert (
        target.sum() == pytest.approx(1.5 * size.sum()) and (target <= 2 * size).all()
    )
    assert np.allclose(target_per_weight[target < 2 * size], target_per_weight.max())
    assert ((by_source.taken.sum() - target).abs() <= by_source["size"].max() / 2).all()


def test_token_counts_match_sentencepiece(outcomes, docs):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    assert get_job_result(outcomes, "token_counts").n_tokens.tolist() == list(
        map(len, tokenizer.encode(docs.text.tolist()))
    )


def test_every_licence_line_is_recognised(outcomes, docs):
    expected_counts = docs.text.map(
        lambda text: len(
            set(re.findall("MIT Lic|Apache Lic|GNU Gen|CC BY|All rights", text))
        )
    )
    assert (
        expected_counts.any()
        and (
            get_job_result(outcomes, "license_scan").licenses.map(len)
            == expected_counts
        ).all()
    )


def test_predicts_language_of_held_out_documents(outcomes, docs):
    predictions = get_job_result(outcomes, "language_predictions")
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.doc_id
    ]
    assert (predictions.lang_pred == docs.lang)[
        predictions.held_out
    ].mean() > 0.97 and predictions.score.between(0, 1).all()


def test_empty_tables_give_empty_results(spark, empty_dir):
    futures = run_jobs_concurrently(
        spark, {"pipeline": corpus_pipeline.run} | JOBS, empty_dir
    )
    assert {
        name: future.result()[0].num_rows for name, future in futures.items()
    } == dict.fromkeys(futures, 0)


def test_pipeline_applies_every_stage(spark, tmp_path, losing_executors):
    clean, original, first, second, passage, benchmark_text = (
        random_text(seed, 120) for seed in "abcdef"
    )
    texts = [
        clean,
        original,
        f"{original} again",
        original,
        f"{first}.{passage}",
        f"{passage},{second}",
        "short",
        None,
    ]
    texts.append(f"{random_text('g', 80)} {benchmark_text[:150]}")
    rows = [(n, text, "en", None, len(text or "")) for n, text in enumerate(texts)]
    docs = table(
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        *rows,
        rows[0],
    )
    add_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    table("doc_id bigint, quality int", (0, 1)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table("item_id bigint, text string", (0, benchmark_text)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_texts = {0: clean, 1: original, 4: f"{first}.", 5: f",{second}"}
    assert collect_sorted_rows(
        mixed_df.where("copy_no = 1"), "doc_id", "text", "n_chars"
    ) == [(*row, len(row[1])) for row in expected_texts.items()]
    assert mixed_df.count() == 6 and conflicting_columns_preserved(mixed_df)
