"""Tests for neural networks, image jobs, and hooks for user-supplied models."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, sin, when

from loomstat.operators import hooks
from loomstat.operators.batches import to_matrix
from loomstat.operators.models import perceptron
from loomstat.plans.images import classifiers
from loomstat.plans.language.corpus import sentence_translation
from loomstat.plans.usage.activity import build_user_baskets
from tests.support import (
    to_sorted_pandas,
    read_report_rows,
    collect_sorted_rows,
    read_pandas_table,
    session_settings,
    table,
)


def test_perceptron_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(6, 4)), np.arange(6) % 3
    weights = [rng.normal(size=shape) for shape in [(4, 5), 5, (5, 3), 3]]
    for index, gradient in enumerate(perceptron.perceptron_gradients(weights, x, y)[1]):
        delta = 1e-6 * rng.normal(size=weights[index].shape)
        perturbed = (
            [*weights[:index], weights[index] + sign * delta, *weights[index + 1 :]]
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            perceptron.perceptron_gradients(params, x, y)[0] for params in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_training_is_independent_of_partition_count(spark, monkeypatch):
    x = array(*(sin(col("id") * frequency) for frequency in (1.0, 2.3)))
    train_df = spark.range(3000).select(x.alias("x"), (x[0] * x[1] > 0).alias("y"))
    losses = []
    for n_partitions in (2, 24):
        monkeypatch.setattr(
            perceptron,
            "spread",
            lambda df, n_partitions=n_partitions: df.repartition(n_partitions),
        )
        losses.append(
            perceptron.fit_mlp_classifier(
                train_df, "x", "y", 2, n_hidden=16, rounds=8
            ).losses
        )
    assert (
        losses[0] == pytest.approx(losses[1], rel=1e-8)
        and losses[0][-1] < losses[0][0] / 2
    )


@pytest.mark.parametrize(
    ("job", "least"),
    [(classifiers.image_linear_probe, 0.85), (classifiers.image_mlp_classifier, 0.75)],
)
def test_image_classifier_accuracy_on_held_out_images(
    spark, medium_dir, tmp_path, job, least
):
    predictions = to_sorted_pandas(
        job(spark, medium_dir, str(tmp_path)), "image_id"
    ).dropna()
    accuracy = (predictions.predicted == predictions.class_label).mean()
    assert accuracy >= least and predictions.confidence.between(0.1, 1).all()
    assert read_report_rows(tmp_path / "test_measures")[0]["accuracy"] == pytest.approx(
        accuracy
    )


def test_custom_model_embeds_every_valid_image(spark, small_dir):
    embedded = classifiers.image_feature_extraction(
        spark, small_dir, lambda: lambda pixels: to_matrix(pixels)[:, :512]
    )
    images = to_sorted_pandas(embedded, "image_id").merge(
        read_pandas_table(small_dir, "glyph_images")
    )
    valid_images = images[images.error.isna()]
    assert len(valid_images) and (images.embedding.isna() == images.error.notna()).all()
    assert (
        np.stack(valid_images.embedding) == np.stack(valid_images.pixels)[:, :512]
    ).all()


def test_custom_model_translates_every_sentence(spark, small_dir):
    translated = sentence_translation(
        spark, small_dir, lambda: lambda texts: [text.as_py().upper() for text in texts]
    )
    result = to_sorted_pandas(translated, "sentence_id").merge(
        read_pandas_table(small_dir, "voted_sentences")
    )
    assert (
        result.translation.str.split().tolist()
        == result.sentence.fillna("").str.upper().str.split().tolist()
    )


def test_batch_inference_isolates_row_failures():
    def reciprocal(values):
        return [1 / value for value in values.to_pylist()]

    df = table("id int, x int", *enumerate([1, 2, 0, None, 4, 0, 5])).coalesce(1)
    error = "ZeroDivisionError: division by zero"
    expected = list(
        zip(
            range(7),
            [1, 0.5, None, None, 0.25, None, 0.2],
            [None, None, error, None, None, error, None],
        )
    )
    for batch_size in (1, 4, 100):
        assert (
            collect_sorted_rows(
                hooks.batch_inference(
                    df, "x", lambda: reciprocal, "y", "double", batch_size
                )
            )
            == expected
        )


def test_batch_inference_records_error_when_model_returns_too_few_results():
    result_df = hooks.batch_inference(
        table("id int, x int", (1, 1)), "x", lambda: lambda values: [], "y", "double"
    )
    assert result_df.first().error is not None


def test_map_column():
    mapped_df = hooks.map_column(
        table("word string", "Straße", None),
        "word",
        lambda words: words.str.casefold(),
        "folded",
        "string",
    )
    assert collect_sorted_rows(mapped_df) == [(None, None), ("Straße", "strasse")]


def test_custom_function_receives_all_rows_per_user_including_hot_key(
    spark, small_dir, tmp_path
):
    def sum_latency(batches):
        partials = [
            (batch["user_id"][0].as_py(), batch["latency_s"].to_pandas().sum())
            for batch in batches
        ]
        yield {
            "user_id": partials[0][0],
            "latency": sum(entry[1] for entry in partials),
            "n_batches": len(partials),
        }

    events_df = spark.read.parquet(f"{small_dir}/interactions.parquet")
    skewed_df = events_df.withColumn(
        "user_id", when(col("interaction_id") % 3 == 0, -1).otherwise(col("user_id"))
    )
    skewed_df.write.parquet(f"{tmp_path}/interactions.parquet")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4096"}
    ):
        schema = "user_id bigint, latency double, n_batches int"
        totals = to_sorted_pandas(
            build_user_baskets(spark, str(tmp_path), sum_latency, schema), "user_id"
        )
    valid_events = read_pandas_table(str(tmp_path), "interactions").dropna(
        subset=["user_id", "content_id"]
    )
    assert (
        np.allclose(totals.latency, valid_events.groupby("user_id").latency_s.sum())
        and totals.n_batches[0] > 1
    )
