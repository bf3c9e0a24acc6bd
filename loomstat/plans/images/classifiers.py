"""Training, evaluation and batch inference for image classifiers."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from loomstat.functions.arrays import argmax, normalize_array, softmax
from loomstat.functions.numbers import zero_if_null
from loomstat.operators import hooks
from loomstat.operators.batches import to_matrix
from loomstat.operators.evaluation import accuracy, log_loss, prediction_examples
from loomstat.operators.features import class_index
from loomstat.operators.models.perceptron import fit_mlp_classifier
from loomstat.operators.models.softmax import (
    fit_nearest_centroid,
    fit_softmax_regression,
)
from loomstat.parallel import spread
from loomstat.plans.images.glyphs import (
    ID,
    LABEL,
    N_CLASSES,
    N_FEATURES,
    N_PIXELS,
    WHITE,
    has_all_pixels,
    read_images_with_features,
)
from loomstat.sizing import create_literal_df
from loomstat.sources.files import read_table
from loomstat.sources.sinks import save_reports
from loomstat.workspace import materialize

PENALTY = 0.01


def image_linear_probe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test images with a linear probe to evaluate the quality of their frozen features.

    Reports include test accuracy and correctly and incorrectly classified examples for each class.
    """
    images = read_images_with_features(spark, data_dir)
    model = fit_softmax_regression(images.filter("NOT is_test"), LABEL, N_FEATURES)
    predictions = materialize(
        _verdicts(model.predict(spread(images.filter("is_test"))))
    )
    save_reports(
        output_dir,
        test_measures=predictions.agg(accuracy(LABEL, "predicted").alias("accuracy")),
        examples=prediction_examples(predictions, LABEL, "predicted", ID),
    )
    return predictions


def image_mlp_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test images with a small MLP trained on pixels, and report its losses and accuracy."""
    images = read_table(spark, data_dir, "glyph_images")
    model = fit_mlp_classifier(
        images.filter(~col("is_test") & has_all_pixels()),
        "pixels",
        LABEL,
        N_PIXELS,
        scale=WHITE,
    )
    test = spread(images).filter(col("is_test") & has_all_pixels())
    scored = materialize(model.predict(test, "pixels").drop("pixels", "features"))
    true_class_prob = when(
        col(LABEL).isNotNull(),
        zero_if_null(get("probabilities", class_index(LABEL, model.classes))),
    )
    save_reports(
        output_dir,
        training_loss=create_literal_df(
            spark, enumerate(model.losses, start=1), "round int, loss double"
        ),
        test_measures=scored.agg(
            log_loss(true_class_prob).alias("loss"),
            accuracy(LABEL, "predicted").alias("accuracy"),
        ),
    )
    return _verdicts(scored)


def softmax_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized test cross-entropy of the nearest-centroid baseline for trained linear models."""
    images = read_images_with_features(spark, data_dir).filter(col(LABEL).isNotNull())
    model = fit_nearest_centroid(images.filter("NOT is_test"), LABEL, N_FEATURES)
    l1, l2 = model.penalties(PENALTY, PENALTY)
    metrics = model.with_probabilities(spread(images.filter("is_test"))).agg(
        count("*").alias("n_test"),
        log_loss(model.probability_of(LABEL)).alias("cross_entropy"),
    )
    return metrics.withColumns(
        {
            "l1_penalty": lit(l1),
            "l2_penalty": lit(l2),
            "loss": col("cross_entropy") + l1 + l2,
        }
    )


def normalized_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete images with pixels normalized to [-1, 1], as training input for other frameworks."""
    valid_images = spread(read_table(spark, data_dir, "glyph_images")).filter(
        has_all_pixels()
    )
    inputs = normalize_array("pixels", WHITE, 0.5, 0.5).cast("array<float>")
    return valid_images.select(ID, "is_test", LABEL, inputs.alias("inputs"))


def stripe_model(images: np.ndarray) -> np.ndarray:
    """Compute dummy logits for deployment smoke tests: logit k is the mean of every tenth value from index k."""
    return np.stack(
        [images[:, k::N_CLASSES].mean(axis=1) for k in range(N_CLASSES)], axis=1
    )


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    model: Callable[[np.ndarray], np.ndarray] = stripe_model,
) -> DataFrame:
    """Score every image with ``model``, which maps a matrix of pixels in [-1, 1] to a matrix of logits.

    Missing or malformed images and model failures are recorded in the ``error`` column and do not fail the job.
    """

    def normalize_and_predict(pixels) -> np.ndarray:
        return model((to_matrix(pixels) / WHITE - 0.5) / 0.5)

    images = read_table(spark, data_dir, "glyph_images")
    scored = _run_inference(
        images, lambda: normalize_and_predict, "logits", "array<double>"
    )
    return scored.select(
        ID,
        argmax("logits").alias("predicted"),
        softmax("logits").alias("probabilities"),
        "error",
    )


def image_feature_extraction(
    spark: SparkSession, data_dir: str, load_model: Callable[[], hooks.Model]
) -> DataFrame:
    """Extract an ``embedding`` per image with a user-supplied pretrained network, for linear models and search."""
    return _run_inference(
        read_table(spark, data_dir, "glyph_images"),
        load_model,
        "embedding",
        "array<float>",
    )


def _run_inference(
    images: DataFrame,
    load_model: Callable[[], hooks.Model],
    output_col: str,
    dtype: str,
) -> DataFrame:
    validation_error = when(col("pixels").isNull(), "missing").when(
        ~has_all_pixels(), "bad_shape"
    )
    validated = spread(images).select(ID, "pixels", validation_error.alias("defect"))
    model_inputs = validated.withColumn(
        "pixels", when(col("defect").isNull(), col("pixels"))
    )
    results = hooks.batch_inference(
        model_inputs, "pixels", load_model, output_col, dtype
    )
    return results.select(ID, output_col, coalesce("defect", "error").alias("error"))


def _verdicts(scored: DataFrame) -> DataFrame:
    return scored.select(ID, LABEL, col("predicted").cast("int"), "confidence")
