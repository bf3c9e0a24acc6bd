"""Train and tune a classifier on any labelled table, as described in a configuration file::

    path: /lake/applicants
    file_type: parquet
    id_column: obs_id
    label: response
    classes: [0, 1]
    categories: [purpose]
    steps:
      select_features: {n: 8}
      reduce_dimensions: {k: 4}
      balance: {method: undersample}
      train: {model_type: forest, folds: 5, settings: {maxDepth: [4, 8], numTrees: [50]}}
    output_dir: /models/credit-2024-04-01

``features`` defaults to all columns except the ID and label, and ``classes`` to all label values. Non-numeric features
are always categorical. Only the ``train`` step is required; its ``settings`` are MLlib hyperparameters to grid search.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from loomstat.errors import InputError, named_step
from loomstat.functions.columns import column, get_columns_by_kind
from loomstat.functions.hashing import random_key
from loomstat.functions.numbers import zero_if_null
from loomstat.operators.evaluation import (
    classification_report,
    confusion_matrix,
    mean_recall,
)
from loomstat.operators.features import count_rows_by_class
from loomstat.operators.models.pipelines import ClassifierPipeline
from loomstat.operators.models.tuning import build_param_grid, tune_model
from loomstat.operators.sampling import assign_folds, split_stratified
from loomstat.sources.settings import Source, read_settings, validate_choices
from loomstat.sources.sinks import save_reports, sink_parquet
from loomstat.workspace import materialize

STEPS = ("select_features", "reduce_dimensions", "balance", "train")


@dataclass(frozen=True, kw_only=True)
class ModelConfig(Source):
    """Configuration for ``train_classifier``."""

    id_column: str
    label: str
    steps: dict[str, dict]
    output_dir: str
    classes: Sequence = ()
    features: Sequence[str] = ()
    categories: Sequence[str] = ()
    train_share: float = 0.8

    def __post_init__(self):
        validate_choices(self.steps, STEPS, "steps")
        if "train" not in self.steps:
            raise InputError("the step 'train' is required")

    def recipe(self, df: DataFrame) -> ClassifierPipeline:
        """Build the configured classifier pipeline for ``df``."""
        feature_cols = self.features or df.drop(self.id_column, self.label).columns
        numeric_cols = [
            name
            for name in get_columns_by_kind(df, "number", self.categories)
            if name in feature_cols
        ]
        return ClassifierPipeline(
            self.id_column,
            self.label,
            self.classes or list(count_rows_by_class(df, self.label)),
            numeric_cols,
            [name for name in feature_cols if name not in numeric_cols],
            model_type=self.steps["train"].get("model_type", "logistic"),
            balance=self.steps.get("balance", {}).get("method", "none"),
            n_selected=self.steps.get("select_features", {}).get("n"),
            n_components=self.steps.get("reduce_dimensions", {}).get("k"),
        )


def train_classifier(spark: SparkSession, config_path: str) -> DataFrame:
    """Tune the configured model by cross-validated mean recall, save the best model, and score every row with it.

    ``role`` is 'train', 'test' or 'unlabelled', and ``probability`` is the predicted probability of the last class.
    Writes the ``model``, ``scores``, trial results, and test confusion matrix and metrics to the output directory.
    """
    config = read_settings(spark, config_path, ModelConfig)
    source_df = config.load(
        spark, [config.id_column, config.label, *config.features, *config.categories]
    )
    pipeline = config.recipe(source_df)
    label_col = config.label
    output_dir = config.output_dir
    is_labelled = column(label_col).isin(*pipeline.classes).eqNullSafe(True)
    split_df = materialize(
        split_stratified(
            source_df.filter(is_labelled),
            config.id_column,
            label_col,
            config.train_share,
        )
    )
    with named_step("train"):
        train_df = split_df.filter("is_train")
        trials_df, best_params, cv_score = _tune(
            pipeline, train_df, config.steps["train"]
        )
        pipeline.fit(train_df, [best_params])[0].save(f"{output_dir}/model")
    with named_step("score"):
        role = (
            when(col("is_train"), "train")
            .when(~col("is_train"), "test")
            .otherwise("unlabelled")
        )
        all_rows_df = split_df.unionByName(
            source_df.filter(~is_labelled), allowMissingColumns=True
        )
        predictions_df = pipeline.predict(
            PipelineModel.load(f"{output_dir}/model"), all_rows_df
        ).select(
            column(config.id_column),
            column(label_col),
            role.alias("role"),
            zero_if_null(get("probabilities", len(pipeline.classes) - 1)).alias(
                "probability"
            ),
            col("predicted").cast(source_df.schema[label_col].dataType),
            lit(cv_score).cast("double").alias("cv_score"),
        )
        scores_df = sink_parquet(predictions_df, f"{output_dir}/scores")
    test_df = scores_df.filter("role = 'test'")
    save_reports(
        output_dir,
        trials=trials_df,
        test_confusion=confusion_matrix(test_df, label_col, "predicted"),
        test_measures=classification_report(test_df, label_col, "predicted"),
    )
    return scores_df


def _tune(
    pipeline: ClassifierPipeline, train_df: DataFrame, train_config: dict
) -> tuple[DataFrame, dict, float | None]:
    """Run a grid search and return the scores per trial and fold, the best hyperparameters and their mean score."""

    def train_and_predict(
        fold_train_df: DataFrame, validation_df: DataFrame, trials: Sequence[dict]
    ) -> DataFrame:
        models = enumerate(pipeline.fit(fold_train_df, trials), start=1)
        return reduce(
            DataFrame.union,
            (
                pipeline.predict(m, validation_df).withColumn("trial", lit(n))
                for n, m in models
            ),
        )

    n_folds = train_config.get("folds", 5)
    param_grid = build_param_grid(train_config.get("settings", {}))
    sort_keys = [
        random_key(pipeline.id_column, seed="folds"),
        column(pipeline.id_column),
    ]
    folds_df = materialize(assign_folds(train_df, sort_keys, pipeline.label, n_folds))
    metric = mean_recall(pipeline.label, "predicted", pipeline.classes)
    scores_df = materialize(
        tune_model(folds_df, n_folds, train_and_predict, metric, param_grid)
    )
    best = scores_df.filter("is_best").first()
    return (
        (scores_df, param_grid[best.trial - 1], best.mean_score)
        if best
        else (scores_df, param_grid[0], None)
    )
