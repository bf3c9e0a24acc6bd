"""Credit scoring and decision threshold selection."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, struct, when

from loomstat.operators import evaluation
from loomstat.operators.cleaning import drop_missing
from loomstat.operators.frequencies import melt
from loomstat.operators.models.regression import LogisticFit, fit_logistic_glms
from loomstat.operators.models.tabular import TrainingTable
from loomstat.operators.models.trees import decision_tree
from loomstat.parallel import run_concurrently
from loomstat.plans.credit.applicants import (
    CORE_NUMBERS,
    ID,
    LABEL,
    filter_valid_responses,
    is_good,
    read_applicants,
)
from loomstat.sizing import create_literal_df
from loomstat.sources.files import read_table
from loomstat.sources.sinks import save_reports
from loomstat.workspace import materialize

LOGISTIC_MODELS = {"single": ("duration",), "full": CORE_NUMBERS}
DEFAULT_CUTOFF = 0.7


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the bureau score, with its AUC and optimal cutoff."""
    return evaluation.roc_curve(
        filter_valid_responses(read_applicants(spark, data_dir)),
        is_good(),
        "bureau_score",
    )


def cost_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the misclassification cost at each bureau score threshold.

    Accepting a bad risk costs four times as much as rejecting a good one.
    """
    return evaluation.cost_threshold_sweep(
        filter_valid_responses(read_applicants(spark, data_dir)),
        is_good(),
        "bureau_score",
    )


def binary_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three simple acceptance rules that serve as baselines for fitted models."""
    applicants_df = drop_missing(
        filter_valid_responses(read_applicants(spark, data_dir)),
        ["bureau_score", "chk_acct"],
    )
    score = col("bureau_score")
    rules = {
        "account": col("chk_acct") >= 2,
        "bureau": score > 0.5,
        "bureau_strict": score > DEFAULT_CUTOFF,
    }
    metrics_df = evaluation.binary_diagnostics(applicants_df, is_good(), rules)
    return evaluation.compare_models(metrics_df, col("tp") + col("tn"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the single-predictor and full logistic regression models."""
    return _build_coefficient_table(
        spark, fit_logistic_models(_read_complete_applicants(spark, data_dir))
    )


def applicant_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled applicants with both logistic models.

    A model's probability is null if any of its features is listed in the applicant's ``missing_inputs``.
    """
    models = fit_logistic_models(_read_complete_applicants(spark, data_dir))
    unlabelled_df = read_table(spark, data_dir, "credit_applicants").filter(
        col(LABEL).isNull()
    )
    missing_inputs = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in CORE_NUMBERS)
    ).alias("missing_inputs")
    return unlabelled_df.select(
        ID,
        *(
            model.probability().alias(f"{name}_probability")
            for name, model in models.items()
        ),
        missing_inputs,
    )


def logistic_cutoff_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each logistic model's cutoff by ROC curve and by misclassification cost.

    Also reports the coefficients, the cost at every cutoff, and a decision tree's metrics for comparison.
    """
    applicants_df = _read_complete_applicants(spark, data_dir)
    models, tree = run_concurrently(
        spark,
        [
            partial(fit_logistic_models, applicants_df),
            lambda: decision_tree(
                TrainingTable.prepare(applicants_df, LABEL, CORE_NUMBERS)
            ),
        ],
    )
    scored_df = tree.table.inputs.encode(applicants_df).withColumns(
        {name: model.probability() for name, model in models.items()}
    )
    long_scores_df = melt(scored_df, [LABEL], list(models), "double", "model")
    decisions = {name: col(name) > DEFAULT_CUTOFF for name in models} | {
        "tree": tree.prediction() == 1
    }
    roc_df, costs_df, metrics_df = run_concurrently(
        spark,
        [
            lambda: evaluation.roc_curve(long_scores_df, is_good(), "value", ["model"]),
            lambda: materialize(
                evaluation.cost_threshold_sweep(
                    long_scores_df, is_good(), "value", by=["model"]
                )
            ),
            lambda: materialize(
                evaluation.binary_diagnostics(scored_df, is_good(), decisions)
            ),
        ],
    )
    save_reports(
        output_dir,
        coefficients=_build_coefficient_table(spark, models),
        cutoff_costs=costs_df,
        model_measures=metrics_df,
    )
    min_cost_df = costs_df.filter("is_best").select(
        "model",
        col("cost").cast("double").alias("min_cost"),
        (col("threshold_percent") / 100).alias("cost_cutoff"),
    )
    sample_sizes_df = create_literal_df(
        spark, [(name, tree.table.n_rows) for name in models], "model string, n bigint"
    )
    return (
        sample_sizes_df.join(
            roc_df.groupBy("model").agg(*_best_cutoff_aggregates()), "model", "left"
        )
        .join(
            metrics_df.select("model", "accuracy", "sensitivity", "specificity"),
            "model",
            "left",
        )
        .join(min_cost_df, "model", "left")
    )


def fit_logistic_models(applicants: DataFrame) -> dict[str, LogisticFit]:
    """Fit the 'single' and 'full' logistic models, each of which can predict probabilities for new rows."""
    return fit_logistic_glms(applicants, LABEL, LOGISTIC_MODELS)


def _read_complete_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(
        filter_valid_responses(read_applicants(spark, data_dir)), CORE_NUMBERS
    )


def _build_coefficient_table(
    spark: SparkSession, models: dict[str, LogisticFit]
) -> DataFrame:
    coefficient_dfs = (
        model.coefficients(spark).select(lit(name).alias("model"), "*")
        for name, model in models.items()
    )
    return reduce(DataFrame.union, coefficient_dfs)


def _best_cutoff_aggregates() -> list[Column]:
    youden = col("tpr") - col("fpr")
    sort_key = struct(col("cutoff").isNotNull(), "is_best", youden, -col("score"))
    return [
        F.max("auc").alias("auc"),
        F.max(youden).alias("youden"),
        max_by("cutoff", sort_key).alias("best_cutoff"),
    ]
