"""Model-agnostic evaluation metrics for predictions, scores and search results.

Most functions accept ``by`` to evaluate several models in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    posexplode,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from loomstat.functions.arrays import array_sum
from loomstat.functions.columns import ColumnLike, column
from loomstat.functions.numbers import is_finite, zero_if_null, ratio_or_zero
from loomstat.operators.joins import with_group_aggregates
from loomstat.operators.ordering import running_total, top_k_per_group

_LOG_EPSILON = 1e-15
_METRICS = ("precision", "recall", "f1")


def confusion_matrix(
    df: DataFrame, label: ColumnLike, prediction: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per ``actual`` and ``predicted`` class, ignoring rows missing either."""
    pairs = df.select(
        *by, column(label).alias("actual"), column(prediction).alias("predicted")
    )
    return (
        pairs.dropna(subset=["actual", "predicted"])
        .groupBy(*pairs.columns)
        .agg(count("*").alias("n"))
    )


def classification_report(
    df: DataFrame, label: ColumnLike, prediction: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class support, precision, recall and F1, their 'macro' and 'weighted' averages, and accuracy.

    ``predicted_as`` is the class's row of the confusion matrix, in ascending class order.
    """
    class_metrics = _per_class_metrics(confusion_matrix(df, label, prediction, by), by)

    def build_report_row(
        name: Column, weight: Column, predicted_as: Column | None = None
    ) -> Column:
        counts = lit(predicted_as).cast("array<bigint>")
        return struct(
            name.alias("label"),
            weight.cast("bigint").alias("weight"),
            counts.alias("predicted_as"),
        )

    report_rows = array(
        build_report_row(col("class").cast("string"), lit(1), col("counts")),
        build_report_row(lit("macro"), lit(1)),
        build_report_row(lit("weighted"), col("support")),
    )
    weighted_means = [
        (F.sum(col(name) * col("weight")) / F.sum("weight")).alias(name)
        for name in _METRICS
    ]
    return (
        class_metrics.select("*", inline(report_rows))
        .groupBy(*by, "label", "predicted_as", "accuracy")
        .agg(F.sum("support").alias("support"), *weighted_means)
        .select(*by, "label", "support", *_METRICS, "predicted_as", "accuracy")
    )


def _per_class_metrics(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    exploded_df = confusion_df.select(
        "*", posexplode(array("actual", "predicted")).alias("side", "class")
    )
    is_actual, n = col("side") == 0, col("n")
    class_counts = exploded_df.groupBy(*by, "class").agg(
        zero_if_null(F.sum(when(is_actual, n))).alias("support"),
        zero_if_null(F.sum(when(~is_actual, n))).alias("claimed"),
        zero_if_null(
            F.sum(when(is_actual & (col("actual") == col("predicted")), n))
        ).alias("hits"),
        map_from_entries(collect_list(when(is_actual, struct("predicted", "n")))).alias(
            "outcomes"
        ),
    )
    # Window partitions stay small: there is only one row per class.
    model_window = Window.partitionBy(*by)
    counts_with_classes = class_counts.withColumn(
        "classes", sort_array(collect_list("class").over(model_window))
    )
    return counts_with_classes.withColumns(
        {
            "precision": ratio_or_zero("hits", "claimed"),
            "recall": ratio_or_zero("hits", "support"),
            "f1": ratio_or_zero(2 * col("hits"), col("claimed") + col("support")),
            "counts": transform(
                "classes", lambda label: zero_if_null(try_element_at("outcomes", label))
            ),
            "accuracy": F.sum("hits").over(model_window)
            / F.sum("support").over(model_window),
        }
    )


def binary_diagnostics(
    df: DataFrame, is_positive: Column, models: dict[str, Column]
) -> DataFrame:
    """Compute confusion counts, accuracy, sensitivity, specificity, PPV, NPV and Cohen's kappa per ``model``.
    ``models`` maps each name to the condition under which it predicts positive. Undefined metrics are null.
    """

    def count_outcomes(name: str, predicted_positive: Column) -> Column:
        return struct(
            lit(name).alias("model"),
            count_if(predicted_positive & is_positive).alias("tp"),
            count_if(predicted_positive & ~is_positive).alias("fp"),
            count_if(~predicted_positive & ~is_positive).alias("tn"),
            count_if(~predicted_positive & is_positive).alias("fn"),
        )

    confusion_matrices = array(
        *(
            count_outcomes(name, predicted_positive)
            for name, predicted_positive in models.items()
        )
    )
    counts = df.agg(confusion_matrices.alias("models")).select(inline("models"))
    tp, fp, tn, fn = (col(name).cast("double") for name in ("tp", "fp", "tn", "fn"))
    return counts.withColumns(
        {
            "accuracy": try_divide(tp + tn, tp + fp + tn + fn),
            "sensitivity": try_divide(tp, tp + fn),
            "specificity": try_divide(tn, tn + fp),
            "ppv": try_divide(tp, tp + fp),
            "npv": try_divide(tn, tn + fn),
            "kappa": try_divide(
                2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
            ),
        }
    )


def compare_models(metrics_df: DataFrame, metric: ColumnLike = "accuracy") -> DataFrame:
    """Given one row per ``model``, flag the highest ``metric`` as ``is_best``. Ties resolve to the first by name."""
    return metrics_df.withColumn(
        "is_best",
        row_number().over(Window.orderBy(column(metric).desc(), "model")) == 1,
    )


def roc_curve(
    df: DataFrame, is_positive: Column, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, with the ``auc``. Groups missing either class are omitted.

    ``cutoff`` is the midpoint between a score and the next lower one. ``is_best`` flags the largest tpr - fpr
    (Youden's index), compared using exact arithmetic. Ties resolve to the lower score.
    """
    counts = (
        df.filter(is_finite(score) & is_positive.isNotNull())
        .groupBy(*by, column(score).cast("double").alias("score"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    sum_cols = {"_p": col("positives"), "_n": col("negatives")}
    cumulative_counts = running_total(
        counts, ["score"], sum_cols, by, earlier_max={"_lower": col("score")}
    )
    total_pos = col("_p_total")
    total_neg = col("_n_total")
    points = cumulative_counts.filter((total_pos > 0) & (total_neg > 0)).withColumns(
        {
            "tp": total_pos - col("_p") + col("positives"),
            "fp": total_neg - col("_n") + col("negatives"),
        }
    )
    scaled_youden = (
        col("tp").cast("decimal(18)") * total_neg
        - col("fp").cast("decimal(18)") * total_pos
    )
    points_with_auc = with_group_aggregates(
        points,
        by,
        auc=F.sum(
            col("negatives")
            / total_neg
            * (col("tp") - col("positives") / 2)
            / total_pos
        ),
        _best=F.min(struct((-scaled_youden).alias("loss"), "score"))["score"],
    )
    return points_with_auc.select(
        *(*by, "tp", "fp", "score"),
        (col("tp") / total_pos).alias("tpr"),
        (col("fp") / total_neg).alias("fpr"),
        (col("score") / 2 + col("_lower") / 2).alias("cutoff"),
        (col("score") == col("_best")).alias("is_best"),
        "auc",
    )


def cost_threshold_sweep(
    df: DataFrame,
    is_positive: Column,
    score: str,
    false_positive_cost: int = 4,
    false_negative_cost: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute error counts and ``cost`` at each threshold 0, 0.01, ..., 1, flagging the lowest cost as ``is_best``.

    Scores above the threshold are predicted positive. Each row is counted once, in the bucket of the first
    threshold that its score does not exceed.
    """
    clipped_score = greatest(least(column(score).cast("double"), lit(2.0)), lit(0.0))
    nearest_step = rint(clipped_score * 100).cast("int")
    thresholds_df = (
        df.filter(is_finite(score))
        .groupBy(
            *by,
            (nearest_step + (clipped_score > nearest_step / 100).cast("int")).alias(
                "step"
            ),
        )
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
        .groupBy(*by)
        .agg(collect_list(struct("step", "positives", "negatives")).alias("steps"))
        .withColumn("threshold_percent", explode(sequence(lit(0), lit(100))))
    )

    def count_rows(count_field: str, predicted_positive: bool) -> Column:
        matching_steps = F.filter(
            "steps",
            lambda step: (step["step"] > col("threshold_percent"))
            == predicted_positive,
        )
        return array_sum(matching_steps[count_field]).cast("bigint")

    error_counts = thresholds_df.select(
        *(*by, "threshold_percent"),
        count_rows("negatives", predicted_positive=True).alias("false_positives"),
        count_rows("positives", predicted_positive=False).alias("false_negatives"),
    )
    cost = false_positive_cost * col("false_positives") + false_negative_cost * col(
        "false_negatives"
    )
    cost_window = Window.partitionBy(*by).orderBy("cost", "threshold_percent")
    return error_counts.withColumn("cost", cost).withColumn(
        "is_best", row_number().over(cost_window) == 1
    )


def mean_squared_error(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for mean squared error, ignoring rows where either value is null."""
    return avg(F.pow(column(actual) - column(predicted), 2))


def accuracy(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return an aggregate expression for accuracy over labeled rows. Null predictions count as incorrect."""
    return avg(
        when(
            column(label).isNotNull(),
            column(label).eqNullSafe(column(prediction)).cast("int"),
        )
    )


def mean_recall(label: ColumnLike, prediction: ColumnLike, classes: Sequence) -> Column:
    """Return an aggregate expression for macro-averaged recall over the ``classes`` present in the labels."""
    recalls = array_compact(
        array(
            *(
                accuracy(when(column(label) == name, name), prediction)
                for name in classes
            )
        )
    )
    return try_divide(array_sum(recalls), size(recalls))


def log_loss(true_class_probability: ColumnLike) -> Column:
    """Return an aggregate expression for mean cross-entropy, adding an epsilon to avoid log(0)."""
    return avg(-log(column(true_class_probability) + _LOG_EPSILON))


def prediction_examples(
    df: DataFrame, label: str, prediction: str, order_by: str, k: int = 5
) -> DataFrame:
    """Return the first ``k`` correctly classified and first ``k`` misclassified rows for each true class."""
    labeled_df = df.dropna(subset=label).withColumn(
        "is_correct", column(label).eqNullSafe(column(prediction))
    )
    return top_k_per_group(labeled_df, [label, "is_correct"], [order_by], k)


def retrieval_metrics(results_df: DataFrame, query: str, k: int = 10) -> DataFrame:
    """Compute precision, recall, F1 and NDCG at ``k`` per query.

    ``results_df`` has one row per result with its ``rank``, an ``is_relevant`` flag and the query's ``n_relevant``.
    """

    def discounted_gain(rank: Column) -> Column:
        return 1 / log2(rank + 1)

    totals = (
        results_df.filter(col("rank") <= k)
        .groupBy(query, "n_relevant")
        .agg(
            count("*").alias("n_results"),
            count_if("is_relevant").cast("int").alias("n_hits"),
            F.sum(when(col("is_relevant"), discounted_gain(col("rank")))).alias("gain"),
        )
    )
    ideal_ranks = F.slice(
        sequence(lit(1), lit(k)), 1, least(lit(k), "n_relevant").cast("int")
    )
    return totals.select(
        *(query, "n_relevant", "n_hits"),
        ratio_or_zero("n_hits", "n_results").alias("precision"),
        ratio_or_zero("n_hits", "n_relevant").alias("recall"),
        ratio_or_zero(2 * col("n_hits"), col("n_results") + col("n_relevant")).alias(
            "f1"
        ),
        ratio_or_zero("gain", array_sum(transform(ideal_ranks, discounted_gain))).alias(
            "ndcg"
        ),
    )
