"""Univariate feature selection: ranking features by their association with a class label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
)

from loomstat.functions.columns import column
from loomstat.functions.numbers import round_for_ranking, zero_if_null, ratio_or_zero
from loomstat.operators.features import class_index, count_rows_by_class
from loomstat.operators.frequencies import melt, numeric_value_counts
from loomstat.operators.joins import with_group_aggregates
from loomstat.operators.ordering import with_row_number
from loomstat.sizing import create_literal_df
from loomstat.workspace import materialize


def rank_features(
    df: DataFrame,
    label: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Score and rank features by ``mutual_info`` with the label and by the one-way ANOVA ``f_score``.

    Each level of a categorical column is a binary feature named like 'purpose=trade'. Both scores are computed from
    one table of counts per feature, value and class, without one-hot encoding the input rows.
    """
    counts = materialize(
        _feature_counts(df, label, numeric_columns, categorical_columns)
    )
    counts_with_stats = with_group_aggregates(
        counts,
        ["feature"],
        low=F.min("value"),
        high=F.max("value"),
        mean=F.sum(col("value") * col("n")) / F.sum("n"),
    )
    numeric_features = create_literal_df(
        df.sparkSession, [(name,) for name in numeric_columns], "feature string"
    )
    scores = (
        _anova_f_scores(counts_with_stats)
        .join(_mutual_information(counts_with_stats, bins), "feature")
        .join(numeric_features, "feature", "full")
    )
    ranked = scores.fillna(0, ["n", "mutual_info"])
    for rank, score in {"mi_rank": "mutual_info", "f_rank": "f_score"}.items():
        ranked = with_row_number(
            ranked, [round_for_ranking(score).desc_nulls_last(), "feature"], name=rank
        )
    ranks = (col(rank).cast("int") for rank in ("mi_rank", "f_rank"))
    return ranked.select("feature", "n", "mutual_info", "f_score", *ranks)


def _feature_counts(
    df: DataFrame,
    label: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    class_sizes = count_rows_by_class(df, label)
    labelled = df.filter(column(label).isNotNull()).withColumn(
        "_class", class_index(label, class_sizes)
    )
    level_counts = (
        melt(labelled, ["_class"], categorical_columns, "string")
        .dropna(subset="value")
        .groupBy(concat_ws("=", "column_name", "value").alias("feature"), "_class")
        .count()
        .groupBy("feature")
        .agg(map_from_entries(collect_list(struct("_class", "count"))).alias("ones"))
        .select(
            "*",
            posexplode(lit(list(class_sizes.values())).cast("array<bigint>")).alias(
                "_class", "size"
            ),
        )
    )
    n_ones = zero_if_null(try_element_at("ones", "_class"))
    binary_counts = array(col("size") - n_ones, n_ones)
    indicators = level_counts.select(
        "_class", "feature", posexplode(binary_counts).alias("value", "n")
    )
    return numeric_value_counts(
        labelled, numeric_columns, ["_class"], "feature"
    ).unionByName(indicators.filter("n > 0"))


def _mutual_information(counts_with_stats: DataFrame, bins: int) -> DataFrame:
    scaled_value = ratio_or_zero(
        bins * (col("value") - col("low")), col("high") - col("low")
    )
    bin_index = least(floor(scaled_value), lit(bins - 1)).alias("bin")
    joint_counts = counts_with_stats.groupBy("feature", bin_index, "_class").agg(
        F.sum("n").cast("double").alias("n")
    )
    # Window partitions stay small: each feature has at most one row per bin and class.
    total, bin_total, class_total = (
        F.sum("n").over(Window.partitionBy("feature", *keys))
        for keys in ([], ["bin"], ["_class"])
    )
    mi_term = col("n") / total * log(col("n") * total / (bin_total * class_total))
    mi_terms = joint_counts.repartition("feature").select(
        "feature", mi_term.alias("part")
    )
    return mi_terms.groupBy("feature").agg(
        greatest(F.sum("part"), lit(0.0)).alias("mutual_info")
    )


def _anova_f_scores(counts_with_stats: DataFrame) -> DataFrame:
    n = col("n")
    centred = col("value") - col("mean")
    ss_between = F.pow(F.sum(n * centred), 2) / F.sum(n)
    class_stats = counts_with_stats.groupBy("feature", "_class").agg(
        F.sum(n).alias("n"),
        ss_between.alias("between"),
        when(count("*") > 1, F.sum(n * centred * centred) - ss_between)
        .otherwise(0.0)
        .alias("within"),
    )
    ms_between = try_divide(F.sum("between"), count("*") - 1)
    ms_within = try_divide(F.sum("within"), F.sum(n) - count("*"))
    return class_stats.groupBy("feature").agg(
        F.sum(n).alias("n"), try_divide(ms_between, ms_within).alias("f_score")
    )
