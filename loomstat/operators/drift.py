"""Schema and data drift detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt, try_divide, when

from loomstat.functions.columns import get_columns_by_kind
from loomstat.functions.tails import chi_square_p_value, kolmogorov_tail
from loomstat.operators.cleaning import drop_missing
from loomstat.operators.frequencies import melt
from loomstat.operators.joins import with_group_aggregates
from loomstat.operators.ordering import running_total
from loomstat.operators.significance import chi_square_term
from loomstat.parallel import run_concurrently
from loomstat.sizing import create_literal_df
from loomstat.workspace import materialize


def schema_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``old_type`` and ``new_type`` for every column in either table, null where the column is absent."""
    old_types = dict(old_df.dtypes)
    new_types = dict(new_df.dtypes)
    rows = [
        (name, old_types.get(name), new_types.get(name))
        for name in old_types | new_types
    ]
    return create_literal_df(
        old_df.sparkSession,
        rows,
        "column_name string, old_type string, new_type string",
    )


def ks_drift(old_df: DataFrame, new_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic and its asymptotic p-value per numeric column."""
    counts = _count_old_and_new_values(old_df, new_df, names, "double")
    cumulative_counts = running_total(
        counts, ["value"], {"old": col("n_old"), "new": col("n_new")}, ["column_name"]
    )
    ecdf_diff = F.abs(try_divide("old", "old_total") - try_divide("new", "new_total"))
    results = cumulative_counts.groupBy("column_name").agg(
        F.sum("n_old").alias("n_old"),
        F.sum("n_new").alias("n_new"),
        F.max(ecdf_diff).alias("statistic"),
    )
    n_old = col("n_old").cast("double")
    n_new = col("n_new")
    return results.withColumn(
        "p_value",
        kolmogorov_tail(col("statistic") * sqrt(n_old * n_new / (n_old + n_new))),
    )


def categorical_drift(
    old_df: DataFrame, new_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Run a chi-square test of homogeneity between the two tables per column, matching categories by value."""
    counts = materialize(_count_old_and_new_values(old_df, new_df, names, "string"))
    counts_with_totals = with_group_aggregates(
        counts,
        ["column_name"],
        old=F.sum("n_old"),
        new=F.sum("n_new"),
        dof=count("*") - 1,
    )
    pooled_share = (col("n_old") + col("n_new")) / (col("old") + col("new"))
    dof = col("dof")
    terms = sum(
        chi_square_term(col(f"n_{side}"), col(side) * pooled_share, dof)
        for side in ("old", "new")
    )
    results = counts_with_totals.groupBy("column_name", "dof").agg(
        F.sum("n_old").alias("n_old"),
        F.sum("n_new").alias("n_new"),
        F.sum(terms).alias("statistic"),
    )
    p_value = when(
        col("statistic").isNotNull(), chi_square_p_value(col("statistic"), dof)
    )
    return results.withColumn("p_value", p_value).drop("dof")


def table_drift(old_df: DataFrame, new_df: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return one row per column with the comparison ``kind``, the test result and a ``drifted`` flag.

    ``kind`` is 'numeric' or 'categorical' if both tables have values, and otherwise 'added', 'removed' or 'empty'.
    ``table_drifted`` is true if any numeric column shows significant drift after Bonferroni correction.
    """
    spark = old_df.sparkSession
    names = list(dict.fromkeys(old_df.columns + new_df.columns))
    non_numeric_cols = {
        name
        for df in (old_df, new_df)
        for name in set(df.columns) - set(get_columns_by_kind(df, "number"))
    }
    numeric_results, categorical_results = run_concurrently(
        spark,
        [
            lambda: ks_drift(
                old_df, new_df, [name for name in names if name not in non_numeric_cols]
            ),
            lambda: categorical_drift(
                old_df, new_df, [name for name in names if name in non_numeric_cols]
            ),
        ],
    )
    results = numeric_results.withColumn("kind", lit("numeric"))
    results = results.unionByName(
        categorical_results.withColumn("kind", lit("categorical"))
    )
    report_df = (
        schema_drift(old_df, new_df)
        .join(results, "column_name", "left")
        .fillna(0, ["n_old", "n_new"])
    )
    in_old = col("n_old") > 0
    in_new = col("n_new") > 0
    kind = (
        when(in_old & in_new, col("kind"))
        .when(in_new, "added")
        .when(in_old, "removed")
        .otherwise("empty")
    )
    numeric_p = when(kind == "numeric", col("p_value"))
    # An unpartitioned window is safe here: there is only one row per column.
    window = Window.partitionBy()
    table_drifted = F.min(numeric_p).over(window) < try_divide(
        lit(alpha), count(numeric_p).over(window)
    )
    return report_df.select(
        "column_name",
        kind.alias("kind"),
        *("n_old", "n_new", "statistic", "p_value"),
        (col("p_value") < alpha).alias("drifted"),
        table_drifted.eqNullSafe(True).alias("table_drifted"),
    )


def _count_old_and_new_values(
    old_df: DataFrame, new_df: DataFrame, names: Sequence[str], dtype: str
) -> DataFrame:
    old_values, new_values = (
        melt(df, [], [name for name in names if name in df.columns], dtype).withColumn(
            "is_new", lit(is_new)
        )
        for df, is_new in ((old_df, False), (new_df, True))
    )
    return (
        drop_missing(old_values.unionByName(new_values))
        .groupBy("column_name", "value")
        .agg(count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new"))
    )
