"""Built-in steps for configurable pipelines. Each takes a DataFrame, its ID column and step-specific options."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    size,
    sort_array,
    struct,
    to_json,
)

from loomstat.functions.columns import get_columns_by_kind
from loomstat.functions.text import index_terms, lead_summary, tokenize
from loomstat.functions.times import calendar_features
from loomstat.operators import cleaning, features, sampling
from loomstat.operators.models.clustering import pca
from loomstat.operators.selection import rank_features
from loomstat.operators.text.tfidf import DEFAULT_MAX_TERMS, fit_terms, tfidf

Step = Callable[..., DataFrame]
ColumnNames = Sequence[str] | None


def resolve_data_columns(
    df: DataFrame,
    id_column: str,
    columns: ColumnNames = None,
    kinds: Sequence[str] = ("number",),
) -> Sequence[str]:
    """Return ``columns``, defaulting to all columns of the given kinds except the ID and bookkeeping columns."""
    return columns or [
        name
        for kind in kinds
        for name in get_columns_by_kind(df, kind, [id_column, "copies", "copy_no"])
    ]


def _impute(
    df: DataFrame, id_column: str, strategy: str = "median", columns: ColumnNames = None
) -> DataFrame:
    return cleaning.impute_missing(
        df, resolve_data_columns(df, id_column, columns, ("number", "text")), strategy
    )


def _drop_missing(
    df: DataFrame, id_column: str, columns: ColumnNames = None
) -> DataFrame:
    return cleaning.drop_missing(df, columns)


def _clip_outliers(
    df: DataFrame, id_column: str, columns: ColumnNames = None
) -> DataFrame:
    return cleaning.treat_outliers(
        df, resolve_data_columns(df, id_column, columns), "clip"
    )


def _drop_outliers(
    df: DataFrame, id_column: str, columns: ColumnNames = None
) -> DataFrame:
    return cleaning.treat_outliers(
        df, resolve_data_columns(df, id_column, columns), "drop"
    )


def _scale(
    df: DataFrame, id_column: str, method: str = "minmax", columns: ColumnNames = None
) -> DataFrame:
    return features.apply_scalings(
        df,
        features.fit_scalings(df, resolve_data_columns(df, id_column, columns), method),
    )


def _encode(df: DataFrame, id_column: str, columns: ColumnNames = None) -> DataFrame:
    for name in resolve_data_columns(df, id_column, columns, ("text",)):
        df = features.label_encode(df, name, f"{name}_code")
    return df


def _one_hot_encode(
    df: DataFrame, id_column: str, columns: ColumnNames = None
) -> DataFrame:
    for name in resolve_data_columns(df, id_column, columns, ("text",)):
        dummies = {
            f"{name}={level}": df[name].eqNullSafe(level).cast("int")
            for level in features.get_category_levels(df, name)
        }
        df = df.withColumns(dummies)
    return df


def _tfidf(
    df: DataFrame,
    id_column: str,
    columns: ColumnNames = None,
    max_terms: int = DEFAULT_MAX_TERMS,
) -> DataFrame:
    """Add TF-IDF weights as a term-to-weight map, serialized to JSON so it can be written to CSV."""
    weights_json = to_json(
        map_from_entries(sort_array(collect_list(struct("term", "weight"))))
    )
    input_df = df
    for name in resolve_data_columns(df, id_column, columns, ("text",)):
        weights = tfidf(
            input_df,
            [id_column],
            index_terms(name),
            fit_terms(input_df, index_terms(name), max_terms),
        )
        df = df.join(
            weights.groupBy(id_column).agg(weights_json.alias(f"{name}_tfidf")),
            id_column,
            "left",
        )
    return df


def _add_interaction_features(
    df: DataFrame, id_column: str, degree: int = 2, columns: ColumnNames = None
) -> DataFrame:
    return features.interaction_features(
        df, resolve_data_columns(df, id_column, columns), degree
    )


def _add_time_features(df: DataFrame, id_column: str, column: str) -> DataFrame:
    return df.select("*", *calendar_features(column, prefix=f"{column}_"))


def _add_text_features(df: DataFrame, id_column: str, column: str) -> DataFrame:
    return df.withColumns(
        {
            f"{column}_n_tokens": size(tokenize(column)),
            f"{column}_summary": lead_summary(column),
        }
    )


def _select_features(
    df: DataFrame, id_column: str, label: str, n: int, rank: str = "mi_rank"
) -> DataFrame:
    feature_columns = [
        name for name in resolve_data_columns(df, id_column) if name != label
    ]
    features_to_drop = (
        rank_features(df, label, feature_columns)
        .filter(col(rank) > n)
        .take(len(feature_columns))
    )
    return df.drop(*(row["feature"] for row in features_to_drop))


def _reduce_dimensions(
    df: DataFrame, id_column: str, k: int = 2, columns: ColumnNames = None
) -> DataFrame:
    feature_columns = resolve_data_columns(df, id_column, columns)
    points = features.to_standardized_points(df, id_column, feature_columns)
    scores = points.select(
        col("id").alias(id_column), *pca(points, len(feature_columns), k).scores()
    )
    return df.drop(*feature_columns).join(scores.distinct(), id_column, "left")


BUILT_IN_STEPS: Mapping[str, Step] = {
    "dedupe": cleaning.dedupe_rows,
    "impute": _impute,
    "drop_missing": _drop_missing,
    "clip": _clip_outliers,
    "drop_outliers": _drop_outliers,
    "scale": _scale,
    "encode": _encode,
    "one_hot": _one_hot_encode,
    "tfidf": _tfidf,
    "interactions": _add_interaction_features,
    "time_features": _add_time_features,
    "text_features": _add_text_features,
    "select_features": _select_features,
    "reduce_dimensions": _reduce_dimensions,
    "undersample": sampling.undersample,
    "oversample": sampling.oversample,
}
