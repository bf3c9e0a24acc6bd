"""Numeric, date, categorical and text features, fitted on one batch of a table and saved for later batches."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, concat, explode, lit

from loomstat.functions.columns import column
from loomstat.functions.numbers import zero_if_null
from loomstat.functions.text import index_terms
from loomstat.functions.times import CALENDAR_PARTS
from loomstat.operators.features import Scaling, fit_scalings
from loomstat.operators.frequencies import melt
from loomstat.operators.joins import join_lookup
from loomstat.operators.text.tfidf import DEFAULT_MAX_TERMS, fit_terms, tfidf
from loomstat.sources.settings import validate_choices
from loomstat.sources.storage import read_lines, write_text
from loomstat.sources.versions import VersionedStore

STEPS = ("time_features", "products", "scale", "one_hot", "tfidf")


@dataclass(frozen=True)
class FeatureSpec:
    """Featurizer config: input columns by type, the ``steps`` to apply and the ``scaling`` ('standard' or 'minmax').

    Features are named like 'price', 'price^2', 'price*age', 'month', 'colour=red' and 'term=shoe'. With multiple
    time or text columns, their features are prefixed with the column name, as in 'sold_at_month'.
    """

    numbers: Sequence[str] = ()
    times: Sequence[str] = ()
    categories: Sequence[str] = ()
    texts: Sequence[str] = ()
    steps: Sequence[str] = STEPS
    scaling: str = "standard"
    max_terms: int | None = DEFAULT_MAX_TERMS

    def __post_init__(self):
        validate_choices(self.steps, STEPS, "feature steps")

    def numeric(self) -> dict[str, Column]:
        """Return the unscaled numeric feature expressions, keyed by name."""
        features = {name: column(name).cast("double") for name in self.numbers}
        for left, right in combinations_with_replacement(
            self.numbers if "products" in self.steps else (), 2
        ):
            features[f"{left}^2" if left == right else f"{left}*{right}"] = (
                features[left] * features[right]
            )
        return features | self._calendar("year", "month", "day")

    def levels(self) -> Column:
        """Return an array of each row's active one-hot feature names."""
        values = {name: column(name) for name in self.categories} | self._calendar(
            "day_of_week"
        )
        feature_names = [
            concat(lit(f"{name}="), value.cast("string"))
            for name, value in values.items()
        ]
        return array_compact(
            array(*(feature_names if "one_hot" in self.steps else [])).cast(
                "array<string>"
            )
        )

    def term_prefixes(self) -> dict[str, str]:
        """Return the feature name prefix for each TF-IDF input column."""
        return {
            name: f"{_feature_prefix(name, self.texts)}term="
            for name in self.texts
            if "tfidf" in self.steps
        }

    def _calendar(self, *parts: str) -> dict[str, Column]:
        time_cols = self.times if "time_features" in self.steps else ()
        return {
            _feature_prefix(name, time_cols) + part: CALENDAR_PARTS[part](column(name))
            for name in time_cols
            for part in parts
        }


@dataclass(frozen=True)
class Featurizer:
    """A fitted feature pipeline: numeric scaling parameters and a directory of category level and vocabulary tables."""

    spec: FeatureSpec
    scalings: dict[str, Scaling]
    folder: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: FeatureSpec,
        path: str,
        stop_words: DataFrame | None = None,
    ) -> "Featurizer":
        """Fit on ``df`` and save as a new version under ``path``. All category levels are kept, even rare ones."""
        spark = df.sparkSession
        numeric_features = spec.numeric()
        store = VersionedStore(spark, path)
        version_dir = store.new_folder()
        scalings = dict.fromkeys(numeric_features, Scaling(0.0, 1.0))
        if "scale" in spec.steps:
            scalings = fit_scalings(
                df.select(*numeric_features.values()).toDF(*numeric_features),
                list(numeric_features),
                spec.scaling,
            )
        df.select(explode(spec.levels()).alias("feature")).distinct().write.parquet(
            f"{version_dir}/levels"
        )
        for i, name in enumerate(spec.term_prefixes()):
            fit_terms(df, index_terms(name), spec.max_terms, stop_words).write.parquet(
                f"{version_dir}/vocabulary-{i}"
            )
        write_text(
            spark,
            f"{version_dir}/fit.json",
            json.dumps(asdict(cls(spec, scalings, version_dir))),
        )
        store.publish(version_dir)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Featurizer | None":
        """Load the latest complete version under ``path``, or return None if there is none."""
        store = VersionedStore(spark, path)
        if not store.complete():
            return None
        metadata = json.loads("".join(read_lines(spark, f"{store.latest()}/fit.json")))
        scalings = {
            name: Scaling(**scaling) for name, scaling in metadata["scalings"].items()
        }
        return cls(FeatureSpec(**metadata["spec"]), scalings, store.latest())

    def transform(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return features in long format: one row per key and ``feature`` with its ``value``.

        Missing or infinite numeric values become 0. Null levels, unseen levels and out-of-vocabulary terms are omitted.
        """
        read_parquet = df.sparkSession.read.parquet
        key_cols = list(map(column, keys))
        scaled = {
            name: zero_if_null(self.scalings[name].apply(value))
            for name, value in self.spec.numeric().items()
        }
        numeric_df = melt(
            df.select(*key_cols, *scaled.values()).toDF(*keys, *scaled),
            keys,
            list(scaled),
            "double",
            "feature",
        )
        one_hot_df = df.select(
            *key_cols,
            explode(self.spec.levels()).alias("feature"),
            lit(1.0).alias("value"),
        )
        feature_dfs = [
            numeric_df,
            join_lookup(one_hot_df, read_parquet(f"{self.folder}/levels"), ["feature"]),
        ]
        for i, (name, prefix) in enumerate(self.spec.term_prefixes().items()):
            weights = tfidf(
                df,
                keys,
                index_terms(name),
                read_parquet(f"{self.folder}/vocabulary-{i}"),
            )
            feature_dfs.append(
                weights.select(*key_cols, concat(lit(prefix), "term"), "weight").toDF(
                    *numeric_df.columns
                )
            )
        return reduce(DataFrame.unionByName, feature_dfs)


def _feature_prefix(name: str, same_type_cols: Sequence[str]) -> str:
    return f"{name}_" if len(same_type_cols) > 1 else ""
