"""Build a feature table from any source, as described in a configuration file::

    path: /lake/listings
    file_type: csv
    id_columns: [listing_id, crawl]
    parse: {price: double, listed_on: date}
    features:
      numbers: [price]
      times: [listed_on]
      categories: [shop]
      texts: [title]
      steps: [time_features, products, scale, one_hot, tfidf]
      scaling: minmax
    fit_where: crawl = 1
    fit_dir: /models/listing-features
    lexicon: /lake/lexicon.parquet
    output: /features/listings-2024-04-01

``parse`` casts string columns to other types, and ``lexicon`` supplies stop words; both are optional.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loomstat.operators.cleaning import coerce_types
from loomstat.operators.featurizer import FeatureSpec, Featurizer
from loomstat.operators.text.lexicon import stop_words
from loomstat.sources.files import scan_parquet
from loomstat.sources.settings import Source, read_settings
from loomstat.sources.sinks import sink_parquet
from loomstat.workspace import materialize


@dataclass(frozen=True, kw_only=True)
class FeatureConfig(Source):
    """Configuration for ``build_features``."""

    id_columns: Sequence[str]
    features: dict
    fit_dir: str
    output: str
    parse: dict[str, str] = field(default_factory=dict)
    fit_where: str = "true"
    lexicon: str | None = None


def build_features(spark: SparkSession, config_path: str) -> DataFrame:
    """Deduplicate the input and write the configured features in long format, one row per record and feature.

    A featurizer saved in ``fit_dir`` is reused as is. If none exists, one is fitted on the rows matching ``fit_where``.
    """
    config = read_settings(spark, config_path, FeatureConfig)
    featurizer = Featurizer.load(spark, config.fit_dir)
    spec = featurizer.spec if featurizer else FeatureSpec(**config.features)
    required_cols = [
        *config.id_columns,
        *spec.numbers,
        *spec.times,
        *spec.categories,
        *spec.texts,
        *config.parse,
    ]
    source_df = config.load(spark, required_cols)
    parsed_df = materialize(
        coerce_types(
            source_df.drop(*set(source_df.columns) - set(required_cols)).distinct(),
            config.parse,
        )
    )
    if featurizer is None:
        stopwords = (
            stop_words(scan_parquet(spark, config.lexicon)) if config.lexicon else None
        )
        featurizer = Featurizer.fit(
            parsed_df.filter(config.fit_where), spec, config.fit_dir, stopwords
        )
    return sink_parquet(
        featurizer.transform(parsed_df, config.id_columns), config.output
    )
