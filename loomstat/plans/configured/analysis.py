"""Run standard analyses on the datasets listed in a configuration file::

    output_dir: /reports/2024-04-01
    analyses: [time_series, drift, t_test, components, clusters, anomalies]
    datasets:
      - {name: sales, path: /lake/sales, file_type: parquet, time: sold_at, group: region, drift_from: 2024-01-01}
      - {name: loans, path: old.csv, file_type: csv, numbers: [amount, age], new_path: new.csv}

``numbers`` defaults to all numeric columns; the first is used for the time series and t-test. Drift compares the
table with the one at ``new_path`` if set, and otherwise compares rows before ``drift_from`` with those on or after it.
An analysis is skipped if the columns it requires are not configured.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from loomstat.errors import named_step
from loomstat.functions.columns import column, get_columns_by_kind
from loomstat.operators.batches import passes_over
from loomstat.operators.drift import ks_drift
from loomstat.operators.features import to_standardized_points
from loomstat.operators.frequencies import melt
from loomstat.operators.models.anomalies import isolation_forest
from loomstat.operators.models.clustering import kmeans, pca
from loomstat.operators.significance import t_test
from loomstat.operators.timeseries import resample_daily
from loomstat.parallel import run_concurrently, spread
from loomstat.sizing import create_literal_df
from loomstat.sources.settings import Source, read_settings, validate_choices
from loomstat.sources.sinks import sink_json, sink_parquet
from loomstat.workspace import materialize, new_folder

_ROW = "_row"
_METRIC_SCHEMA = "metric string, subject string, value double"


@dataclass(frozen=True, kw_only=True)
class Dataset(Source):
    """A source table and the roles of its columns."""

    name: str
    time: str | None = None
    group: str | None = None
    numbers: Sequence[str] = ()
    drift_from: date | str | None = None
    new_path: str | None = None


class AnalysisResult(NamedTuple):
    """The output of an analysis: summary metrics, detailed metrics for the saved report, and row-level values.

    ``per_row`` holds row-level values keyed by ``id``; ``per_point`` holds expressions over the ``vector`` column.
    """

    metrics: DataFrame
    details: DataFrame | None = None
    per_row: DataFrame | None = None
    per_point: Sequence[Column] = ()


@dataclass(frozen=True)
class DatasetAnalyzer:
    """Runs analyses on a loaded dataset with row IDs.

    ``points`` holds standardised feature vectors for the rows with no missing values in ``numbers``.
    ``complete`` holds the same vectors along with the original record as a ``row`` struct.
    """

    dataset: Dataset
    rows: DataFrame
    numbers: Sequence[str]
    points: DataFrame
    complete: DataFrame

    def time_series(self) -> AnalysisResult | None:
        """Compute the mean of the first numeric column for every day in the dataset's date range."""
        if not self.dataset.time:
            return None
        daily_df = resample_daily(self.rows, self.dataset.time, self.numbers[0])
        return AnalysisResult(
            daily_df.selectExpr(
                "'daily_mean' AS metric",
                "string(day) AS subject",
                "double(mean_value) AS value",
            )
        )

    def drift(self) -> AnalysisResult | None:
        """Compute the Kolmogorov-Smirnov statistic for each numeric column."""
        dataset = self.dataset
        if dataset.new_path:
            old_df, new_df = self.rows, dataset.load(
                self.rows.sparkSession, self.numbers, dataset.new_path
            )
        elif dataset.time and dataset.drift_from:
            is_new = column(dataset.time).cast("timestamp_ntz") >= lit(
                str(dataset.drift_from)
            ).cast("timestamp_ntz")
            old_df, new_df = self.rows.filter(~is_new), self.rows.filter(is_new)
        else:
            return None
        ks_stats = {
            row.column_name: row.statistic
            for row in ks_drift(old_df, new_df, self.numbers).take(len(self.numbers))
        }
        return AnalysisResult(
            self._listed([("drift", name, ks_stats.get(name)) for name in self.numbers])
        )

    def t_test(self) -> AnalysisResult | None:
        """Test whether the mean of the first numeric column differs between the two groups."""
        if not self.dataset.group:
            return None
        stats_df = t_test(self.rows, self.dataset.group, self.numbers[0]).withColumn(
            "subject", lit("*")
        )
        return AnalysisResult(
            melt(stats_df, ["subject"], ["t_statistic", "p_value"], "double", "metric")
        )

    def components(self) -> AnalysisResult:
        """Compute the first two principal components."""
        model = pca(self.points, len(self.numbers))
        ratios = [
            ("variance_ratio", str(component), ratio)
            for component, ratio in enumerate(model.ratios, start=1)
        ]
        return AnalysisResult(self._listed(ratios), per_point=model.scores())

    def clusters(self) -> AnalysisResult:
        """Fit three k-means clusters and report their sizes and their centroids in standardised units."""
        model = kmeans(self.points)
        details = [
            ("cluster_size", str(cluster_id), size)
            for cluster_id, size in enumerate(model.sizes)
        ]
        for cluster_id, centroid in enumerate(model.centres):
            details += [
                ("cluster_centre", f"{cluster_id}|{name}", value)
                for name, value in zip(self.numbers, centroid)
            ]
        count_df = self._listed([("clusters", "*", len(model.sizes))])
        return AnalysisResult(count_df, self._listed(details), per_point=[model.label])

    def anomalies(self) -> AnalysisResult:
        """Flag the 10% of rows that an isolation forest scores as most anomalous."""
        scored_df = isolation_forest(self.points)
        anomalies_df = materialize(
            scored_df.filter("is_anomaly").selectExpr("id", "score AS anomaly_score")
        )
        return AnalysisResult(
            self._listed([("anomalies", "*", anomalies_df.count())]),
            per_row=anomalies_df,
        )

    def write_rows(self, findings: Sequence[AnalysisResult], path: str) -> None:
        """Write the source columns and row-level results to Parquet, for rows that have values in all ``findings``."""
        output_df = self.rows
        if point_exprs := [expr for result in findings for expr in result.per_point]:
            scored_df = self.complete.select("row", *point_exprs)
            new_cols = scored_df.drop("row").columns
            output_df = scored_df.select(
                *(
                    col("row")[name].alias(name)
                    for name in output_df.drop(*new_cols).columns
                ),
                *new_cols,
            )
        for result in findings:
            if result.per_row is not None:
                per_row_df = result.per_row.withColumnRenamed("id", _ROW)
                output_df = output_df.drop(*per_row_df.drop(_ROW).columns).join(
                    per_row_df, _ROW
                )
        output_df.drop(_ROW).write.parquet(path)

    def _listed(self, metrics: list[tuple]) -> DataFrame:
        return create_literal_df(self.rows.sparkSession, metrics, _METRIC_SCHEMA)


ANALYSES = {
    "time_series": DatasetAnalyzer.time_series,
    "drift": DatasetAnalyzer.drift,
    "t_test": DatasetAnalyzer.t_test,
    "components": DatasetAnalyzer.components,
    "clusters": DatasetAnalyzer.clusters,
    "anomalies": DatasetAnalyzer.anomalies,
}
# Maps each row-level output table to the analyses whose results it includes.
_ROW_TABLES = {"rows": ("components", "clusters"), "anomalies": ("anomalies",)}


@dataclass
class AnalysisConfig:
    """Configuration for ``run_analyses``."""

    datasets: Sequence[Dataset]
    output_dir: str
    analyses: Sequence[str] = tuple(ANALYSES)

    def __post_init__(self):
        self.datasets = [Dataset(**entry) for entry in self.datasets]
        validate_choices(self.analyses, ANALYSES, "analyses")


def run_analyses(spark: SparkSession, config_path: str) -> DataFrame:
    """Run the configured analyses on each dataset and return one row per dataset, metric and subject.

    For each dataset, writes a JSON ``report``, a ``rows`` table of complete cases with their component scores and
    cluster labels, and an ``anomalies`` table.
    """
    config = read_settings(spark, config_path, AnalysisConfig)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(_analyze_dataset, spark, d, config) for d in config.datasets],
        ),
    )


def _analyze_dataset(
    spark: SparkSession, dataset: Dataset, config: AnalysisConfig
) -> DataFrame:
    def run_analysis(name: str) -> AnalysisResult | None:
        with named_step(f"{dataset.name}: {name}"):
            result = ANALYSES[name](analyzer)
            return result and result._replace(metrics=materialize(result.metrics))

    with named_step(f"{dataset.name}: load"):
        source_df = dataset.load(spark, [dataset.time, dataset.group, *dataset.numbers])
        numeric_cols = dataset.numbers or get_columns_by_kind(
            source_df, "number", exclude=[dataset.group]
        )
        # Stage as Parquet so that each analysis, which rereads only a few columns, benefits from column pruning.
        staged_df = sink_parquet(
            source_df.withColumn(_ROW, monotonically_increasing_id()),
            new_folder(spark, "numbered-rows"),
        )
        complete_df = to_standardized_points(
            staged_df, _ROW, numeric_cols, keep=[struct("*").alias("row")]
        )
    with ExitStack() as cache_stack:
        points_df = complete_df.drop("row")
        if numeric_cols and "clusters" in config.analyses:
            # K-means needs the points cached, and the other analyses share that cache. count() populates it only once.
            with named_step(f"{dataset.name}: clusters"):
                points_df = cache_stack.enter_context(
                    passes_over(spread(points_df))
                ).rows
                points_df.count()
        analyzer = DatasetAnalyzer(
            dataset, staged_df, numeric_cols, points_df, complete_df
        )
        results = run_concurrently(
            spark,
            [partial(run_analysis, name) for name in config.analyses if numeric_cols],
        )
    results_by_name = {
        name: result for name, result in zip(config.analyses, results) if result
    }
    empty_df = create_literal_df(spark, [], _METRIC_SCHEMA)
    metrics_df = reduce(
        DataFrame.unionByName,
        [result.metrics for result in results_by_name.values()],
        empty_df,
    )
    detail_dfs = [
        result.details
        for result in results_by_name.values()
        if result.details is not None
    ]
    with named_step(f"{dataset.name}: save"):
        dataset_dir = f"{config.output_dir}/{dataset.name}"
        sink_json(
            reduce(DataFrame.union, detail_dfs, metrics_df).coalesce(1),
            f"{dataset_dir}/report",
        )
        for name, analyses in _ROW_TABLES.items():
            if table_results := [
                results_by_name[analysis]
                for analysis in analyses
                if analysis in results_by_name
            ]:
                analyzer.write_rows(table_results, f"{dataset_dir}/{name}")
    return metrics_df.select(lit(dataset.name).alias("dataset"), "*")
