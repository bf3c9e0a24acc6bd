"""A config-driven data cleaning pipeline that can resume from checkpoints.

The config file is YAML or JSON::

    source: /data/raw/blocks
    file_type: csv
    required_columns: [block_id, median_income]
    id_column: block_id
    steps: [load, dedupe, {impute: {strategy: median}}, clip, scale, write]
    work_dir: /data/work/blocks-2024-04-01
    output: /data/clean/blocks
    plugins: {my_step: "my_package.steps:my_step"}

A plugin is a function with the same interface as those in ``loomstat.plans.quality.steps``. Each step's output is
checkpointed in ``work_dir`` under a fingerprint of the settings that produced it, so a rerun skips completed steps
and recomputes those affected by a config change. New data at the same source path requires a new ``work_dir``.
"""

import hashlib
import json
import logging
import pkgutil
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loomstat.errors import named_step
from loomstat.operators.cleaning import nullify_non_finite
from loomstat.operators.profiling import approximate_profile
from loomstat.plans.quality.steps import BUILT_IN_STEPS, Step, resolve_data_columns
from loomstat.sources.files import load_dataset, scan_csv
from loomstat.sources.settings import read_settings, validate_choices
from loomstat.sources.sinks import write_csv, sink_parquet
from loomstat.sources.storage import read_lines, write_text
from loomstat.sources.versions import VersionedStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunConfig:
    """Pipeline settings parsed from a config file."""

    source: str
    file_type: str
    id_column: str
    steps: list[str | dict]
    work_dir: str
    output: str
    schema: str | None = None
    required_columns: list[str] = field(default_factory=list)
    plugins: dict[str, str] = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)

    def transformations(self) -> list[tuple[str, dict]]:
        """Return ``(name, options)`` for every step except ``load`` and ``write``."""
        steps = [
            (step, {}) if isinstance(step, str) else next(iter(step.items()))
            for step in self.steps
        ]
        return [
            (name, options or {})
            for name, options in steps
            if name not in ("load", "write")
        ]

    def result_path(self, name: str, n_transformations: int) -> str:
        """Return the checkpoint path for the state after the first ``n_transformations`` transformations."""
        settings = [
            self.source,
            self.file_type,
            self.schema,
            self.read_options,
            self.id_column,
            self.required_columns,
        ]
        lineage = [
            *settings,
            self.transformations()[:n_transformations],
            self.output if name == "write" else None,
        ]
        fingerprint = hashlib.sha256(
            json.dumps(lineage, sort_keys=True, default=str).encode()
        ).hexdigest()[:12]
        return f"{self.work_dir}/{n_transformations:02d}-{name}-{fingerprint}"


def run_processing(
    spark: SparkSession, config_path: str, plugins: Mapping[str, Step] | None = None
) -> DataFrame:
    """Run the configured steps, write the result as a new CSV version under ``output``, and read it back.

    The run report, ``report.json`` in the write step's directory, records the configuration, the completed steps,
    and the result's shape, summary statistics and output path.
    """
    config = read_settings(spark, config_path, RunConfig)
    step_registry = {
        **BUILT_IN_STEPS,
        **{
            name: pkgutil.resolve_name(import_path)
            for name, import_path in config.plugins.items()
        },
        **(plugins or {}),
    }
    validate_choices(
        (name for name, _ in config.transformations()), step_registry, "steps"
    )
    df = _transform(spark, config, step_registry)
    report_store = VersionedStore(
        spark, config.result_path("write", len(config.transformations()))
    )
    if not report_store.complete():
        with named_step("write"):
            _write(df, config, report_store)
    report = json.loads(
        "".join(read_lines(spark, f"{report_store.latest()}/report.json"))
    )
    return scan_csv(spark, report["output"], df.schema)


def _transform(
    spark: SparkSession, config: RunConfig, step_registry: Mapping[str, Step]
) -> DataFrame:
    plan = [("load", {}), *config.transformations()]
    checkpoints = [
        VersionedStore(spark, config.result_path(name, index))
        for index, (name, _) in enumerate(plan)
    ]
    n_completed = max(
        (
            index + 1
            for index, checkpoint in enumerate(checkpoints)
            if checkpoint.complete()
        ),
        default=0,
    )
    df = (
        spark.read.parquet(checkpoints[n_completed - 1].latest())
        if n_completed
        else None
    )
    for (name, options), checkpoint in zip(
        plan[n_completed:], checkpoints[n_completed:]
    ):
        with named_step(name):
            df = (
                _load(spark, config)
                if df is None
                else step_registry[name](df, config.id_column, **options)
            )
            df = sink_parquet(df, checkpoint.new_folder())
        log.info("finished step %s", name)
    return df


def _load(spark: SparkSession, config: RunConfig) -> DataFrame:
    required_columns = list(dict.fromkeys([config.id_column, *config.required_columns]))
    df = load_dataset(
        spark,
        config.source,
        config.file_type,
        config.schema,
        required_columns,
        **config.read_options,
    )
    return nullify_non_finite(df)


def _write(df: DataFrame, config: RunConfig, report_store: VersionedStore) -> None:
    spark = df.sparkSession
    output_dir = VersionedStore(spark, config.output).new_folder()
    write_csv(df, output_dir)
    numeric_columns = resolve_data_columns(df, config.id_column)
    statistics = (
        approximate_profile(df, numeric_columns).take(len(numeric_columns))
        if numeric_columns
        else []
    )
    report = {
        "configuration": asdict(config),
        "finished_steps": [
            "load",
            *(name for name, _ in config.transformations()),
            "write",
        ],
        "n_rows": df.count(),
        "columns": dict(df.dtypes),
        "statistics": [row.asDict() for row in statistics],
        "output": output_dir,
    }
    report_dir = report_store.new_folder()
    write_text(
        spark, f"{report_dir}/report.json", json.dumps(report, indent=2, default=str)
    )
    report_store.publish(report_dir)
