"""Parse configuration files and load the source tables they reference."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

import yaml
from pyspark.sql import DataFrame, SparkSession

from loomstat.errors import InputError
from loomstat.sources.files import load_dataset
from loomstat.sources.storage import read_lines

Settings = TypeVar("Settings")


@dataclass(frozen=True, kw_only=True)
class Source:
    """A table's location and format. ``read_options`` are passed to the reader, e.g. ``multiline: false`` for CSV."""

    path: str
    file_type: str
    schema: str | None = None
    read_options: dict = field(default_factory=dict)

    def load(
        self,
        spark: SparkSession,
        required_columns: Sequence[str | None],
        path: str | None = None,
    ) -> DataFrame:
        """Load the table, optionally overriding its ``path``. Raise an error listing any missing required columns."""
        columns = [name for name in dict.fromkeys(required_columns) if name]
        return load_dataset(
            spark,
            path or self.path,
            self.file_type,
            self.schema,
            columns,
            **self.read_options,
        )


def read_settings(
    spark: SparkSession, path: str, settings_cls: Callable[..., Settings]
) -> Settings:
    """Parse a YAML or JSON file into ``settings_cls``. Raise ``InputError`` naming any missing or unknown setting."""
    try:
        return settings_cls(**yaml.safe_load("\n".join(read_lines(spark, path))))
    except (TypeError, yaml.YAMLError) as error:
        raise InputError(f"bad configuration in {path}: {error}") from error


def validate_choices(
    selected: Iterable[str], allowed: Collection[str], label: str
) -> None:
    """Raise ``InputError`` if any selected value is not in ``allowed``."""
    if unknown := [name for name in selected if name not in allowed]:
        raise InputError(
            f"unknown {label}: {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )
