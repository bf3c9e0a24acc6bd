"""Readers for the common tabular file formats."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loomstat.errors import InputError
from loomstat.functions.columns import require_columns
from loomstat.sources.arff import scan_arff
from loomstat.sources.storage import require_content, require_path

Schema = StructType | str | None

# Use a null marker that never occurs in the data, so only missing values are null and a quoted "" stays empty.
_UNUSED_NULL_MARKER = "\x00null\x00"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return scan_parquet(spark, f"{data_dir}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Read Parquet files, matching columns by name if a schema is provided."""
    return spark.read.load(path, "parquet", schema)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Schema = None,
    *,
    all_strings: bool = False,
    sep: str = ",",
    header: bool = True,
    comment: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read delimited text files with RFC 4180 quoting.

    If ``schema`` is provided, its field names must match the header. Otherwise the schema is inferred in an extra
    pass, unless ``all_strings`` is set. In multiline mode each file is read by a single task; pass
    ``multiline=False`` to make large files splittable when their values contain no line breaks.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=sep,
        header=header,
        comment=comment,
        escape='"',
        multiLine=multiline,
        nullValue=_UNUSED_NULL_MARKER,
        inferSchema=schema is None and not all_strings,
        enforceSchema=False,
    )


def scan_tsv(
    spark: SparkSession, path: str, schema: Schema = None, **options
) -> DataFrame:
    """Read tab-separated files, forwarding ``options`` to ``scan_csv``."""
    return scan_csv(spark, path, schema, sep="\t", **options)


def scan_json(
    spark: SparkSession, path: str, schema: Schema = None, *, lines: bool = True
) -> DataFrame:
    """Read JSON Lines, or one JSON array per file if ``lines`` is false. Gzip is detected by file extension."""
    return spark.read.json(path, schema=schema, multiLine=not lines, mode="FAILFAST")


READERS: Mapping[str, Callable[..., DataFrame]] = {
    "csv": scan_csv,
    "tsv": scan_tsv,
    "json": partial(scan_json, lines=False),
    "jsonl": scan_json,
    "json_gz": scan_json,
    "parquet": scan_parquet,
    "arff": lambda spark, path, schema: scan_arff(spark, path),
}


def load_dataset(
    spark: SparkSession,
    path: str,
    file_type: str,
    schema: Schema = None,
    required: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read a dataset, raising an error if the file type is unsupported or required columns are missing.

    Empty files are also rejected unless an explicit schema is provided.
    """
    if file_type not in READERS:
        raise InputError(
            f"unsupported file type '{file_type}'; choose from {', '.join(READERS)}"
        )
    (require_content if schema is None else require_path)(spark, path)
    return require_columns(READERS[file_type](spark, path, schema, **options), required)


@dataclass(frozen=True)
class DatasetBatch:
    """One input batch of a dataset. ``renames`` maps legacy column names to the current schema."""

    path: str
    file_type: str
    schema: Schema = None
    renames: Mapping[str, str] = field(default_factory=dict)


def union_batches(spark: SparkSession, batches: Sequence[DatasetBatch]) -> DataFrame:
    """Union batches by column name. Missing columns are null, and ``source_format`` records each row's file type."""
    batch_dfs = [
        load_dataset(spark, batch.path, batch.file_type, batch.schema)
        .withColumnsRenamed(dict(batch.renames))
        .withColumn("source_format", lit(batch.file_type))
        for batch in batches
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batch_dfs
    )
