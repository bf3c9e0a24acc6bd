"""Versioned Parquet tables.

Each change is written to a new directory and committed by its ``_SUCCESS`` marker. Partial writes are never
visible, writes are idempotent per version, and files are never overwritten, so concurrent reads are safe.
"""

import re
import uuid
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loomstat.errors import InputError
from loomstat.sizing import create_literal_df
from loomstat.sources.storage import glob, write_text

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class VersionedStore:
    """Manages the numbered version directories under ``path``."""

    spark: SparkSession
    path: str

    def complete(self) -> dict[int, str]:
        """Map each committed version to its directory, in ascending version order."""
        version_dirs = (
            marker.rsplit("/", 1)[0]
            for marker in glob(self.spark, f"{self.path}/v[0-9]*-*/{_SUCCESS_MARKER}")
        )
        return {
            int(re.search(r"/v([0-9]+)-[^/]*\Z", version_dir)[1]): version_dir
            for version_dir in version_dirs
        }

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        version_dirs = self.complete()
        if not version_dirs:
            raise InputError(f"nothing has been stored at {self.path}")
        return version_dirs[max(version_dirs)]

    def new_folder(self, version: int | None = None) -> str:
        """Return a unique path for one attempt to write ``version``, which defaults to the next version."""
        if version is None:
            version = max(self.complete(), default=-1) + 1
        return f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:8]}"

    def publish(self, version_dir: str) -> None:
        """Commit a multi-table version. Call this after all of its tables have been written."""
        write_text(self.spark, f"{version_dir}/{_SUCCESS_MARKER}", "")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by versioned upserts.

    ``merge`` lists the aggregates that combine rows with the same key, such as a sum or the latest value; they must
    accept their own output. An upsert writes only the affected keys. When a tier reaches ``compact_every`` versions,
    they are compacted into one version in the next tier and can then be expired. Higher tiers are left unchanged,
    so a row is rewritten only once per tier over the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Sequence[Column],
        compact_every: int = 16,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._keys = keys
        self._merge = merge
        self._compact_every = compact_every
        self._path = path

    def last_applied(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        return max(ChainMap(*self._current_tiers()), default=-1)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Merge ``df`` into the table. This is a no-op unless ``version`` is greater than the last applied version."""
        tiers = self._current_tiers()
        if version > max(ChainMap(*tiers), default=-1):
            full_tiers = list(
                takewhile(lambda tier: len(tier) + 1 >= self._compact_every, tiers)
            )
            df = reduce(
                DataFrame.unionByName, map(self._scan, full_tiers), df.to(self._schema)
            )
            self._merged(df).sortWithinPartitions(*self._keys).write.parquet(
                self._tier(len(full_tiers)).new_folder(version)
            )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        version_dirs = ChainMap(*self._current_tiers())
        return (
            self._merged(self._scan(version_dirs))
            if len(version_dirs) > 1
            else self._scan(version_dirs)
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows written by the latest upsert, given its ``version``. They include every affected key."""
        return self._scan({version: ChainMap(*self._current_tiers())[version]})

    def _tier(self, level: int) -> VersionedStore:
        return VersionedStore(self._spark, f"{self._path}/tier{level}")

    def _current_tiers(self) -> list[dict[int, str]]:
        """Return each tier's versions that have not been compacted into a higher tier, lowest tier first."""
        levels = [
            int(path.rpartition("tier")[2])
            for path in glob(self._spark, f"{self._path}/tier[0-9]*")
        ]
        tiers = [
            self._tier(level).complete() for level in range(max(levels, default=-1) + 1)
        ]
        compacted_up_to = [
            max(ChainMap(*tiers[level + 1 :]), default=-1)
            for level in range(len(tiers))
        ]
        return [
            {v: path for v, path in tier.items() if v > cutoff}
            for tier, cutoff in zip(tiers, compacted_up_to)
        ]

    def _scan(self, version_dirs: Mapping[int, str]) -> DataFrame:
        if not version_dirs:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*version_dirs.values())

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._merge).to(self._schema)
