"""Integrity checks for WARC archive replicas using Merkle trees.

Each file has its own tree. The leaves are the digests of the stored records. Each internal node hashes the offsets,
lengths and digests of its children in order, so it verifies one byte range of the file. The expected tree is built
from the index, and the actual trees from each replica's bytes. An intact file only needs a root comparison; otherwise
only the children of mismatched nodes are compared, down to the record level.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from loomstat.llm.tables import with_join_hint
from loomstat.llm.warc import list_files, read_record_bytes
from loomstat.parallel import choose_task_count
from loomstat.workspace import materialize

# File reads are partitioned across tasks in byte ranges of this size.
_READ_RANGE_BYTES = 1 << 20
_NODE_SCHEMA = "replica string, file string, node bigint, offset bigint, length bigint, sha256 string"


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for every file in every replica, stored as one DataFrame per level from leaves to roots.

    Each level has the columns ``replica``, ``file``, ``node``, ``offset``, ``length`` and ``sha256``. Trees built from
    the index have a null replica. The children of node n are numbered from ``fan_out * n``.
    """

    levels: Sequence[DataFrame]
    fan_out: int

    @classmethod
    def build(
        cls, index: DataFrame, replicas: Mapping[str, str], fan_out: int = 32
    ) -> "MerkleForest":
        """Build the trees by reading every indexed record from each replica folder. Index entries are deduplicated."""
        if fan_out < 2 or not replicas:
            raise ValueError("give at least one replica, and a fan_out of 2 or more")
        levels = [materialize(_compute_leaf_hashes(index, dict(replicas)))]
        max_node = levels[0].agg(F.max("node")).first()[0]
        child = struct(
            "node", concat_ws(":", "offset", "length", "sha256").alias("line")
        )
        digest = sha2(array_join(sort_array(collect_list(child))["line"], "\n"), 256)
        while max_node:
            parents = levels[-1].groupBy(
                "replica", "file", expr(f"node div {fan_out}").alias("parent")
            )
            parent_hashes = parents.agg(
                F.min("offset").alias("offset"),
                F.sum("length").alias("length"),
                digest.alias("sha256"),
            )
            levels.append(
                materialize(parent_hashes.withColumnRenamed("parent", "node"))
            )
            max_node //= fan_out
        return cls(levels, fan_out)

    def roots(self) -> DataFrame:
        """Return the root digest per replica and file. Sites only need to exchange these to verify intact files."""
        return self.levels[-1].select("replica", "file", "length", "sha256")

    def mismatches(self) -> Iterator[DataFrame]:
        """Yield each level's ``replica``, ``file`` and ``node`` rows that differ from the index, roots first."""
        mismatched = _find_mismatched_nodes(self.levels[-1])
        yield mismatched
        for level in reversed(self.levels[:-1]):
            mismatched_parents = with_join_hint(
                mismatched.select("file", col("node").alias("parent"))
            )
            children = level.withColumn("parent", expr(f"node div {self.fan_out}"))
            mismatched = _find_mismatched_nodes(
                children.join(mismatched_parents, ["file", "parent"], "left_semi")
            )
            yield mismatched


def audit_replicas(
    index: DataFrame, replicas: Mapping[str, str], fan_out: int = 32
) -> DataFrame:
    """Add ``damaged_in`` (sorted names of replicas with a damaged copy) and ``restore_from`` to each index entry.

    Modified, truncated and missing records or files count as damaged. ``restore_from`` is the first replica with an
    intact copy of a damaged record, or null if the record is undamaged or has no intact copy. Entries with a null file,
    record number, offset or length cannot be checked and get null in both columns. A null digest matches no replica.
    """
    *_, mismatched_leaves = MerkleForest.build(index, replicas, fan_out).mismatches()
    damaged = mismatched_leaves.groupBy("file", col("node").alias("record_no")).agg(
        sort_array(collect_set("replica")).alias("damaged_in")
    )
    joined = index.drop("damaged_in").join(damaged, ["file", "record_no"], "left")
    is_verifiable = expr("file IS NOT NULL AND record_no + offset + length IS NOT NULL")
    return joined.withColumns(
        {
            "damaged_in": when(is_verifiable, coalesce("damaged_in", array())),
            "restore_from": get(array_except(lit(list(replicas)), "damaged_in"), 0),
        }
    )


def find_unindexed_ranges(index: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Return the ``replica``, ``file``, ``offset`` and ``length`` of trailing bytes and files not in the index."""
    spark = index.sparkSession
    listings = (
        list_files(spark, folder).withColumn("replica", lit(name))
        for name, folder in replicas.items()
    )
    end_offsets = index.groupBy("file").agg(
        F.max(col("offset") + col("length")).alias("offset")
    )
    files = (
        reduce(DataFrame.union, listings)
        .join(end_offsets, "file", "left")
        .fillna(0, ["offset"])
    )
    return files.selectExpr(
        "replica", "file", "offset", "size - offset AS length"
    ).filter("length > 0")


def _compute_leaf_hashes(index: DataFrame, replicas: dict[str, str]) -> DataFrame:
    entries = index.select(
        "file", col("record_no").alias("node"), "offset", "length", "sha256"
    )
    bucketed = entries.dropna(subset=["file", "node", "offset", "length"]).withColumn(
        "stretch", expr(f"offset div {_READ_RANGE_BYTES}")
    )

    def hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.add_column(0, "replica", pa.nulls(len(batch), pa.string()))
            for name, folder in replicas.items():
                digests = pa.array(
                    [
                        hashlib.sha256(data).hexdigest()
                        for data in read_record_bytes(folder, batch)
                    ],
                    pa.string(),
                )
                replica_batch = batch.drop_columns("sha256").append_column(
                    "sha256", digests
                )
                yield replica_batch.add_column(
                    0, "replica", pa.repeat(name, len(batch))
                )

    partitioned = (
        bucketed.repartition(choose_task_count(index.sparkSession), "file", "stretch")
        .distinct()
        .drop("stretch")
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        hash_records, _NODE_SCHEMA
    )


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    is_expected = col("replica").isNull()
    digests = nodes.groupBy("file", "node").agg(
        F.max(when(is_expected, col("sha256"))).alias("expected"),
        collect_list(when(~is_expected, struct("replica", "sha256"))).alias("found"),
    )
    digest_pairs = digests.select("file", "node", "expected", inline("found"))
    return materialize(
        digest_pairs.filter("NOT sha256 <=> expected").select("replica", "file", "node")
    )
