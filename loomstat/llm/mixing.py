"""Resample sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same expected, fractional number of copies. Rounding each independently would miss
the source's target by many documents. Instead, fractional documents are paired and mass is randomly transferred within
each pair, preserving the sum and each document's expectation, until one has an integer copy count. The other advances
to the next pairing. Pairings form a tree of bounded groups, so a large source is rounded in parallel across tasks, and
only the single document remaining at the root contributes rounding error.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from loomstat.functions.columns import ColumnLike, column
from loomstat.functions.hashing import DEFAULT_SEED, random_key
from loomstat.functions.numbers import finite_or_null, zero_if_null, ratio_or_zero
from loomstat.llm.ragged import GOLDEN_RATIO_64, mix64
from loomstat.llm.tables import join_findings, skew_aware_join
from loomstat.operators.ordering import running_total
from loomstat.workspace import materialize


def pivotal_round(
    sizes: np.ndarray, masses: np.ndarray, random_keys: np.ndarray
) -> tuple[np.ndarray, int]:
    """Round all masses but one to zero or the item's full size. Return the masses and the unrounded item's index.

    The total mass and each item's expected mass are preserved. ``random_keys`` holds one random 64-bit integer per
    item and determines the pairings and their outcomes, regardless of item order.
    """
    masses = masses.copy()
    random_keys = random_keys.view(np.uint64)
    pending = np.argsort(mix64(random_keys), kind="stable")
    while len(pending) > 1:
        first, second = pending[0:-1:2], pending[1::2]
        total = masses[first] + masses[second]
        max_mass = np.minimum(total, sizes[first])
        min_mass = np.maximum(total - sizes[second], 0)
        uniform_sample = (
            mix64(random_keys[first] * GOLDEN_RATIO_64 + random_keys[second]) >> 11
        ) / 2**53
        first_receives = (
            uniform_sample * (max_mass - min_mass) < masses[first] - min_mass
        )
        receiver = np.where(first_receives, first, second)
        donor = np.where(first_receives, second, first)
        masses[receiver] = np.minimum(total, sizes[receiver])
        masses[donor] = total - masses[receiver]
        pending = np.concatenate(
            [
                np.where(total >= sizes[receiver], donor, receiver),
                pending[2 * len(first) :],
            ]
        )
    return masses, int(pending[0])


@dataclass(frozen=True)
class SourceMix:
    """Resamples a corpus to ``total_factor`` times its size, allocated across sources by weight.

    Each source is capped at ``max_repeats`` times its size, and any excess is reallocated to the others by weight.
    A source's output differs from its target by at most half a document, and depends only on the rows and ``seed``,
    not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and if a source has
    several weights the largest is used. Null or negative sizes count as 0, and such documents get the integer part of
    their source's sampling rate. Rows with the same source and ID, including nulls, are sampled together and get the
    same number of copies. ``fan_in`` is the expected group size in the rounding tree.
    """

    total_factor: float = 1.0
    max_repeats: int = 2
    id_col: str = "doc_id"
    source_col: str = "source"
    seed: int = DEFAULT_SEED
    fan_in: int = 512

    def __post_init__(self):
        if self.total_factor < 0 or self.max_repeats < 1 or self.fan_in < 2:
            raise ValueError(
                "total_factor must not be negative, max_repeats at least 1 and fan_in at least 2"
            )

    def plan(self, docs: DataFrame, size: ColumnLike, weights: DataFrame) -> DataFrame:
        """Return each row's ID, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

        ``weights`` must contain the source column and a ``weight`` column.
        """
        rows = self._sized_rows(docs, size)
        return rows.join(self._copies(rows, weights), "key").select(
            col("key.id").alias(self.id_col),
            col("key.source.value").alias(self.source_col),
            "size",
            "source_size",
            "target",
            "copies",
            (col("size") * col("copies")).alias("taken"),
        )

    def apply(self, docs: DataFrame, size: ColumnLike, weights: DataFrame) -> DataFrame:
        """Return the resampled corpus, with one row per copy and a 1-based ``copy_no``."""
        copies = (
            self._copies(self._sized_rows(docs, size), weights)
            .filter("copies > 0")
            .select("key", "copies")
        )
        joined, allocation = join_findings(docs, self._key(), materialize(copies))
        copy_no = explode(sequence(lit(1), allocation["copies"])).alias("copy_no")
        return joined.select(*map(column, docs.drop("copy_no").columns), copy_no)

    def _source(self) -> Column:
        return struct(column(self.source_col).alias("value")).alias("source")

    def _key(self) -> Column:
        return struct(self._source(), column(self.id_col).alias("id")).alias("key")

    def _sized_rows(self, docs: DataFrame, size: ColumnLike) -> DataFrame:
        return materialize(
            docs.select(
                self._key(), greatest(column(size).cast("bigint"), lit(0)).alias("size")
            )
        )

    def _targets(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute the document ``count``, ``source_size`` and ``target`` of each ``source``.

        Uses water-filling: each target is the source's weight times a common scale factor, limited to its cap.
        Sources are ordered by the scale at which they reach their cap. Treating each in turn as the first uncapped
        source and dividing the remaining budget by the remaining weight gives a lower bound on the scale. The bound
        is exact for the true first uncapped source, so the scale is the maximum of these bounds.
        """
        valid_weights = weights.select(
            self._source(), finite_or_null("weight").cast("double").alias("weight")
        ).filter("weight > 0")
        source_sizes = doc_sizes.groupBy("key.source").agg(
            count("*").alias("count"), F.sum("size").alias("source_size")
        )
        max_weights = valid_weights.groupBy("source").agg(
            F.max("weight").alias("weight")
        )
        sources = materialize(source_sizes.join(max_weights, "source", "left"))
        budget = self.total_factor * (sources.agg(F.sum("source_size")).first()[0] or 0)
        cap = self.max_repeats * col("source_size")
        weight = col("weight")
        sort_keys = [(cap / weight).desc(), "source"]
        cumulative = running_total(
            sources.filter(weight.isNotNull()),
            sort_keys,
            {"caps": cap, "weights": weight},
        )
        remaining_budget = budget - (col("caps_total") - col("caps"))
        scale = (
            cumulative.agg(F.max(remaining_budget / col("weights"))).first()[0] or 0.0
        )
        return sources.withColumn(
            "target", least(cap.cast("double"), scale * zero_if_null(weight))
        ).drop("weight")

    def _copies(self, rows: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute ``copies``, ``source_size`` and ``target`` for each ``key``."""
        doc_sizes = materialize(rows.groupBy("key").agg(F.sum("size").alias("size")))
        sources = self._targets(doc_sizes, weights)
        rate = ratio_or_zero("target", "source_size")
        sampling_key = random_key("key", seed=self.seed)
        pending = skew_aware_join(
            doc_sizes.withColumn("source", col("key.source")), sources, ["source"]
        ).withColumns(
            {
                "whole": floor(rate),
                "mass": (rate - floor(rate)) * col("size"),
                "draw": sampling_key,
                "node": pmod(sampling_key, ceil(col("count") / self.fan_in)),
                "is_open": lit(True),
            }
        )
        rounded_parts = []
        n_pending = sources.agg(F.max("count")).first()[0] or 0
        while n_pending > 1:
            tree_level = materialize(
                pending.groupBy("source", "node").applyInArrow(
                    _round_node, pending.schema
                )
            )
            rounded_parts.append(tree_level.filter("NOT is_open"))
            pending = tree_level.filter("is_open").withColumn(
                "node", expr(f"node div {self.fan_in}")
            )
            n_pending = -(-n_pending // self.fan_in)
        copies = col("whole") + (2 * col("mass") > col("size")).cast("int")
        rounded = reduce(DataFrame.unionByName, [*rounded_parts, pending])
        return rounded.select(
            "key", "source_size", "target", copies.cast("int").alias("copies")
        )


def _round_node(group: pa.Table) -> pa.Table:
    masses, pending_index = pivotal_round(
        *(group[name].to_numpy() for name in ("size", "mass", "draw"))
    )
    updated_columns = {
        "mass": masses,
        "is_open": np.arange(len(masses)) == pending_index,
    }
    return pa.table(
        {name: updated_columns.get(name, group[name]) for name in group.column_names},
        group.schema,
    )
