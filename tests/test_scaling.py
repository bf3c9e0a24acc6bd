"""Tests for the utilities that handle skew and enforce size limits, and their physical plans."""

import random
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from loomstat.errors import TooLargeError
from loomstat.operators.batches import Passes
from loomstat.operators.joins import (
    Lookup,
    bounded_cross_join,
    join_salted,
    normalize_by_max,
    share_of_total,
)
from loomstat.operators.ordering import running_total, top_k_per_group, with_row_number
from loomstat.parallel import run_concurrently, spread
from loomstat.plans.credit.scores import cost_threshold_sweep
from loomstat.plans.recommender.serving import recommend_popular
from loomstat.sizing import BROADCAST_BYTES_KEY, collect_bounded, is_broadcastable
from loomstat.workspace import materialize, new_folder, get_checkpoint_dir
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    table,
)


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_total_matches_python_reference(either_size, by):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), step, rng.choice([None, -2, 5]))
        for step in range(200)
    ]
    df = table("group string, step int, x int", *rows)
    result_df = running_total(
        df,
        [desc("step")],
        {"sum": col("x")},
        by,
        earlier_max={"peak": col("step") % 37},
    )
    expected = []
    for group in {row[0] if by else None for row in rows}:
        group_rows = [row for row in reversed(rows) if not by or row[0] == group]
        sums = list(accumulate(x or 0 for _, _, x in group_rows))
        prior_maxima = [
            None,
            *accumulate((step % 37 for _, step, _ in group_rows), max),
        ]
        expected += [
            (row[1], total, sums[-1], prior_max)
            for row, total, prior_max in zip(group_rows, sums, prior_maxima)
        ]
    assert collect_sorted_rows(result_df, "step", "sum", "sum_total", "peak") == sorted(
        expected
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, as_if_huge):
    ranked_df = with_row_number(
        spark.range(5000).withColumn("key", xxhash64("id")), ["key"]
    ).repartition("id")
    before = collect_sorted_rows(ranked_df)
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(spark._jsc.sc().env().executorId())
    assert collect_sorted_rows(ranked_df) == before and sorted(
        row[2] for row in before
    ) == list(range(1, 5001))


def test_running_total_distributes_single_group_across_partitions(spark, as_if_huge):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        totals_df = running_total(
            spark.range(20_000).withColumn("key", lit(1)),
            ["id"],
            {"sum": col("id")},
            ["key"],
        )
        assert max_partition_fraction(materialize(totals_df)) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = when(col("id") % 3 == 0, 1).when(col("id") % 7 != 0, col("id") % 100)
    left_df = spark.range(600, numPartitions=5).select(join_key.alias("key"), "id")
    right_df = table(
        "key int, name string",
        (1, "one"),
        (1, "uno"),
        (None, "null"),
        *((key, str(key)) for key in range(2, 90)),
    )
    assert collect_sorted_rows(
        join_salted(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_salted_join_distributes_duplicate_rows(spark, as_if_huge):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        skewed_df = spark.range(32_000, numPartitions=32).select(
            (col("id") * 0).alias("key")
        )
        assert (
            max_partition_fraction(
                join_salted(
                    skewed_df, table("key bigint, name string", (0, "hot")), ["key"]
                )
            )
            < 0.3
        )


def test_salted_join_distributes_hot_key_from_single_partition(spark, as_if_huge):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        skewed_df = spark.range(32_000, numPartitions=2).withColumn(
            "key", expr("id div 16000")
        )
        assert (
            max_partition_fraction(
                join_salted(
                    skewed_df, table("key bigint, name string", (0, "hot")), ["key"]
                )
            )
            < 0.3
        )


def test_broadcast_requires_measured_size_within_threshold(spark):
    texts_df = spark.range(100).select(
        "id", array(repeat(col("id").cast("string"), 1000)).alias("texts")
    )
    with session_settings(spark, {BROADCAST_BYTES_KEY: "50000"}):
        assert is_broadcastable(texts_df.select("id")) and not is_broadcastable(
            texts_df
        )
        assert Lookup(texts_df.select("id"), ["id"]).is_broadcast
        assert "Broadcast" not in get_physical_plan(
            Lookup(texts_df, ["id"]).join(spark.range(10))
        )


def test_row_limits_raise_instead_of_truncating(spark):
    with pytest.raises(TooLargeError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
    with pytest.raises(TooLargeError):
        bounded_cross_join(spark.range(2), spark.range(4).toDF("option"), 3, "options")


def test_normalization_handles_null_groups_and_zero_totals(either_size):
    df = table("group string, x int", ("a", 1), ("a", 3), (None, 2), ("zero", 0))
    assert collect_sorted_rows(share_of_total(df, "x", ["group"])) == [
        (None, 2, 1),
        ("a", 1, 0.25),
        ("a", 3, 0.75),
        ("zero", 0, 0),
    ]
    assert collect_sorted_rows(normalize_by_max(df, "x"), "score") == [
        (0,),
        (1 / 3,),
        (2 / 3,),
        (1,),
    ]


def test_sum_batches_tree_aggregates_many_partitions(spark):
    passes = Passes.over(spark.range(1000, numPartitions=70).filter("id >= 100"))
    count, total = passes.sum_batches(
        lambda batch: [np.array(batch.num_rows), batch["id"].to_numpy().sum()]
    )
    assert (count, total) == (900, sum(range(100, 1000)))


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_group(
            spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        popular_plan, sweep_plan = (
            get_physical_plan(job(spark, small_dir))
            for job in (recommend_popular, cost_threshold_sweep)
        )
    assert (
        "ReadSchema: struct<content_id:bigint,is_favorite:boolean>" in popular_plan
        and "TakeOrderedAndProject" in popular_plan
    )
    assert (
        "ReadSchema: struct<bureau_score:double,response:int>" in sweep_plan
        and "In(response, [0,1])" in sweep_plan
    )


def test_spread_skips_repartition_for_large_inputs(spark):
    assert "Exchange" in get_physical_plan(spread(spark.range(10)))
    assert "Exchange" not in get_physical_plan(spread(spark.range(10**12)))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(8)]
    ) == list(range(8))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_folder(spark, "anything")


def test_cluster_requires_configured_checkpoint_dir():
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_spread_by_key_derives_partition_count_from_file_size(spark, tmp_path):
    spark.range(5_000_000).select(xxhash64("id").alias("id")).write.parquet(
        f"{tmp_path}/ids"
    )
    ids_df = spark.read.parquet(f"{tmp_path}/ids")
    assert ", 5), REPARTITION_BY_NUM" in get_physical_plan(spread(ids_df, "id"))
    assert ", 5), REPARTITION_BY_NUM" in get_physical_plan(
        spread(ids_df.join(spark.range(10**9), "id"), "id")
    )
