"""Item affinity: likes, co-occurrence counts and association rules."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from loomstat.functions.hashing import random_key
from loomstat.operators.joins import Lookup, join_lookup
from loomstat.parallel import spread, choose_task_count
from loomstat.workspace import materialize, materialize_unless_scan

LIKE_RATING_THRESHOLD = 3.5
ITEMS_PER_BLOCK = 1000


def build_rated_pairs(
    interactions: DataFrame, like_threshold: float = LIKE_RATING_THRESHOLD
) -> DataFrame:
    """Return one row per rated user-item pair, with ``liked`` set if any rating is at least ``like_threshold``."""
    rated = interactions.dropna(subset=["user_id", "content_id", "rating"])
    return rated.groupBy("user_id", "content_id").agg(
        (F.max("rating") >= like_threshold).alias("liked")
    )


def pivot_preferences(
    rated: DataFrame, item_ids: list[int], n_columns: int
) -> DataFrame:
    """Pivot to one row per user, with 0/1 like flags for ``item_ids`` in ``item_1`` to ``item_<n_columns>``."""
    padded_ids = [*item_ids, *[None] * (n_columns - len(item_ids))]
    likes = (
        col("liked") & col("content_id").eqNullSafe(item_id) for item_id in padded_ids
    )
    flags = (
        F.max(like).cast("int").alias(f"item_{index}")
        for index, like in enumerate(likes, start=1)
    )
    return rated.groupBy("user_id").agg(*flags)


def cooccurrence_counts(
    pairs: DataFrame, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Count the shared users (``n_users``) of each ``item_a`` < ``item_b``, given distinct user-item pairs.

    The output has a row for every two items with a user in common. To avoid skew, long item lists are split into
    blocks of about ``block_size``, and block pairs are shuffled across tasks before being exploded.
    """
    pairs = materialize_unless_scan(pairs.select("user_id", "content_id"))
    heavy_users = (
        pairs.groupBy("user_id")
        .agg(ceil(count("*") / block_size).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    blocks = (
        join_lookup(pairs, heavy_users, ["user_id"], "left")
        .fillna(1, ["n_blocks"])
        .withColumn("block", pmod(random_key("content_id"), "n_blocks"))
        .transform(spread, "user_id", "block")
        .groupBy("user_id", "block", "n_blocks")
        .agg(sort_array(collect_list("content_id")).alias("items"))
    )
    exploded = blocks.select("items", posexplode("items").alias("index", "one"))
    within_block = exploded.select(
        "one", explode(F.slice("items", col("index") + 2, size("items"))).alias("other")
    )
    cross_block = (
        _join_block_pairs(blocks)
        .select(explode("items").alias("one"), "others")
        .select("one", explode("others"))
    )
    pair_keys = [
        least("one", "other").alias("item_a"),
        greatest("one", "other").alias("item_b"),
    ]
    return (
        within_block.union(cross_block)
        .groupBy(*pair_keys)
        .agg(count("*").alias("n_users"))
    )


def _join_block_pairs(blocks: DataFrame) -> DataFrame:
    block = col("block")
    join_keys = ["user_id", "first", "second"]
    n_tasks = choose_task_count(blocks.sparkSession)
    left = blocks.filter(block < col("n_blocks") - 1).select(
        "user_id",
        block.alias("first"),
        explode(sequence(block + 1, col("n_blocks") - 1)).alias("second"),
        "items",
    )
    right = blocks.filter(block > 0).select(
        "user_id",
        explode(sequence(lit(0), block - 1)).alias("first"),
        block.alias("second"),
        col("items").alias("others"),
    )
    return left.repartition(n_tasks, *join_keys).join(
        right.repartition(n_tasks, *join_keys).hint("merge"), join_keys
    )


def mine_association_rules(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine ``antecedent`` => ``consequent`` rules (both sorted arrays) from every split of each frequent itemset.

    Moving an item to the consequent never increases confidence, so only rules meeting ``min_confidence`` are extended.
    """
    pairs = materialize(
        df.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    total_baskets = pairs.select("basket").distinct().count() or 1
    item_sets = _frequent_item_sets(
        pairs, max(math.ceil(Fraction(str(min_support)) * total_baskets), 1)
    )
    counts = Lookup(item_sets, ["items"])
    confidence = col("n_baskets") / col("n_antecedent")

    def with_support_count(rules: DataFrame, side: str) -> DataFrame:
        return (
            counts.join(rules.withColumn("items", col(side)))
            .withColumnRenamed("freq", f"n_{side}")
            .drop("items")
        )

    def extend_rules(rules: DataFrame) -> DataFrame:
        exploded = rules.filter(size("antecedent") > 1).withColumn(
            "item", explode("antecedent")
        )
        candidates = exploded.filter(
            "size(consequent) = 0 OR item > array_max(consequent)"
        ).select(
            array_remove("antecedent", col("item")).alias("antecedent"),
            array_append("consequent", col("item")).alias("consequent"),
            "n_baskets",
        )
        return materialize(
            with_support_count(candidates, "antecedent").filter(
                confidence >= min_confidence
            )
        )

    seed_rules = item_sets.selectExpr(
        "items AS antecedent", "slice(items, 1, 0) AS consequent", "freq AS n_baskets"
    )
    levels = [extend_rules(seed_rules)]
    while not levels[-1].filter(size("antecedent") > 1).isEmpty():
        levels.append(extend_rules(levels[-1]))
    return with_support_count(
        reduce(DataFrame.unionByName, levels), "consequent"
    ).select(
        *("antecedent", "consequent", "n_baskets"),
        (col("n_baskets") / total_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * total_baskets / col("n_consequent")).alias("lift"),
    )


def _frequent_item_sets(pairs: DataFrame, min_count: int) -> DataFrame:
    """Mine frequent itemsets with FP-Growth, filtering out infrequent items first to bound the basket size.

    The number of frequent items is at most the mean basket size divided by the minimum support, at any table size.
    """
    frequent_items = (
        pairs.groupBy("item").count().filter(col("count") >= min_count).select("item")
    )
    filtered_pairs = join_lookup(pairs, frequent_items, ["item"])
    baskets = materialize(
        filtered_pairs.groupBy("basket").agg(collect_list("item").alias("items"))
    )
    # Subtract 0.5 from the count so that floating-point rounding cannot change which itemsets are frequent.
    min_support = min((min_count - 0.5) / (baskets.count() or 1), 1.0)
    item_sets = (
        FPGrowth(
            minSupport=min_support, numPartitions=choose_task_count(pairs.sparkSession)
        )
        .fit(baskets)
        .freqItemsets
    )
    return materialize(item_sets.select(sort_array("items").alias("items"), "freq"))
