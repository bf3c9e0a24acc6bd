"""Batch ranking of recommendations for all users, without cross joining users with the full catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from loomstat.functions.hashing import DEFAULT_SEED, random_key
from loomstat.functions.numbers import to_significant_digits
from loomstat.operators.joins import bounded_cross_join, join_lookup
from loomstat.operators.ordering import top_k_per_group, top_n, with_row_number
from loomstat.operators.recommend.history import HISTORY_SIZE
from loomstat.operators.sampling import is_in_first_fraction
from loomstat.parallel import run_concurrently, spread
from loomstat.workspace import materialize

LIST_SIZE = 10
FAMILIAR_BOOST = 1.2

_TIE_SIGNIFICANT_DIGITS = 12


def personalized_lists(
    scores: DataFrame,
    history: DataFrame,
    k: int = LIST_SIZE,
    boost: float = FAMILIAR_BOOST,
    history_size: int = HISTORY_SIZE,
) -> DataFrame:
    """Build two lists per user in ``history``: 'boosted' scales seen items' scores by ``boost``, 'unseen' omits them.

    Scores depend only on the item, so a user's top ``k`` must come from their history (at most ``history_size``
    items) or the global top ``k + history_size``. Only those candidates are ranked, and the result is exact.
    """
    top_items = scores.orderBy(desc("score"), "content_id").limit(k + history_size)
    scored_history = join_lookup(
        history.select("user_id", "content_id"), scores, ["content_id"], "left"
    )

    def build_entry(score: Column, is_seen: bool) -> Column:
        fields = [
            (-score).alias("order"),
            "content_id",
            score.alias("score"),
            lit(is_seen).alias("familiar"),
        ]
        return when(score.isNotNull(), struct(*fields))

    users = scored_history.groupBy("user_id").agg(
        collect_list(build_entry(col("score") * boost, True)).alias("own")
    )
    top_entries = top_items.agg(
        sort_array(collect_list(build_entry(col("score"), False)))
    )
    users = users.withColumn("leaders", top_entries.scalar())
    candidates = F.slice("leaders", 1, k + size("own"))
    unseen = F.filter(
        candidates, lambda item: ~array_contains("own.content_id", item["content_id"])
    )
    lists_by_name = create_map(
        lit("boosted"), sort_array(concat("own", unseen)), lit("unseen"), unseen
    )
    user_lists = users.select(
        "user_id", explode(lists_by_name).alias("list_name", "items")
    )
    exploded = user_lists.select(
        "user_id",
        "list_name",
        posexplode(F.slice("items", 1, k)).alias("index", "item"),
    )
    return exploded.select(
        "user_id", "list_name", (col("index") + 1).alias("rank"), "item.*"
    ).drop("order")


def recommend_cold_start(
    scores: DataFrame,
    users: DataFrame,
    k: int = LIST_SIZE,
    pool_fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic uniform sample of ``k`` items per user from the top ``pool_fraction``, ranked by score.

    Floyd's algorithm samples ``k`` distinct pool positions per user, regardless of the pool size.
    """
    pool = (
        with_row_number(scores, [desc("score"), "content_id"])
        .filter(is_in_first_fraction(pool_fraction))
        .drop("position_total")
    )
    pool_size = pool.count()

    def sample_position(acc: Column, upper_bound: Column) -> Column:
        candidate = pmod(random_key("user_id", upper_bound, seed=seed), upper_bound) + 1
        return array_append(
            acc, when(array_contains(acc, candidate), upper_bound).otherwise(candidate)
        )

    upper_bounds = lit(list(range(max(pool_size - k, 0) + 1, pool_size + 1))).cast(
        "array<bigint>"
    )
    positions = sort_array(
        aggregate(upper_bounds, array().cast("array<bigint>"), sample_position)
    )
    sampled = spread(users).select(
        "user_id", posexplode(positions).alias("index", "position")
    )
    items = join_lookup(sampled, pool, ["position"])
    return items.select(
        "user_id", (col("index") + 1).alias("rank"), "content_id", "score"
    )


def get_popular_items(
    interactions: DataFrame, k: int = LIST_SIZE, min_interactions: int = 10
) -> DataFrame:
    """Return the top ``k`` items with at least ``min_interactions``, by ``favorite_rate`` then interaction count."""
    item_stats = (
        interactions.dropna(subset="content_id")
        .groupBy("content_id")
        .agg(
            count("*").alias("n_interactions"),
            (count_if("is_favorite") / count("*")).alias("favorite_rate"),
        )
    )
    order = [desc("favorite_rate"), desc("n_interactions"), "content_id"]
    return top_n(
        item_stats.filter(col("n_interactions") >= min_interactions), order, k
    ).select("rank", *item_stats.columns)


def recommend(
    interactions: DataFrame, scores: DataFrame, history: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Recommend ``k`` items for each user in the log, using the first ``source`` with results for that user.

    Users with history get 'personalized' items and the rest get 'cold_start' items; 'popular' is the fallback.
    """
    scores, history, users = run_concurrently(
        interactions.sparkSession,
        [
            lambda: materialize(scores),
            lambda: materialize(history.select("user_id", "content_id")),
            lambda: materialize(interactions.select("user_id").dropna().distinct()),
        ],
    )
    boosted = personalized_lists(scores, history, k).filter(
        col("list_name") == "boosted"
    )
    personalized = join_lookup(
        boosted, scores.withColumnRenamed("score", "base_score"), ["content_id"]
    )
    cold_start_users = users.join(history, "user_id", "left_anti")
    cold_start = recommend_cold_start(scores, cold_start_users, k).withColumn(
        "base_score", col("score")
    )
    recommendations = materialize(
        _with_source(personalized, "personalized").union(
            _with_source(cold_start, "cold_start")
        )
    )
    fallback_users = users.join(
        recommendations.filter("rank = 1"), "user_id", "left_anti"
    )
    if fallback_users.isEmpty():
        return recommendations
    fallback = bounded_cross_join(
        fallback_users,
        materialize(get_popular_items(interactions, k)),
        k,
        "popular items",
    )
    scored_fallback = fallback.withColumns(
        {"score": col("favorite_rate"), "base_score": lit(None)}
    )
    return recommendations.union(_with_source(scored_fallback, "popular"))


def _with_source(df: DataFrame, source: str) -> DataFrame:
    return df.select(
        "user_id",
        "rank",
        lit(source).alias("source"),
        "content_id",
        "base_score",
        "score",
    )


def diversify(
    scored: DataFrame, score_col: str, k: int = LIST_SIZE, discount: float = 0.7
) -> DataFrame:
    """Return each user's top ``k`` items by ``score``, penalizing repeated categories.

    ``score`` is ``score_col`` multiplied by ``discount`` once for each higher-ranked item in the same category.
    Values equal to 12 significant digits are treated as ties and ordered by ascending ``content_id``.
    """

    def build_sort_order(name: str) -> list[Column]:
        return [
            to_significant_digits(name, _TIE_SIGNIFICANT_DIGITS).desc(),
            col("content_id"),
        ]

    # An item outside its category's top k cannot be in the user's overall top k.
    candidates = top_k_per_group(
        scored, ["user_id", "category"], build_sort_order(score_col), k, "repeat"
    )
    discounted = candidates.withColumn(
        "score", col(score_col) * F.pow(discount, col("repeat") - 1)
    ).drop("repeat")
    return top_k_per_group(discounted, ["user_id"], build_sort_order("score"), k)
