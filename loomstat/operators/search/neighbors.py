"""Nearest neighbour search over dense vectors, given as ``id`` and ``vector`` (equal-length arrays of finite doubles)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)

from loomstat.functions.arrays import dot
from loomstat.functions.numbers import TIE_DECIMALS, ratio_or_zero
from loomstat.operators.search.cells import search_cells
from loomstat.operators.search.tiles import (
    Ranking,
    top_k_matches,
    get_match_schema,
    scan_corpus,
)
from loomstat.parallel import spread
from loomstat.workspace import materialize

MAX_BROADCAST_QUERIES = 4096


def nearest_neighbors(
    points: DataFrame,
    k: int,
    metric: str = "euclidean",
    decimals: int | None = TIE_DECIMALS,
    recall: float = 1.0,
    n_cells: int | None = None,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, excluding itself: ``id``, ``rank``, ``neighbor_id`` and ``score``.

    The score is the 'euclidean' distance or the 'cosine' similarity, which is 0 for a zero vector. Scores are
    compared at ``decimals`` decimal places, with ties broken by lowest id. The search is exact unless ``recall`` is
    below 1, in which case the search radius is reduced to the smallest that achieves that recall on sampled queries.
    """
    ranking = Ranking(k + 1, _is_cosine(metric), decimals)
    points = materialize(spread(points).select("id", "vector"))
    matches = search_cells(
        _prepare_queries(points, ranking),
        _prepare_corpus(points, ranking),
        ranking,
        recall,
        n_cells,
    )
    return top_k_matches(matches.filter("id != neighbor_id"), k)


def vector_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    metric: str = "euclidean",
    decimals: int | None = TIE_DECIMALS,
) -> DataFrame:
    """Find each query's exact ``k`` nearest neighbours in ``corpus``, with the same schema as ``nearest_neighbors``.

    Small query sets are broadcast, so the corpus is scanned once without being shuffled.
    """
    ranking = Ranking(k, _is_cosine(metric), decimals)
    queries = materialize(_prepare_queries(queries, ranking))
    corpus = _prepare_corpus(corpus, ranking)
    collected_queries = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if collected_queries.num_rows <= MAX_BROADCAST_QUERIES:
        return top_k_matches(
            scan_corpus(collected_queries, corpus, ranking, get_match_schema(queries)),
            k,
        )
    return top_k_matches(search_cells(queries, corpus, ranking), k)


def _is_cosine(metric: str) -> bool:
    if metric not in ("euclidean", "cosine"):
        raise ValueError(f"unknown metric '{metric}'; choose from euclidean, cosine")
    return metric == "cosine"


def _prepare_queries(df: DataFrame, ranking: Ranking) -> DataFrame:
    return (
        _normalize_vectors(df, zero_at=[1.0, 0.0])
        if ranking.is_cosine
        else df.select("id", "vector")
    )


def _prepare_corpus(df: DataFrame, ranking: Ranking) -> DataFrame:
    return (
        _normalize_vectors(df, zero_at=[0.0, 1.0])
        if ranking.is_cosine
        else df.select("id", "vector")
    )


def _normalize_vectors(df: DataFrame, zero_at: list[float]) -> DataFrame:
    """L2-normalize vectors so that Euclidean distance decreases as cosine similarity increases.

    Two dimensions are appended: ``zero_at`` for zero vectors and zeros otherwise. Queries and corpus use different
    axes, so a zero vector is orthogonal to every vector on the other side.
    """
    norms = array_repeat("length", size("vector"))
    padding = when(col("length") == 0, lit(zero_at)).otherwise(lit([0.0, 0.0]))
    unit_vector = concat(zip_with("vector", norms, ratio_or_zero), padding)
    return df.withColumn("length", sqrt(dot("vector", "vector"))).select(
        "id", unit_vector.alias("vector")
    )
