"""Tests for the engagement model, recommendation lists and item similarity."""

import json
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit, when
from loomstat.operators.recommend import affinity, ranking
from loomstat.operators.recommend.embeddings import factorize
from loomstat.plans.recommender import similarity
from tests.support import to_sorted_pandas, read_report_rows, collect_sorted_rows, table

SCORE_SCHEMA = "content_id bigint, score double"
PAIR_SCHEMA = "user_id bigint, content_id bigint"


@pytest.fixture(scope="module")
def cooccurrence(spark, medium_dir):
    pairs = to_sorted_pandas(
        similarity.compute_item_cooccurrence(spark, medium_dir), "item_a"
    )
    items, pair_indices = np.unique(pairs[["item_a", "item_b"]], return_inverse=True)
    matrix = np.zeros((len(items), len(items)))
    matrix[pair_indices[:, 0], pair_indices[:, 1]] = pairs.n_users
    return items, matrix + matrix.T


def cross_entropy(targets, scores):
    return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))


def test_boost_can_raise_or_lower_rank_of_seen_item(either_size):
    scores = table(SCORE_SCHEMA, (1, 0.5), (2, 0.55), (3, -1.0), (4, -1.1))
    recommendations = ranking.personalized_lists(
        scores, table(PAIR_SCHEMA, (7, 1), (7, 3), (7, 99)), k=3
    )
    assert collect_sorted_rows(recommendations, "list_name", "rank", "content_id") == [
        ("boosted", 1, 1),
        ("boosted", 2, 2),
        ("boosted", 3, 4),
        ("unseen", 1, 2),
        ("unseen", 2, 4),
    ]


def test_cold_start_samples_subsets_uniformly(spark):
    recommendations = ranking.recommend_cold_start(
        table(SCORE_SCHEMA, *((item, -item) for item in range(19))),
        spark.range(3000).toDF("user_id"),
        k=2,
    )
    subset_counts = Counter(
        to_sorted_pandas(recommendations, "user_id", "rank")
        .groupby("user_id")
        .content_id.agg(tuple)
    )
    assert subset_counts == pytest.approx(
        dict.fromkeys(combinations(range(4), 2), 500), rel=0.15
    )


def test_recommend_falls_back_to_popular_items():
    interactions = table(
        f"{PAIR_SCHEMA}, is_favorite boolean", *[(1, 5, True), (2, 5, None)] * 5
    )
    recommendations = ranking.recommend(
        interactions, table(SCORE_SCHEMA, (5, 0.5)), table(PAIR_SCHEMA, (1, 5))
    )
    assert collect_sorted_rows(recommendations) == [
        (1, 1, "personalized", 5, 0.5, 0.6),
        (2, 1, "popular", 5, None, 0.5),
    ]


def test_blocked_cooccurrence_counts_match_brute_force(either_size):
    likes = {1: range(60), 2: range(0, 90, 7), 3: [5], 4: [7, 14]}
    pairs = table(
        PAIR_SCHEMA, *((user, item) for user, items in likes.items() for item in items)
    )
    expected = Counter(
        pair for items in likes.values() for pair in combinations(items, 2)
    )
    assert collect_sorted_rows(
        affinity.cooccurrence_counts(pairs, block_size=8)
    ) == sorted((*pair, n) for pair, n in expected.items())


def test_itemsets_exactly_at_min_support_are_included(spark):
    baskets = spark.range(100).select(
        "id",
        explode(when(col("id") < 7, lit([-1, -2])).otherwise(array("id"))).alias(
            "item"
        ),
    )
    assert collect_sorted_rows(
        affinity.mine_association_rules(baskets, "id", "item", 0.07),
        "antecedent",
        "consequent",
        "n_baskets",
    ) == [([-2], [-1], 7), ([-1], [-2], 7)]


def test_association_rules_match_brute_force():
    baskets = [{1, 2, 3, 4, 5}] * 2 + [{1, 2, 3}, {1, 2}, {1, 4}, {1}, {6}]
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(1, 6)
        for itemset in combinations(sorted(basket), n)
    )
    candidates = [
        (itemset, antecedent)
        for itemset in counts
        for n in range(1, len(itemset))
        for antecedent in combinations(itemset, n)
    ]
    expected = [
        (
            list(antecedent),
            sorted(set(itemset) - set(antecedent)),
            counts[itemset] / counts[antecedent],
        )
        for itemset, antecedent in candidates
        if counts[itemset] >= 2 and 2 * counts[itemset] >= counts[antecedent]
    ]
    df = table(
        "id int, item int",
        *(
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ),
    )
    rules = affinity.mine_association_rules(df, "id", "item", min_support=0.25)
    assert collect_sorted_rows(
        rules, "antecedent", "consequent", "confidence"
    ) == sorted(expected)


def test_embeddings_approach_optimal_low_rank_approximation(
    spark, medium_dir, cooccurrence, tmp_path
):
    items, matrix = cooccurrence
    actual = to_sorted_pandas(
        similarity.train_item_embeddings(spark, medium_dir, str(tmp_path)), "content_id"
    )
    vectors = np.stack(actual.vector)
    loss = ((vectors @ vectors.T - matrix) ** 2).sum()
    assert (
        actual.content_id.tolist() == items.tolist()
        and actual.n_partners.tolist() == (matrix > 0).sum(axis=1).tolist()
    )
    assert (
        vectors.shape[1] == 50
        and (matrix**2).sum() - loss
        > 0.9 * (np.linalg.eigvalsh(matrix)[-50:] ** 2).sum()
    )
    assert read_report_rows(tmp_path / "losses")[-1]["loss"] == pytest.approx(loss)


def test_embeddings_when_half_of_the_eigenvalues_are_negative():
    edges = np.random.default_rng(0).integers(500, size=(4000, 2)) + [0, 500]
    matrix = np.zeros((1000, 1000))
    np.add.at(matrix, tuple(edges.T), 1)
    matrix += matrix.T
    likes = table(
        PAIR_SCHEMA,
        *((user, item) for user, items in enumerate(edges) for item in items),
    )
    vectors = np.stack(to_sorted_pandas(factorize(likes).vectors, "content_id").vector)
    submatrix = matrix[np.ix_(*[np.unique(edges)] * 2)]
    loss_reduction = (submatrix**2).sum() - (
        (vectors @ vectors.T - submatrix) ** 2
    ).sum()
    assert loss_reduction > 0.75 * (np.linalg.eigvalsh(submatrix)[-50:] ** 2).sum()


def test_embeddings_with_fewer_items_than_dimensions():
    likes = table(
        PAIR_SCHEMA, (9, 3), *((user, item) for user in range(4) for item in (1, 2))
    )
    vectors = np.stack(to_sorted_pandas(factorize(likes).vectors, "content_id").vector)
    assert vectors.shape == (2, 50) and np.allclose(vectors @ vectors.T, 2)


def test_similar_items_have_high_cooccurrence(spark, medium_dir, cooccurrence):
    items, matrix = cooccurrence
    actual = to_sorted_pandas(
        similarity.find_similar_items_from_ratings(spark, medium_dir),
        "content_id",
        "rank",
    )
    pair_counts = matrix[
        np.searchsorted(items, actual.content_id),
        np.searchsorted(items, actual.similar_id),
    ]
    assert (
        len(actual) == 10 * len(items)
        and (actual.content_id != actual.similar_id).all()
        and pair_counts.mean() > 3 * matrix.mean()
    )
    assert actual.equals(
        actual.sort_values(
            ["content_id", "similarity", "similar_id"], ascending=[True, False, True]
        )
    )
