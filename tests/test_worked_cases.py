"""Tests for operators on inputs small enough to verify by hand. All rows are synthetic."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from loomstat.functions.text import tokenize
from loomstat.operators import distributions, evaluation
from loomstat.operators.frequencies import melt_numeric_values, select_quantiles
from loomstat.operators.genotypes import archaic_share, population_shares
from loomstat.operators.joins import enrich_annotations
from loomstat.operators.recommend.affinity import pivot_preferences
from loomstat.operators.recommend.history import recency_weighted_scores
from loomstat.operators.recommend.ranking import diversify
from loomstat.operators.selection import rank_features
from loomstat.operators.text import lexicon, vocabulary
from loomstat.operators.text.ngrams import tune_lambda
from loomstat.operators.text.spelling import fit_char_ngram_model
from loomstat.plans.repos.starred import interest_score
from tests.support import collect_sorted_rows, table

# Three true positives, one false negative, two false positives and four true negatives.
OUTCOMES = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_classification_metrics():
    predictions_df = table("actual int, guess int", *OUTCOMES)
    report_df = evaluation.classification_report(predictions_df, "actual", "guess")
    assert collect_sorted_rows(
        report_df, "label", "support", "precision", "recall", "f1"
    ) == approx_rows(
        ("0", 6, 4 / 5, 4 / 6, 8 / 11),
        ("1", 4, 3 / 5, 3 / 4, 6 / 9),
        ("macro", 10, 0.7, 17 / 24, 23 / 33),
        ("weighted", 10, 0.72, 0.7, 0.6 * 8 / 11 + 0.4 * 6 / 9),
    )
    diagnostics_df = evaluation.binary_diagnostics(
        predictions_df, col("actual") == 1, {"model": col("guess") == 1}
    )
    assert collect_sorted_rows(diagnostics_df, "ppv", "npv", "kappa") == approx_rows(
        (0.6, 0.8, (0.7 - 0.5) / (1 - 0.5))
    )
    assert collect_sorted_rows(
        predictions_df.agg(evaluation.mean_recall("actual", "guess", [0, 1, 2]))
    ) == approx_rows((17 / 24,))
    assert collect_sorted_rows(
        table("p double", 0.5, 0.125).agg(evaluation.log_loss("p"))
    ) == approx_rows((math.log(4),))


def test_retrieval_metrics():
    relevance_df = table(
        "query int, rank int, is_relevant boolean, n_relevant int",
        (1, 1, False, 2),
        (1, 2, False, 2),
        (1, 3, True, 2),
    )
    metrics = collect_sorted_rows(
        evaluation.retrieval_metrics(relevance_df, "query"),
        "precision",
        "recall",
        "f1",
        "ndcg",
    )
    assert metrics == approx_rows((1 / 3, 1 / 2, 2 / 5, 0.5 / (1 + 1 / math.log2(3))))


def test_mutual_information_and_f_score():
    df = table(
        "y int, telling int, idle int", (0, 1, 0), (0, 3, 1), (1, 7, 0), (1, 9, 1)
    )
    ranked_features = collect_sorted_rows(
        rank_features(df, "y", ["telling", "idle"]),
        "feature",
        "mutual_info",
        "f_score",
        "mi_rank",
    )
    assert ranked_features == approx_rows(
        ("idle", 0, 0, 2), ("telling", math.log(2), 36 / (4 / 2), 1)
    )


def test_select_quantiles_is_exact_on_skewed_and_tied_values():
    rng = np.random.default_rng(0)
    columns = {
        "wide": np.exp(rng.normal(0, 9, 3000)),
        "tied": rng.integers(3, size=3000) * 1.0,
        "flat": np.ones(3000),
    }
    columns["extreme"] = np.append(rng.normal(size=2998), [-1.7e308, 1.7e308])
    df = table(", ".join(f"{name} double" for name in columns), *zip(*columns.values()))
    probabilities = {"least": 0, "third": 1 / 3, "median": 0.5, "most": 1}
    quantiles = collect_sorted_rows(
        select_quantiles(melt_numeric_values(df, list(columns)), probabilities).drop(
            "mean"
        )
    )
    assert quantiles == approx_rows(
        *(
            (name, *np.quantile(columns[name], [*probabilities.values()]))
            for name in sorted(columns)
        )
    )


def test_histogram_whiskers_and_density():
    values = np.array([1.0, 2, 3, 4, 100])
    df = table("x double", *values.tolist())
    bins = collect_sorted_rows(
        distributions.histogram(df, {"x": 4}), "bin_start", "n_rows", "density"
    )
    assert bins == approx_rows((0, 3, 0.15), (4, 1, 0.05), (100, 1, 0.05))
    assert collect_sorted_rows(
        distributions.group_summary(df, ["x"]),
        "whisker_low",
        "whisker_high",
        "n_outliers",
    ) == [(1, 4, 1)]
    bandwidth = 0.9 * 2 / 1.34 * 5**-0.2
    grid = np.linspace(1, 100, 34)
    expected_density = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / math.sqrt(math.tau)
    )
    assert collect_sorted_rows(
        distributions.kernel_density(df, ["x"], points=34), "x", "density"
    ) == approx_rows(*zip(grid, expected_density))


def test_geospatial_summaries():
    df = table(
        "lon double, lat double, price int, n int",
        (0.1, -0.1, 10, 1),
        (0.1, -0.1, 30, 2),
        (1, 2, 5, 4),
        (None, 2, 1, 1),
    )
    assert collect_sorted_rows(distributions.geo_summary(df, "lon", "lat")) == [
        (3, 1, 2, 0.1, -0.1, 1, 2)
    ]
    assert collect_sorted_rows(
        distributions.geo_grid(df, "lon", "lat", "price", "n")
    ) == [(0, -1, 2, 20, 3), (4, 8, 1, 5, 4)]


def test_annotations_are_coalesced_by_source_priority():
    responses_df = table(
        "id int, place int, body string",
        (1, 1, '{"a": "first"}'),
        (1, 2, '{"a": "second", "b": "only"}'),
    )
    enriched_df = enrich_annotations(
        table("id int", 1, 2),
        responses_df,
        "id",
        {"a": ("body", "a"), "b": ("body", "b")},
        "place",
    )
    assert collect_sorted_rows(enriched_df) == [(1, "first", "only"), (2, None, None)]


def test_recommendation_scores():
    as_of = datetime(2024, 1, 15)
    interactions_df = table(
        "user_id int, content_id int, created_at timestamp_ntz",
        *((1, 7, datetime(2024, 1, day)) for day in (1, 8, 20)),
    )
    assert collect_sorted_rows(
        recency_weighted_scores(interactions_df, as_of)
    ) == approx_rows((1, 7, 0.25 + 0.5))
    scores_df = table(
        "user_id int, content_id int, category string, worth double",
        (1, 1, "a", 10),
        (1, 2, "a", 9),
        (1, 3, "b", 7),
    )
    assert collect_sorted_rows(
        diversify(scores_df, "worth"), "rank", "content_id", "score"
    ) == approx_rows((1, 1, 10), (2, 3, 7), (3, 2, 6.3))
    ratings_df = table(
        "user_id int, content_id int, liked boolean",
        (1, 5, True),
        (1, 6, False),
        (2, 6, True),
    )
    assert collect_sorted_rows(pivot_preferences(ratings_df, [6, 5], 3)) == [
        (1, 0, 1, 0),
        (2, 1, 0, 0),
    ]
    repo_df = table(
        "stars int, forks int, created_at timestamp_ntz",
        (10, 3, datetime(2024, 1, 1, 12)),
    )
    assert collect_sorted_rows(repo_df.select(interest_score(as_of))) == approx_rows(
        (10 + 6 - 1.3,)
    )


def test_lexicon_sentiment_and_entity_extraction():
    entries = [
        ("good", 0.8, None),
        ("bad", -0.4, None),
        ("new town", None, "place"),
        ("town", None, "place"),
    ]
    lexicon_df = table("word string, polarity double, entity_type string", *entries)
    texts_df = table(
        "id int, text string", (1, "Good, good and bad New-Town"), (2, None)
    )
    assert collect_sorted_rows(
        lexicon.sentiment(texts_df, ["id"], tokenize("text"), lexicon_df)
    ) == approx_rows((1, 3, 0.4), (2, 0, 0))
    mentions = collect_sorted_rows(
        lexicon.extract_entities(texts_df, ["id"], tokenize("text"), lexicon_df)
    )
    assert mentions == [(1, 5, "new town", "place"), (1, 6, "town", "place")]


def test_char_ngram_model_and_smoothing_parameter_tuning():
    model = fit_char_ngram_model(table("text string", "aab"), col("text"), n=2)
    assert collect_sorted_rows(model.drop("n")) == [
        ("<s>", "a", 1),
        ("a", "a", 0.5),
        ("a", "b", 0.5),
        ("b", "</s>", 1),
    ]
    texts_df = table(
        "split string, text string",
        ("train", "a a a b"),
        ("validation", "b"),
        ("test", "a"),
    )
    tuning_df = tune_lambda(texts_df, tokenize("text"), [1], [0, 2])
    assert collect_sorted_rows(
        tuning_df, "strength", "validation_perplexity", "test_perplexity"
    ) == approx_rows((0, 4, None), (2, 8 / 3, 9 / 5))


def test_population_and_archaic_shares():
    calls_df = table(
        "sample_id int, line_no int, rsid string, genotype string",
        (1, 1, "r1", "AG"),
        (1, 2, "r2", "CC"),
        (1, 3, "r3", "TT"),
    )
    panel = [
        ("r1", "A", "north", 1.0),
        ("r2", "C", "south", 3.0),
        ("r3", "G", "west", 5.0),
        ("r4", "A", "west", 1.0),
    ]
    markers_df = table(
        "rsid string, allele string, trait string, weight double", *panel
    )
    assert collect_sorted_rows(
        population_shares(calls_df, markers_df), "population", "percent"
    ) == [("north", 25), ("south", 75), ("west", 0)]
    assert collect_sorted_rows(
        archaic_share(table("sample_id int", 1, 2), calls_df, markers_df)
    ) == [(1, 2, 2.5 * 2 / 4), (2, 0, 0)]
