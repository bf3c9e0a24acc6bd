"""Tests for nearest-neighbor and term search against brute force, and for the persisted index."""

import numpy as np
import pytest

from loomstat.operators.search import neighbors, terms, tiles
from loomstat.operators.search.index import (
    MetadataStore,
    SearchIndex,
    build_search_index,
)
from loomstat.plans.search.passages import (
    generate_rag_answers,
    retrieve_context,
    supporting_quotes,
)
from loomstat.plans.search.vectors import find_approximate_neighbors
from tests.support import (
    to_sorted_pandas,
    collect_sorted_rows,
    get_sample_dir,
    read_pandas_table,
    table,
)


def points(vectors):
    return table("id bigint, vector array<double>", *enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def awkward_vectors():
    """Return grid points with tied distances, duplicates (a third of the rows), zero vectors and a distant cluster."""
    rng = np.random.default_rng(0)
    groups = [
        rng.integers(-3, 4, (250, 3)),
        np.tile([1, 2, 2], (200, 1)),
        np.zeros((9, 3)),
        1e6 + rng.normal(size=(140, 3)),
    ]
    return rng.permutation(np.vstack(groups))


def brute_force_knn(queries, corpus, k, metric, skip_self):
    if metric == "cosine":
        norm_products = np.outer(
            np.linalg.norm(queries, axis=1), np.linalg.norm(corpus, axis=1)
        )
        sort_keys = -(queries @ corpus.T) / np.where(
            norm_products > 0, norm_products, 1
        )
    else:
        sort_keys = np.linalg.norm(queries[:, None] - corpus, axis=2)
    if skip_self:
        np.fill_diagonal(sort_keys, np.inf)
    top_k = np.argsort(sort_keys.round(9), axis=1, kind="stable")[:, :k]
    return top_k.ravel(), np.take_along_axis(sort_keys, top_k, axis=1).ravel() * (
        -1 if metric == "cosine" else 1
    )


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
@pytest.mark.parametrize("n_cells", [1, 40])
def test_exact_neighbors_match_brute_force(
    awkward_vectors, monkeypatch, metric, n_cells
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 100)
    monkeypatch.setattr(tiles, "_SHARD_VALUES", 250 * awkward_vectors.shape[1])
    actual = to_sorted_pandas(
        neighbors.nearest_neighbors(
            points(awkward_vectors), 6, metric, n_cells=n_cells
        ),
        "id",
        "rank",
    )
    expected_ids, expected_scores = brute_force_knn(
        awkward_vectors, awkward_vectors, 6, metric, skip_self=True
    )
    assert actual.neighbor_id.tolist() == expected_ids.tolist() and np.allclose(
        actual.score, expected_scores
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_vector_search_with_and_without_query_broadcast(
    awkward_vectors, monkeypatch, max_broadcast
):
    monkeypatch.setattr(neighbors, "MAX_BROADCAST_QUERIES", max_broadcast)
    queries = awkward_vectors[:40] + 0.5
    actual = to_sorted_pandas(
        neighbors.vector_search(points(queries), points(awkward_vectors), 4),
        "id",
        "rank",
    )
    expected_ids, expected_scores = brute_force_knn(
        queries, awkward_vectors, 4, "euclidean", skip_self=False
    )
    assert actual.neighbor_id.tolist() == expected_ids.tolist() and np.allclose(
        actual.score, expected_scores
    )


def compute_recall(distances, vectors):
    sq_norms = (vectors**2).sum(axis=1)
    sample_ids = np.arange(0, len(vectors), 5)
    kth_distances = np.sqrt(
        np.partition(
            sq_norms[sample_ids, None] + sq_norms - 2 * vectors[sample_ids] @ vectors.T,
            5,
            axis=1,
        )[:, 5].clip(0)
    )
    return (
        distances.to_numpy().reshape(-1, 5)[sample_ids] <= kth_distances[:, None] + 1e-6
    ).mean()


def test_approximate_search_calibrates_recall_on_unclustered_data():
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    actual = to_sorted_pandas(
        neighbors.nearest_neighbors(points(vectors), 5, recall=0.9, n_cells=30),
        "id",
        "rank",
    )
    assert 0.87 < compute_recall(actual.score, vectors) < 0.95


def test_image_neighbors_meet_recall_target(spark):
    features = (
        read_pandas_table(get_sample_dir("sf0.1"), "glyph_images")
        .sort_values("image_id")
        .features.dropna()
    )
    vectors = np.nan_to_num(np.stack(features[features.map(len) == 32]).astype(float))
    assert (
        compute_recall(
            to_sorted_pandas(
                find_approximate_neighbors(spark, get_sample_dir("sf0.1")),
                "image_id",
                "rank",
            ).distance,
            vectors,
        )
        > 0.93
    )


def test_term_search_across_multiple_query_blocks(monkeypatch, either_size):
    monkeypatch.setattr(terms, "QUERIES_PER_BLOCK", 4)
    rng = np.random.default_rng(0)
    queries, documents = (
        rng.integers(1, 3, (n, 30)) * (rng.random((n, 30)) < 0.08) for n in (15, 60)
    )
    query_terms, postings = (
        table(
            f"{id_column} bigint, term string, weight double",
            *(
                (row, f"t{term}", float(weights[row, term]))
                for row, term in np.argwhere(weights)
            ),
        )
        for id_column, weights in (("query", queries), ("document", documents))
    )
    expected = [
        (query, rank, document, scores[document])
        for query, scores in enumerate(queries @ documents.T)
        for rank, document in enumerate(np.argsort(-scores, kind="stable")[:5], start=1)
        if scores[document] > 0
    ]
    assert (
        collect_sorted_rows(
            terms.term_search(query_terms, "query", postings, ["document"])
        )
        == expected
    )


def test_rebuild_overwrites_existing_index(spark, tmp_path):
    for rows in ([(1, "red kettle")], [(2, "red lamp"), (3, "blue kettle"), (4, None)]):
        build_search_index(
            table("id bigint, name string", *rows), "id", ["name"], str(tmp_path)
        )
    index = SearchIndex.load(spark, str(tmp_path))
    assert collect_sorted_rows(index.documents.where("id = 4"), "document") == [
        ('{"id":"4","name":"N/A"}',)
    ]
    assert collect_sorted_rows(
        index.search(table("query string", "Kettle!", "sofa"), "query"),
        "query",
        "rank",
        "id",
    ) == [("Kettle!", 1, 3)]


def test_metadata_upsert_keeps_latest_version_regardless_of_order(spark, tmp_path):
    store = MetadataStore(spark, str(tmp_path))
    patches = {
        1: [(7, "old", "kept")],
        2: [(7, "new", ""), (8, None, "added"), (9, None, None)],
    }
    for version in (1, 2, 2, 1):
        store.update_metadata(
            table("id bigint, a string, b string", *patches[version]),
            "id",
            ["a", "b"],
            version,
        )
    assert collect_sorted_rows(store.read()) == [
        (7, "a", "new", 2),
        (7, "b", "kept", 1),
        (8, "b", "added", 2),
    ]


def test_answers_are_grounded_in_retrieved_passages(spark, small_dir):
    answers, contexts = (
        to_sorted_pandas(job(spark, small_dir), "item_id")
        for job in (supporting_quotes, retrieve_context)
    )
    assert answers.sources.map(list).tolist() == contexts.sources.map(list).tolist()
    assert all(
        answer in " ".join(context.split())
        for answer, context in zip(answers.quote, contexts.context)
    )
    echoed = to_sorted_pandas(
        generate_rag_answers(spark, small_dir, lambda: lambda prompts: prompts),
        "item_id",
    )
    assert all(
        context in answer for answer, context in zip(echoed.answer, contexts.context)
    )


def test_query_shard_count_accounts_for_result_size(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "id", "0 AS cell", "array(double(id), 0D) AS vector"
    )
    n_query_shards = tiles._compute_shard_counts(skewed_df, skewed_df, 20)[0, 0]
    assert 1_000_000 / n_query_shards * 20 * 5 <= tiles._SHARD_VALUES


@pytest.mark.parametrize("scale", [1.0, 1e30])
def test_float32_prefilter_preserves_exact_neighbors(monkeypatch, scale):
    rng = np.random.default_rng(1)
    # Distances within each group of five are far too small to resolve in float32.
    vectors = scale * (
        np.repeat(rng.normal(size=(120, 8)), 5, axis=0)
        + 1e-6 * rng.normal(size=(600, 8))
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    corpus = points(vectors).toArrow()
    monkeypatch.delattr(tiles.Ranking, "_shortlist")
    actual = tiles.Ranking(3, False, None).best(
        corpus.append_column("radius", [np.sort(distances)[:, 2]]), corpus
    )
    assert (
        actual["neighbor_id"].to_pylist()
        == np.argsort(distances)[:, :3].ravel().tolist()
    )
