"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomstat.llm import jaccard, signature_tree
from loomstat.llm.cliques import find_cliques
from loomstat.llm.jaccard import JaccardJoin
from loomstat.llm.signature_tree import SignatureTree, find_similar_pairs
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    random_words,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

TOKEN_SETS = st.lists(
    st.sets(st.integers(0, 9) | st.integers(0, 150), min_size=1, max_size=9),
    min_size=1,
    max_size=40,
)


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def build_signature_tree(sets, n_tokens=151):
    tokens = np.array([token for tokens in sets for token in sorted(tokens)])
    return SignatureTree.build(
        tokens, np.array([len(tokens) for tokens in sets]), np.arange(n_tokens)
    )


def brute_force_near_duplicates(texts, width=5, percent=80):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(sets)
            if i != j and is_similar(left, right, percent)
        ]
        for i, left in enumerate(sets)
    ]
    component_ids = list(range(len(texts)))
    while component_ids != (
        next_ids := [
            min([component_ids[i], *(component_ids[j] for j in neighbors[i])])
            for i in range(len(texts))
        ]
    ):
        component_ids = next_ids
    return [
        (i, len(sets[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(texts))
    ]


def edited(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(6)}"
    return " ".join(words[: len(words) - rng.randrange(4)])


@pytest.fixture
def tiles(monkeypatch):
    """Capture the DataFrame of candidate block pairs that the join compares."""
    captured = []
    original_fn = jaccard._meeting_blocks
    monkeypatch.setattr(
        jaccard,
        "_meeting_blocks",
        lambda df: captured.append(original_fn(df)) or captured[0],
    )
    return captured


@settings(deadline=None, max_examples=60)
@given(TOKEN_SETS, TOKEN_SETS, st.sampled_from([1, 30, 50, 80, 100]))
def test_traversal_finds_every_similar_pair_once(left_sets, right_sets, percent):
    tree = build_signature_tree(left_sets)
    cross_pairs = [
        tuple(pair)
        for batch in find_similar_pairs(tree, build_signature_tree(right_sets), percent)
        for pair in batch.T
    ]
    self_join_pairs = [
        tuple(sorted(pair))
        for batch in find_similar_pairs(tree, tree, percent)
        for pair in batch.T
    ]
    assert sorted(cross_pairs) == [
        (i, j)
        for i, a in enumerate(left_sets)
        for j, b in enumerate(right_sets)
        if is_similar(a, b, percent)
    ]
    assert sorted(self_join_pairs) == [
        (i, j)
        for i, a in enumerate(left_sets)
        for j, b in enumerate(left_sets)
        if i < j and is_similar(a, b, percent)
    ]


def test_dissimilar_subtrees_are_pruned(monkeypatch):
    comparison_counts = []
    original_fn = signature_tree.may_be_similar
    monkeypatch.setattr(
        signature_tree,
        "may_be_similar",
        lambda *args: comparison_counts.append(len(args[2])) or original_fn(*args),
    )
    tree = build_signature_tree(
        [set(range(n // 2 * 10, n // 2 * 10 + 10)) for n in range(1024)], 5120
    )
    assert sum(batch.shape[1] for batch in find_similar_pairs(tree, tree, 80)) == 512
    assert sum(comparison_counts) < 3 * 1024


@pytest.mark.parametrize("width, percent, block_sets", [(5, 80, 7), (2, 45, 2048)])
def test_components_match_brute_force(width, percent, block_sets, as_if_huge):
    rng = random.Random(1)
    chain = random_words("chain", 400)
    boilerplate = random_text("boilerplate", 90)
    texts = [edited(random_words("hot", 90), rng, rng.randrange(4)) for _ in range(120)]
    texts += [
        edited(random_words(n % 25, 8 + 9 * (n % 25)), rng, rng.randrange(3))
        for n in range(100)
    ]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    texts += [f"{boilerplate} {random_text(f'tail{n}', n)}" for n in range(40)]
    texts += [
        None,
        "",
        " \n",
        "Ab c",
        "aB\tC",
        "ab c d",
        "É",
        "é",
        "a " * 50,
        "a " * 9,
        "x y",
        "x y",
    ]
    rng.shuffle(texts)
    components_df = JaccardJoin(width, percent, block_sets=block_sets).components(
        documents(texts)
    )
    assert collect_sorted_rows(
        components_df.drop("text_hash")
    ) == brute_force_near_duplicates(texts, width, percent)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated():
    words = [f"w{n}" for n in range(104)]
    long_words = random_words("long", 200_000)
    other_words = [f"v{n}" for n in range(104)]
    texts = [
        " ".join(part)
        for part in (
            words,
            words[:84],
            other_words,
            other_words[:83],
            long_words,
            long_words[30_000:],
            long_words[:150_000],
        )
    ]
    expected = [(0, 100, 0, 1), (1, 80, 0, 1), (2, 100, 2, 0), (3, 79, 3, 0)]
    expected += [(4, 199_996, 4, 1), (5, 169_996, 4, 1), (6, 149_996, 6, 0)]
    assert (
        collect_sorted_rows(
            JaccardJoin().components(documents(texts)).drop("text_hash")
        )
        == expected
    )


def test_templated_pages_are_compared_only_with_template(tiles):
    template = random_text("template", 104)
    pages = [
        template,
        *(f"{template} page{n} {random_text(n, 19)}" for n in range(200)),
    ]
    components_df = JaccardJoin(block_sets=10).components(documents(pages))
    assert (
        collect_sorted_rows(components_df, "component_id", "n_links")
        == [(0, 1)] * 200 + [(0, 200)]
        and tiles[0].count() == 20
    )


def test_near_duplicate_clique_is_counted_without_block_comparisons(tiles):
    words = random_words("crowd", 150)
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(3000)
    ]
    components_df = JaccardJoin(block_sets=100).components(
        documents(texts + texts[:10])
    )
    assert (
        collect_sorted_rows(components_df, "component_id", "n_links")
        == [(0, 3009)] * 3010
        and tiles[0].isEmpty()
    )


def test_overlapping_clusters_with_outliers_match_brute_force():
    rng = random.Random(2)
    words = random_words("crowds", 200)
    starts = [0] * 150 + [8] * 100 + [20] * 80 + [60] * 60
    texts = [
        edited(words[start : start + 130], rng, rng.choice([0, 1, 1, 1, 2, 3]))
        for start in starts
    ]
    components_df = JaccardJoin(block_sets=12).components(documents(texts))
    assert collect_sorted_rows(
        components_df.drop("text_hash")
    ) == brute_force_near_duplicates(texts)


def test_clique_excludes_sets_without_guaranteed_pairwise_similarity():
    core = list(range(90))
    sets = [
        core,
        core,
        core,
        core[5:] + list(range(100, 105)),
        core[:-6] + list(range(200, 206)),
    ]
    rows = [
        (node, len(shingles), node + 1, shingles) for node, shingles in enumerate(sets)
    ]
    nodes = table(
        "node bigint, size bigint, copies bigint, shingles array<bigint>", *rows
    )
    cliques = find_cliques(
        nodes, nodes.selectExpr("node", "40L AS home"), min_percent=80, crowd=4
    )
    assert collect_sorted_rows(cliques) == [(0, 0, 9), (1, 0, 8), (2, 0, 7), (3, 0, 6)]


def test_deduplication_handles_duplicate_rows_and_null_ids():
    a, b, c, d = (random_text(seed, 30) for seed in "abcd")
    rows = [
        (None, a),
        (7, a),
        (7, b),
        (3, c),
        (3, c),
        (5, c.upper()),
        (None, d),
        (9, None),
        (9, None),
    ]
    docs = add_conflicting_columns(table("doc_id bigint, text string", *rows))
    deduplicated_df = JaccardJoin().keep_one_per_component(docs)
    assert deduplicated_df.columns == docs.columns and conflicting_columns_preserved(
        deduplicated_df
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, d),
        (3, c),
        *sorted([(7, a), (7, b)]),
        (9, None),
        (9, None),
    ]
