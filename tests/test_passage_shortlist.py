"""Tests for passage retrieval with small query sets, using synthetic text."""

import numpy as np
import pytest

from loomstat.operators.search import terms
from tests.support import (
    assert_same_rows,
    with_read_counter,
    collect_sorted_rows,
    session_settings,
    table,
)

QUESTIONS = "item_id bigint, text string"
DOCUMENTS = "doc_id bigint, text string"


def texts(n_texts, n_words, seed):
    rng = np.random.default_rng(seed)
    return [
        " ".join(f"w{word_id}" for word_id in rng.zipf(1.2, n_words) % 500)
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("n_common", [1, 1000])
def test_candidate_pruning_preserves_results(spark, monkeypatch, n_common):
    queries = texts(6, 5, seed=0)
    questions = table(
        QUESTIONS,
        *enumerate(queries),
        (0, "w7"),
        (7, None),
        (8, "absent"),
        (9, "aa bb"),
        (None, "w2"),
    )
    edge_cases = [
        *((400 + offset, queries[1]) for offset in range(9)),
        *[(500, queries[2])] * 7,
        *((510 + offset, f"aa bb w{offset}") for offset in range(6)),
        *((520, text) for text in ("aa", "bb" + " " * 70 + queries[4])),
        *((None, text) for text in (queries[3], "w1 w2")),
        *enumerate([None, "", "? !", "İß \U0001d4b3\U0001d4b4"], start=530),
    ]
    documents = table(DOCUMENTS, *enumerate(texts(300, 25, seed=1)), *edge_cases)
    monkeypatch.setattr(terms, "_MAX_COMMON_TERMS", n_common)
    monkeypatch.setattr(terms, "_DOCUMENTS_PER_SCAN", 60)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        actual = terms.retrieve_passages(
            questions, "item_id", documents, size=60
        ).toArrow()
    monkeypatch.setattr(terms, "_DOCUMENTS_PER_SCAN", 1)
    assert_same_rows(
        actual,
        terms.retrieve_passages(questions, "item_id", documents, size=60).toArrow(),
    )


def test_retrieval_scans_documents_twice_and_scores_few_passages(monkeypatch):
    candidate_counts = []
    original_search = terms.term_search

    def term_search_spy(queries, query_id, postings, keys, k):
        candidate_counts.append(postings.select(*keys).distinct().count())
        return original_search(queries, query_id, postings, keys, k)

    monkeypatch.setattr(terms, "term_search", term_search_spy)
    documents, read_counter = with_read_counter(
        table(DOCUMENTS, *enumerate(texts(600, 25, seed=2) + ["w1 w9"] * 300))
    )
    result_df = terms.retrieve_passages(
        table(QUESTIONS, (1, "w1 w9")), "item_id", documents
    )
    assert collect_sorted_rows(result_df, "sources") == [
        ([f"{doc_id}:0" for doc_id in range(600, 605)],)
    ]
    assert read_counter.value == 2 * 900
    assert candidate_counts[0] < 30


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?")], [(1, "other words")]])
def test_unmatched_questions_return_empty_context(rows):
    result_df = terms.retrieve_passages(
        table(QUESTIONS, (1, "w1"), (2, None)), "item_id", table(DOCUMENTS, *rows)
    )
    assert collect_sorted_rows(result_df.drop("text")) == [
        (1, [], "", None),
        (2, [], "", None),
    ]
