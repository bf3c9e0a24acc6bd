"""Tests for term search with a query set small enough to broadcast."""

from loomstat.operators.search import terms
from tests.support import get_physical_plan, collect_sorted_rows, table


def test_broadcast_search_avoids_cogroup_and_matches_non_broadcast_results(monkeypatch):
    rows = [
        (doc_id, term, 1.0 + doc_id % 7)
        for doc_id in range(40)
        for term in ("all", f"own{doc_id % 3}")
    ]
    postings_df = table("document int, term string, weight double", *rows).repartition(
        3, "document"
    )
    queries_df = table(
        "query int, term string, weight double",
        (1, "all", 1.0),
        (1, "own2", 2.0),
        (2, "absent", 1.0),
    )
    results_df = terms.term_search(queries_df, "query", postings_df, ["document"])
    assert "CoGroups" not in get_physical_plan(results_df)
    assert collect_sorted_rows(results_df) == [
        (1, 1, 20, 21),
        (1, 2, 5, 18),
        (1, 3, 26, 18),
        (1, 4, 11, 15),
        (1, 5, 32, 15),
    ]
    monkeypatch.setattr(terms, "MAX_BROADCAST_QUERIES", 0)
    assert collect_sorted_rows(
        terms.term_search(queries_df, "query", postings_df, ["document"])
    ) == collect_sorted_rows(results_df)
