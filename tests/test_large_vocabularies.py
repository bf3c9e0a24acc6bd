"""Tests for vocabularies that exceed the broadcast threshold, using synthetic text."""

import pytest

from loomstat.functions.text import tokenize
from loomstat.operators import joins
from loomstat.operators.text.vocabulary import build_vocabulary, encode_sequences
from loomstat.sizing import BROADCAST_BYTES_KEY
from tests.support import assert_same_rows, session_settings, table

LOW_BROADCAST_LIMIT_SETTINGS = {BROADCAST_BYTES_KEY: "2000"}


@pytest.fixture
def documents():
    rows = [(doc_id, f"the cat rare{doc_id} sat on the mat") for doc_id in range(300)]
    return table(
        "id int, text string",
        *rows,
        (7, "again the"),
        (None, "cat nameless"),
        (300, None),
        (301, "alone"),
    )


@pytest.fixture
def shuffled_rows(monkeypatch):
    original_join_salted = joins.join_salted
    row_counts = []

    def join_salted_spy(df, *args):
        row_counts.append(df.count())
        return original_join_salted(df, *args)

    monkeypatch.setattr(joins, "join_salted", join_salted_spy)
    return row_counts


def test_encode_sequences_shuffles_only_rare_tokens(spark, documents, shuffled_rows):
    vocabulary = build_vocabulary(
        documents.filter("id < 290"), tokenize("text"), ["<unk>"]
    )
    args = documents, ["id"], tokenize("text"), vocabulary, 0
    expected = encode_sequences(*args).toArrow()
    with session_settings(spark, LOW_BROADCAST_LIMIT_SETTINGS):
        assert_same_rows(encode_sequences(*args).toArrow(), expected)
    assert 0 < sum(shuffled_rows) <= 303
