"""Tests for ragged text arrays and the joins and expressions shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from loomstat.llm import tables
from loomstat.llm.expressions import WHITESPACE_BYTES, collect_merged_spans
from loomstat.llm.ragged import Words, hash_ranges, iter_text_slices
from tests.support import get_physical_plan, collect_sorted_rows, table


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé \n", max_size=30)), st.integers(1, 50))
def test_slices_preserve_all_texts_in_order(texts, max_bytes):
    sliced = [
        text
        for batch in iter_text_slices(pa.array(texts, pa.string()), max_bytes)
        for text in batch.to_pylist()
    ]
    assert sliced == [(text or "").encode() for text in texts]


def test_range_hashes_match_iff_contents_match():
    data = np.random.default_rng(0).integers(0, 2, 200, np.uint8)
    starts, lengths = (
        grid.ravel() for grid in np.meshgrid(np.arange(160), np.arange(1, 41))
    )
    contents = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    hashes = hash_ranges(data, starts, lengths).tolist()
    assert len(set(contents)) == len(set(hashes)) == len(set(zip(contents, hashes)))


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉ  \t", max_size=25)), st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    tokenized = [text.encode().lower().split() for text in texts]
    expected = [
        tuple(words[pos : pos + width])
        for words in tokenized
        if words
        for pos in range(max(len(words) - width, 0) + 1)
    ]
    _, hashes = Words.of(pa.array(texts, pa.binary()), WHITESPACE_BYTES).shingles(width)
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_merges_adjacent_and_nested_spans():
    spans = table(
        "start int, end int", (9, 11), (0, 5), (1, 2), (5, 7), (9, 10), (9, 10)
    )
    assert collect_sorted_rows(spans.agg(collect_merged_spans())) == [
        ([(0, 7), (9, 11)],)
    ]


def test_skew_aware_join_broadcasts_hot_keys_and_shuffles_the_rest(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(tables, "_FEW_KEYS", 10)
    skewed_df = spark.range(300).withColumn(
        "word", when(col("id") < 100, 0).otherwise(col("id") % 50)
    )
    joined_df = tables.skew_aware_join(
        skewed_df, skewed_df.groupBy("word").count().filter("word != 7"), ["word"]
    )
    expected = [
        (n, 104 if n < 100 or n % 50 == 0 else 4)
        for n in range(300)
        if n < 100 or n % 50 != 7
    ]
    assert collect_sorted_rows(joined_df, "id", "count") == expected
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
