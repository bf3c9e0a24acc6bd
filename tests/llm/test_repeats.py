"""Tests for suffix arrays against naive sorting, and for repeat removal against brute-force window counts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomstat.llm.repeats import RepeatFinder
from loomstat.llm.suffix_array import common_prefix_lengths, build_suffix_array
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table


def brute_force_repeats(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + length]
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in enumerate(encoded):
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], kept_bytes


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 97, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffixes_are_sorted_to_the_given_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[pos : pos + depth] for pos in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert common_prefix_lengths(data, suffix_array, depth).tolist() == expected


@pytest.mark.parametrize("length, max_variants", [(200, 3), (13, 256)])
def test_removed_bytes_match_brute_force(length, max_variants, as_if_huge):
    rng = random.Random(2)
    passage = random_text("passage", 70)
    intra_doc_repeat = random_text("own", 45)
    exact_length = random_text("exact", 99)[:length]
    too_short = random_text("short", 99)[: length - 1]
    split_text = random_text("halved", 99)[:length]
    texts = [
        f"{random_text(f'before{n}', n % 7)} {passage[n % 3 :]} {random_text(f'after{n}', n % 40)}"
        for n in range(80)
    ]
    texts += [
        f"1{exact_length}2",
        f"3{exact_length}4",
        f"1{too_short}2",
        f"3{too_short}4",
        split_text,
        split_text[:9],
        split_text[9:],
        f"{intra_doc_repeat}, {intra_doc_repeat}",
    ]
    texts += [
        None,
        "",
        "A" * length,
        "B" * (length + 1),
        "xy" * 3000,
        "\0" * 500,
        "é€😀" * 40,
        random_text("alone", 300),
    ]
    texts += ["".join(rng.choices("01", k=400)) for _ in range(8)]
    marked_df = RepeatFinder(length, max_variants=max_variants).mark(documents(texts))
    assert collect_sorted_rows(marked_df, "doc_id", "repeats", "kept_bytes") == list(
        brute_force_repeats(texts, length)
    )


def test_finds_repeats_across_chunk_boundaries_in_long_text():
    long_text = random_text("long", 90_000)
    texts = [
        long_text,
        f"#{long_text[262_050:262_260]}#{long_text[-200:]}",
        "z" * 600_000,
    ]
    expected = [
        [(262_050, 262_260), (len(long_text) - 200, len(long_text))],
        [(1, 211), (212, 412)],
        [(0, 600_000)],
    ]
    assert collect_sorted_rows(
        RepeatFinder().mark(documents(texts)), "doc_id", "repeats"
    ) == list(enumerate(expected))


def test_removal_preserves_utf8_boundaries_nulls_and_other_columns():
    shared_text = random_text("shared", 50)
    duplicate_text = random_text("twice", 50)
    rows = [
        (1, f"aé{shared_text}€b"),
        (1, f"c©{shared_text}₭d"),
        (None, duplicate_text),
        (None, duplicate_text),
        (4, None),
        (5, "kept"),
    ]
    docs = add_conflicting_columns(table("doc_id bigint, text string", *rows))
    cleaned_df = RepeatFinder().remove(docs)
    assert cleaned_df.columns == docs.columns and conflicting_columns_preserved(
        cleaned_df
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, ""),
        (None, ""),
        (1, "ab"),
        (1, "cd"),
        (4, None),
        (5, "kept"),
    ]


def test_candidate_segments_are_not_broadcast(monkeypatch):
    # Synthetic data: two texts that share a passage.
    docs = table(
        "doc_id bigint, text string",
        (1, "one shared passage here"),
        (2, "a shared passage there"),
    )
    checkpoint, plans = type(docs).checkpoint, []

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", record_plan_and_checkpoint)
    assert collect_sorted_rows(RepeatFinder(12).remove(docs)) == [
        (1, "onehere"),
        (2, "athere"),
    ]
    assert set(re.findall(r"(\w+Join) \[key#\d+, origin#", "".join(plans))) == {
        "SortMergeJoin"
    }
