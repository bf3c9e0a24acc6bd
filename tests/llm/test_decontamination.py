"""Tests for decontamination, checked against a brute-force sliding-window reference implementation."""

import random
import re

import pytest

from loomstat.llm.decontamination import Decontaminator
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    random_words,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

ITEM_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(texts, items, min_percent):
    tokenized = [(item_id, words_of(text)) for item_id, text in items]
    windows = [
        (item_id, words[i : i + 10])
        for item_id, words in tokenized
        if words
        for i in range(max(len(words) - 9, 1))
    ]
    for doc_id, words in enumerate(map(words_of, texts)):
        matched_positions, matched_item_ids = set(), set()
        for item_id, window in windows:
            ngram_size = min(len(window), 3)
            offsets = range(len(window) - ngram_size + 1)
            for i in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[i + o : i + o + ngram_size] == window[o : o + ngram_size]
                    for o in offsets
                )
                if 100 * n_matches >= min_percent * len(offsets):
                    matched_positions.update(range(i, i + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize("percent", [100, 60])
def test_report_matches_brute_force(percent, as_if_huge):
    rng = random.Random(3)
    items = [
        (n, random_text(f"item{n}", n_words, 12))
        for n, n_words in enumerate([2, 3, 4, 9, 10, 11, 25, 25])
    ]
    items += [
        (20, items[6][1]),
        (20, "Solo!"),
        (None, "no id here"),
        (21, None),
        (22, "?!"),
        (23, "Été à"),
        items[0],
    ]
    texts = [None, "", "...", "SOLO", "so-lo", "no, ID: here", "été à", "Été à", "Été"]
    for n in range(60):
        excerpt = rng.choice(items[2:8])[1].split()[rng.randrange(3) :][
            : rng.randrange(8, 26)
        ]
        excerpt[rng.randrange(len(excerpt))] += rng.choice(["", "", "x"])
        padding = [
            random_words(f"{side}{n}", rng.randrange(3) * 9, 12) for side in "ab"
        ]
        texts.append(
            rng.choice([" ", ", ", "\n"]).join(
                padding[0] + [word.title() for word in excerpt] + padding[1]
            )
        )
    report_df = Decontaminator(min_percent=percent).report(
        documents(texts), table(ITEM_SCHEMA, *items)
    )
    assert collect_sorted_rows(
        report_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == list(brute_force_contamination(texts, items, percent))


def test_keeps_clean_rows_regardless_of_ids_and_extra_columns():
    leaked_text = random_text("leak", 12)
    rows = [
        (1, f"{random_text('long', 200_000)} {leaked_text}"),
        (1, "clean"),
        (None, leaked_text),
        (None, leaked_text),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs = add_conflicting_columns(table("doc_id bigint, text string", *rows))
    clean_df = Decontaminator().keep_clean(
        docs, add_conflicting_columns(table(ITEM_SCHEMA, (0, leaked_text)))
    )
    assert clean_df.columns == docs.columns and conflicting_columns_preserved(clean_df)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, ""),
        (2, ""),
    ]


def test_empty_benchmark_produces_no_matches():
    report_df = Decontaminator().report(documents(["two words"]), table(ITEM_SCHEMA))
    assert collect_sorted_rows(report_df.drop("text_hash")) == [(0, 2, [], 0, [])]
