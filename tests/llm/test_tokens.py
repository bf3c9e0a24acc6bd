"""Tests for token counts against the SentencePiece library."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loomstat.errors import InputError
from loomstat.llm.jobs import TOKENIZER_FILE
from loomstat.llm.tokens import PieceModel, count_tokens, load_piece_model
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        "▁",
        "\r",
        "\n",
        "the",
        "ing",
        "aa",
        "==",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "é",
    ]
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def model(model_path):
    return load_piece_model(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=25).map("".join), max_size=6
    )
)
def test_counts_match_sentencepiece(model, library, texts):
    assert model.count(pa.array(texts, pa.string())).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_full_vocabulary_and_long_runs(model, library):
    rng = random.Random(8)
    pieces = [library.id_to_piece(n) for n in range(library.get_piece_size())]
    texts = pieces + ["".join(rng.choices(pieces, k=8)) for _ in range(2000)]
    texts += [
        pattern * n + "x"
        for pattern in (" ", "a", "-", "ab", "\r")
        for n in (14, 15, 16, 17, 255, 256, 257, 20_001)
    ]
    texts += ["".join(rng.choices("aeinst", k=30_000))]
    assert model.count(pa.array(texts)).to_pylist() == [
        len(tokens) for tokens in library.encode(texts)
    ]


def test_count_tokens_adds_per_row_counts(model, library):
    texts = [None, "", " ", "é😀", "é😀", random_text("long", 400_000)]
    docs = add_conflicting_columns(documents(texts)).withColumn(
        "n_tokens", lit("stale")
    )
    counts_df = count_tokens(docs, model)
    expected = [
        (n, len((text or "").encode()), len(library.encode(text or "")))
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == expected and conflicting_columns_preserved(counts_df)


def test_rejects_vocabulary_with_pieces_spanning_word_boundaries():
    with pytest.raises(InputError):
        PieceModel.of({"a": -1.0, " ": -2.0, "a ": -3.0})
