"""Exact token counts for a SentencePiece BPE model, with merges vectorized in NumPy across the words of a batch.

The ``sentencepiece`` library is only used once, to load the vocabulary. Executors need neither it nor the model file.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from loomstat.errors import InputError
from loomstat.functions.text import empty_if_null
from loomstat.llm.merging import MergeTable
from loomstat.llm.ragged import byte_buffer, map_slices, lengths_to_offsets

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
# Each distinct word is tokenized once per slice, so larger slices deduplicate more work.
_SLICE_BYTES = 2 << 20
# Covers inputs on which model configurations differ: whitespace, compatibility characters and an unknown character.
_PROBE_TEXT = "  Tokenizers  disagree\ton ﬁne\r\nprint: ① ｘ 𠀀𠀀 12345 antidisestablishmentarianism "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. Symbol ids are code points for single characters and lie above that range for longer pieces.

    ``characters`` holds the code points that are pieces, and ``neighbours`` the pairs that are adjacent in any piece.
    """

    characters: pd.Index
    neighbours: pd.Index
    merges: MergeTable

    @staticmethod
    def of(scores: dict[str, float]) -> "PieceModel":
        """Build a model from piece scores. Two symbols merge if they concatenate to a piece, highest score first."""
        if any(re.search("[^ ] ", piece) for piece in scores):
            raise InputError("the model has pieces that span words")
        symbols = {
            piece: ord(piece) if len(piece) == 1 else _CODE_POINTS + n
            for n, piece in enumerate(scores)
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = [
            (
                symbols[piece[:split]],
                symbols[piece[split:]],
                ranks[score],
                symbols[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        ]
        bigrams = {
            ord(left) * _CODE_POINTS + ord(right)
            for piece in scores
            for left, right in zip(piece, piece[1:])
        }
        characters = [symbol for symbol in symbols.values() if symbol < _CODE_POINTS]
        return PieceModel(
            pd.Index(characters), pd.Index(sorted(bigrams)), MergeTable.of(merges)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text; nulls count as zero."""
        return map_slices(self._count_slice, texts, _SLICE_BYTES)

    def _count_slice(self, texts: pa.Array) -> pa.Array:
        """Count tokens per text, prepending a space to non-empty texts and starting a word at each run of spaces."""
        prefixed = pc.binary_join_element_wise(
            b"", pc.replace_substring(texts, _SPACE_MARK.encode(), b" "), b" "
        )
        data, offsets = byte_buffer(pc.if_else(pc.equal(texts, b""), texts, prefixed))
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:] &= ~is_boundary[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        encoded = words.dictionary_encode()
        cumulative_counts = lengths_to_offsets(
            self._count_words(encoded.dictionary)[encoded.indices.to_numpy()]
        )
        return pa.array(np.diff(cumulative_counts[np.searchsorted(bounds, offsets)]))

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, splitting into pre-tokens between characters that are not adjacent in any piece."""
        code_points = np.frombuffer(
            byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        word_starts = lengths_to_offsets(
            pc.utf8_length(words.view(pa.string())).to_numpy()
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(
                code_points[:-1] * _CODE_POINTS + code_points[1:]
            )
            < 0
        )
        is_boundary[word_starts] = True
        bounds = np.flatnonzero(is_boundary)
        counts = self.merges.count_survivors(code_points, np.diff(bounds))

        # Byte fallback: an unknown character is its own pre-token and yields one token per UTF-8 byte.
        unknown = np.flatnonzero(
            self.characters.get_indexer(code_points[bounds[:-1]]) < 0
        )
        counts[unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[bounds[unknown]], "right"
        )
        return np.diff(lengths_to_offsets(counts)[np.searchsorted(bounds, word_starts)])


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece BPE model with byte fallback and no normalisation; raise ``InputError`` for other kinds."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_byte,
        tokenizer.is_unused,
    )
    normal_ids = [
        n
        for n in range(tokenizer.get_piece_size())
        if not any(check(n) for check in special_checks)
    ]
    model = PieceModel.of(
        {
            tokenizer.id_to_piece(n).replace(_SPACE_MARK, " "): tokenizer.get_score(n)
            for n in normal_ids
        }
    )
    is_unchanged = tokenizer.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", _SPACE_MARK
    )
    if not is_unchanged or model.count(pa.array([_PROBE_TEXT])).to_pylist() != [
        len(tokenizer.encode(_PROBE_TEXT))
    ]:
        raise InputError(
            f"{path} is not a BPE model with byte fallback that leaves its input as it is"
        )
    return model


def count_tokens(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (excluding BOS and EOS) for each text, without a shuffle.

    Null and empty texts count as zero. Strings that look like special tokens are treated as ordinary text, and invalid
    UTF-8 bytes are counted as the replacement character. Each row is counted independently, including duplicates.
    """

    @arrow_udf("bigint")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return model.count(texts)

    text = empty_if_null(text_col)
    counts = {
        "n_bytes": octet_length(text).cast("bigint"),
        "n_tokens": count_batch_tokens(make_valid_utf8(text)),
    }
    return docs.withColumns(counts)
