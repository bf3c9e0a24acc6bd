"""Compression-based language identification: text compresses best with a zstandard dictionary of the same language."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from loomstat.errors import TooLargeError
from loomstat.functions.columns import column
from loomstat.functions.hashing import random_key
from loomstat.functions.text import LETTERS
from loomstat.llm.ragged import (
    to_struct_array,
    byte_buffer,
    map_slices,
    lengths_to_offsets,
    ragged_range,
)
from loomstat.llm.tables import expand_struct
from loomstat.workspace import materialize

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 << 20

_PREDICTION_TYPE = "struct<best_language: string, margin: double, language: string>"
# Compress in blocks of this size so that matches come from the dictionary rather than from earlier in the same text.
_BLOCK_BYTES = 4096
# Lazy matching with a five-byte minimum separates languages as accurately as the much slower optimal parser.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 5,
    "search_log": 3,
    "window_log": 19,
    "hash_log": 17,
}


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language, most frequent first. Text is normalised to lowercase letters."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        text_col: str = "text",
        language_col: str = "lang",
        n_excerpts: int = 512,
        excerpt_chars: int = 256,
    ) -> "LanguageModel":
        """Build each language's dictionary from a sample of at most ``n_excerpts`` excerpts of ``excerpt_chars``.

        Texts are hashed into ``n_excerpts`` buckets, and the text with the lowest hash in each bucket supplies one
        excerpt, so duplicates are sampled at most once and row order does not matter. Rows with no language or no
        letters are ignored. Raises ``TooLargeError`` if the model exceeds ``MAX_MODEL_BYTES``.
        """
        rows = labelled_docs.select(
            column(language_col).cast("string").alias("language"),
            column(text_col).alias("text"),
        )
        valid_rows = (
            rows.dropna()
            .filter(col("text").rlike(LETTERS))
            .withColumn("draw", random_key("text"))
        )
        start = pmod(
            xxhash64("draw"), greatest(length("text") - excerpt_chars + 1, lit(1))
        ).cast("int")
        excerpts = valid_rows.select(
            "language",
            "draw",
            substring("text", start + 1, excerpt_chars).alias("excerpt"),
        )
        buckets = excerpts.groupBy(
            "language", pmod("draw", lit(n_excerpts)).alias("lot")
        )
        sampled_excerpt = _normalize_to_letters(min_by("excerpt", "draw")).cast(
            "binary"
        )
        sample = materialize(
            buckets.agg(sampled_excerpt.alias("excerpt"), count("*").alias("n_texts"))
        )
        if (sample.agg(F.sum(length("excerpt"))).first()[0] or 0) > MAX_MODEL_BYTES:
            raise TooLargeError(
                f"the dictionaries exceed {MAX_MODEL_BYTES} bytes; take fewer or shorter excerpts"
            )
        contents = defaultdict(list)
        frequencies = Counter()
        for language, _, excerpt, n_texts in sorted(sample.collect()):
            contents[language].append(excerpt)
            frequencies[language] += n_texts
        return cls(
            {
                language: b"".join(contents[language])
                for language, _ in frequencies.most_common()
            }
        )

    def identify(
        self, docs: DataFrame, text_col: str = "text", min_margin: float = 0.02
    ) -> DataFrame:
        """Add ``best_language`` (whose dictionary compresses the full text best), ``margin`` and ``language``.

        The margin, from 0 to 1, is the fraction of bytes saved relative to the runner-up language, or to using no
        dictionary if that compresses better. ``language`` is the best language, or 'und' if the margin is below
        ``min_margin``. Ties resolve to the more frequent language with a margin of 0. If the text is null or has no
        letters, or the model is empty, both language columns are 'und' and the margin is 0.
        """
        languages = np.array(list(self.dictionaries) or [UNDETERMINED])
        broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
            [self.dictionaries.get(name, b"") for name in languages]
        )

        def predict(
            texts: pa.Array, compressors: Sequence[zstandard.ZstdCompressor]
        ) -> pa.Array:
            sizes = _compressed_sizes(texts, compressors)
            best_size = sizes[:, :-1].min(axis=1)
            runner_up_size = np.sort(sizes, axis=1)[:, 1]
            margin = (runner_up_size - best_size) / np.maximum(runner_up_size, 1)
            best_language = np.where(
                best_size > 0, languages[sizes[:, :-1].argmin(axis=1)], UNDETERMINED
            )
            return to_struct_array(
                best_language=best_language,
                margin=margin,
                language=np.where(margin >= min_margin, best_language, UNDETERMINED),
            )

        @arrow_udf(_PREDICTION_TYPE)
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                _build_compressor(content) for content in [*broadcast_dicts.value, b""]
            ]
            for texts in batches:
                yield map_slices(
                    lambda text_slice: predict(text_slice, compressors), texts
                )

        text = column(text_col)
        return expand_struct(
            docs, classify(when(text.rlike(LETTERS), _normalize_to_letters(text)))
        )


def _normalize_to_letters(text: Column) -> Column:
    return regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        **_ZSTD_SEARCH_PARAMS, write_content_size=False, write_dict_id=False
    )
    dictionary = (
        zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        if content
        else None
    )
    if dictionary:
        dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    texts: pa.Array, compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size of each text for each compressor, or 0 for an empty text."""
    data, offsets = byte_buffer(texts)
    n_blocks = -(-np.diff(offsets) // _BLOCK_BYTES)
    starts = np.repeat(offsets[:-1], n_blocks) + _BLOCK_BYTES * ragged_range(n_blocks)
    sizes = [
        [len(compressor.compress(block)) for compressor in compressors]
        for block in np.split(data, starts)[1:]
    ]
    cumulative_sizes = np.cumsum([[0] * len(compressors), *sizes], axis=0)
    return np.diff(cumulative_sizes[lengths_to_offsets(n_blocks)], axis=0)
