"""Exact substring deduplication: find and remove long repeated byte strings in a corpus with sharded suffix arrays.

A window is a substring of the minimum match length. Equal windows must end up in the same suffix array without
shuffling every byte of the corpus. Each window therefore selects an anchor, a shorter substring chosen by content
alone (a minimizer), and consecutive windows with the same anchor form a piece:

* A piece whose anchor occurs once contains no repeats. This covers most pieces, and only their hashes are shuffled.
* Duplicate pieces are marked as repeats in full, and only one representative is processed further.
* The distinct pieces (variants) of an anchor share a suffix array, whose longest common prefixes give their repeats.
* A hot anchor with many variants, as at the edge of boilerplate, would overload a task. Its pieces are split again
  using longer anchors, which separate them; the longest anchor is the window itself.

Pieces are treated as duplicates if two 64-bit hashes match. Everything else is compared byte by byte.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from loomstat.functions.columns import column
from loomstat.functions.text import empty_if_null
from loomstat.llm import ragged
from loomstat.llm.expressions import let, collect_merged_spans, spans_or_empty
from loomstat.llm.suffix_array import repeated_starts
from loomstat.llm.tables import (
    join_findings,
    skew_aware_join,
    row_key,
    checkpoint_and_clean_shuffle,
)
from loomstat.parallel import choose_task_count

_FRAGMENT_WINDOWS = 256 << 10
_PIECE_WINDOWS = 1024
_CUT_BYTES = 64 << 10
_SHARD_BYTES = 256 << 10
_PIECES_TYPE = "array<struct<anchor: bigint, digest: bigint, start: int, length: int, n_anchors: int>>"


@dataclass(frozen=True)
class RepeatFinder:
    """Finds all bytes covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Every occurrence counts, including the first, overlapping ones and those within the same text. Matches never span
    rows. Duplicate rows match each other; null and short texts have no repeats.
    ``max_variants`` limits the distinct pieces per anchor that a task sorts; it does not affect the result.
    """

    min_bytes: int = 200
    id_col: str = "doc_id"
    text_col: str = "text"
    max_variants: int = 256

    def __post_init__(self):
        if self.min_bytes < 1:
            raise ValueError("min_bytes must be positive")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``repeats`` (maximal repeated spans as byte offsets) and ``kept_bytes`` (remaining bytes in order)."""
        joined, spans = self._with_spans(docs)
        new_cols = {
            "repeats": spans,
            "kept_bytes": let(
                self._bytes(), lambda data: _remove_byte_spans(data, spans)
            ).cast("binary"),
        }
        return joined.withColumns(new_cols).select(
            *map(column, docs.drop(*new_cols).columns), *new_cols
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated spans from each text. Partly covered characters are removed entirely; nulls are preserved."""
        joined, spans = self._with_spans(docs)
        deduped = let(
            self._bytes(),
            lambda data: _remove_byte_spans(
                data, _expand_to_utf8_boundaries(data, spans)
            ),
        )
        text = when(size(spans) > 0, deduped).otherwise(column(self.text_col))
        return joined.withColumn(self.text_col, text).select(*map(column, docs.columns))

    def _bytes(self) -> Column:
        return empty_if_null(self.text_col).cast("binary")

    def _with_spans(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        key = row_key(self.id_col, self.text_col)
        fragments = self._fragments(docs.select(key, self._bytes().alias("data")))
        span_dfs = []
        for anchor_bytes in sorted(
            {-(-self.min_bytes // 6), -(-7 * self.min_bytes // 8), self.min_bytes}
        ):
            duplicate_spans, variants = self._compare_pieces(fragments, anchor_bytes)
            span_dfs += [
                duplicate_spans,
                self._sort_suffixes(variants.filter("NOT is_hot")),
            ]
            fragments = variants.filter("is_hot").select(
                "key", col("start").alias("origin"), "data"
            )
            if fragments.isEmpty():
                break
        spans = checkpoint_and_clean_shuffle(
            reduce(DataFrame.unionByName, span_dfs)
            .groupBy("key")
            .agg(collect_merged_spans().alias("spans"))
        )
        joined, finding = join_findings(docs, key, spans)
        return joined, spans_or_empty(finding["spans"])

    def _fragments(self, texts: DataFrame) -> DataFrame:
        """Split texts into bounded, overlapping fragments at offset ``origin``; each window is in exactly one."""
        last_window = F.length("data") - self.min_bytes
        origins = explode(sequence(lit(0), last_window, lit(_FRAGMENT_WINDOWS)))
        fragment = substring(
            "data", col("origin") + 1, _FRAGMENT_WINDOWS + self.min_bytes - 1
        )
        return (
            texts.filter(last_window >= 0)
            .withColumn("origin", origins)
            .withColumn("data", fragment)
        )

    def _compare_pieces(
        self, fragments: DataFrame, anchor_bytes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the spans of duplicate pieces and the bytes of the pieces that need suffix sorting.

        The latter include their ``anchor`` and an ``is_hot`` flag for anchors that must be replaced by longer ones.
        """
        piece_lists = checkpoint_and_clean_shuffle(
            fragments.select(
                "key",
                "origin",
                _make_piece_splitter(self.min_bytes, anchor_bytes)("data").alias(
                    "pieces"
                ),
            )
        )
        pieces = piece_lists.select("key", "origin", inline("pieces"))
        repeated_anchors = checkpoint_and_clean_shuffle(
            pieces.groupBy("anchor")
            .agg(F.sum("n_anchors").alias("count"))
            .filter("count > 1")
        )
        candidates = checkpoint_and_clean_shuffle(
            skew_aware_join(pieces, repeated_anchors, ["anchor"]).drop("count")
        )

        first = F.min(struct("key", "origin", "start", "length", "n_anchors")).alias(
            "first"
        )
        variants = checkpoint_and_clean_shuffle(
            candidates.groupBy("anchor", "digest").agg(count("*").alias("count"), first)
        )
        start = col("origin") + col("start")
        duplicates = skew_aware_join(
            candidates, variants.filter("count > 1").drop("first"), ["anchor", "digest"]
        )
        spans = duplicates.select(
            "key", start.alias("start"), (start + col("length")).alias("end")
        )

        distinct_pieces = variants.select("anchor", "first.*")
        anchor_counts = distinct_pieces.groupBy("anchor").agg(
            count("*").alias("count"), F.sum("n_anchors").alias("n_anchors")
        )
        pieces_to_sort = skew_aware_join(
            distinct_pieces,
            checkpoint_and_clean_shuffle(
                anchor_counts.filter("n_anchors > 1").drop("n_anchors")
            ),
            ["anchor"],
        )
        is_hot = (col("count") > self.max_variants) & lit(anchor_bytes < self.min_bytes)
        return spans, _fetch_piece_data(
            fragments, pieces_to_sort.withColumn("is_hot", is_hot)
        )

    def _sort_suffixes(self, variants: DataFrame) -> DataFrame:
        """Find the repeated spans within and between the pieces of each anchor."""
        min_bytes = self.min_bytes

        def find_repeated_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _rebatch_by_anchor(batches):
                data, offsets = ragged.byte_buffer(shard["data"].cast(pa.binary()))
                is_repeated = repeated_starts(data, offsets, min_bytes)
                is_run_start = ragged.differs_from_previous(is_repeated)
                is_run_start[offsets[:-1]] = True
                bounds = np.append(np.flatnonzero(is_run_start), len(data))
                runs = np.flatnonzero(is_repeated[bounds[:-1]])
                row_ids = np.searchsorted(offsets, bounds[runs], "right") - 1
                shift = shard["start"].to_numpy()[row_ids] - offsets[row_ids]
                starts = bounds[runs] + shift
                ends = bounds[runs + 1] + shift + min_bytes - 1
                yield pa.record_batch(
                    {
                        "key": shard["key"].take(row_ids),
                        "start": starts.astype(np.int32),
                        "end": ends.astype(np.int32),
                    }
                )

        partitioned = variants.drop("is_hot").repartition(
            choose_task_count(variants.sparkSession), "anchor"
        )
        schema = variants.select("key", "start", col("start").alias("end")).schema
        return partitioned.sortWithinPartitions("anchor").mapInArrow(
            find_repeated_spans, schema
        )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by anchor into shards of a few hundred kilobytes, keeping each anchor in one shard."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(
            ragged.differs_from_previous(rows["anchor"].to_numpy())
        )
        shard_ids = (
            ragged.lengths_to_offsets(pc.binary_length(rows["data"]).to_numpy())[
                group_starts
            ]
            // _SHARD_BYTES
        )
        shard_starts = group_starts[ragged.differs_from_previous(shard_ids)].tolist()
        yield from (
            rows[start:stop] for start, stop in zip(shard_starts, shard_starts[1:])
        )
        pending = [rows[shard_starts[-1] :]]
    yield from pending


def _fetch_piece_data(fragments: DataFrame, selected_pieces: DataFrame) -> DataFrame:
    """Return ``selected_pieces`` with their ``data``, and with ``start`` relative to the beginning of the text."""
    fields = ["anchor", "is_hot", "start", "length"]
    pieces = collect_list(struct(*fields))
    by_fragment = selected_pieces.groupBy("key", "origin").agg(
        *(pieces[name].alias(name) for name in fields)
    )

    def slice_pieces(data: Column) -> Column:
        return zip_with(
            "start", "length", lambda start, length: substring(data, start + 1, length)
        )

    # The number of selected pieces grows with the corpus, so they are never broadcast.
    joined = fragments.join(by_fragment.hint("merge"), ["key", "origin"]).withColumn(
        "data", let(col("data"), slice_pieces)
    )
    exploded = joined.select("key", "origin", inline(arrays_zip(*fields, "data")))
    return checkpoint_and_clean_shuffle(
        exploded.selectExpr(
            "anchor", "is_hot", "key", "origin + start AS start", "data"
        )
    )


def _make_piece_splitter(window: int, anchor_bytes: int):
    @arrow_udf(_PIECES_TYPE)
    def split_texts(texts: pa.Array) -> pa.Array:
        return ragged.map_slices(
            lambda chunk: split_into_pieces(chunk, window, anchor_bytes),
            texts,
            _CUT_BYTES,
        )

    return split_texts


def split_into_pieces(texts: pa.Array, window: int, anchor_bytes: int) -> pa.Array:
    """Split texts of at least ``window`` bytes into pieces. ``n_anchors`` counts the anchors selected in a piece."""
    data, offsets = ragged.byte_buffer(texts)
    positions = _anchor_positions(data, window, anchor_bytes)
    is_start = ragged.differs_from_previous(positions)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(positions))[1:], offsets[row_ids + 1] - window + 1
    )
    starts, stops, row_ids = (
        values[starts < stops] for values in (starts, stops, row_ids)
    )
    anchors = ragged.hash_ranges(
        data, positions[starts], np.full(len(starts), anchor_bytes)
    )

    # Merge runs of the same anchor: periodic text reselects it every period, which would give a piece every few bytes.
    is_run_start = ragged.differs_from_previous(anchors) | ragged.differs_from_previous(
        row_ids
    )
    offset_in_run = starts - starts[is_run_start][np.cumsum(is_run_start) - 1]
    first_indices = np.flatnonzero(
        is_run_start | ragged.differs_from_previous(offset_in_run // _PIECE_WINDOWS)
    )
    n_anchors = np.diff(first_indices, append=len(starts))
    starts, row_ids = starts[first_indices], row_ids[first_indices]
    lengths = stops[first_indices + n_anchors - 1] - starts + window - 1
    pieces = ragged.to_struct_array(
        anchor=anchors[first_indices].view(np.int64),
        digest=ragged.hash_ranges(data, starts, lengths).view(np.int64),
        start=(starts - offsets[row_ids]).astype(np.int32),
        length=lengths.astype(np.int32),
        n_anchors=n_anchors.astype(np.int32),
    )
    return ragged.to_list_array(row_ids, len(texts), pieces)


def _anchor_positions(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's minimizer position: the leftmost anchor in it whose leading bytes have the lowest hash."""
    n_positions = max(len(data) - anchor_bytes + 1, 0)
    n_candidates = window - anchor_bytes + 1
    minimizers = (
        ragged.sliding_uint64_view(data)[:n_positions]
        & ragged.BYTE_MASKS[min(anchor_bytes, 8)]
    )
    minimizers *= ragged.GOLDEN_RATIO_64
    minimizers &= ~ragged.BYTE_MASKS[4]
    minimizers |= np.arange(n_positions, dtype=np.uint64)
    covered = 1
    while step := min(covered, n_candidates - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return (minimizers & ragged.BYTE_MASKS[4]).view(np.int64)


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted ``spans`` into a string, which may not be valid UTF-8."""

    def extract_gaps(ranges: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], F.length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(spans, extract_gaps), "")


def _expand_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand both ends of each span to the nearest UTF-8 character boundary."""

    def to_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + step * distance for distance in range(4)]
        return coalesce(
            *(
                when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            ),
            offset,
        )

    return transform(
        spans,
        lambda span: struct(
            to_boundary(span.start, -1).alias("start"),
            to_boundary(span.end, 1).alias("end"),
        ),
    )
