"""Benchmark decontamination using a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document span that matches
enough of them must contain at least one shingle from the window's prefix (its rarest shingles). The steps are:

1. Count the benchmark shingles across the corpus to rank them by frequency.
2. Join occurrences of prefix shingles in documents to the windows whose prefix contains them.
3. Keep candidate pairs where the document is long enough and the aligned window is within its bounds.
4. Verify each candidate span against the window's words, so hash collisions cannot cause false positives.

Before either join, a bounded-size Bloom filter discards nearly all corpus shingles during the scan. There is no limit
on the size of the benchmark.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from loomstat.functions.columns import column
from loomstat.llm.expressions import (
    covered_length,
    let,
    collect_merged_spans,
    spans_or_empty,
    extract_words,
)
from loomstat.llm.ragged import Words, to_list_array, to_struct_array, map_slices
from loomstat.llm.tables import skew_aware_join, key_columns, row_key, anti_join_by_key
from loomstat.operators.joins import join_lookup
from loomstat.workspace import materialize

# Words are runs of digits, ASCII letters and non-ASCII characters. The pattern assumes A-Z is already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_FILTER_SLOTS_PER_SHINGLE = 4
_MAX_FILTER_SLOTS = 1 << 22
_PROBE_TYPE = "struct<shingle: bigint, position: int, lead: int, around: string>"


@dataclass(frozen=True)
class ShingleBloomFilter:
    """A Bloom filter of at most 32 MiB. Each shingle sets three bits in one 64-bit slot, so a probe is one lookup."""

    slots: np.ndarray
    widths: list[int]

    @staticmethod
    def broadcast(shingles: DataFrame) -> Broadcast:
        """Build a filter from a materialized table of ``shingle`` and ``width`` (in words) and broadcast its fields."""
        n_shingles, widths = shingles.agg(count("*"), collect_set("width")).first()
        n_slots = min(
            1 << (_FILTER_SLOTS_PER_SHINGLE * n_shingles).bit_length(),
            _MAX_FILTER_SLOTS,
        )
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        slot = shiftright("shingle", 18).bitwiseAND(n_slots - 1).alias("slot")
        slot_masks = shingles.groupBy(slot).agg(bit_or(mask).alias("bits")).toArrow()
        slots = np.zeros(n_slots, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return shingles.sparkSession.sparkContext.broadcast(
            (slots, sorted(widths) or [1])
        )

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, hash and width of each shingle that may be in the filter, in word order."""
        starts, shingles, widths = map(
            np.concatenate, zip(*self._passing_by_width(words))
        )
        order = np.argsort(starts, kind="stable")
        return starts[order], shingles[order], widths[order]

    def _passing_by_width(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        for width in self.widths:
            starts, shingles = words.shingles(width)
            masks = (
                1 << (shingles & 63)
                | 1 << (shingles >> 6 & 63)
                | 1 << (shingles >> 12 & 63)
            )
            matches = np.flatnonzero(
                self.slots[shingles >> 18 & len(self.slots) - 1] & masks == masks
            )
            matches = matches[words.counts[words.owners[starts[matches]]] >= width]
            yield starts[matches], shingles[matches], np.full(len(matches), width)


@dataclass(frozen=True)
class Decontaminator:
    """Finds the word spans in documents that match a benchmark window.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ASCII case and
    punctuation are ignored. A document span of the same length matches if it contains at least ``min_percent`` of the
    window's shingles (``shingle_words`` words each) at the same offsets. 100 percent requires an exact match.

    Null texts and texts without words produce no words or windows. Items with the same id are treated as one item.
    Items with a null id produce hits but are omitted from ``item_ids``. Duplicate documents each get the same result.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100
    id_col: str = "doc_id"
    text_col: str = "text"
    item_id_col: str = "item_id"
    item_text_col: str = "text"

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingles must fit a window, and min_percent must be between 1 and 100"
            )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's id, ``text_hash``, ``n_words``, word-level ``hit_spans``, ``n_hit`` and sorted ``item_ids``."""
        scanned, hits = self._hits(docs, benchmark)
        hits_by_doc = hits.groupBy("key").agg(
            collect_merged_spans().alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        spans = spans_or_empty(col("spans"))
        return (
            scanned.select("key", "n_words")
            .join(hits_by_doc, "key", "left")
            .select(
                *key_columns(self.id_col),
                "n_words",
                spans.alias("hit_spans"),
                covered_length(spans).alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that do not match any benchmark window."""
        _, hits = self._hits(docs, benchmark)
        return anti_join_by_key(
            docs,
            row_key(self.id_col, self.text_col),
            materialize(hits.select("key").distinct()),
        )

    def _hits(
        self, docs: DataFrame, benchmark: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the scanned rows with ``n_words``, and the window matches with ``start``, ``end`` and ``item_ids``."""
        texts = docs.select(
            row_key(self.id_col, self.text_col), column(self.text_col).alias("text")
        )
        prefixes = self._prefixes(self._windows(benchmark), texts)
        probe_udf = _make_probe_udf(
            ShingleBloomFilter.broadcast(prefixes),
            self.shingle_words,
            self.window_words - self.shingle_words,
        )
        scanned = materialize(
            texts.select("key", probe_udf("text").alias("scan")).select("key", "scan.*")
        )
        candidates = join_lookup(
            scanned.select("key", "n_words", inline("probes")), prefixes, ["shingle"]
        )
        start = col("position") - col("offset")
        aligned = candidates.withColumns({"start": start, "end": start + col("length")})
        in_bounds = (
            (col("length") <= col("n_words"))
            & (col("start") >= 0)
            & (col("end") <= col("n_words"))
        )
        hits = aligned.filter(
            when(in_bounds, _count_aligned_shingles() >= self._n_required())
        )
        return scanned, hits.select("key", "start", "end", "item_ids")

    def _n_required(self) -> Column:
        return expr(f"((length - width + 1) * {self.min_percent} + 99) div 100")

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        """Return the distinct windows with their ``length`` in words, shingle ``width`` and ``item_ids``."""
        lowercased = translate(
            column(self.item_text_col), string.ascii_uppercase, string.ascii_lowercase
        )

        def build_windows(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.window_words + 1, lit(1))
            )
            return transform(
                starts,
                lambda start: array_join(F.slice(words, start, self.window_words), " "),
            )

        window = explode(
            let(extract_words(lowercased, WORD_PATTERN), build_windows)
        ).alias("window")
        item_windows = benchmark.select(
            column(self.item_id_col).alias("item_id"), window
        ).filter("window != ''")
        windows = item_windows.groupBy("window").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        length = size(split("window", " "))
        return materialize(
            windows.withColumns(
                {"length": length, "width": least(length, lit(self.shingle_words))}
            )
        )

    def _prefixes(self, windows: DataFrame, texts: DataFrame) -> DataFrame:
        """Return one row per window and prefix ``shingle``, with the shingle's ``offset`` in the window."""
        exploded = posexplode(
            _make_ordered_shingles_udf(self.shingle_words)("window")
        ).alias("offset", "shingle")
        postings = materialize(windows.select("window", "width", exploded))
        corpus_shingles = texts.select(
            explode(
                _make_shingle_filter_udf(ShingleBloomFilter.broadcast(postings))("text")
            ).alias("shingle")
        )
        combined = postings.selectExpr("shingle", "true AS own").union(
            corpus_shingles.selectExpr("shingle", "false")
        )
        counts = combined.groupBy("shingle").agg(
            count_if("own").alias("count"), count_if(~col("own")).alias("in_corpus")
        )
        by_frequency = sort_array(
            collect_list(struct("in_corpus", "count", "shingle", "offset"))
        ).alias("ranked")
        ranked = (
            skew_aware_join(postings, materialize(counts), ["shingle"])
            .groupBy("window")
            .agg(by_frequency)
        )
        prefix = F.slice(
            "ranked", 1, (size("ranked") - self._n_required() + 1).cast("int")
        )
        prefixes = windows.join(ranked, "window").select(
            *windows.columns, inline(prefix)
        )
        return materialize(prefixes.drop("in_corpus", "count"))


def _count_aligned_shingles() -> Column:
    """Count the ``window`` shingles that appear at the same offset in a probe's candidate span."""
    span_words = F.slice(
        extract_words("around", WORD_PATTERN),
        col("lead") - col("offset") + 1,
        col("length"),
    )
    positions = sequence(lit(1), col("length") - col("width") + 1)

    def count_matches(pair: Column) -> Column:
        return size(
            F.filter(
                positions,
                lambda pos: F.slice(pair[0], pos, "width")
                == F.slice(pair[1], pos, "width"),
            )
        )

    return let(array(span_words, split("window", " ")), count_matches)


def _make_ordered_shingles_udf(width: int):
    def hash_slice(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _SEPARATORS)
        starts, shingles = words.shingles(width)
        return to_list_array(words.owners[starts], len(texts), shingles)

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return map_slices(hash_slice, texts)

    return hash_shingles


def _make_shingle_filter_udf(bloom_broadcast: Broadcast):
    def filter_slice(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _SEPARATORS)
        starts, shingles, _ = ShingleBloomFilter(*bloom_broadcast.value).passing(words)
        return to_list_array(words.owners[starts], len(texts), shingles)

    @arrow_udf("array<bigint>")
    def filter_shingles(texts: pa.Array) -> pa.Array:
        return map_slices(filter_slice, texts)

    return filter_shingles


def _make_probe_udf(bloom_broadcast: Broadcast, full_width: int, context_words: int):
    """Build a UDF that returns each Bloom filter match, its context (``around``) and word offset in it (``lead``)."""

    def probe_slice(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _SEPARATORS)
        starts, shingles, widths = ShingleBloomFilter(*bloom_broadcast.value).passing(
            words
        )
        row_indices = words.owners[starts]
        positions = words.positions[starts]
        # A shingle shorter than full_width covers its whole window, so it needs no context.
        context_sizes = np.where(widths == full_width, context_words, 0)
        n_before = np.minimum(positions, context_sizes)
        last_indices = (
            starts
            + np.minimum(widths + context_sizes, words.counts[row_indices] - positions)
            - 1
        )
        byte_ranges = zip(
            words.starts[starts - n_before].tolist(), words.ends[last_indices].tolist()
        )
        contexts = pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.binary()
        ).view(pa.string())
        probes = to_struct_array(
            shingle=shingles,
            position=positions.astype(np.int32),
            lead=n_before.astype(np.int32),
            around=contexts,
        )
        return to_struct_array(
            n_words=words.counts, probes=to_list_array(row_indices, len(texts), probes)
        )

    @arrow_udf(f"struct<n_words: bigint, probes: array<{_PROBE_TYPE}>>")
    def probe(texts: pa.Array) -> pa.Array:
        return map_slices(probe_slice, texts)

    return probe
