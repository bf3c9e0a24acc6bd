"""Tiled comparison of query blocks with candidate blocks, both given as ``id`` and ``vector``.

Each task scores a tile by matrix multiplication and returns the top k per query, avoiding a row per pair of vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, pmod, sequence

from loomstat.functions.arrays import array_literal
from loomstat.functions.hashing import random_key
from loomstat.functions.numbers import TIE_TOLERANCE
from loomstat.operators.batches import row_slices, squared_distances, to_matrix
from loomstat.operators.ordering import top_k_per_group
from loomstat.parallel import choose_task_count
from loomstat.sizing import collect_bounded

MAX_CELLS = 32_768
TILE_ROWS = 8192

_MIN_TILE_QUERIES = 64
# Merging copies the matches several times, so limit the number of queries merged at once.
_MERGED_QUERIES = 1024
# Each vector is shuffled once per shard of the other side, so shards are as large as comfortably fits in task memory.
_SHARD_VALUES = 4 << 20
_VALUES_PER_MATCH = 5
# Above this fraction of a block's pairs, scoring them individually costs more than a float64 matrix multiplication.
_MAX_SCREENED_SHARE = 1 / 64


@dataclass(frozen=True)
class Ranking:
    """Ranks candidates by ``key`` (distance or negated cosine similarity, rounded to ``decimals``), then by id."""

    k: int
    is_cosine: bool
    decimals: int | None

    def best(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top ``k`` candidates, limited to its ``radius`` if it has one."""
        points = to_matrix(queries["vector"])
        candidate_points = to_matrix(candidates["vector"])
        ids = candidates["id"].to_numpy()
        radii = (
            queries["radius"].to_numpy()
            if "radius" in queries.column_names
            else np.full(len(points), np.inf)
        )
        origin = candidate_points.mean(axis=0)
        centred = candidate_points - origin
        prefilter = (
            _CandidateFilter(points - origin, centred, self.widened(radii))
            if np.isfinite(radii).all()
            else None
        )
        matches = []
        for part in row_slices(len(points), len(candidate_points)):
            filtered_pairs = prefilter and prefilter.pairs(part)
            rows, cols = filtered_pairs or self._shortlist(
                points[part] - origin, centred, radii[part]
            )
            rows += part.start
            distance, score = self._measure(points, candidate_points, rows, cols)
            key = -score if self.is_cosine else score
            key = key if self.decimals is None else np.round(key, self.decimals)
            order = np.lexsort((ids[cols], key, rows))
            top_indices = order[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k
            ]
            columns = {
                "neighbor_id": ids[cols],
                "distance": distance,
                "score": score,
                "key": key,
            }
            matches.append(
                pa.table(
                    {"id": queries["id"].take(rows[top_indices])}
                    | {n: c[top_indices] for n, c in columns.items()}
                )
            )
        return pa.concat_tables(matches)

    def merged(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Merge two tables of matches, keeping the top ``k`` per query."""
        matches = pa.concat_tables([left, right]).sort_by(
            [(name, "ascending") for name in ("id", "key", "neighbor_id")]
        )
        query_indices = (
            matches["id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        return matches.filter(
            np.arange(len(query_indices))
            - np.searchsorted(query_indices, query_indices)
            < self.k
        )

    def _shortlist(
        self, points: np.ndarray, candidates: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select candidate pairs by matrix multiplication, allowing for floating-point error and the tie tolerance."""
        sq_dists = squared_distances(points, candidates)
        threshold = radii**2
        if len(candidates) > self.k:
            threshold = np.minimum(
                threshold, np.partition(sq_dists, self.k - 1, axis=1)[:, self.k - 1]
            )
        error = 1e-13 * ((points**2).sum(axis=1) + (candidates**2).sum(axis=1).max())
        return np.nonzero(
            sq_dists <= (self.widened(np.sqrt(threshold)) ** 2 + error)[:, None]
        )

    def _measure(
        self,
        points: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        cols: np.ndarray,
    ) -> np.ndarray:
        metrics = np.empty((2, len(rows)))
        for part in row_slices(len(rows), points.shape[1]):
            left = points[rows[part]]
            right = candidates[cols[part]]
            metrics[:, part] = np.sqrt(((left - right) ** 2).sum(axis=1))
            if self.is_cosine:
                metrics[1, part] = np.clip((left * right).sum(axis=1), -1, 1)
        return metrics

    def widened(self, radii: np.ndarray) -> np.ndarray:
        """Expand the radii to include every candidate that could tie with one on the boundary."""
        return (
            np.sqrt(radii**2 + 4 * TIE_TOLERANCE)
            if self.is_cosine
            else radii * (1 + 1e-12) + 2 * TIE_TOLERANCE
        )


class _CandidateFilter:
    """Prunes candidates outside the query radii with one float32 matrix multiplication, allowing for rounding error."""

    def __init__(self, points: np.ndarray, candidates: np.ndarray, radii: np.ndarray):
        scale = max(
            np.abs(points).max(initial=0),
            np.abs(candidates).max(initial=0),
            radii.max(),
        )
        points = points / scale
        candidates = candidates / scale
        radii = radii / scale
        query_sq_norms = (points**2).sum(axis=1)
        candidate_sq_norms = (candidates**2).sum(axis=1)
        finfo = np.finfo(np.float32)
        error = (
            2
            * (points.shape[1] + 4)
            * (finfo.eps * (query_sq_norms + candidate_sq_norms.max()) + 4 * finfo.tiny)
        )
        self._points = np.column_stack([-2 * points, np.ones(len(points))]).astype(
            np.float32
        )
        self._others = np.column_stack([candidates, candidate_sq_norms]).astype(
            np.float32
        )
        self._limits = (radii**2 + error - query_sq_norms).astype(np.float32)[:, None]

    def pairs(self, part: slice) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the candidate pairs for a slice of the queries, or None if the filter is not selective enough."""
        is_candidate = self._points[part] @ self._others.T <= self._limits[part]
        flat_indices = np.flatnonzero(is_candidate)
        return (
            np.divmod(flat_indices, len(self._others))
            if len(flat_indices) <= _MAX_SCREENED_SHARE * is_candidate.size
            else None
        )


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches across all tiles: ``id``, ``rank``, ``neighbor_id`` and ``score``."""
    return top_k_per_group(matches, ["id"], ["key", "neighbor_id"], k).select(
        "id", "rank", "neighbor_id", "score"
    )


def get_match_schema(queries: DataFrame) -> str:
    """Return the DDL schema of the matches for ``queries``."""
    return f"id {dict(queries.dtypes)['id']}, neighbor_id bigint, distance double, score double, key double"


def scan_corpus(
    queries: pa.Table, corpus: DataFrame, ranking: Ranking, schema: str
) -> DataFrame:
    """Compare a small query set with every batch of the corpus, in a single scan with no shuffle."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and queries.num_rows:
                yield from ranking.best(queries, pa.table(batch)).to_batches()

    return corpus.select(col("id").cast("bigint"), "vector").mapInArrow(
        search_partition, schema
    )


def search_tiles(queries: DataFrame, corpus: DataFrame, ranking: Ranking) -> DataFrame:
    """Search each query's ``cell`` in tiles that pair a query shard (``row``) with a candidate shard (``col``)."""
    shard_counts = _compute_shard_counts(queries, corpus, ranking.k)
    n_shards = {
        axis: get(array_literal(counts), "cell").cast("int")
        for axis, counts in zip(("row", "col"), shard_counts)
    }
    n_partitions = choose_task_count(
        queries.sparkSession, shard_counts[0] @ shard_counts[1]
    )

    def group_by_tile(df: DataFrame, shard_axis: str, replica_axis: str) -> GroupedData:
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid self-join ambiguity.
        sharded = df.select(
            *(col(name).alias(name) for name in df.columns),
            pmod(random_key("id", seed=shard_axis), n_shards[shard_axis])
            .cast("int")
            .alias(shard_axis),
            explode(sequence(lit(0), n_shards[replica_axis] - 1)).alias(replica_axis),
        )
        return sharded.repartition(n_partitions, "cell", "row", "col").groupBy(
            "cell", "row", "col"
        )

    def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not tile_queries.num_rows or not candidates.num_rows:
            return pa.table({})
        matches = (
            reduce(
                ranking.merged,
                (
                    ranking.best(block, part)
                    for part in _iter_blocks(candidates, TILE_ROWS)
                ),
            )
            for block in _iter_blocks(tile_queries, _MERGED_QUERIES)
        )
        return pa.concat_tables(matches)

    tiles = group_by_tile(queries, "row", "col").cogroup(
        group_by_tile(corpus, "col", "row")
    )
    return tiles.applyInArrow(search_tile, get_match_schema(queries))


def _iter_blocks(rows: pa.Table, size: int) -> Iterator[pa.Table]:
    return (rows.slice(start, size) for start in range(0, rows.num_rows, size))


def _compute_shard_counts(queries: DataFrame, corpus: DataFrame, k: int) -> np.ndarray:
    """Return the number of query shards (first row) and candidate shards (second row) for each cell.

    The memory estimate for a query includes its ``k`` matches as well as its vector.
    """
    assignments = queries.select(lit(0).alias("side"), "cell").union(
        corpus.select(lit(1), "cell")
    )
    counts = collect_bounded(
        assignments.groupBy("side", "cell").count(), 2 * MAX_CELLS, "cells"
    )
    cell_sizes = np.ones((2, max((cell for _, cell, _ in counts), default=0) + 1))
    for side, cell, count in counts:
        cell_sizes[side, cell] = count
    queries_per_core = (
        cell_sizes[0].sum() / queries.sparkSession.sparkContext.defaultParallelism
    )
    (dimensions,) = corpus.select(F.size("vector")).first() or [1]
    row_widths = dimensions + k * _VALUES_PER_MATCH, max(dimensions, 1)
    max_queries, max_candidates = (
        max(_SHARD_VALUES // width, TILE_ROWS) for width in row_widths
    )
    return np.ceil(
        cell_sizes
        / [
            [min(max(queries_per_core / 2, _MIN_TILE_QUERIES), max_queries)],
            [max_candidates],
        ]
    )
