"""Inverted file (IVF) vector search: the corpus is partitioned into cells around a bounded number of centroids.

Each query first searches its nearest cell to obtain a search radius, then probes only the cells whose boundary lies
within that radius. Approximate search scales the radius down by a factor calibrated on a random sample of queries.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, get, lit, sort_array

from loomstat.functions.numbers import TIE_TOLERANCE
from loomstat.operators.batches import row_slices, squared_distances, to_matrix
from loomstat.operators.joins import join_lookup
from loomstat.operators.models.clustering import rough_centres
from loomstat.operators.ordering import top_k_per_group
from loomstat.operators.sampling import sample_rows
from loomstat.operators.search.tiles import (
    MAX_CELLS,
    TILE_ROWS,
    Ranking,
    top_k_matches,
    get_match_schema,
    scan_corpus,
    search_tiles,
)
from loomstat.parallel import spread
from loomstat.workspace import materialize

_ROWS_PER_CELL = 1024
_CALIBRATION_QUERIES = 1000


def search_cells(
    queries: DataFrame,
    corpus: DataFrame,
    ranking: Ranking,
    recall: float = 1.0,
    n_cells: int | None = None,
) -> DataFrame:
    """Return matches that include each query's true top k, or approximately the fraction ``recall`` of them."""
    # Among duplicate vectors only the k lowest ids can be returned, so drop the rest to avoid redundant work.
    capped_corpus = top_k_per_group(corpus, ["vector"], ["id"], ranking.k)
    corpus = materialize(capped_corpus.select(col("id").cast("bigint"), "vector"))
    n_rows = corpus.count()
    n_cells = min(n_cells or _choose_cell_count(n_rows, recall), n_rows)
    if n_cells <= 1:
        return search_tiles(
            queries.withColumn("cell", lit(0)),
            corpus.withColumn("cell", lit(0)),
            ranking,
        )

    centres = rough_centres(corpus, n_rows, n_cells)
    corpus = _route_to_cells(corpus, centres, _nearest_cell_mask)
    initial_matches = materialize(
        search_tiles(
            _route_to_cells(queries, centres, _nearest_cell_mask), corpus, ranking
        )
    )
    radius = get(sort_array(collect_list("distance")), ranking.k - 1)
    queries_with_radius = queries.join(
        initial_matches.groupBy("id").agg(radius.alias("radius")), "id", "left"
    ).fillna(math.inf, ["radius"])
    radius_scale = 1.0
    if recall < 1:
        queries_with_radius = materialize(queries_with_radius)
        radius_scale = _calibrate(queries_with_radius, corpus, centres, ranking, recall)

    def select_probe_cells(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
        boundary_distances, nearest_cell = _compute_boundary_distances(
            to_matrix(batch["vector"]), centres
        )
        is_within_radius = (
            boundary_distances
            <= radius_scale * ranking.widened(batch["radius"].to_numpy())[:, None]
        )
        return is_within_radius & (np.arange(len(centres)) != nearest_cell[:, None])

    return initial_matches.unionByName(
        search_tiles(
            _route_to_cells(queries_with_radius, centres, select_probe_cells),
            corpus,
            ranking,
        )
    )


def _choose_cell_count(n_rows: int, recall: float) -> int:
    """Choose the number of cells. Exact search uses fewer, larger cells because a query may probe all of them."""
    if recall < 1:
        return min(math.isqrt(n_rows), MAX_CELLS)
    return (
        int(min(n_rows / _ROWS_PER_CELL, math.sqrt(n_rows) / 8, MAX_CELLS))
        if n_rows > TILE_ROWS
        else 1
    )


def _nearest_cell_mask(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    _, nearest_cell = _compute_centroid_distances(to_matrix(batch["vector"]), centres)
    return np.arange(len(centres)) == nearest_cell[:, None]


def _compute_centroid_distances(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared centroid distances and each point's nearest cell; ties within rounding error go to the first."""
    origin = centres.mean(axis=0)
    sq_dists = squared_distances(points - origin, centres - origin)
    return sq_dists, (
        sq_dists <= sq_dists.min(axis=1, keepdims=True) + _rounding_tolerance(sq_dists)
    ).argmax(axis=1)


def _rounding_tolerance(sq_dists: np.ndarray) -> np.ndarray:
    return 1e-11 * sq_dists.max(axis=1, keepdims=True)


def _compute_boundary_distances(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower bound on the distance from each point to each cell, and each point's nearest cell.

    The bound is the distance to the hyperplane halfway between the point's nearest centroid and the cell's centroid.
    """
    sq_dists, nearest_cell = _compute_centroid_distances(points, centres)
    centre_sq_dists, _ = _compute_centroid_distances(centres[nearest_cell], centres)
    # Cell assignment has a rounding tolerance, which for a candidate in range is at most 16 times the query's.
    margin = (
        sq_dists
        - np.take_along_axis(sq_dists, nearest_cell[:, None], axis=1)
        - 16 * _rounding_tolerance(sq_dists)
    )
    return (
        np.maximum(margin, 0)
        / (
            2 * np.sqrt(centre_sq_dists + _rounding_tolerance(centre_sq_dists))
            + np.finfo(float).tiny
        ),
        nearest_cell,
    )


def _route_to_cells(
    df: DataFrame,
    centres: np.ndarray,
    select_cells: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
) -> DataFrame:
    """Explode each row into one row per ``cell`` set in the boolean mask returned by ``select_cells``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in row_slices(full_batch.num_rows, len(centres))
        ):
            rows, cells = np.nonzero(select_cells(batch, centres))
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(
                np.int32
            )
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.astype(np.int32))
            )

    routed = materialize(
        spread(df).mapInArrow(assign_cells, f"{df.schema.toDDL()}, cells array<int>")
    )
    return routed.select(*df.columns, explode("cells").alias("cell"))


def _calibrate(
    queries: DataFrame,
    corpus: DataFrame,
    centres: np.ndarray,
    ranking: Ranking,
    recall: float,
) -> float:
    """Return the smallest radius scale factor that achieves the target ``recall`` on a sample of queries."""
    sample = sample_rows(queries, "id", _CALIBRATION_QUERIES).toArrow()
    matches = scan_corpus(sample, corpus, ranking, get_match_schema(queries)).filter(
        "id != neighbor_id"
    )
    ground_truth = (
        top_k_matches(matches, ranking.k - 1)
        .select("id", "neighbor_id")
        .toDF("query", "id")
    )
    neighbor_cells = (
        join_lookup(corpus, ground_truth, ["id"]).select("query", "cell").toArrow()
    )
    rows = pc.index_in(neighbor_cells["query"], sample["id"]).to_numpy()
    boundary_distances, _ = _compute_boundary_distances(
        to_matrix(sample["vector"]), centres
    )
    required_scales = (
        boundary_distances[rows, neighbor_cells["cell"].to_numpy()]
        / ranking.widened(sample["radius"].to_numpy())[rows]
    )
    return max(
        float(np.quantile(required_scales, recall, method="higher")), TIE_TOLERANCE
    )
