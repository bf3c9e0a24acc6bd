"""Tests for co-occurrence matrix multiplication, tiled by user band and block of vector dimensions."""

import numpy as np

from loomstat.operators.recommend import embeddings
from tests.support import to_sorted_pandas, table


def test_tiled_sums_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    interactions = (rng.random((30, 12)) < 0.3).astype(int)
    vectors = rng.normal(size=(12, 30))
    likes = [
        (user, item, user % 3) for user, item in np.argwhere(interactions).tolist()
    ]
    bands = [
        sorted({band for _, liked_item, band in likes if liked_item == item})
        for item in range(12)
    ]
    items_df = table(
        "id bigint, bands array<bigint>, vector array<double>",
        *zip(range(12), bands, vectors.tolist())
    )
    grid = embeddings._TileGrid(len(likes), 30)
    sums_df = grid.sum_through_users(
        items_df, grid.tiles(table("user bigint, item bigint, band bigint", *likes))
    )
    assert np.allclose(
        np.stack(to_sorted_pandas(sums_df, "id").total),
        interactions.T @ interactions @ vectors,
    )
