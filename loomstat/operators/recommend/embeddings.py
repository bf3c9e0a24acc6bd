"""Item embeddings whose dot products approximate the co-occurrence matrix, including its zero entries.

The optimal embeddings are the eigenvectors with the largest positive eigenvalues, each scaled by the square root of
its eigenvalue. They are computed by subspace iteration (Halko et al., 2011), which only requires multiplying by the
matrix. Item pairs are never materialized: vectors are summed from items to users and back, and each item's own
contribution is subtracted. One task computes both sums for a band of users and a block of vector dimensions, so user
vectors are never shuffled. Narrow blocks allow larger bands, and an item's vector is shuffled only once per band
containing a user who likes it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
)

from loomstat.errors import NotConvergedError
from loomstat.functions.hashing import DEFAULT_SEED, random_key, uniform
from loomstat.operators.batches import Passes, scatter_sum, matrix_to_lists, to_matrix
from loomstat.operators.joins import join_lookup
from loomstat.parallel import spread, choose_task_count
from loomstat.sizing import create_literal_df
from loomstat.workspace import cached, materialize, materialize_unless_scan

_SCHEMA = "content_id bigint, vector array<double>"
_LIKES_PER_BAND = 3_000_000
_LIKES_PER_BUCKET = 50_000
_PACKS_PER_BAND = 100
_BLOCK_WIDTH = 10
# A subspace with more dimensions than the target rank converges in fewer iterations.
_OVERSAMPLING_FACTOR = 2
_CONVERGENCE_RATIO = 0.9
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Embeddings:
    """Factorization result: a ``vector`` per ``content_id`` and the ``explained`` sum of squares per iteration."""

    vectors: DataFrame
    explained: list[float]


def factorize(
    pairs: DataFrame,
    rank: int = 50,
    max_iterations: int = 100,
    seed: int = DEFAULT_SEED,
) -> Embeddings:
    """Compute a ``rank``-dimensional embedding for each co-occurring item, given distinct user-item pairs."""
    spark = pairs.sparkSession
    likes = _filter_cooccurring_likes(pairs)
    n_likes = likes.count()
    if not n_likes:
        return Embeddings(create_literal_df(spark, [], _SCHEMA), [])
    banded_likes = likes.withColumn(
        "band", pmod(random_key("user"), lit(math.ceil(n_likes / _LIKES_PER_BAND)))
    )
    grid = _TileGrid(n_likes, _OVERSAMPLING_FACTOR * rank)
    dimensions = sequence(lit(1), lit(_OVERSAMPLING_FACTOR * rank))
    initial_vector = transform(
        dimensions, lambda dim: uniform("id", dim, seed=seed) - 0.5
    ).cast("array<double>")
    explained = []
    item_bands = banded_likes.groupBy(col("item").alias("id")).agg(
        count("*").alias("n_likes"),
        collect_set("band").cast("array<bigint>").alias("bands"),
    )
    items = materialize(spread(item_bands).withColumn("vector", initial_vector))
    with cached(grid.tiles(banded_likes)) as tiles:
        # Populate the cache first; until then the optimizer does not know its partitioning.
        tiles.count()
        for iteration in range(max_iterations):
            subspace = _Subspace(
                materialize(grid.sum_through_users(items, tiles)), rank
            )
            # With clustered eigenvalues, the subspace can appear converged before it captures the largest ones.
            is_improving = subspace.explained > (1 + _MIN_GAIN) * max(
                explained, default=0
            )
            explained.append(subspace.explained)
            if subspace.is_settled() and not is_improving:
                break
            items = subspace.next_basis(favour_positive=iteration % 2 == 1)
        else:
            raise NotConvergedError(
                f"the item vectors have not settled after {max_iterations} iterations"
            )
    return Embeddings(
        subspace.best_vectors().select(col("id").alias("content_id"), "vector"),
        explained,
    )


def _filter_cooccurring_likes(pairs: DataFrame) -> DataFrame:
    likes = materialize_unless_scan(
        pairs.selectExpr(
            "CAST(user_id AS bigint) AS user", "CAST(content_id AS bigint) AS item"
        )
    )
    multi_item_users = (
        likes.groupBy("user").count().filter(col("count") > 1).select("user")
    )
    return materialize(join_lookup(likes, multi_item_users, ["user"]))


class _TileGrid:
    """Partitions the computation into tiles, each covering a ``band`` of users and a ``block`` of vector dimensions."""

    def __init__(self, n_likes: int, width: int):
        self._block_width = math.gcd(width, _BLOCK_WIDTH)
        self._n_blocks = width // self._block_width
        self._n_tiles = math.ceil(n_likes / _LIKES_PER_BAND) * self._n_blocks
        self._n_buckets = math.ceil(n_likes / _LIKES_PER_BUCKET)

    def tiles(self, likes: DataFrame) -> DataFrame:
        """Return the likes for each ``tile``, packed into arrays."""
        pack_id = pmod(random_key("user", "item"), lit(_PACKS_PER_BAND)).alias("pack")
        packed = likes.groupBy("band", pack_id).agg(
            sort_array(collect_list(struct("user", "item"))).alias("likes")
        )
        return self._dealt(packed, "pack", "likes.user", "likes.item")

    def sum_through_users(self, items: DataFrame, tiles: DataFrame) -> DataFrame:
        """Sum the liked item vectors per user, then sum those user vectors per item into a ``total`` column."""
        n_blocks = self._n_blocks
        spark = items.sparkSession

        def compute_tile_sums(
            key: tuple, likes: pa.Table, vector_blocks: pa.Table
        ) -> pa.Table:
            likes = likes.sort_by("pack")
            ids = vector_blocks["id"].combine_chunks()
            user_idx = (
                pc.list_flatten(likes["user"])
                .combine_chunks()
                .dictionary_encode()
                .indices
            )
            item_idx = pc.index_in(pc.list_flatten(likes["item"]), ids)
            user_idx, item_idx = (
                indices.to_numpy().astype(np.intp) for indices in (user_idx, item_idx)
            )
            sums = to_matrix(vector_blocks["part"]).T.copy()
            for component in sums:
                component[:] = np.bincount(
                    item_idx, np.bincount(user_idx, component[item_idx])[user_idx]
                )
            return pa.table(
                {
                    "id": ids,
                    "tile": pa.repeat(key[0], len(ids)),
                    "part": matrix_to_lists(sums.T),
                }
            )

        def merge_partial_sums(partials: pa.Table, bucket_items: pa.Table) -> pa.Table:
            partials = partials.sort_by("tile")
            bucket_items = bucket_items.sort_by("id")
            row_idx = (
                np.searchsorted(bucket_items["id"], partials["id"]) * n_blocks
                + partials["tile"].to_numpy() % n_blocks
            )
            totals = scatter_sum(
                row_idx, to_matrix(partials["part"]), len(bucket_items) * n_blocks
            ).reshape(len(bucket_items), -1)
            return bucket_items.drop_columns(["bucket"]).append_column(
                "total", matrix_to_lists(totals)
            )

        def group_by_bucket(df: DataFrame) -> GroupedData:
            n_buckets = max(self._n_buckets, 4 * spark.sparkContext.defaultParallelism)
            bucketed = df.withColumn(
                "bucket", pmod(random_key("id", seed="bucket"), lit(n_buckets))
            )
            return bucketed.repartition(
                choose_task_count(spark, n_buckets / 4), "bucket"
            ).groupBy("bucket")

        vector_block = F.slice(
            "vector", col("block") * self._block_width + 1, self._block_width
        ).alias("part")
        tiled_vectors = self._dealt(
            items.withColumn("band", explode("bands")), "id", vector_block
        )
        cogrouped = tiles.groupBy("tile").cogroup(tiled_vectors.groupBy("tile"))
        partials = cogrouped.applyInArrow(
            compute_tile_sums, "id bigint, tile int, part array<double>"
        )
        schema = f"{items.schema.toDDL()}, total array<double>"
        return (
            group_by_bucket(partials)
            .cogroup(group_by_bucket(items))
            .applyInArrow(merge_partial_sums, schema)
        )

    def _dealt(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Replicate each row to every ``tile`` in its band and repartition by tile."""
        blocks = df.withColumn(
            "block", explode(sequence(lit(0), lit(self._n_blocks - 1)))
        )
        tile_id = (
            (col("band") * self._n_blocks + col("block")).cast("int").alias("tile")
        )
        # Over-partition so that few tiles hash to the same partition.
        return blocks.select(tile_id, *columns).repartition(4 * self._n_tiles, "tile")


class _Subspace:
    """One iteration's basis (each item's ``vector``), stacked column-wise with the matrix-basis product.

    Each set of directions is stored as a small coefficient matrix over these columns, and its inner products are
    derived from their Gram matrix.
    """

    def __init__(self, items: DataFrame, rank: int):
        def compute_gram_matrix(batch: pa.RecordBatch) -> list[np.ndarray]:
            stacked = _stack_basis_and_product(batch)
            return [stacked.T @ stacked]

        self._items = items
        (self._gram,) = Passes.over(items).sum_batches(compute_gram_matrix)
        width = len(self._gram) // 2
        whitening = _compute_whitening_matrix(self._gram[:width, :width])
        self._basis = np.vstack([whitening, np.zeros_like(whitening)])
        self._product = np.vstack([np.zeros_like(whitening), whitening])
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._basis.T @ self._gram @ self._product
        )
        self._eigenvalues = np.maximum(eigenvalues[::-1][:rank], 0)
        self._eigenvectors = eigenvectors[:, ::-1][:, :rank]
        self.explained = float(self._eigenvalues @ self._eigenvalues)

    def is_settled(self) -> bool:
        """Return whether the leading directions have converged to approximate eigenvectors of the matrix."""
        is_significant = self._eigenvalues > 1e-9 * self._eigenvalues[0]
        images = self._product @ self._eigenvectors[:, is_significant]
        squared_cosines = self._eigenvalues[is_significant] ** 2 / np.diag(
            images.T @ self._gram @ images
        )
        return squared_cosines.sum() > _CONVERGENCE_RATIO * len(squared_cosines)

    def best_vectors(self) -> DataFrame:
        """Return the items with the optimal embeddings within this subspace."""
        return self._mixed(
            self._basis @ self._eigenvectors * np.sqrt(self._eigenvalues)
        )

    def next_basis(self, favour_positive: bool) -> DataFrame:
        """Return the items with their vectors replaced by the orthonormalized matrix-basis product.

        Multiplication amplifies large negative eigenvalues as much as positive ones, but only positive ones are useful.
        ``favour_positive`` cancels the negative ones by adding each direction to its image, scaled to the image's norm.
        """
        directions = self._product
        if favour_positive:
            squared_norms, axes = np.linalg.eigh(
                self._product.T @ self._gram @ self._product
            )
            directions = self._product @ axes + self._basis @ axes * np.sqrt(
                np.maximum(squared_norms, 0)
            )
        return self._mixed(
            directions
            @ _compute_whitening_matrix(directions.T @ self._gram @ directions)
        )

    def _mixed(self, coefficients: np.ndarray) -> DataFrame:
        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors = matrix_to_lists(
                    _stack_basis_and_product(batch) @ coefficients
                )
                yield batch.drop_columns(["vector", "total"]).append_column(
                    "vector", vectors
                )

        return self._items.mapInArrow(project_batches, self._items.drop("total").schema)


def _stack_basis_and_product(batch: pa.RecordBatch) -> np.ndarray:
    """Stack the basis and product column-wise, subtracting each item's own vector from ``total`` once per user."""
    basis = to_matrix(batch["vector"])
    return np.hstack(
        [
            basis,
            to_matrix(batch["total"]) - batch["n_likes"].to_numpy()[:, None] * basis,
        ]
    )


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes columns with this Gram matrix, zeroing out degenerate directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > 1e-12 * eigenvalues[-1]
    return (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )
