"""Exact Jaccard similarity join on word shingles using signature trees, and near-duplicate clustering.

A single tree over the whole corpus would not fit in one task, and could not prune because its upper signatures would
be all ones. Instead, the sets are partitioned into bounded-size blocks, and a task traverses the trees of a block pair
(a tile) only if it could contain a link (a similar pair). None of the following steps introduces false negatives:

1. Rows with identical shingle sets are deduplicated into one node.
2. Sets with too many unshared shingles (found in no other row) cannot reach the threshold and are pruned.
3. Similar sets must overlap in their prefixes (their rarest shingles). Each set is assigned to the cell of its most
   frequent prefix shingle, large cells are split into blocks, and two blocks form a tile if their prefixes overlap.
4. A set is "loose" if it has too many unshared shingles to be the smaller side of a link, as with most pages built
   from a common template. Loose sets go into separate cells, and two loose blocks never form a tile.
5. A near-duplicate cluster too large for one block would need a tile for every block pair. Sets that provably form a
   clique get a dedicated cell, whose blocks are only paired with blocks outside the clique.

Each pair of sets appears in at most one tile. A tile emits per-node link counts and a spanning forest rather than the
pairs themselves. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from loomstat.functions.columns import column
from loomstat.functions.numbers import zero_if_null
from loomstat.llm.cliques import find_cliques
from loomstat.llm.expressions import WHITESPACE_BYTES
from loomstat.llm.ragged import (
    Words,
    to_list_array,
    to_struct_array,
    differs_from_previous,
    map_slices,
)
from loomstat.llm.signature_tree import SignatureTree, find_similar_pairs
from loomstat.llm.tables import (
    join_findings,
    skew_aware_join,
    key_columns,
    row_key,
    select_columns_like,
    with_join_hint,
    checkpoint_and_clean_shuffle,
    unique_column_name,
)
from loomstat.operators.graph import component_labels, merge_roots, undirected_edges

# Prefilter oversampling factor, relative to the minimum number of unshared shingles needed to prune a set.
_PREFILTER_MARGIN = 1.5
_LINK_SCHEMA = "node bigint, root bigint, n_links bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Links pairs of rows whose shingle sets satisfy ``100 * intersection >= min_percent * union``.

    A shingle set contains the distinct sequences of ``width`` consecutive words, with A-Z lowercased. A shorter text is
    a single shingle. Null or blank text has an empty set and never matches. ``block_sets`` and ``block_shingles`` limit
    the expected block size, and therefore task memory; they do not affect the result.
    """

    width: int = 5
    min_percent: int = 80
    id_col: str = "doc_id"
    text_col: str = "text"
    block_sets: int = 2048
    block_shingles: int = 250_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("width must be positive and min_percent between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``text_hash``, ``n_shingles``, ``component_id`` and ``n_links`` to other rows.

        ``component_id`` is the smallest id in the connected component, including the row's own, and is null only if all
        of those ids are null. Duplicate rows link like any other exact copies. Sharing an id does not create a link.
        """
        return self._linked_rows(docs).select(
            *key_columns(self.id_col),
            "n_shingles",
            col("leader.id").alias("component_id"),
            "n_links",
        )

    def keep_one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate, keeping unlinked rows and the row with the smallest id per component. Break ties by hash."""
        linked = self._linked_rows(docs).filter("n_links > 0")
        leader_flags = checkpoint_and_clean_shuffle(
            linked.select(
                "key", (col("key") == col("leader")).alias("leads")
            ).distinct()
        )
        key = row_key(self.id_col, self.text_col)
        rank_col = unique_column_name(docs, "place")
        flagged, flag = join_findings(docs, key, leader_flags)
        dedup_window = Window.partitionBy(key).orderBy(
            xxhash64(to_json(struct(*map(column, docs.columns))))
        )
        ranked = flagged.filter(flag["leads"]).withColumn(
            rank_col, row_number().over(dedup_window)
        )
        leaders = ranked.filter(col(rank_col) == 1)
        return select_columns_like(flagged.filter(flag.isNull()), docs).union(
            select_columns_like(leaders, docs)
        )

    def _linked_rows(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            row_key(self.id_col, self.text_col), column(self.text_col).alias("text")
        )
        summaries = checkpoint_and_clean_shuffle(
            texts.select(
                "key", _make_set_summary_udf(self.width)("text").alias("set")
            ).select("key", "set.*")
        )
        by_fingerprint = summaries.filter("size > 0").groupBy("fingerprint", "size")
        set_counts = by_fingerprint.agg(
            count("*").alias("count"), _min_row_key().alias("key")
        )
        sets = checkpoint_and_clean_shuffle(
            set_counts.withColumn("node", monotonically_increasing_id())
        )
        links = checkpoint_and_clean_shuffle(self._links(self._candidates(texts, sets)))

        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        labels = component_labels(undirected_edges(links, "root", "node"))
        members = checkpoint_and_clean_shuffle(
            sets.select("node", "key").join(degrees, "node").join(labels, "node")
        )
        leaders = checkpoint_and_clean_shuffle(
            members.groupBy("component").agg(
                count("*").alias("count"), _min_row_key().alias("first")
            )
        )
        node_leaders = skew_aware_join(members, leaders, ["component"]).select(
            "node", "first", "n_links"
        )
        set_components = sets.join(node_leaders, "node", "left").select(
            "fingerprint",
            "count",
            coalesce("first", "key").alias("leader"),
            (zero_if_null("n_links") + col("count") - 1).alias("n_links"),
        )
        nonempty_rows = skew_aware_join(
            summaries.filter("size > 0"),
            checkpoint_and_clean_shuffle(set_components),
            ["fingerprint"],
        )
        empty_rows = summaries.filter("size = 0").withColumns(
            {"leader": col("key"), "n_links": lit(0)}
        )
        return (
            nonempty_rows.drop("count")
            .unionByName(empty_rows)
            .withColumnRenamed("size", "n_shingles")
        )

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with another to reach the similarity threshold."""
        return expr(f"(size * {self.min_percent} + 99) div 100")

    def _candidates(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate sets that may have a link, with their ``shingles``.

        Only shingles in one hash range are counted across the corpus, and hashes are truncated to just enough bits to
        distinguish most of them. Both optimizations can add false positives but never false negatives.
        """
        sample_fraction = min(_PREFILTER_MARGIN * (100 - self.min_percent) / 100, 1)
        n_bits = min((sets.agg(F.sum("size")).first()[0] or 0).bit_length() + 4, 63)
        postings = texts.select(
            "key.*",
            explode(_make_shingle_set_udf(self.width, sample_fraction)("text")).alias(
                "shingle"
            ),
        )
        hash_counts = postings.groupBy(
            col("shingle").bitwiseAND((1 << n_bits) - 1)
        ).agg(
            count("*").alias("count"),
            F.min("id").alias("id"),
            F.min("text_hash").alias("text_hash"),
        )
        unshared_counts = (
            hash_counts.filter("count = 1")
            .groupBy("id", "text_hash")
            .agg(count("*").alias("n_private"))
        )
        joined = sets.join(
            unshared_counts.select(struct("id", "text_hash").alias("key"), "n_private"),
            "key",
            "left",
        )
        candidates = joined.filter(
            col("size") - zero_if_null("n_private") >= self._least_overlap()
        )
        candidate_texts = texts.join(
            with_join_hint(
                checkpoint_and_clean_shuffle(
                    candidates.select("key", "node", "size", "count")
                )
            ),
            "key",
        )
        return checkpoint_and_clean_shuffle(
            candidate_texts.dropDuplicates(["node"]).select(
                "node",
                "size",
                col("count").alias("copies"),
                _make_shingle_set_udf(self.width)("text").alias("shingles"),
            )
        )

    def _prefixes(self, candidates: DataFrame) -> DataFrame:
        """Return each set's prefix: enough of its rarest shared shingles that any similar set must contain one."""
        postings = candidates.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        counts = checkpoint_and_clean_shuffle(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        by_node = skew_aware_join(postings, counts, ["shingle"]).groupBy("node", "size")
        shared_shingles = by_node.agg(
            collect_list(struct("count", "shingle")).alias("shared")
        )
        length = (size("shared") - self._least_overlap() + 1).cast("int")
        prefix = F.slice(sort_array("shared"), 1, length)["shingle"]
        is_loose = size("shared").cast("bigint") * (
            100 + self.min_percent
        ) < 2 * self.min_percent * col("size")
        prefixes = shared_shingles.filter(length > 0).select(
            "node", "size", is_loose.alias("is_loose"), prefix.alias("prefix")
        )
        return checkpoint_and_clean_shuffle(prefixes).select(
            "node", "size", "is_loose", explode("prefix").alias("shingle")
        )

    def _homes(self, candidates: DataFrame) -> DataFrame:
        """Return nodes whose ``prefix`` overlaps another, with its most frequent shingle as blocking key (``home``)."""
        postings = self._prefixes(candidates)
        frequencies = checkpoint_and_clean_shuffle(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        by_node = skew_aware_join(postings, frequencies, ["shingle"]).groupBy(
            "node", "size", "is_loose"
        )
        prefixes = by_node.agg(collect_list(struct("count", "shingle")).alias("prefix"))
        return checkpoint_and_clean_shuffle(
            prefixes.withColumns(
                {
                    "home": array_max("prefix")["shingle"],
                    "prefix": col("prefix.shingle"),
                }
            )
        )

    def _placed(self, blocking_keys: DataFrame, cliques: DataFrame) -> DataFrame:
        """Return each node's ``block``, ``prefix`` and ``party`` (a group of blocks that need no cross-comparison).

        Each clique is one party, all loose sets share the null party, and every other block is its own party.
        """
        clique_id = when(col("root").isNotNull(), xxhash64("root"))
        cell = coalesce(clique_id, xxhash64("home", "is_loose"))
        nodes = blocking_keys.join(cliques.hint("merge"), "node", "left").withColumn(
            "cell", cell
        )
        # Scale the block count with the square root of the cell size so that the tile count grows only linearly.
        n_blocks = greatest(
            sqrt(count("*")) / 4,
            count("*") / self.block_sets,
            F.sum("size") / self.block_shingles,
        )
        cells = checkpoint_and_clean_shuffle(
            nodes.groupBy("cell").agg(
                count("*").alias("count"), ceil(n_blocks).alias("n_blocks")
            )
        )
        block = xxhash64("cell", pmod(xxhash64("node"), col("n_blocks")))
        block_group = when(~col("is_loose"), coalesce(clique_id, block)).alias("party")
        return checkpoint_and_clean_shuffle(
            skew_aware_join(nodes, cells, ["cell"]).select(
                "node", "prefix", block.alias("block"), block_group
            )
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Return ``n_links`` and the smallest reachable node (``root``) for each linked ``node`` per tile or clique."""
        blocking_keys = self._homes(candidates)
        clique_candidates = blocking_keys.filter("NOT is_loose").select("node", "home")
        cliques = find_cliques(
            candidates, clique_candidates, self.min_percent, self.block_sets
        )
        return self._tile_links(
            candidates, self._placed(blocking_keys, cliques)
        ).unionByName(cliques.filter("n_links > 0"))

    def _tile_links(self, candidates: DataFrame, placed: DataFrame) -> DataFrame:
        by_block = candidates.join(placed.drop("prefix").hint("merge"), "node").groupBy(
            "block", "party"
        )
        sets_by_block = checkpoint_and_clean_shuffle(
            by_block.agg(
                collect_list(struct("node", "copies", "shingles")).alias("sets")
            )
        )
        blocks = sets_by_block.drop("party").hint("merge")
        cross_tiles = (
            _meeting_blocks(placed)
            .join(blocks, "block")
            .join(blocks.toDF("other", "other_sets"), "other")
        )
        self_tiles = sets_by_block.filter("party = block AND size(sets) > 1").select(
            "sets", lit(None).alias("other_sets")
        )
        min_percent = self.min_percent

        def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles = zip(batch["sets"], batch["other_sets"])
                if link_batches := [
                    _link_tile(left.values, right.values, min_percent)
                    for left, right in tiles
                ]:
                    yield pa.concat_batches(link_batches)

        return (
            cross_tiles.select("sets", "other_sets")
            .union(self_tiles)
            .mapInArrow(link_tiles, _LINK_SCHEMA)
        )


def _min_row_key() -> Column:
    """Return the key with the smallest id in a group, ordering null ids last."""
    return min_by("key", struct(col("key.id").isNull(), "key"))


def _meeting_blocks(placed: DataFrame) -> DataFrame:
    """Return the distinct (``block``, ``other``) pairs that share a prefix shingle and differ in ``party``."""
    postings = placed.select("party", "block", explode("prefix").alias("shingle"))
    by_group = postings.groupBy("shingle", "party").agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    sorted_groups = sort_array(collect_list(struct("party", "blocks")))["blocks"].alias(
        "parties"
    )
    group_lists = (
        by_group.groupBy("shingle")
        .agg(sorted_groups)
        .filter(size("parties") > 1)
        .select("parties")
        .distinct()
    )
    left_groups = group_lists.select(
        "parties", posexplode("parties").alias("index", "ours")
    )
    right_blocks = flatten(F.slice("parties", col("index") + 2, size("parties")))
    pairs = left_groups.select("ours", explode(right_blocks).alias("other"))
    return pairs.select(explode("ours").alias("block"), "other").distinct()


def _link_tile(
    left: pa.StructArray, right: pa.StructArray | None, min_percent: int
) -> pa.RecordBatch:
    """Join two blocks by traversing their signature trees, or self-join ``left`` if ``right`` is None."""
    sets = left if right is None else pa.concat_arrays([left, right])
    nodes = sets.field("node").to_numpy()
    copies = sets.field("copies").to_numpy()
    root = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    if trees := _build_tile_trees(left, right):
        for pairs in find_similar_pairs(*trees, min_percent):
            pairs[1] += 0 if right is None else len(left)
            np.add.at(n_links, pairs.ravel(), copies[pairs[::-1].ravel()])
            root = merge_roots(root, pairs)
    min_node = nodes.copy()
    np.minimum.at(min_node, root, nodes)
    is_linked = n_links > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "root": min_node[root[is_linked]],
            "n_links": n_links[is_linked],
        }
    )


def _build_tile_trees(
    left: pa.StructArray, right: pa.StructArray | None
) -> tuple[SignatureTree, SignatureTree] | None:
    """Build a tile's signature trees over the shingles its pairs can share. Return None if there are none."""
    shingle_lists = [
        block.field("shingles") for block in (left, right) if block is not None
    ]
    tokens = [shingles.flatten().to_numpy() for shingles in shingle_lists]
    all_tokens = np.sort(
        tokens[0]
        if right is None
        else np.concatenate([_deduplicate_sorted(side) for side in tokens])
    )
    vocabulary = _deduplicate_sorted(all_tokens[~differs_from_previous(all_tokens)])
    if not len(vocabulary):
        return None
    sizes = [
        shingles.value_lengths().to_numpy().astype(np.int64)
        for shingles in shingle_lists
    ]
    trees = [SignatureTree.build(*side, vocabulary) for side in zip(tokens, sizes)]
    return trees[0], trees[-1]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[differs_from_previous(values)]


def _build_sorted_shingle_sets(
    texts: pa.Array, width: int, sample_fraction: float
) -> pa.Array:
    """Return each text's distinct shingles in the lowest ``sample_fraction`` of the hash space, sorted ascending."""
    words = Words.of(texts, WHITESPACE_BYTES)
    starts, shingles = words.shingles(width)
    is_sampled = shingles.view(np.uint64) >> 11 < sample_fraction * 2**53
    row_indices = words.owners[starts[is_sampled]]
    shingles = shingles[is_sampled]
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    is_first = differs_from_previous(shingles) | differs_from_previous(row_indices)
    return to_list_array(row_indices[is_first], len(texts), shingles[is_first])


def _make_shingle_set_udf(width: int, sample_fraction: float = 1):
    @arrow_udf("array<bigint>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda text_slice: _build_sorted_shingle_sets(
                text_slice, width, sample_fraction
            ),
            texts,
        )

    return shingle_set


def _make_set_summary_udf(width: int):
    def summarize(texts: pa.Array) -> pa.Array:
        sets = _build_sorted_shingle_sets(texts, width, 1)
        shingles = sets.values.to_numpy()
        offsets = sets.offsets.to_pylist()
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        return to_struct_array(
            size=np.diff(offsets), fingerprint=pa.array(digests, pa.binary())
        )

    @arrow_udf("struct<size: bigint, fingerprint: binary>")
    def set_summary(texts: pa.Array) -> pa.Array:
        return map_slices(summarize, texts)

    return set_summary
