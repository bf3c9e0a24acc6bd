"""Exact cosine search over sparse term vectors."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    min_by,
    nullif,
    pmod,
    sequence,
    split,
    struct,
    substring,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from loomstat.functions.hashing import random_key
from loomstat.functions.numbers import TIE_DECIMALS, TIE_TOLERANCE
from loomstat.functions.text import index_terms, collect_sorted_list
from loomstat.operators.batches import rebatch
from loomstat.operators.joins import Lookup, group_key, join_lookup
from loomstat.operators.ordering import top_k_per_group
from loomstat.operators.search.neighbors import MAX_BROADCAST_QUERIES
from loomstat.operators.text.extraction import CHUNK_SIZE, split_into_chunks
from loomstat.operators.text.tfidf import fit_terms, tfidf
from loomstat.parallel import choose_task_count
from loomstat.sizing import is_broadcastable
from loomstat.sources.sinks import sink_parquet
from loomstat.workspace import materialize, new_folder

# Each side is replicated once per partition of the other, so equal partition sizes minimize the shuffle.
QUERIES_PER_BLOCK = 50_000
DOCUMENTS_PER_SHARD = 50_000

_DOCUMENTS_PER_SCAN = 10_000
_PASSAGE_KEYS = ("doc_id", "chunk_no")
# Per-task memory limits for pruning passages. They affect performance but never the result.
_MAX_QUESTION_BYTES = 4 << 20
_MAX_COMMON_TERMS = 250_000


def term_search(
    queries: DataFrame,
    query_id: str,
    postings: DataFrame,
    keys: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Return each query's top ``k`` documents by positive dot product, with ``rank``, their ``keys`` and ``score``.

    Both inputs have ``term`` and ``weight`` columns. Joining on the term would produce a row per query, document and
    shared term. Instead, each document is replicated once per query block it shares a term with, and each task
    scores one query block against one document shard. Small query sets are broadcast, so the documents are scored
    without a further shuffle. Ties are broken by lowest keys.
    """
    spark = queries.sparkSession
    entries = collect_list(struct("term", "weight")).alias("entries")
    query_vectors = materialize(queries.groupBy(query_id).agg(entries))
    n_queries = query_vectors.count()
    n_blocks = max(math.ceil(n_queries / QUERIES_PER_BLOCK), 1)
    query_vectors = query_vectors.withColumn(
        "block", pmod(random_key(query_id), lit(n_blocks))
    )
    block_terms = query_vectors.select(
        "block", explode("entries.term").alias("term")
    ).distinct()
    doc_vectors = (
        join_lookup(postings, block_terms, ["term"])
        .groupBy(*keys, "block")
        .agg(entries)
    )

    def group_by_tile(
        df: DataFrame, id_columns: Sequence[str], shard: Column
    ) -> GroupedData:
        sharded = df.select(
            *id_columns, "block", shard.alias("shard"), "entries.term", "entries.weight"
        )
        return sharded.repartition(n_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(key, "ascending") for key in keys])
        query_rows, doc_rows, scores = _top_k_documents(block, shard, k)
        match_ids = {query_id: block[query_id].take(query_rows)} | {
            key: shard[key].take(doc_rows) for key in keys
        }
        return pa.table(
            match_ids | {"score": scores, "_key": -np.round(scores, TIE_DECIMALS)}
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch(batches, _DOCUMENTS_PER_SCAN):
            yield from search_tile(collected_queries, shard).to_batches()

    fields = [queries.schema[query_id], *(postings.schema[key] for key in keys)]
    schema = StructType(
        [*fields, StructField("score", DoubleType()), StructField("_key", DoubleType())]
    )
    if (
        n_blocks == 1
        and n_queries <= MAX_BROADCAST_QUERIES
        and is_broadcastable(query_vectors)
    ):
        collected_queries = query_vectors.select(
            query_id, "entries.term", "entries.weight"
        ).toArrow()
        matches = doc_vectors.select(
            *keys, "entries.term", "entries.weight"
        ).mapInArrow(search_partition, schema)
    else:
        doc_vectors = materialize(doc_vectors)
        n_tiles = max(
            doc_vectors.count() / DOCUMENTS_PER_SHARD,
            2 * spark.sparkContext.defaultParallelism,
        )
        n_shards = math.ceil(n_tiles / n_blocks)
        n_partitions = choose_task_count(spark, n_tiles)
        query_tiles = group_by_tile(
            query_vectors, [query_id], explode(sequence(lit(0), lit(n_shards - 1)))
        )
        doc_tiles = group_by_tile(
            doc_vectors, keys, pmod(random_key(*keys), lit(n_shards)).cast("int")
        )
        matches = query_tiles.cogroup(doc_tiles).applyInArrow(search_tile, schema)
    ranked = top_k_per_group(matches, [query_id], ["_key", *keys], k)
    return ranked.select(query_id, "rank", *keys, "score")


def _top_k_documents(
    block: pa.Table, shard: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``block`` row indices, ``shard`` row indices and scores of each query's top ``k`` matches."""
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for row, scores in enumerate(_dot_products(block, shard, k)):
        rounded = np.round(scores, TIE_DECIMALS)
        candidates = np.flatnonzero(
            (rounded >= np.partition(rounded, -k)[-k]) & (scores > 0)
        )
        top_indices = candidates[np.argsort(-rounded[candidates], kind="stable")[:k]]
        matches.append(
            (np.full(len(top_indices), row), top_indices, scores[top_indices])
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*matches))


def _dot_products(
    block: pa.Table, shard: pa.Table, min_length: int
) -> Iterator[np.ndarray]:
    """Yield each query's term-at-a-time dot products with the rows of ``shard``, zero-padded to ``min_length``."""
    vocabulary = pc.unique(pc.list_flatten(block["term"]))
    (query_rows, query_terms, query_weights), (doc_rows, doc_terms, doc_weights) = (
        (
            pc.list_parent_indices(table["term"]).to_numpy(),
            pc.index_in(pc.list_flatten(table["term"]), vocabulary).to_numpy(),
            pc.list_flatten(table["weight"]).to_numpy(),
        )
        for table in (block, shard)
    )
    term_order = np.argsort(doc_terms, kind="stable")
    offsets = np.searchsorted(doc_terms[term_order], np.arange(1, len(vocabulary)))
    doc_rows, doc_weights = np.split(doc_rows[term_order], offsets), np.split(
        doc_weights[term_order], offsets
    )
    for entries in np.split(
        np.arange(len(query_rows)), np.flatnonzero(np.diff(query_rows)) + 1
    ):
        matching_docs = np.concatenate(
            [doc_rows[term] for term in query_terms[entries]]
        )
        products = np.concatenate(
            [
                doc_weights[query_terms[entry]] * query_weights[entry]
                for entry in entries
            ]
        )
        yield np.bincount(matching_docs, products, min_length)


def retrieve_passages(
    questions: DataFrame,
    question_id: str,
    documents: DataFrame,
    k: int = 5,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Retrieve the top ``k`` passages of ``documents`` (``doc_id``, ``text``) for each question's ``text`` by TF-IDF.

    Adds ``sources`` (a list of 'doc_id:chunk_no'), ``context`` (the concatenated passage texts) and ``best_score``
    to each question. Questions with no matches get an empty list, '' and null, respectively.
    """
    keys = _PASSAGE_KEYS
    questions = materialize(questions)
    passages = split_into_chunks(documents, ["doc_id"], "text", size)
    terms = index_terms("chunk")
    # With many questions, too many passages are in some question's top k for pruning to be worthwhile.
    should_prune = (
        0 < questions.count() * k <= _DOCUMENTS_PER_SCAN
        and is_broadcastable(questions, _MAX_QUESTION_BYTES)
    )
    if should_prune:
        # Tokenizing costs far more than rereading the terms, so materialize them, as a single string to save space.
        passages = materialize(
            passages.select(*keys, concat_ws(" ", terms).alias("terms"))
        )
        terms = split(nullif("terms", lit("")), " ")
    vocabulary = fit_terms(passages, terms, max_terms=None, in_place=should_prune)
    query_vocabulary = _filter_to_used_terms(questions, index_terms("text"), vocabulary)
    query_vectors = tfidf(
        questions, [question_id], index_terms("text"), query_vocabulary
    )
    if should_prune:
        query_vectors = materialize(query_vectors)
        passages = _shortlist(
            passages, vocabulary, query_vectors, question_id, query_vocabulary, k
        )
        vocabulary = _filter_to_used_terms(passages, terms, vocabulary)
    hits = term_search(
        query_vectors, question_id, tfidf(passages, keys, terms, vocabulary), keys, k
    )
    passage = substring("text", col("chunk_no") * size + 1, size)
    contexts = (
        join_lookup(documents.select("doc_id", "text"), hits, ["doc_id"])
        .groupBy(question_id)
        .agg(
            collect_sorted_list(concat_ws(":", *keys), "rank").alias("sources"),
            array_join(collect_sorted_list(passage, "rank"), "\n\n").alias("context"),
            min_by("score", "rank").alias("best_score"),
        )
    )
    questions_with_context = questions.join(contexts, question_id, "left").fillna(
        "", ["context"]
    )
    return questions_with_context.withColumn("sources", coalesce("sources", array()))


def _filter_to_used_terms(
    texts: DataFrame, terms: Column, vocabulary: DataFrame
) -> DataFrame:
    used_terms = texts.select(explode(terms).alias("term")).distinct()
    return materialize(join_lookup(vocabulary, used_terms, ["term"], "left_semi"))


def _shortlist(
    passages: DataFrame,
    vocabulary: DataFrame,
    query_vectors: DataFrame,
    query_id: str,
    query_vocabulary: DataFrame,
    k: int,
) -> DataFrame:
    """Prune passages (given with space-separated ``terms``) that cannot be in any query's top ``k``.

    The IDFs of the query terms and common terms give a passage's dot products and bounds on its norm. A passage is
    pruned for a query once ``k`` others are guaranteed a higher cosine similarity. The remaining passages are written
    to Parquet, so file size determines the number of tasks that compute their TF-IDF weights.
    """
    entries = collect_list(struct("term", "weight")).alias("entries")
    queries = (
        query_vectors.groupBy(query_id)
        .agg(entries)
        .select("entries.term", "entries.weight")
        .toArrow()
    )
    if not queries.num_rows:
        return passages.limit(0)
    query_terms = pc.unique(pc.list_flatten(queries["term"]))
    n_postings, max_idf = vocabulary.agg(F.sum("n_documents"), F.max("idf")).first()
    common_idf = (
        vocabulary.filter(col("n_documents") >= n_postings / _MAX_COMMON_TERMS)
        .select("term", "idf")
        .toArrow()
    )
    known_idf = pa.concat_tables(
        [
            common_idf,
            query_vocabulary.select("term", "idf").toArrow().cast(common_idf.schema),
        ]
    )
    idf_range = pc.max(common_idf["idf"]).as_py() or 1.0, max_idf

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_lower_bounds = np.zeros((queries.num_rows, k))
        for shard in rebatch(batches, _DOCUMENTS_PER_SCAN):
            vectors, min_norms, max_norms = _build_partial_vectors(
                shard["terms"].combine_chunks(), query_terms, known_idf, idf_range
            )
            is_candidate = np.zeros(shard.num_rows, bool)
            for row, products in enumerate(
                _dot_products(queries, vectors, shard.num_rows)
            ):
                top_lower_bounds[row] = np.partition(
                    np.append(top_lower_bounds[row], products / max_norms), -k
                )[-k:]
                is_candidate |= products / min_norms > max(
                    top_lower_bounds[row].min() - 2 * TIE_TOLERANCE, 0
                )
            yield from shard.filter(is_candidate).to_batches()

    # Passages with duplicate keys are merged into one vector, so per-passage bounds do not hold and they skip pruning.
    keyed = passages.withColumn("_id", group_key(["doc_id"]))
    duplicate_ids = Lookup(
        keyed.filter("chunk_no = 0").groupBy("_id").count().filter("count > 1"), ["_id"]
    )
    unique, duplicates = (
        duplicate_ids.join(keyed.filter("terms != ''"), how).drop("_id")
        for how in ("left_anti", "left_semi")
    )
    capped_candidates = top_k_per_group(
        unique.mapInArrow(prune_partition, unique.schema), ["terms"], _PASSAGE_KEYS, k
    )
    # The shuffle co-locates the top candidates from many tasks, so a second pass prunes most of them.
    candidates = capped_candidates.drop("rank").mapInArrow(
        prune_partition, unique.schema
    )
    return sink_parquet(
        candidates.union(duplicates), new_folder(passages.sparkSession, "shortlist")
    )


def _build_partial_vectors(
    texts: pa.Array,
    query_terms: pa.Array,
    known: pa.Table,
    idf_range: tuple[float, float],
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return each text's count * IDF weights for ``query_terms``, and lower and upper bounds on its full vector's norm.

    The IDF of any term missing from ``known`` must lie within ``idf_range``.
    """
    tokens = pc.split_pattern(texts, " ")
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    flat_indices = (
        pc.list_parent_indices(tokens).to_numpy() * len(vocabulary)
        + encoded.indices.to_numpy()
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, terms = np.divmod(flat_indices, len(vocabulary))
    idf = known["idf"].take(pc.index_in(vocabulary, known["term"]))
    min_weights, max_weights = (
        counts * idf.fill_null(bound).to_numpy()[terms] for bound in idf_range
    )
    is_query_term = pc.is_in(vocabulary, query_terms).to_numpy(zero_copy_only=False)[
        terms
    ]
    offsets = np.searchsorted(rows[is_query_term], np.arange(len(texts) + 1))
    entries = {
        "term": vocabulary.take(terms[is_query_term]),
        "weight": min_weights[is_query_term],
    }
    vectors = pa.table(
        {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in entries.items()
        }
    )
    return (
        vectors,
        np.sqrt(np.bincount(rows, min_weights**2)),
        np.sqrt(np.bincount(rows, max_weights**2)),
    )
