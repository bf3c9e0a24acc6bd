"""Keyword and semantic search over product listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc

from loomstat.functions.text import tokenize
from loomstat.operators.evaluation import retrieval_metrics
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import top_k_per_group
from loomstat.operators.search.index import (
    MetadataStore,
    SearchIndex,
    build_search_index,
)
from loomstat.operators.search.neighbors import vector_search
from loomstat.operators.text.lexicon import stop_words
from loomstat.plans.language.sentences import read_embedder
from loomstat.sizing import collect_bounded
from loomstat.sources.files import read_table
from loomstat.sources.sinks import save_reports
from loomstat.workspace import materialize, new_folder

ID = "listing_id"
INDEXED_COLUMNS = ("product_name", "main_category", "sub_category")
METADATA_KEYS = (
    "image_url",
    "seller",
    "ratings",
    "no_of_ratings",
    "discount_price",
    "actual_price",
)
MAX_CRAWLS = 10_000


def index_listings(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Index the latest version of every listing in ``index_dir``, and return the stored term vectors."""
    return _build_index(spark, data_dir, index_dir).vectors


def keyword_search(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the top five listings by TF-IDF, using each sub-category name as a query.

    Loads the index from ``index_dir`` if given; otherwise builds a new one.
    """
    index = (
        SearchIndex.load(spark, index_dir)
        if index_dir
        else _build_index(spark, data_dir, None)
    )
    queries = read_table(spark, data_dir, "product_listings").select(
        col("sub_category").alias("query")
    )
    return index.search(queries, "query")


def upsert_search_metadata(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert crawls into the metadata store, oldest first. Fields missing from a newer crawl keep their old value."""
    listings = read_table(spark, data_dir, "product_listings")
    store = MetadataStore(spark, store_dir or new_folder(spark, "listing-metadata"))
    for (crawl,) in sorted(
        collect_bounded(listings.select("crawl").distinct(), MAX_CRAWLS, "crawls")
    ):
        store.update_metadata(
            listings.filter(col("crawl") == crawl), ID, METADATA_KEYS, patch=crawl
        )
    return store.read().select(
        col("document_id").alias(ID),
        "meta_key",
        "meta_value",
        col("patch").cast("int").alias("crawl"),
    )


def semantic_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest listings by product name embedding, using each sub-category name as a query."""
    documents = materialize(
        _read_latest_listings(spark, data_dir, ["product_name", "sub_category"])
    )
    return _run_semantic_search(documents, data_dir, k).select(
        "query", "rank", ID, "product_name", "distance"
    )


def evaluate_semantic_search(
    spark: SparkSession, data_dir: str, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Compute per-query retrieval metrics and report their means. Listings in the queried sub-category are relevant."""
    documents = materialize(
        _read_latest_listings(spark, data_dir, ["product_name", "sub_category"])
    )
    relevant_counts = documents.groupBy(col("sub_category").alias("query")).agg(
        count("*").alias("n_relevant")
    )
    is_relevant = col("query") == col("sub_category")
    results = _run_semantic_search(documents, data_dir, k).withColumn(
        "is_relevant", is_relevant
    )
    metrics = materialize(
        retrieval_metrics(results.join(relevant_counts, "query"), "query", k)
    )
    means = (avg(name).alias(name) for name in ("precision", "recall", "f1", "ndcg"))
    save_reports(output_dir, means=metrics.agg(*means))
    return metrics


def _read_latest_listings(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    listings = read_table(spark, data_dir, "product_listings")
    return top_k_per_group(listings, [ID], [desc("crawl")], 1).select(
        [ID, *columns] if columns else listings.columns
    )


def _build_index(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> SearchIndex:
    path = index_dir or new_folder(spark, "listing-index")
    stoplist = stop_words(read_table(spark, data_dir, "lexicon"))
    return build_search_index(
        _read_latest_listings(spark, data_dir), ID, INDEXED_COLUMNS, path, stoplist
    )


def _run_semantic_search(documents: DataFrame, data_dir: str, k: int) -> DataFrame:
    embedder = read_embedder(documents.sparkSession, data_dir)

    def embed(texts: DataFrame) -> DataFrame:
        embeddings = embedder.mean_vectors(
            texts.toDF("id", "text"), ["id"], tokenize("text")
        )
        return embeddings.dropna(subset="vector")

    queries = documents.select("sub_category", "sub_category").distinct()
    hits = vector_search(embed(queries), embed(documents.select(ID, "product_name")), k)
    return join_lookup(documents, hits.toDF("query", "rank", ID, "distance"), [ID])
