"""A persisted TF-IDF index over the rows of a table, and a store for its document metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by

from loomstat.functions.columns import column
from loomstat.functions.text import NOT_AVAILABLE, index_terms, row_to_json
from loomstat.operators.frequencies import melt
from loomstat.operators.joins import join_lookup
from loomstat.operators.search.terms import term_search
from loomstat.operators.text.tfidf import DEFAULT_MAX_TERMS, fit_terms, tfidf
from loomstat.parallel import run_concurrently
from loomstat.sources.sinks import sink_parquet
from loomstat.sources.versions import KeyedTable, VersionedStore


@dataclass(frozen=True)
class SearchIndex:
    """A TF-IDF index: ``documents`` (id, JSON ``document``, ``text``), the ``vocabulary`` and the term ``vectors``."""

    documents: DataFrame
    vocabulary: DataFrame
    vectors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load the latest published version of the index from ``path``."""
        version_dir = VersionedStore(spark, path).latest()
        return cls(
            *(
                spark.read.parquet(f"{version_dir}/{name}")
                for name in ("documents", "vocabulary", "vectors")
            )
        )

    def search(self, queries: DataFrame, query_column: str, k: int = 5) -> DataFrame:
        """Return the top ``k`` documents, with ``rank`` and cosine ``score``, per distinct text in ``query_column``."""
        id_column = self.documents.columns[0]
        query_vectors = tfidf(
            queries.select(query_column).dropna().distinct(),
            [query_column],
            index_terms(query_column),
            self.vocabulary,
        )
        hits = term_search(query_vectors, query_column, self.vectors, [id_column], k)
        return join_lookup(self.documents, hits, [id_column]).select(
            *hits.columns, "document"
        )


def build_search_index(
    df: DataFrame,
    id_column: str,
    text_columns: Sequence[str],
    path: str,
    stop_words: DataFrame | None = None,
    max_terms: int | None = DEFAULT_MAX_TERMS,
) -> SearchIndex:
    """Index one document per row. Readers see the previous version until the new one is fully written."""
    spark = df.sparkSession
    store = VersionedStore(spark, path)
    version_dir = store.new_folder()
    text = concat_ws(
        " ", *(coalesce(column(name), lit(NOT_AVAILABLE)) for name in text_columns)
    )
    serialized = df.select(
        id_column, row_to_json(df.columns).alias("document"), text.alias("text")
    )
    documents = sink_parquet(serialized, f"{version_dir}/documents")
    texts = documents.drop("document")
    vocabulary = fit_terms(texts, index_terms("text"), max_terms, stop_words)
    vectors = tfidf(texts, [id_column], index_terms("text"), vocabulary)
    written_tables = run_concurrently(
        spark,
        [
            lambda: sink_parquet(vocabulary, f"{version_dir}/vocabulary"),
            lambda: sink_parquet(vectors, f"{version_dir}/vectors"),
        ],
    )
    store.publish(version_dir)
    return SearchIndex(documents, *written_tables)


class MetadataStore:
    """Key-value metadata per integer ``document_id``. Each key keeps the value with the highest patch number."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "document_id bigint, meta_key string, meta_value string, patch bigint",
            keys=["document_id", "meta_key"],
            merge=[
                max_by("meta_value", "patch").alias("meta_value"),
                F.max("patch").alias("patch"),
            ],
        )

    def update_metadata(
        self, df: DataFrame, id_column: str, metadata_columns: Sequence[str], patch: int
    ) -> None:
        """Upsert each row's ``metadata_columns`` as metadata for its document, ignoring null and empty values."""
        values = melt(df, [id_column], metadata_columns, "string", "meta_key").filter(
            col("value") != ""
        )
        updates = values.toDF("document_id", "meta_key", "meta_value").withColumn(
            "patch", lit(patch)
        )
        self._table.upsert(updates, self._table.last_applied() + 1)

    def read(self) -> DataFrame:
        """Return one row per document and key, with the ``patch`` that last updated it."""
        return self._table.read()
