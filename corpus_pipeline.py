"""Build a training mix from a table of raw documents: ``python corpus_pipeline.py run DATA_DIR --save PATH``.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output is checkpointed as
Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most one stage.

Every stage returns an empty result for empty input, processes texts of any length without truncation, and passes extra
columns through regardless of their names. Null is treated as a regular id, language or source value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from loomstat.cli import main
from loomstat.llm.expressions import WORD_PATTERN
from loomstat.llm.jobs import (
    DECONTAMINATOR,
    SOURCE_MIX,
    NEAR_DUPLICATE_JOIN,
    QUALITY_RULES,
    REPEAT_FINDER,
    document_size,
    assign_source_weights,
)
from loomstat.sources.files import read_table
from loomstat.sources.sinks import sink_parquet
from loomstat.workspace import new_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, calibrated on the ``labels`` table.

    Null, empty and short texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return QUALITY_RULES.keep_passing(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document, with the smallest id, per group of near duplicates, exact duplicates or duplicate rows.

    Null and empty texts never match another document and are all kept.
    """
    return NEAR_DUPLICATE_JOIN.keep_one_per_component(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and recompute ``n_chars``.

    Documents with no words left are dropped, as are null and empty texts. Duplicate rows count as repeats.
    """
    cleaned_docs = REPEAT_FINDER.remove(docs)
    return cleaned_docs.filter(col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Null texts, empty texts and clean duplicates are kept."""
    return DECONTAMINATOR.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting zero to two copies of each document, numbered by ``copy_no``.

    Null and empty texts have size 0, and duplicate rows get the same number of copies.
    """
    return SOURCE_MIX.apply(docs, document_size(), assign_source_weights(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input gives an empty result; extra columns are preserved."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = sink_parquet(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
