"""Apply a sentence-level model, such as a translation model, to full texts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    flatten,
    length,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    transform,
    when,
)

from loomstat.functions.text import collect_sorted_list, split_sentences
from loomstat.operators.hooks import Model, batch_inference
from loomstat.operators.joins import join_lookup
from loomstat.parallel import spread
from loomstat.workspace import materialize


def translate_texts(
    df: DataFrame,
    id_column: str,
    text: str,
    load_model: Callable[[], Model],
    max_length: int = 1000,
) -> DataFrame:
    """Return each row's ``translation``, or null and the first ``error`` if the model fails on any segment.

    Model input length is limited, so texts are split into sentences, and long sentences are split at spaces into
    segments of at most ``max_length`` code points. No text is truncated. Segments are deduplicated before inference
    and batched by similar length to reduce padding.
    """
    segment_regex = lit(
        rf"(?s)[^ ].{{0,{max_length - 1}}}(?= |\z)|[^ ]{{{max_length}}}"
    )
    segment_array = flatten(
        transform(
            split_sentences(text),
            lambda sentence: regexp_extract_all(sentence, segment_regex, 0),
        )
    )
    segments = spread(df).select(
        id_column, posexplode_outer(segment_array).alias("index", "segment")
    )
    distinct_segments = spread(
        segments.select("segment").dropna().distinct(), "segment"
    )
    inputs = distinct_segments.sortWithinPartitions(length("segment")).withColumn(
        "input", col("segment")
    )
    translated = materialize(
        batch_inference(inputs, "input", load_model, "output", "string")
    )
    first_error = min_by("error", when(col("error").isNotNull(), col("index")))
    translation = when(
        first_error.isNull(), array_join(collect_sorted_list("output", "index"), " ")
    )
    segments_by_id = join_lookup(segments, translated, ["segment"], "left").groupBy(
        id_column
    )
    return segments_by_id.agg(
        translation.alias("translation"), first_error.alias("error")
    )
