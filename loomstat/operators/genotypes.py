"""Validate raw genotype lines and score a cohort against a marker panel.

The formulas are simple weighted counts and have no clinical meaning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    map_from_entries,
    min_by,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    try_divide,
    try_element_at,
    upper,
    when,
)

from loomstat.functions.columns import prevent_inlining
from loomstat.functions.numbers import zero_if_null
from loomstat.functions.text import collect_sorted_list, strip
from loomstat.operators.joins import bounded_cross_join, join_lookup
from loomstat.operators.validation import first_errors, validate_rows
from loomstat.parallel import spread
from loomstat.workspace import materialize

CALL_COLUMNS = ("rsid", "chromosome", "position", "genotype")
# The regex that each field of a call must match, in validation order.
FIELD_PATTERNS = {
    "rsid": r"(rs|i)[0-9]+",
    "chromosome": r"[1-9]|1[0-9]|2[0-2]|X|Y|MT",
    "position": r"(?!0+\z)[0-9]{1,18}",
    "genotype": r"[ACGT]{1,2}|--|D|I|DD|II|DI",
}
NO_CALL = "--"
# A trait's status comes from the first threshold its score exceeds, defaulting to 'Low Risk'.
HIGH_RISK_ABOVE, MODERATE_RISK_ABOVE = 0.7, 0.3
# The archaic percentage of a sample that carries every archaic marker.
ARCHAIC_SCALE = 2.5
RULE_SCHEMA = "category string, trait string, finding string, comparison string, threshold double, rival string"

MAX_TRAITS = 10_000

# Matches a field's leading or trailing whitespace, excluding tabs.
_PADDING = r"[^\S\t](?:(?<![^\t][^\t])[^\S\t]*+|[^\S\t]*+(?![^\t]))"


def filter_panel_lines(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Keep the raw lines whose first field is a marker's rsid. Few lines match, so this avoids most validation work."""
    with_rsid = lines.withColumn("rsid", strip(substring_index("raw_line", "\t", 1)))
    return join_lookup(with_rsid, markers.select("rsid"), ["rsid"], "left_semi").drop(
        "rsid"
    )


def parse_genotype_lines(lines: DataFrame) -> DataFrame:
    """Split each ``raw_line`` into the cleaned fields of a call.

    ``is_data`` is false for comments and blank lines. For data lines, ``reason`` names the first failed rule.
    """
    is_data = col("raw_line").rlike(r"\A(?!#)\s*+\S")
    trimmed = regexp_replace("raw_line", _PADDING, "")
    parts = spread(lines).withColumns(
        {"is_data": is_data, "_parts": prevent_inlining(split(trimmed, "\t"))}
    )
    rsid, chromosome, position, genotype = (
        get("_parts", index) for index in range(len(CALL_COLUMNS))
    )
    fields = parts.withColumns(
        dict(zip(CALL_COLUMNS, (rsid, upper(chromosome), position, upper(genotype))))
    )
    rules = {"fields": size("_parts") == len(CALL_COLUMNS)}
    rules |= {
        name: col(name).rlike(rf"\A(?:{pattern})\z")
        for name, pattern in FIELD_PATTERNS.items()
    }
    updates = {
        "reason": when(col("is_data"), col("reason")),
        "position": col("position").try_cast("bigint"),
    }
    return validate_rows(fields, rules).withColumns(updates).drop("_parts")


def clean_genotypes(parsed: DataFrame) -> DataFrame:
    """Return the valid calls from the parsed lines."""
    return parsed.filter(col("is_data") & col("reason").isNull()).drop(
        "raw_line", "is_data", "reason"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw data lines that failed validation, with their ``reason``."""
    return parsed.filter(col("reason").isNotNull()).drop("is_data", *CALL_COLUMNS)


def validation_report(parsed: DataFrame, n_errors: int = 10) -> DataFrame:
    """Report each sample's data line count, invalid line count and first errors by ``line_no``."""
    is_invalid = col("reason").isNotNull()
    n = col("count")
    # Aggregate valid lines to one row per sample, so the files are scanned once and only errors keep their own rows.
    error_line = when(is_invalid, col("line_no")).alias("line_no")
    line_counts = materialize(
        parsed.groupBy("sample_id", "is_data", "reason", error_line).count()
    )
    totals = line_counts.groupBy("sample_id").agg(
        zero_if_null(F.sum(when(col("is_data"), n))).alias("n_lines"),
        zero_if_null(F.sum(when(is_invalid, n))).alias("n_invalid"),
    )
    return totals.join(
        first_errors(line_counts, "sample_id", "line_no", n_errors), "sample_id", "left"
    ).withColumns(
        {
            "first_errors": coalesce("first_errors", array()),
            "is_valid": col("n_invalid") == 0,
        }
    )


def marker_details(calls: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the ``genotype`` and ``n_alleles`` (copies of the marker's allele) per sample and called marker.

    Only a sample's first call for an rsid is used, even if it is a no-call. The input lines can be prefiltered with
    ``filter_panel_lines``.
    """
    first_calls = calls.groupBy("sample_id", "rsid").agg(
        min_by("genotype", "line_no").alias("genotype")
    )
    called_markers = join_lookup(
        first_calls.filter(col("genotype") != NO_CALL), markers, ["rsid"]
    )
    matching_alleles = F.filter(
        split("genotype", ""), lambda allele: allele == col("allele")
    )
    return called_markers.withColumn("n_alleles", size(matching_alleles))


def trait_scores(samples: DataFrame, calls: DataFrame, markers: DataFrame) -> DataFrame:
    """Compute the weighted risk allele fraction per sample and trait, with status, confidence and marker details."""
    trait_keys = ["sample_id", "category", "trait"]
    traits = markers.groupBy("category", "trait").agg(count("*").alias("n_markers"))
    call_stats = (
        marker_details(calls, markers)
        .groupBy(*trait_keys)
        .agg(
            count("*").cast("int").alias("n_called"),
            F.sum(col("weight") * col("n_alleles")).alias("risk"),
            collect_sorted_list(
                concat_ws(":", "rsid", "genotype", "n_alleles"), "marker_id"
            ).alias("details"),
        )
    )
    is_unknown = col("n_called").isNull()
    score = zero_if_null("risk") / (2 * col("n_markers"))
    status = when(score > HIGH_RISK_ABOVE, "High Risk").when(
        score > MODERATE_RISK_ABOVE, "Moderate Risk"
    )
    confidence = (
        when(is_unknown, "Low")
        .when(col("n_called") == col("n_markers"), "High")
        .otherwise("Moderate")
    )
    return (
        bounded_cross_join(samples, traits, MAX_TRAITS, "traits")
        .join(call_stats, trait_keys, "left")
        .select(
            *trait_keys,
            zero_if_null("n_called").alias("n_called"),
            score.alias("score"),
            status.when(is_unknown, "Unknown").otherwise("Low Risk").alias("status"),
            confidence.alias("confidence"),
            coalesce("details", array()).alias("details"),
        )
    )


def population_shares(calls: DataFrame, markers: DataFrame) -> DataFrame:
    """Compute each ``population``'s summed marker weight as a ``percent`` of the sample's total.

    Samples without a positive total are omitted.
    """
    matches = marker_details(calls, markers).filter("n_alleles > 0")
    scores = matches.groupBy("sample_id", "trait").agg(F.sum("weight").alias("score"))
    samples = scores.groupBy("sample_id").agg(
        F.sum("score").alias("total"),
        map_from_entries(collect_list(struct("trait", "score"))).alias("scores"),
    )
    populations = markers.select(col("trait").alias("population")).distinct()
    score = zero_if_null(try_element_at("scores", "population"))
    return bounded_cross_join(
        samples.filter("total > 0"), populations, MAX_TRAITS, "populations"
    ).select(
        "sample_id",
        "population",
        score.alias("score"),
        (100 * score / col("total")).alias("percent"),
    )


def variant_summary(samples: DataFrame, calls: DataFrame) -> DataFrame:
    """Count each sample's calls, distinct chromosomes, mitochondrial calls and heterozygous calls."""
    is_heterozygous = col("genotype") != reverse("genotype")
    counts = calls.groupBy("sample_id").agg(
        count("*").alias("n_variants"),
        count_distinct("chromosome").cast("int").alias("n_chromosomes"),
        count_if(col("chromosome") == "MT").alias("n_mitochondrial"),
        count_if(is_heterozygous).alias("n_heterozygous"),
    )
    return samples.join(counts, "sample_id", "left").fillna(0, counts.columns[1:])


def archaic_share(
    samples: DataFrame, calls: DataFrame, markers: DataFrame
) -> DataFrame:
    """Add each sample's archaic marker count and percentage. The percentage is null if ``markers`` is empty."""
    counts = (
        marker_details(calls, markers)
        .groupBy("sample_id")
        .agg(count_if(col("n_alleles") > 0).cast("int").alias("archaic_found"))
    )
    percent = try_divide(
        ARCHAIC_SCALE * col("archaic_found"), markers.agg(count("*")).scalar()
    )
    return (
        samples.join(counts, "sample_id", "left")
        .fillna(0, ["archaic_found"])
        .withColumn("archaic_percent", percent)
    )


def apply_finding_rules(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per trait score and matching rule.

    A rule (see ``RULE_SCHEMA``) uses '>', '>=', '<' or '<=' to compare its trait's score with its ``threshold``, or
    with the score of the ``rival`` trait in the same category.
    """
    # Each window partition holds at most one row per panel trait.
    category_window = Window.partitionBy("sample_id", "category")
    score_by_trait = map_from_entries(
        collect_list(struct("trait", "score")).over(category_window)
    )
    with_category_scores = scores.withColumn("scores", score_by_trait)
    score = col("score")
    threshold = coalesce("threshold", try_element_at("scores", "rival"))
    comparisons = {
        ">": score > threshold,
        ">=": score >= threshold,
        "<": score < threshold,
        "<=": score <= threshold,
    }
    is_match = coalesce(
        *(
            when(col("comparison") == op, condition)
            for op, condition in comparisons.items()
        )
    )
    matches = join_lookup(with_category_scores, rules, ["category", "trait"]).filter(
        is_match
    )
    return matches.select("sample_id", "category", "trait", "finding", "score")
