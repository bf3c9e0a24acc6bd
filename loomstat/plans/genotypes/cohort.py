"""Load, validate and score a cohort's genotype files. The results have no clinical meaning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    inline,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from loomstat.operators import genotypes
from loomstat.operators.joins import enrich_annotations
from loomstat.parallel import run_concurrently, choose_task_count
from loomstat.session import create_session_with_defaults
from loomstat.sources.files import read_table, scan_parquet
from loomstat.sources.lines import scan_genotype_files
from loomstat.sources.sinks import save_reports
from loomstat.workspace import materialize, new_folder

# Maps each annotation to the column holding a service's JSON response and the JSON path to extract.
ANNOTATIONS = {
    "significance": ("clinical_json", "significance"),
    "gene": ("variant_json", "gene.symbol"),
    "drug": ("drug_json", "drug"),
}
# Finding rules as (name, comparison, threshold), for sensory traits and for all other traits.
SENSORY_FINDING_RULES = (("notable_high", ">", 0.7), ("notable_low", "<", 0.3))
DEFAULT_FINDING_RULES = (("elevated", ">", 0.5), ("typical", "<=", 0.5))


def load_genotype_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Ingest raw files into ``output_dir`` in a single pass and return the ``status=clean`` partition.

    Invalid lines are written verbatim to ``status=quarantined`` with their sample ID and rejection reason.
    """
    small_files_conf = {
        # By default, Spark starts one listing task per sample directory and assumes a 4 MB open cost per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            choose_task_count(spark)
        ),
        "spark.sql.files.openCostInBytes": "128k",
        # With more writers than status values, tasks stream rows out instead of buffering them to sort by status.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
    }
    session = create_session_with_defaults(spark, small_files_conf)
    lines = genotypes.parse_genotype_lines(scan_genotype_files(session, path)).filter(
        "is_data"
    )
    is_valid = col("reason").isNull()
    quarantine_columns = {
        "raw_line": when(~is_valid, col("raw_line")),
        "status": when(is_valid, "clean").otherwise("quarantined"),
    }
    lines.withColumns(quarantine_columns).drop("is_data").write.partitionBy(
        "status"
    ).parquet(output_dir)
    stored = scan_parquet(
        spark,
        output_dir,
        f"{genotypes.clean_genotypes(lines).schema.toDDL()}, status string",
    )
    return stored.filter(col("status") == "clean").drop("status")


def genotype_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sample's file and list its first ten errors so the lab can locate them."""
    return genotypes.validation_report(
        genotypes.parse_genotype_lines(read_table(spark, data_dir, "genotype_lines"))
    )


def genotype_trait_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all trait scores for the samples in ``data_dir`` and write a full report per sample."""
    input_paths = (
        f"{data_dir}/{table}.parquet" for table in ("genotype_lines", "marker_panel")
    )
    return report_cohort(
        spark, *input_paths, output_dir or new_folder(spark, "genotype-reports")
    )


def report_cohort(
    spark: SparkSession, lines_path: str, panel_path: str, report_path: str
) -> DataFrame:
    """Validate a cohort's lines, score its traits, and write one JSON record per sample under ``report_path``.

    Each record contains the sample's variant totals, traits with marker details, ancestry and findings. Invalid
    lines are quarantined alongside the records. Returns the trait scores.
    """
    lines = scan_parquet(spark, lines_path)
    panel = scan_parquet(spark, panel_path)
    rejected = genotypes.rejected_lines(genotypes.parse_genotype_lines(lines))
    panel_calls, variants, _ = run_concurrently(
        spark,
        [
            lambda: materialize(_parse_panel_calls(lines, panel)),
            lambda: materialize(
                genotypes.variant_summary(_distinct_samples(lines), _parse_calls(lines))
            ),
            lambda: save_reports(report_path, quarantine=rejected),
        ],
    )
    samples = variants.select("sample_id")
    scores, totals, ancestry = run_concurrently(
        spark,
        [
            lambda: materialize(
                genotypes.trait_scores(samples, panel_calls, _markers(panel, "trait"))
            ),
            lambda: genotypes.archaic_share(
                variants, panel_calls, _markers(panel, "archaic")
            ),
            lambda: genotypes.population_shares(
                panel_calls, _markers(panel, "ancestry")
            ),
        ],
    )
    findings = genotypes.apply_finding_rules(scores, build_default_rules(panel))
    save_reports(
        report_path,
        samples=_nest_sections(
            totals, traits=scores, ancestry=ancestry, findings=findings
        ),
    )
    return scores


def ancestry_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's ancestry composition from the weighted markers it carries."""
    lines, panel = _read_cohort(spark, data_dir)
    return genotypes.population_shares(
        _parse_panel_calls(lines, panel), _markers(panel, "ancestry")
    )


def sample_variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sample's variant coverage and its share of archaic markers."""
    lines, panel = _read_cohort(spark, data_dir)
    variants = genotypes.variant_summary(_distinct_samples(lines), _parse_calls(lines))
    return genotypes.archaic_share(
        variants, _parse_panel_calls(lines, panel), _markers(panel, "archaic")
    )


def trait_findings(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> DataFrame:
    """Map trait scores to named findings using ``rules``, or ``build_default_rules`` if none are given."""
    lines, panel = _read_cohort(spark, data_dir)
    scores = genotypes.trait_scores(
        _distinct_samples(lines),
        _parse_panel_calls(lines, panel),
        _markers(panel, "trait"),
    )
    return genotypes.apply_finding_rules(
        scores, build_default_rules(panel) if rules is None else rules
    )


def variant_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant in the cohort with its sample count and annotations from three services."""
    lines, panel = _read_cohort(spark, data_dir)
    variants = (
        _parse_calls(lines)
        .groupBy("rsid")
        .agg(count_distinct("sample_id").alias("n_samples"))
    )
    return enrich_annotations(
        variants, panel, "rsid", ANNOTATIONS, precedence="marker_id"
    )


def build_default_rules(panel: DataFrame) -> DataFrame:
    """Build threshold rules for each panel trait, plus 'favoured' if the first stamina trait outscores the second."""

    def to_rule_array(rule_specs: tuple) -> Column:
        rules = array(*(struct(*map(lit, spec), lit(None)) for spec in rule_specs))
        return rules.cast(
            "array<struct<finding string, comparison string, threshold double, rival string>>"
        )

    traits = _markers(panel, "trait").select("category", "trait").distinct()
    threshold_rules = when(
        col("category") == "senses", to_rule_array(SENSORY_FINDING_RULES)
    ).otherwise(to_rule_array(DEFAULT_FINDING_RULES))
    trait_window = Window.partitionBy("category").orderBy("trait")
    stamina_traits = traits.filter(col("category") == "stamina").withColumns(
        {
            "place": row_number().over(trait_window),
            "rival": lead("trait").over(trait_window),
        }
    )
    pairwise_rule = stamina_traits.filter("place = 1").select(
        "category", "trait", lit("favoured"), lit(">"), lit(None), "rival"
    )
    return traits.select("*", inline(threshold_rules)).union(pairwise_rule)


def _read_cohort(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "genotype_lines"), read_table(
        spark, data_dir, "marker_panel"
    )


def _parse_calls(lines: DataFrame) -> DataFrame:
    return genotypes.clean_genotypes(genotypes.parse_genotype_lines(lines))


def _parse_panel_calls(lines: DataFrame, panel: DataFrame) -> DataFrame:
    return _parse_calls(genotypes.filter_panel_lines(lines, panel))


def _distinct_samples(lines: DataFrame) -> DataFrame:
    return lines.select("sample_id").distinct()


def _markers(panel: DataFrame, panel_name: str) -> DataFrame:
    return panel.filter(col("panel") == panel_name).select(
        "marker_id", "category", "trait", "rsid", "allele", "weight"
    )


def _nest_sections(samples: DataFrame, **sections: DataFrame) -> DataFrame:
    """Left-join each section as a per-sample array of structs. Array size is bounded by the panel's trait count."""
    for name, section in sections.items():
        entries = sort_array(collect_list(struct(*section.drop("sample_id").columns)))
        samples = samples.join(
            section.groupBy("sample_id").agg(entries.alias(name)), "sample_id", "left"
        )
    return samples
