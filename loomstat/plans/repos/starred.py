"""Reports, digests and readme contents for every user's starred repositories."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, floor, lit

from loomstat.functions.text import lead_summary, render_template
from loomstat.functions.times import days_between, timestamp_ntz_literal
from loomstat.operators.joins import with_group_aggregates
from loomstat.operators.ordering import (
    running_total,
    top_array_values,
    top_k_per_group,
    with_row_number,
)
from loomstat.operators.text.extraction import split_questions, split_sections
from loomstat.parallel import spread
from loomstat.plans import DEFAULT_AS_OF
from loomstat.sources.files import read_table
from loomstat.sources.sinks import write_partitioned_text
from loomstat.workspace import materialize, new_folder

USER = "user_login"
KEYS = (USER, "repo_id")
DIGEST_ENTRY_TEMPLATE = (
    "- [{repo_name}]({url})\n  - Description: {description}\n  - Key points: {summary}"
)
DIGEST_HEADING_TEMPLATE = "# {total_repos} starred repositories\n"


def interest_score(as_of: datetime) -> Column:
    """Score a repository as ``stars + 2 * forks - 0.1 * age``, with age in whole days."""
    age_days = floor(days_between("created_at", timestamp_ntz_literal(as_of)))
    return (10 * col("stars") + 20 * col("forks") - age_days) / 10


def build_starred_repo_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build four rankings per user: top repositories by stars and by interest score, languages, and top topics."""
    columns = ["repo_name", "repo_language", "stars", "forks", "topics", "created_at"]
    repos = materialize(_read_starred(spark, data_dir, columns))

    def get_top_repos(metric: Column) -> DataFrame:
        scored = repos.select(
            *KEYS, col("repo_name").alias("subject"), metric.alias("value")
        )
        return top_k_per_group(scored, [USER], [desc("value"), "repo_id"], 5)

    languages = (
        repos.groupBy(USER, col("repo_language").alias("subject"))
        .agg(count("*").alias("value"))
        .dropna()
    )
    sections = {
        "top_starred": get_top_repos(col("stars")),
        "interesting": get_top_repos(interest_score(as_of)),
        "language": with_row_number(
            languages, [desc("value"), "subject"], [USER], "rank"
        ),
        "topic": top_array_values(repos, "topics", [USER]).withColumnsRenamed(
            {"element": "subject", "count": "value"}
        ),
    }
    entry_columns = [col("rank").cast("int"), "subject", col("value").cast("double")]
    rankings = (
        ranked.select(USER, lit(name).alias("section"), *entry_columns)
        for name, ranked in sections.items()
    )
    return reduce(DataFrame.union, rankings)


def write_starred_repo_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Markdown digest per user with the opening sentences of each README, and return the entries."""
    repos = _read_starred(
        spark, data_dir, ["repo_name", "url", "description", "readme"]
    )
    repos = repos.withColumn("summary", lead_summary("readme"))
    entries = materialize(
        repos.select(
            *KEYS, "summary", render_template(DIGEST_ENTRY_TEMPLATE).alias("entry")
        )
    )
    totals = entries.groupBy(USER).agg(count("*").alias("total_repos"))
    # Headings have a null repo_id, so they sort before the entries.
    headings = totals.select(
        USER, render_template(DIGEST_HEADING_TEMPLATE).alias("entry")
    )
    lines = entries.unionByName(headings, allowMissingColumns=True)
    write_partitioned_text(
        lines, output_dir or new_folder(spark, "digests"), USER, "entry", ["repo_id"]
    )
    return with_group_aggregates(entries, [USER], total_repos=count("*"))


def compute_cumulative_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user and overall running totals of stars, ordered by repository creation time."""
    repos = _read_starred(spark, data_dir, ["created_at", "stars"])
    order_by = ["created_at", "repo_id", USER]
    per_user = running_total(repos, order_by, {"own": col("stars")}, [USER])
    overall = running_total(per_user, order_by, {"everyone": col("stars")})
    return overall.select(
        *repos.columns,
        col("own").alias("user_total"),
        col("everyone").alias("overall_total")
    )


def parse_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each README by heading into queryable sections."""
    return split_sections(_read_starred(spark, data_dir, ["readme"]), KEYS, "readme")


def parse_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each README as one question per line, stripping preambles and prefixes."""
    return split_questions(_read_starred(spark, data_dir, ["readme"]), KEYS, "readme")


def _read_starred(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read each user's starred repositories, dropping duplicate rows caused by source pagination."""
    return spread(
        read_table(spark, data_dir, "starred_repos").select(*KEYS, *columns)
    ).distinct()
