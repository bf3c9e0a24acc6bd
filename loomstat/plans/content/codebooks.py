"""Parse panel study codebooks, in which a variable has a different code each year."""

from pyspark.sql import DataFrame

from loomstat.operators.text.extraction import build_year_crosswalk
from loomstat.sources.sinks import write_partitioned_text
from loomstat.workspace import materialize

YEARS = range(2013, 2022)


def write_year_lists(
    codebook_df: DataFrame, output_dir: str, years: range = YEARS
) -> DataFrame:
    """Extract each ``variable``'s yearly codes from its ``text`` and write them as text files partitioned by year.

    Each partition is sorted by variable, so the n-th line refers to the same variable in every year.
    """
    crosswalk_df = materialize(
        build_year_crosswalk(codebook_df, ["variable"], "text", years)
    )
    write_partitioned_text(crosswalk_df, output_dir, "year", "code", ["variable"])
    return crosswalk_df
