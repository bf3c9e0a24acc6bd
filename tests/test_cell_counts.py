"""Tests for how the rows of a profiled table are partitioned across tasks."""

import re

from loomstat import parallel
from loomstat.plans.quality.profiles import column_expectations
from loomstat.sources.files import read_table
from tests.support import get_physical_plan


def max_repartition_count(df):
    return max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))),
        default=0,
    )


def test_expectations_repartition_by_size_without_round_robin(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(parallel, "_GROUPED_BYTES", 10_000)
    result_df = column_expectations(spark, medium_dir)
    assert (
        "RoundRobin" not in get_physical_plan(result_df)
        and max_repartition_count(result_df) > 20
    )
