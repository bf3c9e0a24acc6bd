"""Tests for jobs that read from files or a database. All inputs are synthetic."""

import math
from datetime import date

import pytest

from loomstat.plans.content.codebooks import write_year_lists
from loomstat.plans.language.senses import evaluate_word_senses
from loomstat.plans.quality.listings import COLUMN_TYPES, load_listings
from tests.support import (
    read_report_rows,
    collect_sorted_rows,
    read_pandas_table,
    table,
    read_text_files,
)


def test_invalid_scraped_values_become_null_without_dropping_rows(spark, tmp_path):
    lines = [
        ",".join(COLUMN_TYPES),
        '1,2," a ""b"",\nc",,"",,s, 4.5 ,1e3,¤9,"1,299",2024-02-29',
        f"2,1,{'é' * 201},,,,,NaN,2.5,,,2023-02-29",
    ]
    (tmp_path / "listings.csv").write_text("\n".join(lines))
    assert collect_sorted_rows(
        load_listings(spark, f"{tmp_path}/listings.csv", f"{tmp_path}/typed")
    ) == [
        (
            1,
            2,
            ' a "b",\nc',
            None,
            None,
            None,
            "s",
            4.5,
            1000,
            None,
            None,
            date(2024, 2, 29),
        ),
        (2, 1, "é" * 200, *[None] * 9),
    ]


def test_sense_evaluation_counts_duplicates_and_quarantines_malformed_lines(
    spark, small_dir, tmp_path
):
    lexicon = read_pandas_table(small_dir, "lexicon").dropna(subset="senses")
    word, senses = lexicon[lexicon.senses.map(len) > 1].iloc[0][["word", "senses"]]
    example = f"{word.upper()}.n ; 2 ; {senses[1]['definition']}"
    (tmp_path / "examples.txt").write_text(
        "\n".join([example, example, "unheard-of.v;1;text", "a;one;text", "a;1"])
    )
    metrics_df = evaluate_word_senses(
        spark, f"{tmp_path}/examples.txt", small_dir, ";", str(tmp_path)
    )
    assert collect_sorted_rows(metrics_df) == [
        (method, 3, 2, 2, 2, 2 / 3) for method in ("embedding", "linear", "squared")
    ]
    assert sorted(
        row["reason"] for row in read_report_rows(tmp_path / "quarantine")
    ) == ["fields", "label"]


def test_year_lists_are_aligned_by_variable(tmp_path):
    codebook_df = table(
        "variable string, text string",
        ("c", "[14]C14"),
        ("a", "[13]A13 [14]A14"),
        ("b", None),
    )
    write_year_lists(codebook_df, f"{tmp_path}/lists", range(2013, 2015))
    year_lists = [
        read_text_files(tmp_path / f"lists/year={year}").split()
        for year in (2013, 2014)
    ]
    assert year_lists == [["A13", "N/A", "N/A"], ["A14", "N/A", "C14"]]
