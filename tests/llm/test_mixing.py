"""Tests for pivotal rounding, per-source targets and corpus mixing."""

import random

import numpy as np
import pytest

from loomstat.llm.mixing import SourceMix, pivotal_round
from tests.llm.corpora import conflicting_columns_preserved, add_conflicting_columns
from tests.support import to_sorted_pandas, collect_sorted_rows, table

DOC_SCHEMA = "doc_id bigint, source string, n_words bigint"
WEIGHT_SCHEMA = "source string, weight double"


def test_rounding_preserves_total_and_is_unbiased():
    rng = np.random.default_rng(4)
    sizes = np.array([1, 3, 0, 10, 7, 2, 40])
    masses = sizes * rng.random(len(sizes))
    trials = [
        pivotal_round(sizes, masses, rng.integers(-(2**63), 2**63, len(sizes)))
        for _ in range(3000)
    ]
    for rounded, fractional_index in trials:
        assert rounded.sum() == pytest.approx(masses.sum())
        assert np.delete((rounded == 0) | (rounded == sizes), fractional_index).all()
    assert (
        np.abs(np.mean([rounded for rounded, _ in trials], axis=0) - masses)
        <= 0.035 * sizes
    ).all()


def test_sources_meet_targets_regardless_of_partitioning(as_if_huge):
    rng = random.Random(5)
    sources = (
        ["hot"] * 400 + ["mid"] * 150 + [None] * 60 + ["tiny"] * 5 + ["unweighted"] * 5
    )
    rows = [
        (n, source, rng.choice([0, 5, 20, 20, 90])) for n, source in enumerate(sources)
    ]
    weights = table(
        WEIGHT_SCHEMA,
        ("hot", 1),
        ("mid", 0.5),
        ("mid", 0.25),
        (None, 0.5),
        ("tiny", 3),
        ("absent", 9),
    )
    mix = SourceMix(total_factor=1.0, fan_in=8)
    plan = to_sorted_pandas(
        mix.plan(table(DOC_SCHEMA, *rows), "n_words", weights), "doc_id"
    )
    assert plan.equals(
        to_sorted_pandas(
            mix.plan(table(DOC_SCHEMA, *rows[::-1]).repartition(5), "n_words", weights),
            "doc_id",
        )
    )

    by_source = plan.fillna({"source": "null"}).groupby("source")
    size = by_source["size"].sum()
    target = by_source.target.first()
    # The null source only reaches its cap after the excess allocation of "tiny" is redistributed.
    remaining_budget = size.sum() - 2 * (size.tiny + size.null)
    expected = {
        "hot": remaining_budget * 2 / 3,
        "mid": remaining_budget / 3,
        "null": 2 * size.null,
        "tiny": 2 * size.tiny,
    }
    assert target.to_dict() == pytest.approx(expected | {"unweighted": 0})
    assert (by_source.source_size.first() == size).all() and (
        (by_source.taken.sum() - target).abs() <= 45
    ).all()
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1).all()


def test_upsampling_preserves_all_columns():
    rows = [(1, "a", 10), (1, "a", 10), (None, "a", None), (3, "a", -4), (4, "b", 20)]
    docs = add_conflicting_columns(table(DOC_SCHEMA, *rows))
    mixed_df = SourceMix().apply(
        docs, "n_words", table(WEIGHT_SCHEMA, ("a", 1), ("b", None))
    )
    assert mixed_df.columns == [
        *docs.columns,
        "copy_no",
    ] and conflicting_columns_preserved(mixed_df)
    assert collect_sorted_rows(mixed_df, "doc_id", "copy_no") == [
        (None, 1),
        (None, 2),
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (3, 1),
        (3, 2),
    ]
