"""Tests for text metrics against a pure-Python reference, and for cutoff calibration."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from pyspark.sql.functions import col, lit

from loomstat.llm.quality import QualityRules, max_allowed_errors, compute_text_metrics
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import to_sorted_pandas, collect_sorted_rows, table

DOC_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def by_counting(text):
    words = re.findall(r"[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(n_symbols):
    """Return a text with 1,000 non-whitespace characters, `n_symbols` of which are symbols."""
    return (
        " ".join(f"{n:04}" for n in range(100))
        + " "
        + ("#" * n_symbols).ljust(600, "x")
    )


def test_text_metrics_match_reference():
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("ab😀é#|     \t\r\n\n", k=rng.randrange(80)))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "a b c",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        "x\n\n \nx\n \nx \n",
    ]
    texts += ["again and " * 50_000, random_text("long", 100_000, 200)]
    metrics_df = documents(texts).select("doc_id", compute_text_metrics("text"))
    assert collect_sorted_rows(metrics_df) == list(enumerate(map(by_counting, texts)))


def test_binomial_bound_is_exact():
    def exact_max_errors(n):
        terms = (
            Fraction(comb(n, k) * 19 ** (n - k), 20**n) for k in range(n // 20 + 1)
        )
        return sum(total <= Fraction(1, 100) for total in accumulate(terms)) - 1

    sizes = [0, 1, 89, 90, 228, 229, 1000, 5000]
    bounds_df = table("n bigint", *sizes).select(
        "n", max_allowed_errors(col("n"), 0.05, lit(0.01))
    )
    assert collect_sorted_rows(bounds_df) == [(n, exact_max_errors(n)) for n in sizes]


def test_cutoffs_bound_false_rejections_per_stratum_with_overlapping_classes(
    as_if_huge,
):
    rng, rows, labels = random.Random(7), [], []
    for lang, symbol_limit, n_good in [
        ("plain", 200, 900),
        (None, 400, 900),
        ("thin", 200, 5),
        ("unlabelled", 600, 0),
    ]:
        for quality in [1, 0, 0] * n_good:
            labels.append((len(rows), quality))
            n_symbols = (
                rng.randrange(symbol_limit)
                if quality
                else rng.randrange(symbol_limit // 2, 3 * symbol_limit // 2)
            )
            rows.append((len(rows), make_text_with_symbols(n_symbols), lang))
        rows += [(-1 - n, make_text_with_symbols(n), lang) for n in range(symbol_limit)]
    rules = QualityRules(
        {"symbols": "n_symbols / word_chars", "lines": "n_dup_lines / n_lines"}
    )
    verdicts = to_sorted_pandas(
        rules.judge(table(DOC_SCHEMA, *rows), table(LABEL_SCHEMA, *labels)), "doc_id"
    )
    good_docs = verdicts[verdicts.doc_id < 0]
    stratum_calibrated = good_docs[good_docs.calibration == "stratum"]
    assert (
        0
        < (~stratum_calibrated.kept & (stratum_calibrated.n_symbols < 200)).sum()
        <= 0.05 * 200
    )
    assert (
        0
        < (~stratum_calibrated.kept & (stratum_calibrated.n_symbols >= 200)).sum()
        <= 0.05 * 400
    )
    assert good_docs.calibration.value_counts().to_dict() == {
        "stratum": 600,
        "none": 600,
        "pooled": 200,
    }
    assert good_docs[good_docs.calibration != "stratum"].kept.all()
    high_symbol_docs = verdicts[(verdicts.doc_id >= 0) & (verdicts.n_symbols >= 400)]
    assert len(high_symbol_docs) and high_symbol_docs.broken_rules.map(
        list
    ).tolist() == [["symbols"]] * len(high_symbol_docs)


def test_cutoff_separates_classes_and_uninformative_rules_are_disabled():
    rows = [
        (n, make_text_with_symbols(100 if n < 300 else 300), "en") for n in range(320)
    ]
    labels = (
        [(n, 1) for n in range(320)]
        + [(n, 0) for n in range(300, 320)]
        + [(0, None), (None, 0)]
    )
    cutoffs = QualityRules().cutoffs(
        table(DOC_SCHEMA, *rows, *rows), table(LABEL_SCHEMA, *labels)
    )
    assert collect_sorted_rows(cutoffs) == [("en", 300, "stratum", {"symbols": 0.2})]


def test_only_base_rules_apply_without_labels():
    half_repeated = (
        f"{random_text('a', 15)} {random_text('b', 30)} {random_text('a', 15)}"
    )
    texts = [
        random_text("c", 50),
        half_repeated,
        random_text("c", 49),
        f"z {half_repeated} ".replace(random_text("b", 30), "z"),
        None,
        "",
    ]
    rows = [
        (None, texts[0], None),
        (None, texts[0], None),
        *((1, text, "en") for text in texts[1:]),
    ]
    docs = add_conflicting_columns(table(DOC_SCHEMA, *rows))
    filtered_df = QualityRules().keep_passing(
        docs, add_conflicting_columns(table(LABEL_SCHEMA))
    )
    assert filtered_df.columns == docs.columns and conflicting_columns_preserved(
        filtered_df
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang") == rows[:3]
