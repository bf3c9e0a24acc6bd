"""Tests for column functions. The malformed numbers and HTML pages are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loomstat.functions import arrays, hashing, numbers, tails, text, times
from loomstat.functions.columns import column
from loomstat.functions.markup import html_paragraph_text
from tests.support import table


def evaluate(column_fn, dtype, values):
    return [
        row[0]
        for row in table(f"x {dtype}", *[(value,) for value in values])
        .select(column_fn(col("x")))
        .collect()
    ]


def assert_maps(column_fn, dtype, cases):
    assert dict(zip(cases, evaluate(column_fn, dtype, cases))) == cases


def test_parse_number_accepts_only_finite_ascii_decimals():
    valid_cases = {" 4.5 ": 4.5, "-.5": -0.5, "7.": 7.0, "+1E2": 100.0}
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            ".",
            "1,299",
            "¤9",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            "1d",
            "\t3",
            "3\n",
            "٣",
        ]
    )
    assert_maps(numbers.parse_number, "string", valid_cases | invalid_cases)


def test_parse_whole_number_is_exact_to_64_bits():
    valid_cases = {
        "12": 12,
        "12.0": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "-0.0": 0,
        "0e999999999999": 0,
        " 007 ": 7,
    }
    boundary_cases = {
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "12.5",
            "9223372036854775808",
            "1e19",
            "1.00000000000000000000001",
            "1e99999999999",
            "many",
        ]
    )
    assert_maps(
        numbers.parse_whole_number,
        "string",
        valid_cases | boundary_cases | invalid_cases,
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,20}\.?[0-9]{0,3}(e[+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=20,
        max_size=40,
    )
)
def test_parse_whole_number_matches_decimal_arithmetic(texts):
    decimals = [Decimal(value) for value in texts]
    expected = [
        int(value) if value == int(value) and -(2**63) <= value < 2**63 else None
        for value in decimals
    ]
    assert evaluate(numbers.parse_whole_number, "string", texts) == expected


def test_parse_date_accepts_only_valid_zero_padded_dates():
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-3", "2024-02-03 ", "2024-02-03T00", "0000-01-01", ""]
    )
    assert_maps(
        times.parse_date, "string", {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_timestamp_arithmetic_ignores_dst(as_if_huge):
    new_york_dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 7)
    micros = evaluate(
        lambda x: times.micros_between(
            times.timestamp_ntz_literal(datetime(2024, 3, 9, 2, 30)), x
        ),
        "timestamp_ntz",
        [new_york_dst_gap_ts],
    )
    assert micros == [times.MICROS_PER_DAY + 7]
    timestamps = [new_york_dst_gap_ts, datetime(1901, 5, 6), None]
    assert (
        evaluate(
            lambda x: times.from_micros(times.to_micros(x)), "timestamp_ntz", timestamps
        )
        == timestamps
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZé雲🙂_1 .\n ́", max_size=30), min_size=20, max_size=40))
def test_tokenize_and_chunk_text_match_python_reference(texts):
    assert evaluate(text.tokenize, "string", texts) == [
        regex.findall(r"[\p{L}\p{N}]+", value.lower()) for value in texts
    ]
    expected_chunks = [
        [value[start : start + 4] for start in range(0, len(value), 4)]
        for value in texts
    ]
    assert evaluate(lambda x: text.chunk_text(x, 4), "string", texts) == expected_chunks


def test_lead_summary_splits_sentences_only_before_whitespace():
    cases = {
        None: "",
        " \n": "",
        "A.b. C!\n\nD? E.": "A.b. C! D?",
        "One. Two": "One. Two",
        "A. B. C. D. E": "A. B. C. D.",
    }
    assert_maps(text.lead_summary, "string", cases)


def test_text_cleaning():
    assert evaluate(
        lambda x: text.clean_words(x, ["the"]), "string", ["The café's the 2nd nd"]
    ) == [["cafs", "nd", "nd"]]
    assert_maps(text.normalize_text, "string", {"Don't «STOP»_now": "dont «stop»now"})
    assert_maps(text.fold_accents, "string", {"Üné № ﬁ": "Une No fi", None: None})
    assert_maps(text.strip, "string", {"\t\x0b a b\r\n": "a b", " a": " a"})


def test_templates_and_json():
    df = table("`a.b` int, name string", (1, None))
    rendered = df.select(
        text.render_template("{a.b}: {name} {{x}}"),
        text.row_to_json(["a.b", "name"]),
        column("a.b"),
    ).first()
    assert tuple(rendered) == ("1: None {x}", '{"a.b":"1","name":"N/A"}', 1)
    cases = {'{"a": {"b": "\\u00e9"}}': "é"} | dict.fromkeys(
        [None, "{}", '{"a": {"b": 1}}', '{"a": {"b": "x"}', '{"a": "b"}']
    )
    assert_maps(lambda x: text.extract_json_string(x, "a.b"), "string", cases)


def test_html_paragraph_text():
    cases = {
        None: "",
        f"<p>&#{'9' * 5000};": f"&#{'9' * 5000};",
        "<pre>no</pre><P class='a>b'>One<b>two</b><br>three</P>out<p>four": "Onetwothree four",
        "<div><p>in<span>side</span></div>outside": "inside",
        "<p>stray</div> end tags</b> stay inside": "stray end tags stay inside",
        "<p>a<!-- </p> -->b<script>x = '</p><p>no'</script>c<STYLE>p{}</style >d": "abcd",
        "<script>'<!--'</script><p>seen</p><!-- <p>never closed": "seen",
        "<p>&amp;lt; &#233;&nbsp;&am<i>p; 1 < 2\n\t": "&lt; é &amp; 1 < 2",
    }
    assert_maps(html_paragraph_text, "string", cases)


def test_array_functions():
    assert evaluate(arrays.softmax, "array<double>", [[1000.0, 1000.0, -1000.0]]) == [
        [0.5, 0.5, 0.0]
    ]
    assert evaluate(
        arrays.argmax, "array<double>", [[1.0, 2.0 - 1e-12, 2.0], None]
    ) == [1, None]
    assert evaluate(
        lambda x: arrays.cosine(x, lit([3.0, 4.0])),
        "array<double>",
        [[4.0, 3.0], [0.0, 0.0], None],
    ) == [0.96, 0, 0]
    assert evaluate(
        lambda x: arrays.normalize_array(x, 10, 0.5, 0.5),
        "array<double>",
        [[0.0, 10.0, math.nan, None]],
    ) == [[-1, 1, 0, 0]]
    vectors = [[1.0, 2.0], [1.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0], None]
    assert (
        evaluate(lambda x: arrays.is_finite_vector(x, 2), "array<float>", vectors)
        == [True] + [False] * 5
    )


def test_tail_probabilities_match_published_critical_values():
    assert evaluate(
        lambda x: tails.chi_square_p_value(x, lit(10)),
        "double",
        [18.307038, 0.0, 500.0],
    ) == pytest.approx([0.05, 1, 0])
    assert evaluate(
        lambda x: tails.student_t_p_value(x, lit(4)), "double", [-2.776445, 0.0]
    ) == pytest.approx([0.05, 1])
    assert evaluate(
        lambda x: tails.student_t_p_value(x, lit(10**9)), "double", [1.959964]
    ) == pytest.approx([0.05], rel=1e-5)
    assert evaluate(tails.normal_two_sided, "double", [2.5758293, None]) == [
        pytest.approx(0.01),
        None,
    ]
    assert evaluate(
        tails.kolmogorov_tail, "double", [1.3580986, 0.16, 0.0, 9.0]
    ) == pytest.approx([0.05, 1, 1, 0])


def test_hash_based_samples_follow_expected_distributions(spark):
    samples_df = spark.range(20_000).select(
        hashing.uniform("id"), hashing.uniform("id", seed=1), hashing.normal("id")
    )
    uniform, reseeded_uniform, gaussian = np.array(samples_df.collect()).T
    assert np.abs(np.sort(uniform) - np.linspace(0, 1, len(uniform))).max() < 0.02
    assert abs(np.corrcoef(uniform, reseeded_uniform)[0, 1]) < 0.03
    assert (gaussian.mean(), gaussian.std()) == pytest.approx((0, 1), abs=0.03)
