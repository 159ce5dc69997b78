"""Tests for column functions against fixed cases and Python reference implementations.

All email addresses are synthetic test data.
"""

import re
import unicodedata
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from comarca.functions import cells, emails, ratios, text, times
from comarca.functions.user import apply_scalar_udf
from comarca.sources.tables import create_literal_df
from tests.support.frames import evaluate_column_function


def text_lists_strategy(*tokens: str):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=8).map("".join), min_size=60
    )


def folded(value):
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower()


def assert_column_results(spark, function, cases):
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_missing_values_require_exact_match(spark):
    assert_column_results(
        spark,
        cells.blank_to_null,
        {None: None, "": None, " ": None, "  ": "  ", "0": "0"},
    )
    missing_cases = dict.fromkeys([None, "", " ", "0", "-", "s/d"], "s/d")
    assert_column_results(
        spark,
        cells.mark_missing,
        {**missing_cases, "00": "00", "  ": "  ", " - ": " - "},
    )


def test_integer_parsing(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "1.5", "1.", ".0", "+1", "1e3", "1\n", "\t1", "١", "1" * 16]
    )
    valid_cases = {"06": 6, " 150.00 ": 150, "9" * 15: 10**15 - 1}
    assert_column_results(
        spark, cells.as_integer, {**invalid_cases, **valid_cases, "-3": -3, "-0": 0}
    )
    assert_column_results(
        spark,
        cells.as_positive_integer,
        {**invalid_cases, **valid_cases, "-3": None, "00.0": None},
    )


def test_rounding_uses_exact_decimal_value(spark):
    just_below_half = "100.49999999999999999999"
    cases = {
        "100.5": 101,
        just_below_half: 100,
        "-2.5": -3,
        "-0.5": -1,
        "0.4": 0,
        "80-120": None,
    }
    assert_column_results(spark, cells.as_rounded_integer, cases)


@given(text_lists_strategy("0", "1", "1", "5", "4", ".", "-", " "))
def test_number_and_flag_parsing_matches_decimal(spark, values):
    numbers = [
        Decimal(v) if re.fullmatch(r" *-?\d+(\.\d+)? *", v) else None for v in values
    ]
    assert evaluate_column_function(spark, cells.as_number, values) == [
        n and float(n) for n in numbers
    ]
    assert evaluate_column_function(spark, cells.is_set, values) == [
        n == 1 for n in numbers
    ]
    rounded = [n and int(n.to_integral_value(ROUND_HALF_UP)) for n in numbers]
    assert evaluate_column_function(spark, cells.as_rounded_integer, values) == rounded


def test_fold_accents_strips_accents_but_keeps_ordinal_indicators(spark):
    cases = {"Ñandú": "nandu", "Ñandú": "nandu", "1º": "1º", "1§": "1§", " A ": " a "}
    assert_column_results(spark, text.fold_accents, {**cases, None: None})


def test_fold_accents_matches_unicodedata_for_all_composed_characters_and_marks(spark):
    def is_affected(c):
        is_composed = not unicodedata.is_normalized("NFD", c)
        return c < "\u0530" or is_composed or unicodedata.category(c) == "Mn"

    words = [f"x{c}x" for c in map(chr, range(0x110000)) if is_affected(c)] + [
        "Ñ한글é각ஔ"
    ]
    assert evaluate_column_function(spark, text.fold_accents, words) == list(
        map(folded, words)
    )


@given(
    text_lists_strategy(
        "가",
        "각",
        "힣",
        "\u1100",
        "\u11a8",
        "ஔ",
        "\U0001d160",
        "É",
        "\u0301",
        "\n",
        "$1",
    )
)
def test_fold_accents_is_independent_of_adjacent_characters(spark, values):
    assert evaluate_column_function(spark, text.fold_accents, values) == list(
        map(folded, values)
    )


@given(text_lists_strategy("a", "B", "ñ", "ß", "º", "1", " ", "'", "-", ".", "§", "🎭"))
def test_title_case_matches_python(spark, values):
    assert evaluate_column_function(spark, text.title_case, values) == [
        value.title() for value in values
    ]


def test_collapse_prefix_and_leading_words(spark):
    prefix_cases = {"Comuna 3": "city", "comuna 3": "comuna 3", None: None}
    assert_column_results(
        spark, lambda name: text.collapse_prefix(name, "Comuna", "city"), prefix_cases
    )
    assert_column_results(
        spark,
        lambda name: text.leading_words(name, 2),
        {" a  b c d": "a b", "a": "a", "": ""},
    )


@given(
    text_lists_strategy("a", "Bc", "@", "@x.", ".", ".de", "a@b.cd", "1", "ñ", " ", "-")
)
def test_extract_emails_matches_python_regex(spark, values):
    expected = [re.findall(emails.EMAIL_PATTERN, value) for value in values]
    assert evaluate_column_function(spark, emails.extract_emails, values) == expected


def test_extract_emails_finds_address_after_very_long_token(spark):
    # The address is synthetic test data.
    actual = evaluate_column_function(
        spark, emails.extract_emails, ["x" * 1_000_000 + " ana@uno.example"]
    )
    assert actual == [["ana@uno.example"]]


def test_email_provider_is_first_domain_label(spark):
    # The addresses are synthetic test data.
    assert_column_results(
        spark, emails.email_provider, {"a.b@Uno.com.example": "uno", "a@.b.example": ""}
    )


@pytest.mark.parametrize(
    ("part", "whole", "rate", "percent"),
    [
        (1, 800, 1.25, "0.13%"),
        (0, 7, 0.0, "0.00%"),
        (10**18, 10**18, 1000.0, "100.00%"),
        (1, 0, None, None),
    ],
)
def test_rates_and_percentages(spark, part, whole, rate, percent):
    counts_df = create_literal_df(spark, [(part, whole)], "part bigint, whole bigint")
    result_df = counts_df.select(
        ratios.rate(counts_df.part, counts_df.whole, 1000),
        ratios.format_percent(counts_df.part, counts_df.whole),
    )
    assert tuple(result_df.first()) == (rate, percent)


def test_ratio_sort_keys_preserve_order_beyond_double_precision(spark):
    big = 10**17
    pairs = [(big, big + 1), (big + 1, big + 2), (1, 3), (2, 6), (7, 2), (0, 5)]
    df = create_literal_df(spark, pairs, "n bigint, d bigint")
    keys = df.select(*ratios.ratio_sort_keys(df.n, df.d)).collect()
    fractions = [Fraction(*pair) for pair in pairs]
    assert [sorted(keys).index(k) for k in keys] == [
        sorted(fractions).index(f) for f in fractions
    ]


def test_utc_date_and_month_ignore_session_time_zone(split_spark):
    df = create_literal_df(
        split_spark, [(datetime(2024, 3, 1, tzinfo=UTC),)], "at timestamp"
    )
    assert tuple(df.select(times.utc_date(df.at), times.utc_month(df.at)).first()) == (
        date(2024, 3, 1),
        date(2024, 3, 1),
    )


def test_scalar_udf_preserves_precision_and_skips_nulls(spark):
    df = create_literal_df(spark, [(2**60 + 1,), (None,)], "n bigint")
    result_df = df.select(
        apply_scalar_udf(col("n"), lambda n: [n, -n], "array<bigint>")
    )
    assert [row[0] for row in result_df.collect()] == [[2**60 + 1, -(2**60) - 1], None]
