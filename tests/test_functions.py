"""Case-by-case tests for the column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    regexp_extract_all,
    year,
)

from servicebay.functions import calendar, numeric, parsing, text, tiers
from tests.support import table

APRIL_3 = date(2024, 4, 3)


def assert_function_results(spark, function, cases, data_type="string"):
    input_df = table(spark, f"cell {data_type}", [(value,) for value in cases])
    results = [row[0] for row in input_df.select(function(col("cell"))).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


def make_cases_expecting(expected, *values):
    return dict.fromkeys(values, expected)


def test_parse_date_uses_day_first_order(spark):
    cases = {
        **make_cases_expecting(
            APRIL_3,
            "3/4/2024",
            "03-04-2024",
            "2024-4-3",
            "03/04/2024 10:00",
            "\xa03/4/2024 0:00:59\n",
        ),
        **make_cases_expecting(
            None,
            None,
            "",
            "soon",
            "12/25/2023",
            "31/02/2024",
            "3/4/24",
            "3/4-2024",
            "2024/04/03",
            "0/1/2024",
        ),
        **make_cases_expecting(
            None,
            "3/4/2024 24:00",
            "3/4/2024 9:5",
            "3/4/2024  9:05",
            "2024-04-03T10:00",
            "٣/4/2024",
        ),
        **make_cases_expecting(None, "31/12/1677", "1/1/2262"),
        "1/1/1678": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
        "29/2/2024": date(2024, 2, 29),
    }
    assert_function_results(spark, parsing.parse_date, cases)


def test_parse_date_accepts_exactly_the_supported_years(spark):
    years = spark.range(10_000).select(
        year(parsing.parse_date(format_string("1/1/%04d", "id"))).alias("year")
    )
    assert tuple(years.agg(F.min("year"), F.max("year"), count("year")).first()) == (
        1678,
        2261,
        584,
    )


def test_parse_money_extracts_leading_amount(spark):
    cases = {
        **make_cases_expecting(
            30_000.0,
            "30k",
            " 30 K ",
            "30k-40k",
            "₦30,000",
            "30000.",
            "3,0 ,k",
            "30000 naira",
        ),
        **make_cases_expecting(
            None,
            None,
            "N/A",
            "1.#IND",
            "free",
            "-500",
            "N500",
            "$ 500",
            "1.2.3",
            ".",
            "9" * 400,
        ),
        **make_cases_expecting(1.0, "1e3", " 1.#IND"),
        "9" * 308 + "k": None,
        "$1.5m": 1_500_000.0,
        "5 mins": 5_000_000.0,
        ".5": 0.5,
    }
    assert_function_results(spark, parsing.parse_money, cases)


@pytest.mark.parametrize(
    ("parser", "parts"),
    [
        (
            parsing.parse_date,
            [
                ("00", "03", "29", "31"),
                "/-",
                ("02", "04", "13"),
                "/-",
                ("1677", "2023", "2024"),
            ],
        ),
        (
            parsing.parse_money,
            [
                ("", "₦", "$", ",", "-"),
                ("", "0", "1,234", "7,,"),
                ("", ".", ".50", ".5,0", "k"),
            ],
        ),
    ],
)
def test_parsers_ignore_trailing_whitespace(spark, parser, parts):
    input_df = table(
        spark, "cell string", [("".join(tokens),) for tokens in product(*parts)]
    )
    results = input_df.select(
        parser(col("cell")), parser(concat("cell", lit(" ")))
    ).collect()
    unpadded, padded = zip(*results, strict=True)
    assert unpadded == padded and any(unpadded)


def test_parse_number_requires_full_match(spark):
    cases = {
        **make_cases_expecting(4.0, "4", " 4\t", "+4", "4.", "4.000e+00"),
        **make_cases_expecting(
            None,
            None,
            "",
            "five",
            "5d",
            "4f",
            "1,000",
            "3/5",
            "inf",
            "NaN",
            "1e999",
            "0x10",
            ".",
            "4e",
        ),
        ".5": 0.5,
        "-5": -5.0,
    }
    assert_function_results(spark, parsing.parse_number, cases)


def test_parse_category_normalizes_and_is_idempotent(spark):
    cases = {
        **make_cases_expecting(
            "oil change", "Oil Change", "  Oil \t CHANGE ", "oil\xa0change\n"
        ),
        **make_cases_expecting(
            None, None, "", "   ", "None", "NA", " N/A ", "Null", "NAN"
        ),
        **make_cases_expecting("none", "NONE", "None "),
        "na": "na",
        "DÉCOR": "décor",
    }
    assert_function_results(spark, parsing.parse_category, cases)
    assert_function_results(
        spark,
        lambda column: parsing.parse_category(parsing.parse_category(column)),
        cases,
    )


def test_parse_category_does_not_truncate_long_values(spark):
    assert_function_results(
        spark,
        parsing.parse_category,
        {"Word " * 20_000 + " END": "word " * 20_000 + "end"},
    )


def test_parse_flag(spark):
    cases = {
        **make_cases_expecting(1, "Yes", " y ", "TRUE", "1", "\xa0yes\t"),
        **make_cases_expecting(0, "No", "n", "false", "0"),
        **make_cases_expecting(None, None, "", "n/a", "maybe", "yes please", "1.0"),
    }
    assert_function_results(spark, parsing.parse_flag, cases)


def test_clean_header_matches_clean_name(spark):
    cases = {
        " Return Visit? ": "Return_Visit",
        "Return Visit ?": "Return_Visit_",
        "\ta  b\xa0": "a__b",
        "": "",
    }
    assert_function_results(spark, text.clean_header, cases)
    assert {name: text.clean_name(name) for name in cases} == cases


def test_whitespace_regex_matches_whitespace_chars(spark):
    characters = "".join(map(chr, range(1, 0x3100)))
    matches = (
        spark.range(1)
        .select(regexp_extract_all(lit(characters), lit(text.SPACE), 0))
        .first()[0]
    )
    assert matches == sorted(text.WHITESPACE_CHARS)


def test_title_case(spark):
    cases = {
        "check-up": "Check-Up",
        "a/c REPAIR": "A/C Repair",
        "4x4 service": "4X4 Service",
        "décor": "Décor",
        "": "",
    }
    assert_function_results(spark, text.title_case, cases)


def test_round_half_even_scales_before_rounding(spark):
    assert_function_results(
        spark,
        lambda value: numeric.round_half_even(value, 2),
        {1.015: 1.01, 0.125: 0.12, 0.375: 0.38},
        "double",
    )


def test_risk_tier_upper_bounds_are_inclusive(spark):
    cases = {
        0.0: None,
        0.4: "Low risk",
        0.41: "Medium risk",
        0.7: "Medium risk",
        1.0: "High risk",
        1.1: None,
    }
    assert_function_results(spark, tiers.risk_tier, cases, "double")


@pytest.mark.usefixtures("cluster_like")
def test_utc_date_ignores_session_time_zone(spark):
    assert_function_results(
        spark,
        calendar.utc_date,
        {datetime(2024, 4, 3, 2, tzinfo=timezone.utc): APRIL_3},
        "timestamp",
    )
