"""Tests for the text parsing, pattern matching and fiscal year functions."""

from datetime import date
from decimal import Decimal
from fnmatch import fnmatchcase
from random import Random

import pytest

from ledgerloom.functions import fiscal, text
from ledgerloom.functions.accounts import get_segment
from ledgerloom.functions.sql import lit, upsert_items


@pytest.fixture
def evaluate(spark):
    return lambda expressions: list(
        spark.sql(f"SELECT {', '.join(expressions)}").first()
    )


def test_lit_escapes_special_characters(evaluate):
    values = [
        "it's",
        "\\",
        "\\%",
        "${spark.app.name}",
        "a\nb",
        "'); --",
        "é\U0001f600",
        "\\u0041",
    ]
    assert evaluate(map(lit, values)) == values


def test_parses_amounts(evaluate):
    valid_cases = {
        "007": Decimal(7),
        "-12.5": Decimal("-12.5"),
        "999999999999999": Decimal(10**15 - 1),
    }
    invalid_inputs = [
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "1 0",
        "--1",
        "٣",
        "1\N{LINE SEPARATOR}",
        "NaN",
    ]
    assert evaluate(
        text.to_amount(lit(value)) for value in [*valid_cases, *invalid_inputs]
    ) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_parses_short_dates(evaluate):
    cases = {
        "022924": date(2024, 2, 29),
        "123199": date(2099, 12, 31),
        "022925": None,
        "000125": None,
        "03142025": None,
        "3/1/25": None,
    }
    assert evaluate(text.to_short_date(lit(value)) for value in cases) == list(
        cases.values()
    )


def test_expands_single_digit_years(evaluate):
    cases = {
        date(2009, 10, 20): {"0": 2010, "4": 2014, "5": 2005, "9": 2009},
        date(2016, 9, 30): {"0": 2020, "1": 2011},
        date(2016, 10, 1): {
            "1": 2021,
            "2": 2012,
            "7": 2017,
            " 7": None,
            "17": None,
            "x": None,
        },
    }
    expanded_years = evaluate(
        fiscal.expand_year_digit(lit(digit), lit(as_of))
        for as_of, years in cases.items()
        for digit in years
    )
    assert expanded_years == [
        year for years in cases.values() for year in years.values()
    ]


def test_get_segment_counts_empty_segments(evaluate):
    assert evaluate([get_segment("'A..C.D'", 4)]) == ["D"]


def test_upsert_items_updates_in_place_and_appends_new_items(evaluate):
    existing, updates = (
        f"array({', '.join(f'struct({n} AS id, {n * factor} AS value)' for n in ids)})"
        for ids, factor in (((3, 1, 2), 1), ((0, 1), 10))
    )
    assert evaluate([upsert_items(existing, updates, "id") + ".value"]) == [
        [3, 10, 2, 0]
    ]


def test_patterns_match_like_shell_wildcards(spark):
    rng = Random(1)
    pairs = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randrange(6)))
            for alphabet in ("ab%%_.$\\\n", "aab.$\\\n")
        )
        for _ in range(5000)
    ]
    match_expr = f"contains(message, {text.longest_literal('pattern')}) AND message RLIKE {text.pattern_to_regex('pattern')}"
    for pattern, message, is_match in (
        spark.createDataFrame(pairs, "pattern STRING, message STRING")
        .selectExpr("*", match_expr)
        .collect()
    ):
        assert is_match == fnmatchcase(
            message, pattern.replace("%", "*").replace("_", "?")
        )


def test_long_message_does_not_cause_catastrophic_backtracking(evaluate):
    assert evaluate([text.matches("repeat('ab ', 30000)", "%ab%ab%ab%ab%c%")]) == [
        False
    ]
