"""Fiscal year helpers. A fiscal year starts on 1 October and is named for the calendar year it ends in."""

from datetime import date

from ledgerloom.functions.text import parse_digits

FISCAL_YEAR_START_MONTH = 10


def fiscal_year(date_expr: str) -> str:
    return f"(year({date_expr}) + IF(month({date_expr}) >= {FISCAL_YEAR_START_MONTH}, 1, 0))"


def fiscal_year_end(day: date) -> date:
    return date(day.year + (day.month >= FISCAL_YEAR_START_MONTH), 9, 30)


def expand_year_digit(digit: str, date_expr: str) -> str:
    """Return the year ending in ``digit`` in the range [FY - 5, FY + 4], for the fiscal year FY of ``date_expr``."""
    min_year = f"({fiscal_year(date_expr)} - 5)"
    return f"({min_year} + pmod({parse_digits(digit, 1)} - {min_year}, 10))"
