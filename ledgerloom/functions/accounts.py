"""SQL expressions for account strings: fourteen dot-separated segments, starting with the fund.

Characters 7 to 10 of a fund hold its year and character 11 its type. Types 2 to 9 have a fixed
year; all other funds are reopened for each year charged.
"""

SEGMENT_COUNT = 14
FUND, ORGANIZATION, LEDGER_ACCOUNT = 1, 4, 11


def split_segments(account: str) -> str:
    """Split an account string into segments, preserving empty ones."""
    return f"split({account}, '\\\\.', -1)"


def get_segment(account: str, position: int) -> str:
    """Return the segment at the 1-based ``position``, or an empty string if it is out of range."""
    return f"split_part({account}, '.', {position})"


def has_fixed_year(fund: str) -> str:
    return f"(substr({fund}, 11, 1) BETWEEN '2' AND '9')"


def replace_fund_year(fund: str, year: str) -> str:
    return f"concat(substr({fund}, 1, 6), CAST({year} AS STRING), substr({fund}, 11))"


def fund_for_year(fund: str, year: str) -> str:
    """Return the fund to charge for ``year``, or null if the year is null."""
    return f"IF({year} IS NOT NULL AND {has_fixed_year(fund)}, {fund}, {replace_fund_year(fund, year)})"
