"""SQL expressions for parsing and matching text. Malformed input parses to null instead of failing the job."""

from collections.abc import Iterable

from ledgerloom.functions.sql import lit


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def _full_match(text: str, regex: str) -> str:
    anchored_regex = lit(rf"\A{regex}\z")
    return f"({text} RLIKE {anchored_regex})"


def parse_digits(
    text: str, num_digits: int | None = None, sql_type: str = "INT"
) -> str:
    """Parse a string of ASCII digits as a number, requiring exactly ``num_digits`` digits if specified."""
    regex = "[0-9]+" if num_digits is None else f"[0-9]{{{num_digits}}}"
    return f"IF({_full_match(text, regex)}, try_cast({text} AS {sql_type}), NULL)"


def to_amount(text: str, sql_type: str = "DECIMAL(18,2)") -> str:
    """Parse an amount with an optional leading minus sign and up to two decimal places."""
    is_valid = _full_match(text, r"-?[0-9]+(\.[0-9]{1,2})?")
    return f"IF({is_valid}, try_cast({text} AS {sql_type}), NULL)"


def to_short_date(text: str) -> str:
    """Parse an MMDDYY date in the years 2000 to 2099. Invalid dates yield null."""
    iso_date = f"concat('20', substr({text}, 5, 2), '-', substr({text}, 1, 2), '-', substr({text}, 3, 2))"
    return f"IF({_full_match(text, '[0-9]{6}')}, try_cast({iso_date} AS DATE), NULL)"


def pattern_to_regex(pattern: str) -> str:
    """Convert a wildcard pattern to a regex: ``%`` matches any sequence and ``_`` any single character.

    There is no escape character. Inner segments match atomically at their first occurrence, so long
    messages cannot trigger the catastrophic backtracking that ``LIKE`` has with multiple ``%`` wildcards.
    """
    rewrites = (
        (r"[\p{Punct}&&[^%_]]", r"\\$0"),
        ("_", "."),
        ("%([^%]*+)(?=%)", "(?>.*?$1)"),
        ("%", ".*"),
    )
    for regex, replacement in rewrites:
        pattern = f"regexp_replace({pattern}, {lit(regex)}, {lit(replacement)})"
    return f"concat({lit(r'(?s)\A')}, {pattern}, {lit(r'\z')})"


def longest_literal(pattern: str) -> str:
    """Return the pattern's longest literal substring, which every matching message must contain."""
    return f"array_max(transform(split({pattern}, '[%_]'), part -> struct(length(part), part))).part"


def matches(message: str, pattern: str) -> str:
    """Check whether the entire message matches the pattern (case-sensitive). A null message yields null."""
    return f"({message} RLIKE {pattern_to_regex(lit(pattern))})"


def matches_any(message: str, patterns: Iterable[str]) -> str:
    """Check whether the message matches any of the patterns. A null message yields false."""
    predicate = " OR ".join(matches(message, pattern) for pattern in patterns)
    return f"coalesce({predicate}, false)" if predicate else "false"
