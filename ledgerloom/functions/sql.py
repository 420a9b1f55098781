"""Helpers for building SQL expression strings and using them with the DataFrame API.

Rules are written as SQL expressions because accountants can read them and each needs only one JVM
call, regardless of its length. All external values must be escaped with :func:`lit`.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | date | datetime | None

EMPTY_STRING_ARRAY = "CAST(array() AS ARRAY<STRING>)"


def lit(value: Value) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    # Spark's parser expands ${name} even inside quotes, so the dollar sign is escaped too.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(lit, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def all_not_null(*expressions: str) -> str:
    return (
        "("
        + " AND ".join(f"{expression} IS NOT NULL" for expression in expressions)
        + ")"
    )


def first_label(*cases: tuple[Value, str], otherwise: Value = None) -> str:
    """Build a ``CASE`` expression that returns the label of the first matching ``(label, condition)`` pair."""
    branches = " ".join(
        f"WHEN {condition} THEN {lit(label)}" for label, condition in cases
    )
    return f"CASE {branches} ELSE {lit(otherwise)} END"


def non_null_array(*expressions: str) -> str:
    """Build an array from string expressions, dropping nulls and preserving order."""
    return f"array_compact(array({', '.join(expressions)}))"


def composite_key(*parts: str) -> str:
    """Concatenate values into one key, length-prefixed to avoid collisions. The key is null if any part is null."""
    return (
        "concat("
        + ", ".join(f"octet_length({part}), ':', {part}" for part in parts)
        + ")"
    )


def list_size(items: str) -> str:
    """Return the array length as a bigint, treating a null array as empty."""
    return f"CAST(coalesce(array_size({items}), 0) AS BIGINT)"


def upsert_items(items: str, updates: str, id_field: str) -> str:
    """Upsert ``updates`` into an array of structs by ``id_field``, appending new items at the end.

    Merging through maps keeps the cost linear in the array length.
    """
    item_map, update_map = (
        f"map_from_arrays({array}.{id_field}, {array})" for array in (items, updates)
    )
    merged = f"map_values(map_zip_with({item_map}, {update_map}, (id, stored, changed) -> coalesce(changed, stored)))"
    return f"coalesce({merged}, {items}, {updates})"


def let(body: str, /, **bindings: str) -> str:
    """Bind named values for use in the SQL expression ``body``. Each binding may reference earlier ones.

    Without this, Spark re-evaluates an expression used inside a lambda for every array element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
