"""Dealing fixed-width records out to staging tables by their feed's layout, and profiling what was staged."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    to_column_map,
    first_label,
    is_in,
    lit,
    to_aliased_columns,
)
from ledgerloom.sources.layouts import FeedLayout, RecordType, field

_FIELD_KEY = ["feed", "file_name", "record_type", "field_name"]


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _record_type_expr(layout: FeedLayout) -> str:
    """Build a SQL expression that selects the record type with the longest matching marker."""
    sorted_types = sorted(
        layout.record_types,
        key=lambda record_type: (-len(record_type.marker), record_type.name),
    )
    marker_conditions = (
        f"substr(record_text, {record_type.marker_at}, {len(record_type.marker)}) = {lit(record_type.marker)}"
        for record_type in sorted_types
    )
    return first_label(
        *zip((record_type.name for record_type in sorted_types), marker_conditions)
    )


def _staging_column_exprs(record_types: list[RecordType]) -> dict[str, str]:
    """The columns of a staging table that several record types may share, each filled from its own positions."""
    when_clauses: dict[str, str] = {}
    for record_type in record_types:
        constants = {name: lit(value) for name, value in record_type.constants.items()}
        for name, value in (
            constants
            | {name: field(record_type.fields, name) for name in record_type.fields}
        ).items():
            when_clauses[name] = (
                f"{when_clauses.get(name, '')} WHEN {lit(record_type.name)} THEN {value}"
            )
    return {
        name: f"CASE record_type {cases} END" for name, cases in when_clauses.items()
    }


def route_records(records: DataFrame, layout: FeedLayout) -> dict[str, DataFrame]:
    """By staging table, the rows that one feed's records become. They need a ``record_no``.

    Fields stay trimmed text and nothing is checked. A record of no known type goes to the feed's
    discards as it came, and the records that a file starts with are skipped if the layout says so.
    """
    classified_records = records.filter(
        f"record_no > {layout.skipped_records}"
    ).withColumns(
        to_column_map(feed=lit(layout.name), record_type=_record_type_expr(layout))
    )
    tables = {}
    lineage_columns = ("feed", "file_name", "record_no")
    for target in layout.targets:
        record_types = [
            record_type
            for record_type in layout.record_types
            if record_type.target == target
        ]
        target_records = classified_records.filter(
            is_in("record_type", (record_type.name for record_type in record_types))
        )
        tables[target] = target_records.select(
            *lineage_columns,
            "record_type",
            *to_aliased_columns(**_staging_column_exprs(record_types)),
        )
    return tables | {
        layout.discards: classified_records.filter("record_type IS NULL").select(
            *lineage_columns, "record_text"
        )
    }


def profile_fields(
    staging_tables: Mapping[str, DataFrame], layouts: Iterable[FeedLayout]
) -> DataFrame:
    """Compute record, non-null and distinct counts and min/max values per file, record type and parsed field.

    Values are pre-aggregated within each task, so a constant field does not become a hot key.
    """

    def unpivot_fields(layout: FeedLayout, target: str) -> DataFrame:
        record_types = [
            record_type
            for record_type in layout.record_types
            if record_type.target == target
        ]
        field_structs = (
            ", ".join(
                f"struct({lit(name)} AS name, `{name}` AS value)"
                for name in record_type.fields
            )
            for record_type in record_types
        )
        when_clauses = " ".join(
            f"WHEN {lit(record_type.name)} THEN array({structs})"
            for record_type, structs in zip(record_types, field_structs)
        )
        feed_records = staging_tables[target].filter(f"feed = {lit(layout.name)}")
        return feed_records.selectExpr(
            *_FIELD_KEY[:-1],
            f"inline(CASE record_type {when_clauses} END) AS (field_name, value)",
        )

    metrics = to_aliased_columns(
        record_count="sum(records)",
        filled_count="sum(nvl2(value, records, 0))",
        distinct_count="count(value)",
        least_value="min(value)",
        greatest_value="max(value)",
    )
    field_values = union_all(
        unpivot_fields(layout, target)
        for layout in layouts
        for target in layout.targets
    )
    return (
        field_values.groupBy(*_FIELD_KEY, "value")
        .agg(*to_aliased_columns(records="count(*)"))
        .groupBy(*_FIELD_KEY)
        .agg(*metrics)
    )
