"""Fixed-width record layouts, mapping each field to its 1-based, inclusive start and end positions.

Fields may overlap. In payroll and billing files the first character determines the layout.

The loaders also accept layouts as a table matching ``LAYOUT_SCHEMA``, with one row per field:

* ``feed`` and ``record_type`` identify the field's record type, and ``target`` names its staging table;
* a record gets the type with the longest ``marker`` that matches at ``marker_at`` (default 1).
  A type without a marker is the fallback for unmatched records;
* a field spans ``first_position`` to ``last_position``, or is a ``constant``;
* ``skipped_records`` is the number of leading records to skip in each of the feed's files.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Layout = Mapping[str, tuple[int, int]]

LAYOUT_SCHEMA = """feed STRING, record_type STRING, target STRING, marker STRING, marker_at INT, field_name STRING,
    first_position INT, last_position INT, constant STRING, skipped_records INT"""
MAX_LAYOUT_ROWS = 100_000

# Columns that the loader adds to every staged row or uses internally.
_RESERVED_COLUMNS = "feed file_name record_no record_type record_text request_id created_by created_at".split()
_FEED_NAME_PATTERN = re.compile("[A-Z][A-Z0-9_]*")
_FIELD_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
_TARGET_NAME_PATTERN = re.compile(
    "[a-z][a-z0-9_]*(?<!_files)(?<!_objects)(?<!_discards)(?<!load_log)"
)

IS_HEADER = "startswith(record_text, '1')"
IS_DETAIL = "startswith(record_text, '2')"
IS_TRAILER = "startswith(record_text, '4')"

FILE_HEADER: Layout = {
    "agency_code": (2, 2),
    "payroll_category": (3, 5),
    "pay_period": (6, 7),
    "payroll_type": (8, 8),
    "pay_period_end_date": (9, 16),
    "file_identifier": (17, 20),
    "record_length": (21, 24),
    "control_number": (25, 30),
}

HEADER: Layout = {
    "accounting_date": (7, 14),
    "batch_number": (15, 16),
    "control_number": (17, 22),
    "agency_code": (42, 42),
    "accounting_point": (43, 44),
}

PAYROLL_DETAIL: Layout = {
    "accounting_date": (2, 9),
    "tcode": (10, 12),
    "reverse_code": (13, 13),
    "modifier_code": (14, 14),
    "document_ref": (15, 17),
    "document_number": (18, 37),
    "oth_document_ref": (38, 40),
    "oth_document_number": (41, 60),
    "geo_code": (61, 61),
    "can_fy": (62, 65),
    "agency_code": (66, 66),
    "can": (66, 72),
    "accounting_point": (67, 68),
    "object_class": (75, 79),
    "amount": (80, 94),
    "primary_ein": (95, 106),
    "secondary_ein": (107, 118),
    "control_number": (119, 124),
    "schedule_number": (119, 124),
    "debit_account": (132, 135),
    "credit_account": (136, 139),
    "permanent_code": (140, 140),
    "fund_code": (141, 141),
    "sub_account_code": (142, 142),
    "law_code": (143, 143),
    "award_begin_date": (144, 151),
    "award_end_date": (152, 159),
    "reserved_code": (160, 160),
    "reserved_future": (161, 161),
}

# Billing detail records omit the fiscal year charged; it is derived from the task.
BILLING_DETAIL: Layout = {
    **{name: span for name, span in PAYROLL_DETAIL.items() if name != "can_fy"},
    "task_number": (162, 171),
    "expenditure_item_date": (172, 179),
    "suspense_code": (180, 180),
    "orig_fy": (181, 181),
}

TRAILER: Layout = {
    "accounting_date": (7, 14),
    "batch_number": (15, 16),
    "lines_total": (17, 24),
    "agency_code": (42, 42),
    "accounting_point": (43, 44),
    "lines_total_amount": (54, 70),
}

BANK_RECORD: Layout = {
    "tax_id": (10, 18),
    "pay_date": (27, 32),
    "payee_name": (58, 75),
    "routing_number": (1323, 1331),
    "account_number": (1332, 1348),
    "account_type": (1349, 1349),
}


class RecordType(NamedTuple):
    name: str
    target: str
    fields: Layout
    marker: str = ""
    marker_at: int = 1
    constants: Mapping[str, str] = {}


class FeedLayout(NamedTuple):
    name: str
    record_types: Sequence[RecordType]
    skipped_records: int = 0

    @property
    def targets(self) -> list[str]:
        return list(
            dict.fromkeys(record_type.target for record_type in self.record_types)
        )

    @property
    def discards(self) -> str:
        return f"{self.name.lower()}_discards"


def _build_ledger_feed_layout(
    name: str, layouts_by_marker: Mapping[str, tuple[str, Layout]]
) -> FeedLayout:
    record_types = (
        RecordType(
            marker,
            f"{name.lower()}_{table}",
            spans,
            marker,
            constants={"record_status": "N"},
        )
        for marker, (table, spans) in sorted(
            {
                "1": ("controls", HEADER),
                "4": ("controls", TRAILER),
                **layouts_by_marker,
            }.items()
        )
    )
    return FeedLayout(name, list(record_types))


STANDARD_FEEDS = {
    "BANK": FeedLayout(
        "BANK", [RecordType("BANK", "bank_records", BANK_RECORD)], skipped_records=1
    ),
    "BILLING": _build_ledger_feed_layout("BILLING", {"2": ("details", BILLING_DETAIL)}),
    "PAYROLL": _build_ledger_feed_layout(
        "PAYROLL", {"0": ("headers", FILE_HEADER), "2": ("details", PAYROLL_DETAIL)}
    ),
}


def build_layout_table(
    spark: SparkSession, feeds: Mapping[str, FeedLayout] = STANDARD_FEEDS
) -> DataFrame:
    """Convert feed layouts (the standard ones by default) to a table that can be extended with custom rows."""
    rows = []
    for feed in feeds.values():
        for record_type in feed.record_types:
            settings = {
                "marker": record_type.marker,
                "marker_at": record_type.marker_at,
                "skipped_records": feed.skipped_records,
            }
            base_row = {
                "feed": feed.name,
                "record_type": record_type.name,
                "target": record_type.target,
                **settings,
            }
            for name, (start, end) in record_type.fields.items():
                rows.append(
                    {
                        **base_row,
                        "field_name": name,
                        "first_position": start,
                        "last_position": end,
                    }
                )
            rows += [
                {**base_row, "field_name": name, "constant": value}
                for name, value in record_type.constants.items()
            ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(LAYOUT_SCHEMA)))
    )


def _get_consistent_setting(
    rows: Iterable[Row], column: str, default: Any, error_prefix: str
) -> Any:
    """Return the column's single distinct non-null value, or ``default`` if there is none. Raise on conflicts."""
    values = {row[column] for row in rows} - {None}
    if len(values) > 1:
        raise ValueError(f"{error_prefix} has more than one {column}: {sorted(values)}")
    return values.pop() if values else default


def _parse_record_type(feed: str, name: str, rows: list[Row]) -> RecordType:
    error_prefix = f"Record type {name} of {feed}"
    spans = {}
    constants = {}
    for row in sorted(
        rows, key=lambda row: (row.first_position or 0, row.field_name or "")
    ):
        span = row.first_position, row.last_position
        if not _FIELD_NAME_PATTERN.fullmatch(
            row.field_name or ""
        ) or row.field_name in (*_RESERVED_COLUMNS, *spans, *constants):
            raise ValueError(
                f"{error_prefix} cannot have a field named {row.field_name!r}, or has it twice"
            )
        if row.constant is not None and span == (None, None):
            constants[row.field_name] = row.constant
        elif row.constant is None and None not in span and 1 <= span[0] <= span[1]:
            spans[row.field_name] = span
        else:
            raise ValueError(
                f"{error_prefix} needs either a constant or a range of positions for {row.field_name}"
            )
    target, marker, marker_at = (
        _get_consistent_setting(rows, *setting, error_prefix)
        for setting in (("target", ""), ("marker", ""), ("marker_at", 1))
    )
    if (
        not name
        or not spans
        or marker_at < 1
        or not _TARGET_NAME_PATTERN.fullmatch(target)
    ):
        raise ValueError(
            f"{error_prefix} needs a name, a sliced field, a marker position from 1 and its own staging table"
        )
    return RecordType(name, target, spans, marker, marker_at, constants)


def read_layouts(layout_df: DataFrame) -> dict[str, FeedLayout]:
    """Parse a layout table by feed. Optional columns may be omitted; invalid or ambiguous layouts raise an error."""
    schema = StructType.fromDDL(LAYOUT_SCHEMA)
    cast_exprs = (
        f"CAST({c.name if c.name in layout_df.columns else 'NULL'} AS {c.dataType.simpleString()})"
        for c in schema
    )
    rows = (
        layout_df.selectExpr(*cast_exprs).toDF(*schema.names).take(MAX_LAYOUT_ROWS + 1)
    )
    if len(rows) > MAX_LAYOUT_ROWS:
        raise ValueError(f"A layout table has at most {MAX_LAYOUT_ROWS} rows")
    rows_by_feed: dict[str, dict[str, list[Row]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for row in set(rows):
        rows_by_feed[row.feed or ""][row.record_type or ""].append(row)
    feeds = {}
    for feed, rows_by_type in sorted(rows_by_feed.items()):
        record_types = [
            _parse_record_type(feed, name, type_rows)
            for name, type_rows in sorted(rows_by_type.items())
        ]
        if not _FEED_NAME_PATTERN.fullmatch(feed) or len(
            {(t.marker, t.marker and t.marker_at) for t in record_types}
        ) < len(record_types):
            raise ValueError(
                f"Feed {feed!r} needs a name in capitals, and a different marker for each record type"
            )
        skipped_records = _get_consistent_setting(
            (row for type_rows in rows_by_type.values() for row in type_rows),
            "skipped_records",
            0,
            f"Feed {feed}",
        )
        feeds[feed] = FeedLayout(feed, record_types, skipped_records)
    return feeds


def field(layout: Layout, name: str, record_expr: str = "record_text") -> str:
    """Return a SQL expression that extracts and trims a fixed-width field, yielding null if it is blank."""
    start, end = layout[name]
    return f"nullif(trim(substr({record_expr}, {start}, {end - start + 1})), '')"


def fields(layout: Layout, *names: str) -> list[str]:
    """Return select expressions for the named fields, or for all fields if none are given."""
    return [f"{field(layout, name)} AS {name}" for name in names or layout]
