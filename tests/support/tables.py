"""Builders for small test tables and input files. All names, numbers and accounts are synthetic."""

import os
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources import layouts
from ledgerloom.sources.tables import POSTING_COLUMNS, SCHEMAS

CAN = "A100001"
OTHER_CAN = "B200002"
CLASS_A, CLASS_B = "6110A", "6220B"
RECEIVED_AT = datetime(2025, 3, 10, 6)


def make_lookup(lookup_type, code, *attributes, **columns):
    attribute_columns = {
        f"attribute{n}": value for n, value in enumerate(attributes, 1)
    }
    return {
        "lookup_type": lookup_type,
        "lookup_code": code,
        "enabled_flag": "Y",
        **attribute_columns,
        **columns,
    }


def period(year, month, status):
    start_date = date(year, month, 1)
    next_month_start = date(year + month // 12, month % 12 + 1, 1)
    end_date = date.fromordinal(next_month_start.toordinal() - 1)
    return make_lookup(
        "PERIOD",
        f"{year}-{month:02}",
        str(year + (month >= 10)),
        status,
        "N",
        start_date=start_date,
        end_date=end_date,
    )


def make_project(can, fund="40000120240ABC", **columns):
    return {
        "can": can,
        "project_number": f"P-{can}",
        "account_string": ".".join(
            [
                fund,
                "YYYY",
                "S3",
                "ORG1",
                "",
                "S6",
                "S7",
                "S8",
                "S9",
                "OC",
                "GL",
                "S12",
                "",
                "S14",
            ]
        ),
        "project_status": "APPROVED",
        "template_flag": "N",
        "org_code": 7,
        "tasks": [
            {"task_number": "2024-01", "start_date": date(2020, 1, 1)},
            {"task_number": "2025-01", "start_date": date(2020, 1, 1)},
        ],
        **columns,
    }


PROJECTS = [make_project(CAN), make_project(OTHER_CAN)]
LOOKUPS = [
    *(make_lookup("TCODE", code, "N") for code in ("050", "132", "133", "221", "310")),
    make_lookup("TCODE", "181", "Y", attribute5="050"),
    make_lookup("TCODE", "191", "Y", attribute5="050"),
    make_lookup("TCODE", "220", "N", attribute6="241"),
    make_lookup("TCODE", "232", "Y", attribute5="132", attribute6="241"),
    make_lookup("TCODE", "241", "N", attribute6="241"),
    make_lookup("FUNDS_CHECK_TCODE", "191"),
    make_lookup("TCODE_RULE", "RULE1", "K100", "050", "DIRECT"),
    *(
        make_lookup("SETUP", code, meaning="set")
        for code in ("INITIAL_ACCOUNT", "JOURNAL_SOURCE", "JOURNAL_CATEGORY")
    ),
    make_lookup("BATCH", "A4", None, "SERVICE", "EV_A4", meaning="Test feeder"),
    *(
        make_lookup("EXPENDITURE_TYPE", f"{code} supplies")
        for code in (CLASS_A, CLASS_B)
    ),
    *(
        make_lookup("FUND", f"400001{year}0ABC", None, "DIRECT")
        for year in (2024, 2025)
    ),
    period(2024, 9, "C"),
    period(2025, 2, "C"),
    period(2025, 3, "O"),
    period(2025, 4, "F"),
    make_lookup(
        "MESSAGE",
        "BAT002",
        "File",
        description="Amounts disagree in &FILE_NAME of &BATCH_NUMBER",
    ),
    make_lookup("MESSAGE", "TXN015", "Line", description="&DOCUMENT is overdrawn"),
    make_lookup("CARD", "CARD-1", "PRG1", meaning="Holder One"),
    make_lookup("CARD", "CARD-2", "PRG2", meaning="Holder Two"),
    make_lookup("CARD_LABEL", "%PO%is not yet approved%", meaning="Order unapproved"),
    make_lookup("CARD_LABEL", "%Request%awaits sign-off%", meaning="Request unsigned"),
    make_lookup("CARD_WAIVER", "Request%awaits sign-off%"),
]


def make_line(tcode, amount, **columns):
    """Build a new interface line that passes every master-data check."""
    year = columns.get("can_fy") or 2025
    return {
        "tier": "INTERFACE",
        "file_name": "waiting.dat",
        "batch_number": "A4",
        "request_id": 1,
        "ledger_code": 1,
        "created_at": RECEIVED_AT,
        "record_status": "N",
        "accounting_date": date(2025, 3, 3),
        "tcode": tcode,
        "reverse_code": "1",
        "document_ref": "410",
        "document_number": "DOC1",
        "can": CAN,
        "task_number": f"{year}-01",
        "can_fy": year,
        "object_class": CLASS_A,
        "amount": None if amount is None else Decimal(amount),
        "expenditure_item_date": date(2025, 3, 1),
        "gl_code": "7101",
        "funds_verdict": "PASS",
        "event_result": "SUCCESS",
        **columns,
    }


def posted(tcode, amount, **columns):
    """Build a posted line in the archive tier."""
    return make_line(
        tcode,
        amount,
        **{
            "tier": "ARCHIVE",
            "record_status": "P",
            "file_name": "history.dat",
            **columns,
        },
    )


def make_record(kind, layout, **fields):
    """Build a fixed-width record, padding or truncating each field to fit the layout."""
    chars = [kind] + [" "] * (max(end for _, end in layout.values()) - 1)
    for name, value in fields.items():
        start, end = layout[name]
        chars[start - 1 : end] = ("" if value is None else str(value)).ljust(
            end - start + 1
        )[: end - start + 1]
    return "".join(chars)


def make_detail(tcode, amount, **fields):
    """Build a billing detail record that passes every master-data check."""
    defaults = {
        "accounting_date": "030325",
        "reverse_code": "1",
        "document_ref": "410",
        "document_number": "DOC1",
        "can": CAN,
        "object_class": CLASS_A,
        "task_number": "2025-01",
        "expenditure_item_date": "030125",
    }
    return make_record(
        "2",
        layouts.BILLING_DETAIL,
        **{**defaults, "tcode": tcode, "amount": amount, **fields},
    )


def make_header(feeder="A4"):
    return make_record(
        "1", layouts.HEADER, batch_number=feeder, agency_code="V", accounting_point="34"
    )


def make_trailer(count, amount, feeder="A4"):
    return make_record(
        "4",
        layouts.TRAILER,
        batch_number=feeder,
        lines_total=count,
        lines_total_amount=amount,
    )


def make_billing_file(*details, feeder="A4"):
    """Build the records of a billing file whose control totals match its detail records."""
    amounts = (record[79:94].strip() for record in details)
    total = sum(
        Decimal(amount)
        for amount in amounts
        if amount.lstrip("-").replace(".", "", 1).isdigit()
    )
    return [make_header(feeder), *details, make_trailer(len(details), total, feeder)]


def make_deposit(tax_id, pay_date, account, name="PAYEE"):
    """Build a direct-deposit record."""
    return make_record(
        " ",
        layouts.BANK_RECORD,
        tax_id=tax_id,
        pay_date=pay_date,
        payee_name=name,
        routing_number="000000001",
        account_number=account,
        account_type="C",
    )


def make_inbound_records(files, feed="BILLING"):
    """Build ``inbound_records`` rows from a mapping of file name to records, with files received an hour apart."""
    return [
        {
            "feed": feed,
            "file_name": name,
            "received_at": datetime.fromtimestamp(
                1_741_000_000 + 3600 * n, UTC
            ).replace(tzinfo=None),
            "record_text": record,
        }
        for n, (name, records) in enumerate(files.items())
        for record in records
    ]


def write_inbox_file(directory, name, records, received_at=RECEIVED_AT):
    """Write a text file to an inbox directory and set its modification time to ``received_at``."""
    path = Path(directory) / name
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{record}\n" for record in records), encoding="utf-8")
    timestamp = received_at.replace(tzinfo=UTC).timestamp()
    os.utime(path, (timestamp, timestamp))


@cache
def _arrow_schema(name):
    """Return the Arrow schema of a table's initial data, excluding the columns added by posting."""
    excluded = POSTING_COLUMNS if name == "ledger_lines" else ()
    return pa.schema(
        field
        for field in to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        if field.name not in excluded
    )


def write_table(path, name, rows):
    """Write dict rows to Parquet, generating sequential IDs where the first column or a task ID is missing."""
    schema = _arrow_schema(name)
    rows = [{schema.names[0]: n, **row} for n, row in enumerate(rows, 1)]
    if name == "projects":
        for row in rows:
            row["tasks"] = row.get("tasks") and [
                {"task_id": 100 * row["project_id"] + n, **task}
                for n, task in enumerate(row["tasks"])
            ]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory, **rows):
    rows_by_table = {"lookups": LOOKUPS, "projects": PROJECTS, **rows}
    for name in SCHEMAS:
        write_table(
            Path(directory) / f"{name}.parquet", name, rows_by_table.get(name, [])
        )
    return str(directory)


def connect_duckdb(directory):
    """Return a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(directory) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_sorted(df, *columns):
    """Collect rows as tuples, or as scalars if one column is given, sorted with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        (row[0] if len(columns) == 1 else tuple(row) for row in rows), key=_row_sort_key
    )


def _row_sort_key(row):
    return [
        (value is not None, value if value is not None else 0)
        for value in (row if isinstance(row, tuple) else (row,))
    ]


def assert_same_rows(df, expected):
    actual_counts = Counter(map(tuple, df.collect()))
    expected_counts = Counter(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def assert_matches_sql(df, sql, directory):
    expected = connect_duckdb(directory).sql(sql)
    assert df.columns == expected.columns
    rows = expected.fetchall()
    assert rows, "the tables do not exercise this query"
    assert_same_rows(df, rows)
