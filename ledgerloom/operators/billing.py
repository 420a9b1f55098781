"""Reconcile billing file control records and convert detail records into ledger lines."""

from pyspark.sql import Column, DataFrame

from ledgerloom.functions.lines import MONEY_TOTAL_TYPE, total
from ledgerloom.functions.sql import to_column_map, first_label, lit, to_aliased_columns
from ledgerloom.functions.text import parse_digits, to_amount, to_short_date
from ledgerloom.operators.derivation import with_charged_year
from ledgerloom.operators.errors import with_file_message
from ledgerloom.operators.lifecycle import (
    BATCH_ERROR,
    FAILED_CODES,
    RETURN_CODE,
    STATUS_SUMS,
    aggregate_lines_by_status,
)
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import (
    MeasuredFrame,
    running_count,
    running_total_by_arrival,
)
from ledgerloom.settings import Run
from ledgerloom.sources.layouts import (
    BILLING_DETAIL,
    HEADER,
    IS_DETAIL,
    IS_HEADER,
    IS_TRAILER,
    TRAILER,
    field,
    fields,
)
from ledgerloom.sources.tables import (
    LINE_COLUMNS,
    POSTING_COLUMNS,
    RESPONSE_COLUMNS,
    with_doc_key,
)

# Sentinel value that feeder systems send for a missing expenditure date.
PLACEHOLDER_DATE = "01001900"
ORPHAN_ERROR = "BAT014"

# Evaluated in order; the file is rejected with the code of the first matching rule.
FILE_RULES = (
    ("BAT005", "headers = 0"),
    ("BAT009", "headers + trailers > 2"),
    ("BAT006", "headers + trailers = 1"),
    ("BAT003", "header_batch <> announced_batch"),
    ("BAT010", "detail_count = 0"),
    ("BAT001", "trailers = 0"),
    ("BAT011", "lines_total = 0"),
    ("BAT001", "lines_total <> detail_count"),
    ("BAT012", "detail_sum <= 0"),
    ("BAT013", "lines_total_amount <= 0"),
    ("BAT002", "lines_total_amount <> detail_sum"),
    ("BAT004", "NOT coalesce(header_batch = batch_number, false)"),
    ("BAT015", "has_placeholder_date"),
)

FILE_SUMMARY_COLUMNS = (
    "file_name",
    "file_error",
    "file_message",
    "total_lines",
    "posted_lines",
    "failed_lines",
    "posted_amount",
    "return_code",
)

_LINE_FIELDS = (
    "accounting_date",
    "tcode",
    "reverse_code",
    "document_ref",
    "document_number",
    "can",
    "object_class",
    "amount",
    "primary_ein",
    "schedule_number",
    "debit_account",
    "task_number",
    "expenditure_item_date",
    "suspense_code",
    "orig_fy",
)
_CONVERSIONS = {
    "amount": to_amount,
    "accounting_date": to_short_date,
    "expenditure_item_date": to_short_date,
}


def trailer_totals(trailer: str) -> tuple[str, str]:
    """Return SQL expressions for a trailer's control count and amount; blank or unparseable values become 0."""
    count = parse_digits(field(TRAILER, "lines_total", trailer), sql_type="BIGINT")
    amount = to_amount(field(TRAILER, "lines_total_amount", trailer), MONEY_TOTAL_TYPE)
    return f"coalesce({count}, 0)", f"coalesce({amount}, 0)"


def validate_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its totals, control record fields, ``error_code`` and ``accepted`` flag.

    A file with no control records is also flagged as ``orphaned``.
    """
    is_placeholder_date = (
        f"{field(BILLING_DETAIL, 'expenditure_item_date')} = {lit(PLACEHOLDER_DATE)}"
    )
    control_record = f"IF({IS_HEADER} OR {IS_TRAILER}, struct(block, ordinal, expected_batch, record_text), NULL)"
    # min/max over strings forces a sort-based aggregation, so pre-aggregate the detail records first.
    totals = (
        records.groupBy("file_name", *to_aliased_columns(control=control_record))
        .agg(
            *to_aliased_columns(
                received_at="max(received_at)",
                details=f"count_if({IS_DETAIL})",
                amount=total(to_amount(field(BILLING_DETAIL, "amount")), IS_DETAIL),
                placeholder=f"bool_or({IS_DETAIL} AND {is_placeholder_date})",
            )
        )
        .selectExpr("*", "control.record_text")
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                received_at="max(received_at)",
                headers=f"count_if({IS_HEADER})",
                trailers=f"count_if({IS_TRAILER})",
                detail_count="sum(details)",
                detail_sum=total("amount"),
                has_placeholder_date="bool_or(placeholder)",
                header=f"min(control) FILTER (WHERE {IS_HEADER})",
                trailer=f"max(record_text) FILTER (WHERE {IS_TRAILER})",
            )
        )
    )
    trailer_count, trailer_amount = trailer_totals("trailer")
    control_columns = to_column_map(
        announced_batch="header.expected_batch",
        header_batch=field(HEADER, "batch_number", "header.record_text"),
        agency_code=field(HEADER, "agency_code", "header.record_text"),
        accounting_point=field(HEADER, "accounting_point", "header.record_text"),
        batch_number=field(TRAILER, "batch_number", "trailer"),
        batch_date=to_short_date(field(TRAILER, "accounting_date", "trailer")),
        lines_total=trailer_count,
        lines_total_amount=trailer_amount,
    )
    return totals.withColumns(control_columns).selectExpr(
        "* EXCEPT (header, trailer, headers, trailers, has_placeholder_date)",
        f"{first_label(*FILE_RULES)} AS error_code",
        "error_code IS NULL AS accepted",
        "headers + trailers AS control_count",
        "control_count = 0 AS orphaned",
    )


def filter_records_by_file(
    records: DataFrame,
    files: MeasuredFrame,
    condition: str = "true",
    how: str = "left_semi",
) -> DataFrame:
    """Return the records of files matching ``condition``, or all other records if ``how`` is ``left_anti``."""
    return files.attach(
        records,
        files.rows.filter(condition).select("file_name"),
        ["file_name"],
        how,
        spread_by="ordinal",
    )


def parse_detail_records(records: DataFrame) -> DataFrame:
    """Parse detail records and add ``doc_key``; unparseable values become null and set ``unreadable``."""
    conversion_exprs = {name: convert(name) for name, convert in _CONVERSIONS.items()}
    has_parse_error = " OR ".join(
        f"{name} IS NOT NULL AND {expr} IS NULL"
        for name, expr in conversion_exprs.items()
    )
    details = records.filter(IS_DETAIL).selectExpr(
        "*", *fields(BILLING_DETAIL, *_LINE_FIELDS)
    )
    return with_doc_key(
        details.withColumns(
            to_column_map(unreadable=has_parse_error, **conversion_exprs)
        )
    )


def _with_id_ranges(files: MeasuredFrame, condition: str, last_id: Column) -> DataFrame:
    """Allocate line ids after ``last_id`` to matching files in arrival order; each range ends at ``last_line_id``."""
    running_totals = running_total_by_arrival(
        files, "lines", "detail_count", condition
    ).withColumn("last_id", last_id)
    return running_totals.withColumns(
        to_column_map(last_line_id="coalesce(last_id, 0) + lines")
    )


def stage_lines(
    records: DataFrame,
    files: MeasuredFrame,
    master: MasterData,
    run: Run,
    ledger_code: int,
    last_id: Column,
    condition: str = "accepted OR orphaned",
) -> DataFrame:
    """Build ledger lines from the detail records of accepted and orphaned files; ``condition`` can select just one kind.

    Lines are staged as new, or as failed if they are orphaned or contain an unparseable value. Ids are assigned
    after ``last_id``, ordered by file arrival and line number. ``files`` is the result of :func:`validate_files`.
    """
    id_ranges = _with_id_ranges(files, condition, last_id).selectExpr(
        "file_name",
        "accepted",
        "coalesce(batch_number, '') AS batch_number",
        "last_line_id",
        "detail_count",
    )
    numbered_records = running_count(records.filter(IS_DETAIL), "line_number")
    details = parse_detail_records(
        files.attach(
            numbered_records, id_ranges, ["file_name"], spread_by="line_number"
        )
    )
    error_code = first_label(
        (ORPHAN_ERROR, "NOT accepted"), ("BAD_VALUE", "unreadable")
    )
    return with_charged_year(details, master).selectExpr(
        """* EXCEPT (received_at, expected_batch, block, ordinal, record_text, detail_count,
            debit_account, orig_fy, unreadable, is_royalty)""",
        "last_line_id - detail_count + line_number AS line_id",
        f"{lit(run.request_id)}L AS request_id",
        f"{lit(ledger_code)} AS ledger_code",
        f"{lit(run.as_of)} AS created_at",
        "debit_account AS gl_code",
        f"nvl2({error_code}, 'E', 'N') AS record_status",
        f"nvl2({error_code}, array({error_code}), NULL) AS error_codes",
        *(
            f"CAST(NULL AS {LINE_COLUMNS[name]}) AS {name}"
            for name in (*RESPONSE_COLUMNS, *POSTING_COLUMNS)
        ),
    )


def batch_rows(files: DataFrame, run: Run) -> DataFrame:
    """Return one batch row per accepted file with the trailer's date and totals, the header's origin and the status."""
    return files.filter("accepted").selectExpr(
        "file_name",
        "batch_number",
        f"{lit(run.request_id)}L AS request_id",
        "agency_code",
        "accounting_point",
        "lines_total",
        "lines_total_amount",
        "batch_date AS accounting_date",
        "batch_status",
        f"{BATCH_ERROR} AS error_code",
        "message",
    )


def build_new_batch_rows(files: DataFrame, run: Run) -> DataFrame:
    """Build batch rows with status N for newly staged files."""
    return batch_rows(
        files.withColumns(
            to_column_map(batch_status="'N'", message="CAST(NULL AS STRING)")
        ),
        run,
    )


def get_orphan_details(records: DataFrame, files: MeasuredFrame) -> DataFrame:
    """Return the detail records of files with no control records, with their position in the file as ``record_no``."""
    orphan_records = filter_records_by_file(records, files, "orphaned")
    return parse_detail_records(running_count(orphan_records, "record_no")).withColumns(
        to_column_map(record_status="'E'", error_code=lit(ORPHAN_ERROR))
    )


def summarize_files(
    files: DataFrame, lines: DataFrame, master: MasterData
) -> DataFrame:
    """Add ``FILE_SUMMARY_COLUMNS``, ``batch_status`` and ``message`` to every file, including rejected files."""
    aggregates = {
        **STATUS_SUMS,
        "unprocessed_lines": "sum(lines) FILTER (WHERE record_status = 'U')",
        "stopped_lines": "sum(lines) FILTER (WHERE outcome <> 'READY')",
        "posted_amount": total("signed", "record_status = 'P'"),
    }
    status = first_label(
        ("U", "stopped_lines > 0"), ("P", "posted_lines = total_lines"), otherwise="E"
    )
    message = (
        f"nullif(concat_ws('; ', {FAILED_CODES}, max(nullif(outcome, 'READY'))), '')"
    )
    file_totals = (
        aggregate_lines_by_status(lines, "file_name", "outcome")
        .groupBy("file_name")
        .agg(*to_aliased_columns(**aggregates, message=message))
    )
    files_with_totals = files.join(file_totals, "file_name", "left")
    return (
        with_file_message(files_with_totals, master)
        .withColumns(
            to_column_map(
                file_error="error_code",
                **{name: f"coalesce({name}, 0)" for name in aggregates},
            )
        )
        .withColumns(to_column_map(return_code=RETURN_CODE, batch_status=status))
    )
