"""Reconciliation and validation of payroll ledger files before processing."""

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import total
from ledgerloom.functions.sql import to_column_map, first_label, to_aliased_columns
from ledgerloom.functions.text import to_amount
from ledgerloom.operators.billing import trailer_totals
from ledgerloom.operators.line_checks import MISSING, check_object_class, check_project
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import running_count
from ledgerloom.sources.layouts import (
    HEADER,
    IS_DETAIL,
    IS_HEADER,
    IS_TRAILER,
    PAYROLL_DETAIL,
    field,
    fields,
)


def reconcile_sections(records: DataFrame) -> DataFrame:
    """Split each file at its headers and reconcile each section against its last trailer's control totals."""
    parsed_records = records.filter(
        f"{IS_HEADER} OR {IS_DETAIL} OR {IS_TRAILER}"
    ).selectExpr(
        "file_name",
        "block",
        "ordinal",
        f"{IS_HEADER} AS is_header",
        f"{IS_DETAIL} AS is_detail",
        f"IF({IS_HEADER}, {field(HEADER, 'batch_number')}, NULL) AS batch_number",
        f"IF({IS_DETAIL}, {to_amount(field(PAYROLL_DETAIL, 'amount'))}, NULL) AS amount",
        f"IF({IS_TRAILER}, struct(block, ordinal, record_text), NULL) AS trailer",
    )
    trailer_count, trailer_amount = trailer_totals("trailer.record_text")
    status_expr = first_label(
        ("NO_HEADER", "section_no = 0"),
        ("NO_TRAILER", "trailers = 0"),
        ("EXTRA_TRAILER", "trailers > 1"),
        ("COUNT", "trailer_count <> detail_count"),
        ("AMOUNT", "trailer_amount <> detail_sum"),
        otherwise="OK",
    )
    return (
        running_count(parsed_records, "section_no", where="is_header")
        .groupBy("file_name", "section_no")
        .agg(
            *to_aliased_columns(
                batch_number="max(batch_number)",
                detail_count="count_if(is_detail)",
                detail_sum=total("amount"),
                trailers="count(trailer)",
                trailer="max(trailer)",
            )
        )
        .selectExpr(
            "* EXCEPT (trailers, trailer)",
            f"IF(trailers > 0, {trailer_count}, NULL) AS trailer_count",
            f"IF(trailers > 0, {trailer_amount}, NULL) AS trailer_amount",
            f"{status_expr} AS verdict",
        )
    )


def validate_charges(records: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate charges by account code, fiscal year and object class, and validate them against master data."""
    group_keys = ("can", "can_fy", "object_class")
    charges = (
        records.filter(IS_DETAIL)
        .selectExpr(
            "file_name", *fields(PAYROLL_DETAIL, *group_keys, "reverse_code", "amount")
        )
        .withColumns(to_column_map(amount=to_amount("amount")))
        .groupBy(*group_keys)
        .agg(
            *to_aliased_columns(
                line_count="count(*)",
                file_count="count(DISTINCT file_name)",
                net_amount=total(),
            )
        )
    )
    return check_object_class(check_project(charges, master), master).selectExpr(
        *charges.columns,
        f"coalesce({MISSING['can']}, project_error) AS can_error",
        f"coalesce({MISSING['object_class']}, class_error) AS class_error",
    )
