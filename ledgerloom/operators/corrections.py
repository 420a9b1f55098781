"""Bulk corrections that would otherwise be one-off scripts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    Value,
    to_column_map,
    list_size,
    lit,
    to_aliased_columns,
)
from ledgerloom.operators.scale import null_safe_join

UNMATCH_REASON = "Set to Unmatched"
INVALID_LEDGER = -1


def validate_fix_counts(
    selection: DataFrame, key: str, expected_count: int
) -> DataFrame:
    """Return each ``fix`` and key with the fix's ``selected`` row count; ``applied`` is true if the count is as expected."""
    counts = selection.groupBy("fix").agg(
        *to_aliased_columns(
            selected="count(*)", applied=f"count(*) = {lit(expected_count)}"
        )
    )
    return null_safe_join(selection.select("fix", key), counts, ["fix"])


def set_columns_where(
    df: DataFrame, values: Mapping[str, Value], condition: str = "true"
) -> DataFrame:
    """Set columns to literal values on rows matching ``condition``."""
    return df.withColumns(
        to_column_map(
            **{
                name: f"IF({condition}, {lit(value)}, {name})"
                for name, value in values.items()
            }
        )
    )


def find_unmatched_credits(
    transactions: DataFrame, logged_actions: DataFrame | None = None
) -> DataFrame:
    """One ``fix`` per reason for which card credits were set to unmatched, with those credits.

    The reasons are those in the credit's own ``actions`` and those in the log of later jobs.
    """
    credits = transactions.filter("transaction_type = 'CREDIT'")
    reasons = credits.selectExpr(
        "transaction_id",
        "explode(array_distinct(actions.action_reason)) AS action_reason",
    )
    if logged_actions is not None:
        logged_reasons = logged_actions.select(*reasons.columns).join(
            credits, "transaction_id", "left_semi"
        )
        reasons = reasons.unionByName(logged_reasons).distinct()
    return reasons.filter(
        f"startswith(action_reason, {lit(UNMATCH_REASON)})"
    ).withColumnRenamed("action_reason", "fix")


def find_misbooked_journals(
    journals: DataFrame, ledger_code: int = INVALID_LEDGER
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of batches with a header in the given ledger, and of headers with a line in it."""
    return (
        journals.filter(f"ledger_code = {lit(ledger_code)}").select("batch_id"),
        journals.filter(
            f"array_contains(journal_lines.ledger_code, {lit(ledger_code)})"
        ).select("header_id"),
    )


def reassign_ledger(
    journals: DataFrame, batch_ids: DataFrame, header_ids: DataFrame, ledger_code: int
) -> DataFrame:
    """Set ``ledger_code`` on the headers of ``batch_ids`` and the lines of ``header_ids``; return the affected journals."""
    target_ledger = lit(ledger_code)
    batches = batch_ids.distinct().selectExpr("batch_id", "true AS header_selected")
    headers = header_ids.distinct().selectExpr("header_id", "true AS lines_selected")
    flagged = null_safe_join(journals, batches, ["batch_id"], "left").join(
        headers, "header_id", "left"
    )
    reassigned_lines = f"transform(journal_lines, l -> struct(l.line_number, {target_ledger} AS ledger_code, l.gl_code, l.amount))"
    return flagged.filter("header_selected OR lines_selected").withColumns(
        to_column_map(
            header_selected="header_selected IS NOT NULL",
            old_ledger_code="ledger_code",
            ledger_code=f"IF(header_selected, {target_ledger}, ledger_code)",
            lines_updated=f"IF(lines_selected, {list_size('journal_lines')}, 0)",
            lines_changed=f"IF(lines_selected, {list_size(f'array_remove(journal_lines.ledger_code, {target_ledger})')}, 0)",
            journal_lines=f"IF(lines_selected, {reassigned_lines}, journal_lines)",
        )
    )
