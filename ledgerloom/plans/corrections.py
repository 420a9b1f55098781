"""Repeatable jobs for bulk data corrections."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import Value, to_column_map, lit, to_aliased_columns
from ledgerloom.operators import corrections
from ledgerloom.operators.scale import measure
from ledgerloom.plans.common import SUCCESS, WARNING, JobResult, with_audit_columns
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Append, Merge, Warehouse

CLEARED_DISPUTE = {"dispute_txn_id": None, "clear_disp_cr_flag": "N"}


def apply_guarded_fix(
    warehouse: Warehouse,
    run: Run,
    table_name: str,
    key_column: str,
    selection: DataFrame,
    values: Mapping[str, Value],
    expected_count: int = 1,
) -> JobResult:
    """Set ``values`` on the rows selected by each fix, only if the row count equals ``expected_count``.

    ``selection`` has one row per ``fix`` and ``key_column`` value. All selected rows are backed up
    unchanged to ``<table_name>_backup``, and each fix's count and outcome are logged to ``fix_outcomes``.
    A rejected fix results in a warning. The report contains one row per fix and selected row in its
    final state, with the previous values in ``old_<column>``.
    """
    fixes = measure(
        corrections.validate_fix_counts(selection, key_column, expected_count),
        refused="count_if(NOT applied)",
    )
    selected_keys = fixes.for_join(
        fixes.rows.groupBy(key_column).agg(
            *to_aliased_columns(changes="bool_or(applied)")
        )
    )
    selected_rows = materialize(
        warehouse.table(table_name).join(selected_keys, key_column)
    )
    outcomes = fixes.rows.selectExpr(
        f"{lit(table_name)} AS table_name", "fix", "selected", "applied"
    ).distinct()
    changes = {
        f"{table_name}_backup": Append(
            with_audit_columns(selected_rows.drop("changes"), run)
        ),
        table_name: Merge(
            corrections.set_columns_where(selected_rows.filter("changes"), values).drop(
                "changes"
            ),
            [key_column],
        ),
        "fix_outcomes": Append(with_audit_columns(outcomes, run)),
    }
    counts = warehouse.publish("apply_guarded_fix", changes)
    original_rows = selected_rows.join(fixes.for_join(), key_column).withColumns(
        to_column_map(**{f"old_{name}": name for name in values})
    )
    return JobResult(
        corrections.set_columns_where(original_rows, values, "changes"),
        counts,
        WARNING if fixes.figures["refused"] else SUCCESS,
    )


def clear_credit_disputes(warehouse: Warehouse, run: Run) -> JobResult:
    """Clear the dispute link on card credits that were set to unmatched, one credit per reason."""
    selection = corrections.find_unmatched_credits(
        warehouse.table("card_transactions"), warehouse.find("card_actions")
    )
    return apply_guarded_fix(
        warehouse,
        run,
        "card_transactions",
        "transaction_id",
        selection,
        CLEARED_DISPUTE,
    )


def reassign_journal_ledger(
    warehouse: Warehouse,
    run: Run,
    batch_ids: DataFrame | None = None,
    header_ids: DataFrame | None = None,
    ledger_code: int = 1,
) -> JobResult:
    """Reassign the journal headers in ``batch_ids`` and the lines under ``header_ids`` to a ledger.

    If neither is given, select everything booked to the invalid ledger. Row counts are
    reported but not enforced. The report contains the selected journals.
    """
    journals = warehouse.table("journals")
    if batch_ids is None and header_ids is None:
        batch_ids, header_ids = corrections.find_misbooked_journals(journals)
    empty_df = journals.limit(0)
    reassigned = measure(
        corrections.reassign_ledger(
            journals,
            (empty_df if batch_ids is None else batch_ids).select("batch_id"),
            (empty_df if header_ids is None else header_ids).select("header_id"),
            ledger_code,
        ),
        headers_updated="count_if(header_selected)",
        lines_updated="coalesce(sum(lines_updated), 0)",
    )
    counts = warehouse.publish(
        "reassign_journal_ledger",
        {"journals": Merge(reassigned.rows.select(*journals.columns), ["header_id"])},
    )
    return JobResult(reassigned.rows, {**counts, **reassigned.figures})
