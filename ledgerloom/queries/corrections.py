"""Queries that show what the bulk corrections change."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import corrections
from ledgerloom.queries.snapshot import RUN, create_temp_warehouse


def apply_guarded_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dispute-link fix for an unmatched card credit, and whether it passed the row-count guard."""
    return corrections.clear_credit_disputes(
        create_temp_warehouse(spark, folder), RUN
    ).report.selectExpr(
        "fix AS action_reason",
        "transaction_id",
        "selected",
        "applied",
        "old_dispute_txn_id",
        "old_clear_disp_cr_flag AS old_clear_flag",
        "dispute_txn_id",
        "clear_disp_cr_flag",
    )


def reassign_journal_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journals whose header or lines are reassigned from the invalid ledger."""
    return corrections.reassign_journal_ledger(
        create_temp_warehouse(spark, folder), RUN
    ).report.select(
        "header_id",
        "batch_id",
        "header_selected",
        "old_ledger_code",
        "ledger_code",
        "lines_updated",
        "lines_changed",
    )
