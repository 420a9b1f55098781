"""Queries on purchase-card exceptions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import to_column_map, list_size
from ledgerloom.operators import card_orders, cards
from ledgerloom.operators.scale import measure
from ledgerloom.plans import cards as jobs
from ledgerloom.queries.snapshot import (
    RUN,
    STATEMENT_PERIOD,
    Snapshot,
    create_temp_warehouse,
)
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming import card_exceptions


def classify_card_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the card program's unprocessed requests and their labels, as written to the tracking table."""
    return jobs.track_card_exceptions(create_temp_warehouse(spark, folder), RUN).report


def waive_card_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the waiver job and return the resulting state of each transaction that had a waivable request."""
    waived = jobs.waive_card_exceptions(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return waived.selectExpr(
        "transaction_id",
        "waived_requests",
        "remaining_requests",
        "recon_lines_deleted",
        "was_reset",
        *cards.UNMATCHED_VALUES
    )


def find_replacement_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest purchase order for each transaction blocked by a missing or unapproved order."""
    snapshot = Snapshot(spark, folder)
    return card_orders.find_replacement_orders(
        snapshot.table("card_changes"),
        snapshot.table("card_transactions"),
        snapshot.table("purchase_orders"),
        snapshot.master,
    )


def relink_card_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions relinked to a replacement order (resolution step 1)."""
    transactions = Snapshot(spark, folder).table("card_transactions")
    replacements = measure(find_replacement_orders(spark, folder))
    relinked = card_orders.relink_orders(
        transactions, replacements, RUN.codes.card_program
    )
    return relinked.filter("relinked_by IS NOT NULL").select(
        "transaction_id", "relinked_by", "req_num", "po_num"
    )


def unmatch_card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions whose reconciliation lines are deleted, and whether each is reset (resolution step 2)."""
    transactions = Snapshot(spark, folder).table("card_transactions")
    replacements = measure(find_replacement_orders(spark, folder))
    with_line_counts = transactions.withColumns(
        to_column_map(recon_lines_deleted=list_size("recon_lines"))
    )
    unmatched = card_orders.unmatch_transactions(
        card_orders.relink_orders(
            with_line_counts, replacements, RUN.codes.card_program
        ),
        replacements,
    )
    return unmatched.filter("unreconciled").selectExpr(
        "transaction_id", "unmatched_by IS NOT NULL AS was_reset", "recon_lines_deleted"
    )


def settle_card_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the change requests and return the remaining rows (resolution step 3)."""
    replacements = measure(find_replacement_orders(spark, folder))
    return card_orders.resolve_change_requests(
        Snapshot(spark, folder).table("card_changes"), replacements
    )


def resolve_unapproved_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the replacement orders and return the relinked or unmatched transactions."""
    resolved = jobs.resolve_unapproved_orders(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return resolved.select(
        "transaction_id",
        "relinked_by",
        "unmatched_by",
        "req_num",
        "po_num",
        "txn_status",
    )


def age_card_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each card's backlog of transactions with unprocessed change requests."""
    snapshot = Snapshot(spark, folder)
    return cards.summarize_exception_aging(
        snapshot.table("card_changes"),
        snapshot.table("card_transactions"),
        snapshot.master,
    )


def stream_card_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all change requests and return the counts of unprocessed requests by day and label."""
    warehouse = create_temp_warehouse(spark, folder)
    card_exceptions.stream_card_exceptions(
        warehouse, RUN, stream_table(spark, folder, "card_changes")
    ).awaitTermination()
    return warehouse.table("card_exception_counts")


def close_card_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's statement after the month-end run, and whether it can be closed."""
    return jobs.close_card_period(
        create_temp_warehouse(spark, folder), RUN, STATEMENT_PERIOD
    ).report


def preview_card_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's statement before the month-end run, and whether it can already be closed."""
    return jobs.report_card_statements(
        create_temp_warehouse(spark, folder), RUN, STATEMENT_PERIOD
    ).report
