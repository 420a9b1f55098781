"""Queries on ledger balances. In each single check, all lines count as they are stored."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import balances, ledger_reports, replay, suspense
from ledgerloom.queries.snapshot import (
    ERROR_CODES_EXPR,
    RUN,
    Snapshot,
    create_temp_warehouse,
)
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming import balances as balance_stream


def _run_balance_rule(
    spark: SparkSession, folder: str, rule: str, *columns: str
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    return balances.check_balance_rule(
        snapshot.new_lines, snapshot.history, snapshot.master, rule
    ).selectExpr("line_id", *columns, "error_code")


def ledger_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return signed balances per document, year, account code, class, feeder and transaction code."""
    return balances.compute_ledger_balances(Snapshot(spark, folder).ledger)


def check_obligation_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each new payment has an obligation in the charged year or the expenditure year."""
    return _run_balance_rule(
        spark,
        folder,
        "obligation_exists",
        "new_fy",
        "obligations > 0 AS has_obligation",
    )


def check_obligation_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each new payment exceeds its obligation balance."""
    return _run_balance_rule(spark, folder, "obligation_balance", "obligated", "paid")


def check_receivable_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each new balance-checked line overdraws the balance of its paired transaction code."""
    return _run_balance_rule(
        spark, folder, "receivable_balance", "paired_tcode", "provided", "drawn"
    )


def check_suspense_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the cash feeder's new suspense entries net to zero."""
    return _run_balance_rule(spark, folder, "suspense_netting", "drawn AS net")


def check_reversal_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each new reversal exceeds the available balance."""
    return _run_balance_rule(spark, folder, "reversal_amount", "booked", "used")


def check_deobligation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each new de-obligation exceeds the unpaid balance."""
    return _run_balance_rule(spark, folder, "deobligation", "obligated", "paid")


def check_receivable_reversal(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each new receivable reversal exceeds the billed amount."""
    return _run_balance_rule(spark, folder, "receivable_reversal", "billed")


def replay_line_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact errors for each new line, excluding lines from the balances as soon as they fail."""
    snapshot = Snapshot(spark, folder)
    return replay.replay_line_checks(
        snapshot.new_lines, snapshot.history, snapshot.master
    ).selectExpr("line_id", "record_status", ERROR_CODES_EXPR)


def report_open_obligations(spark: SparkSession, folder: str) -> DataFrame:
    """Return posted obligations with a nonzero balance and the time since their last activity."""
    return ledger_reports.open_obligations(Snapshot(spark, folder).ledger, RUN)


def age_open_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Return open bills and their age after applying collections and reversals in FIFO order."""
    snapshot = Snapshot(spark, folder)
    return ledger_reports.open_receivables(snapshot.ledger, snapshot.master)


def build_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opening balance, debits, credits and closing balance per ledger, ledger account and period."""
    snapshot = Snapshot(spark, folder)
    return ledger_reports.trial_balance(snapshot.table("journals"), snapshot.master)


def report_uncleared_suspense(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile suspense deposits against their clearing lines by schedule number."""
    return suspense.uncleared_suspense(Snapshot(spark, folder).ledger, RUN.codes)


def stream_ledger_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all ledger lines and return the final balances per account code and year."""
    warehouse = create_temp_warehouse(spark, folder)
    balance_stream.stream_ledger_balances(
        warehouse, RUN, stream_table(spark, folder, "ledger_lines")
    ).awaitTermination()
    return warehouse.table("account_balances")
