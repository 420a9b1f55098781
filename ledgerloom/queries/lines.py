"""Queries that enrich ledger lines with master data or validate them against it."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.text import is_blank
from ledgerloom.operators import derivation, line_checks, master_data
from ledgerloom.queries.snapshot import Snapshot


def list_fund_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return every fund with its fund type."""
    return master_data.fund_types(Snapshot(spark, folder).master)


def enrich_from_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each line with its transaction code setup and feeder setup, where the lookup match is unique."""
    data = Snapshot(spark, folder)
    return master_data.with_feeder_setup(
        master_data.with_tcode_setup(data.ledger, data.master), data.master
    ).select(
        "line_id",
        "tcode_found",
        "balance_flag",
        "paired_tcode",
        "suspense_tcode",
        "feeder_found",
        "feeder_name",
        "journal_category",
    )


def assign_posting_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open period and posting date that each batch would use."""
    data = Snapshot(spark, folder)
    return derivation.assign_posting_period(data.interface, data.master)


def map_transaction_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Map each line to a new transaction code using the most specific rule for its fund type."""
    data = Snapshot(spark, folder)
    return derivation.map_transaction_codes(data.ledger, data.master).select(
        "line_id", "fund_type", "new_tcode", "rule_rank"
    )


def derive_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the full account string and combination ID for each line."""
    data = Snapshot(spark, folder)
    return derivation.derive_accounts(data.ledger, data.master).select(
        "line_id", "account_string", "combination_id", "failed"
    )


def apply_budget_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Map each line's account to its fund's budget level, excluding lines without an account."""
    data = Snapshot(spark, folder)
    accounts = derivation.with_account_string(data.ledger, data.master).filter(
        "account_string IS NOT NULL"
    )
    return derivation.apply_budget_segments(accounts, data.master).select(
        "line_id", "match_count", "budget_account"
    )


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error codes and error count for blank required fields on each new line."""
    checked = line_checks.check_required_fields(Snapshot(spark, folder).new_lines)
    return checked.selectExpr(
        "line_id",
        "missing AS error_codes",
        "coalesce(regexp_count(missing, ',') + 1, 0) AS error_count",
    )


def check_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the transaction code and reverse code of each new line."""
    data = Snapshot(spark, folder)
    return line_checks.check_codes(data.new_lines, data.master).select(
        "line_id", "tcode_error", "reverse_error"
    )


def check_object_class(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the expenditure type for each new line that has an object class."""
    data = Snapshot(spark, folder)
    checked = line_checks.check_object_class(
        data.new_lines.filter(f"NOT {is_blank('object_class')}"), data.master
    )
    return checked.selectExpr(
        "line_id", "type_count", "expenditure_type", "class_error AS error_code"
    )


def check_project(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the chargeable project for each new line that has an account code."""
    data = Snapshot(spark, folder)
    checked = line_checks.check_project(
        data.new_lines.filter(f"NOT {is_blank('can')}"), data.master
    )
    return checked.selectExpr(
        "line_id", "project_count", "project_id", "project_error AS error_code"
    )


def check_task(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the project and task for each new line that has a task number."""
    data = Snapshot(spark, folder)
    return line_checks.check_task(
        data.new_lines.filter(f"NOT {is_blank('task_number')}"), data.master
    ).selectExpr(
        "line_id",
        "task.project_id",
        "task.project_number",
        "task.org_code",
        "task.task_id",
        "task_error AS error_code",
    )


def check_fund_year(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each new line with a fiscal year charges a cancelled fund or a future year."""
    data = Snapshot(spark, folder)
    checked = line_checks.check_fund_year(
        data.new_lines.filter("can_fy IS NOT NULL"), data.master
    )
    return checked.selectExpr(
        "line_id", "fund_key", "cancelled_on", "year_error AS error_code"
    )


def check_fund_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matching funds for each new line that has an account code."""
    data = Snapshot(spark, folder)
    checked = line_checks.check_fund_exists(
        data.new_lines.filter(f"NOT {is_blank('can')}"), data.master
    )
    return checked.selectExpr("line_id", "fund_count", "fund_error AS error_code")


def validate_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each new line against master data and return its status and all error codes."""
    data = Snapshot(spark, folder)
    checked = line_checks.validate_lines(data.new_lines, data.master)
    return checked.selectExpr(
        "line_id",
        "nvl2(line_errors, 'E', 'N') AS record_status",
        "line_errors AS error_codes",
    )
