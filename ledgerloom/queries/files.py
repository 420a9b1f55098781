"""Queries on the fixed-width files that have landed in ``inbound_records``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import billing, derivation, file_relations, payroll
from ledgerloom.operators.scale import MeasuredFrame, measure
from ledgerloom.plans import staging
from ledgerloom.plans.billing import post_staged_files
from ledgerloom.queries.snapshot import RUN, Snapshot, create_temp_warehouse
from ledgerloom.sources.tables import to_inbox_records


def _load_billing_files(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, MeasuredFrame]:
    records = Snapshot(spark, folder).records("BILLING")
    return records, measure(
        billing.validate_files(records).select(
            "file_name", "received_at", "detail_count", "accepted"
        )
    )


def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each billing file by reconciling its header, trailer and detail records."""
    files = billing.validate_files(Snapshot(spark, folder).records("BILLING"))
    return files.select(
        "file_name", "detail_count", "detail_sum", "error_code", "accepted"
    )


def quarantine_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the billing detail records quarantined because their file has no control record."""
    orphans = staging.quarantine_orphans(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return orphans.select(
        "file_name",
        "record_no",
        "document_number",
        "can",
        "amount",
        "record_status",
        "error_code",
    )


def stage_to_interface(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered, typed interface lines staged from the accepted billing files."""
    return staging.stage_to_interface(
        create_temp_warehouse(spark, folder), RUN
    ).report.selectExpr(
        "file_name",
        "line_number",
        "batch_number",
        "accounting_date",
        "tcode",
        "reverse_code",
        "document_ref",
        "document_number",
        "can",
        "task_number",
        "can_fy",
        "object_class",
        "amount",
        "expenditure_item_date",
        "schedule_number",
        "suspense_code",
        "record_status",
        "get(error_codes, 0) AS error_code",
    )


def list_staged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one batch row for each accepted billing file."""
    files = billing.validate_files(Snapshot(spark, folder).records("BILLING"))
    return billing.build_new_batch_rows(files, RUN).drop(
        "request_id", "error_code", "message"
    )


def record_batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batch date, status, error code and message of each accepted billing file after processing."""
    return post_staged_files(
        create_temp_warehouse(spark, folder), RUN
    ).report.selectExpr(
        "file_name",
        "batch_number",
        "accounting_date",
        "batch_status AS record_status",
        "error_code",
        "message AS error_message",
    )


def purge_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Purge rejected and resent files from staging and return the removed record counts for every billing file."""
    return staging.purge_staged_files(create_temp_warehouse(spark, folder), RUN).report


def assign_fiscal_years(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the charged and spending fiscal years of each billing detail record."""
    snapshot = Snapshot(spark, folder)
    details = derivation.with_charged_year(
        billing.parse_detail_records(snapshot.records("BILLING")), snapshot.master
    )
    return derivation.with_spending_year(details, snapshot.master).selectExpr(
        "ordinal AS record_id", "is_royalty", "can_fy", "new_fy"
    )


def reconcile_payroll_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each section of each payroll file against its trailer's control totals."""
    return payroll.reconcile_sections(Snapshot(spark, folder).records("PAYROLL"))


def validate_payroll_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate raw payroll charges by account code, year and object class, and validate them against master data."""
    snapshot = Snapshot(spark, folder)
    return payroll.validate_charges(snapshot.records("PAYROLL"), snapshot.master)


def find_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files resent under a different name, which would create duplicates in an append load."""
    return file_relations.find_resent_files(
        to_inbox_records(Snapshot(spark, folder).table("inbound_records"))
    )


def report_file_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents billed in more than one pending file."""
    records, files = _load_billing_files(spark, folder)
    return file_relations.find_file_overlaps(
        billing.parse_detail_records(records), files
    )


def schedule_dependent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pending billing file to a wave of files that can be processed in parallel."""
    return file_relations.schedule_waves(*_load_billing_files(spark, folder))


def group_linked_files(spark: SparkSession, folder: str) -> DataFrame:
    """Group pending billing files into connected components that can be run or rerun independently."""
    return file_relations.group_linked_files(
        *_load_billing_files(spark, folder), RUN.codes
    )
