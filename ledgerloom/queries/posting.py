"""Queries on interface batches: document rules, posting, corrections and archiving."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.lines import BATCH
from ledgerloom.functions.sql import to_column_map
from ledgerloom.operators import documents, errors, lifecycle, posting, suspense
from ledgerloom.operators.funds import REQUEST_FIELDS
from ledgerloom.plans import billing, funds, interface, journals, projects
from ledgerloom.queries.snapshot import (
    ERROR_CODES_EXPR,
    RUN,
    Snapshot,
    create_temp_warehouse,
    get_stored_responses,
)


def check_batch_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each pending batch is ready or blocked by a missing open period or ledger setup."""
    data = Snapshot(spark, folder)
    return posting.check_batch_setup(data.interface, data.master).drop(
        "period_name", "posting_date"
    )


def propagate_document_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that fail because another line in the same document and fiscal year failed."""
    lines = Snapshot(spark, folder).interface.withColumns(
        to_column_map(old_status="record_status")
    )
    failed = documents.propagate_errors(documents.aggregate_line_groups(lines)).filter(
        "cause_line_id IS NOT NULL"
    )
    return documents.apply_group_results(lines, failed, "cause_line_id").selectExpr(
        "line_id", "old_status", "record_status", ERROR_CODES_EXPR, "cause_line_id"
    )


def check_document_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that totals match across transaction codes in each document with a new line."""
    return documents.summarize_document_amounts(
        documents.check_amounts(
            documents.aggregate_line_groups(Snapshot(spark, folder).interface),
            RUN.codes,
        )
    )


def check_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the funds check and return the resulting line statuses for each document with a new line."""
    checked = interface.check_funds(create_temp_warehouse(spark, folder), RUN).report
    return checked.selectExpr("line_id", "requested", "record_status", ERROR_CODES_EXPR)


def list_funds_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funds request for each new line whose transaction code requires a funds check."""
    warehouse = create_temp_warehouse(spark, folder)
    interface.check_funds(warehouse, RUN)
    return warehouse.table("funds_requests").select(
        "line_id", *BATCH, "doc_key", "amount", "can_fy", "can", "object_class"
    )


def run_funds_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Request funds, record the responses and post, then return each request with its response and line status."""
    warehouse = create_temp_warehouse(spark, folder)
    requests = interface.request_funds(warehouse, RUN).report
    funds.record_funds_replies(
        warehouse, RUN, get_stored_responses(warehouse, requests)
    )
    posted = interface.post_approved_batches(warehouse, RUN).report.selectExpr(
        "line_id", "record_status", ERROR_CODES_EXPR
    )
    responses = warehouse.table("funds_requests").select(
        *REQUEST_FIELDS, "funds_verdict"
    )
    return responses.withColumns(to_column_map(line_number="int(line_number)")).join(
        posted, "line_id"
    )


def audit_funds_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Each funds request of the waiting batches against its line as posting has stored it."""
    warehouse = create_temp_warehouse(spark, folder)
    interface.post_interface_batches(warehouse, RUN)
    return funds.audit_funds_approvals(warehouse, RUN).report.drop("archived")


def build_accounting_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build one accounting event per document and ledger with valid lines."""
    events = interface.build_accounting_events(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return events.drop("posted_lines", "period_name")


def reconcile_accounting_events(spark: SparkSession, folder: str) -> DataFrame:
    """Post and reprocess, then reconcile each event with the posted lines that reference its ID."""
    reconciled = interface.post_and_reprocess(
        create_temp_warehouse(spark, folder), RUN, hold_reversals=True
    ).report
    run_no = to_column_map(request_id="IF(raised_by = 'post_interface_batches', 1, 2)")
    return (
        reconciled.withColumns(run_no)
        .withColumnRenamed("request_id", "run_no")
        .drop("raised_by")
    )


def roll_up_accounting_events(spark: SparkSession, folder: str) -> DataFrame:
    """Post and reprocess, then compare each document's aggregated events with its posted lines."""
    warehouse = create_temp_warehouse(spark, folder)
    interface.post_and_reprocess(warehouse, RUN, hold_reversals=True)
    return warehouse.table("document_events")


def export_ledger_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balanced journals that export all posted lines to the general ledger."""
    return journals.export_ledger_journals(
        create_temp_warehouse(spark, folder), RUN
    ).report.drop("journal_id")


def generate_suspense_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the suspense reversal that each valid clearing line would generate."""
    data = Snapshot(spark, folder)
    valid_lines = data.interface.filter("record_status = 'V'")
    return suspense.build_suspense_reversals(
        valid_lines, data.history, data.master
    ).selectExpr(
        "trigger_line_id",
        "match_line_id",
        "file_name",
        "batch_number",
        "document_ref",
        "document_number",
        "schedule_number",
        "amount",
        "tcode",
        "can_fy",
        "can",
        "task_number",
        "object_class",
        "reverse_code",
        "record_status",
    )


def apply_posting_results(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the accounting system's responses and return the lines of each batch with a valid line."""
    pending_lines = Snapshot(spark, folder).interface.withColumns(
        to_column_map(old_status="record_status")
    )
    lines = lifecycle.select_lines(
        pending_lines, lifecycle.find_batches_by_status(pending_lines, "V")
    )
    results = documents.apply_event_responses(
        documents.mark_event_submissions(documents.aggregate_line_groups(lines))
    )
    posted = documents.post_lines(
        documents.apply_group_results(lines, results, "submitted")
    )
    return posted.selectExpr("line_id", "old_status", "record_status", ERROR_CODES_EXPR)


def post_interface_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the waiting batches after validation, the funds check and posting."""
    posted = interface.post_interface_batches(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return posted.selectExpr(
        "line_id", "file_name", "old_status", "record_status", ERROR_CODES_EXPR
    )


def list_posted_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """The suspense reversals that posting the waiting batches, or else the billing files, writes.

    Staged lines are named by their line number, and stored ones by their id.
    """
    interface_warehouse, billing_warehouse = (
        create_temp_warehouse(spark, folder) for _ in range(2)
    )
    max_line_id = interface_warehouse.ledger().selectExpr("max(line_id)").scalar()
    # The runs are independent, so run them concurrently to use cores that would be idle between stages.
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(spark)(interface.post_interface_batches),
            interface_warehouse,
            RUN,
        )
        processed = billing.process_records(
            billing_warehouse,
            RUN,
            billing_warehouse.table("billing_staging"),
            ledger_code=1,
        )
        billing_warehouse.publish("post_staged_files", processed.changes)
        future.result()
    inserted_lines = interface_warehouse.ledger().filter(col("line_id") > max_line_id)

    def format_reversals(
        reversals: DataFrame,
        source: str,
        trigger_expr: str,
        match_expr: str,
        staged_expr: str,
    ) -> DataFrame:
        return reversals.selectExpr(
            f"'{source}' AS source",
            "file_name",
            f"{trigger_expr} AS trigger_line",
            f"{match_expr} AS match_line",
            f"{staged_expr} AS match_staged",
            "batch_number",
            "document_ref",
            "document_number",
            "schedule_number",
            "amount",
            "tcode",
            "can_fy",
            "can",
            "task_number",
            "object_class",
            "reverse_code",
            "record_status",
            ERROR_CODES_EXPR,
        )

    match_line_expr = (
        "match_line_id + IF(match_staged, line_number - trigger_line_id, 0)"
    )
    batch_reversals = format_reversals(
        inserted_lines, "INTERFACE", "trigger_line_id", "match_line_id", "false"
    )
    return batch_reversals.union(
        format_reversals(
            processed.reversals, "FILE", "line_number", match_line_expr, "match_staged"
        )
    )


def backfill_posted_coding(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each posted line's project, task, expenditure type and period as of its load date."""
    return projects.backfill_posted_coding(
        create_temp_warehouse(spark, folder), RUN
    ).report


def post_project_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Post all pending work and return the posted charges by project, period and transaction code."""
    return projects.post_project_charges(
        create_temp_warehouse(spark, folder), RUN
    ).report


def report_period_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the archive, then report the postings for each period from its partitions."""
    warehouse = create_temp_warehouse(spark, folder)
    projects.backfill_posted_coding(warehouse, RUN)
    return projects.report_period_postings(warehouse, RUN).report


def enforce_error_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the runs and documents rejected by the error policy and return the archived lines."""
    archived = interface.enforce_error_policy(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return archived.select(
        "line_id",
        *BATCH,
        "request_id",
        "scope",
        "old_status",
        "record_status",
        "batch_archived",
    )


def reprocess_corrected_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Reset and repost the failed batches, then return every line with a flag for whether it recovered."""
    posted = interface.reprocess_corrected_batches(
        create_temp_warehouse(spark, folder), RUN
    ).report
    recovered_expr = "old_status IN ('E', 'U') AND record_status = 'P' AS recovered"
    return posted.selectExpr(
        "line_id",
        "file_name",
        "old_status",
        "record_status",
        ERROR_CODES_EXPR,
        recovered_expr,
    )


def reset_for_reprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the failed batches and return all of their lines."""
    report = interface.reset_for_reprocessing(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return report.selectExpr(
        "line_id", "old_status", "record_status", ERROR_CODES_EXPR, "was_reset"
    )


def reject_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Reject every document with a failed line and return the updated lines."""
    return interface.reject_documents(
        create_temp_warehouse(spark, folder), RUN
    ).report.selectExpr(
        "line_id",
        "file_name",
        "document_ref",
        "document_number",
        "old_status",
        "record_status",
        "element_at(error_codes, -1) AS error_code",
    )


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lines archived and the lines remaining in the interface for each batch."""
    summary = interface.archive_records(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return summary.select(
        "file_name",
        "batch_number",
        "scope",
        "moved_lines",
        "kept_lines",
        "moved_amount",
        "batch_archived",
    )


def fold_archive_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored archive balances after archiving rejected lines and then posted lines in separate runs."""
    warehouse = create_temp_warehouse(spark, folder)
    for status in ("R", "P"):
        interface.archive_records(warehouse, RUN, statuses=[status])
    return warehouse.table("archive_balances")


def summarize_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each archived run with its line counts by status and its return code."""
    return lifecycle.summarize_runs(
        Snapshot(spark, folder).table("ledger_lines").filter("tier = 'ARCHIVE'")
    )


def render_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a human-readable error message for each failed line."""
    return interface.publish_error_report(
        create_temp_warehouse(spark, folder), RUN
    ).report


def resolve_error_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action that the error policy recommends for each failed interface line."""
    data = Snapshot(spark, folder)
    return errors.resolve_error_policy(data.interface, data.master)


def summarize_feeder_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rank failure causes for each feeder and month."""
    return errors.summarize_feeder_errors(Snapshot(spark, folder).table("ledger_lines"))
