"""Jobs that ingest, validate, post and archive raw billing files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import lit, to_aliased_columns
from ledgerloom.operators import billing, posting
from ledgerloom.operators.errors import render_error_report
from ledgerloom.operators.file_relations import find_file_overlaps
from ledgerloom.operators.history import History
from ledgerloom.operators.lifecycle import OVERALL_RETURN_CODE
from ledgerloom.operators.scale import MeasuredFrame, measure
from ledgerloom.plans import archive, events
from ledgerloom.plans.common import (
    FAILURE,
    Feed,
    JobResult,
    load_master_data,
    with_audit_columns,
    adjust_return_code_for_rejections,
)
from ledgerloom.plans.interface import build_error_report_changes
from ledgerloom.settings import Run
from ledgerloom.sources.inbox import Inbox
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import as_stored_lines
from ledgerloom.sources.warehouse import Append, Change, Replace, Warehouse

# Lines loaded directly from a file have no responses from the funds and accounting systems.
SKIPPED_CHECKS = "funds,posting"


@dataclass(frozen=True)
class BillingRun:
    """The result of processing billing files, with ``changes`` that have not been published yet."""

    lines: DataFrame
    reversals: DataFrame
    files: MeasuredFrame
    changes: dict[str, Change]

    @property
    def return_code(self) -> int:
        """0 if every file posted in full, 1 if posting was partial, otherwise 2."""
        return self.files.figures["return_code"]


def process_records(
    warehouse: Warehouse,
    run: Run,
    records: DataFrame,
    ledger_code: int,
    in_sequence: bool = False,
    keep_unprocessed: bool = False,
    history: History | None = None,
) -> BillingRun:
    """Validate, stage, check and post the files in ``records``.

    Rejected files stay in staging and orphan detail records are archived as failed. All other lines
    are archived with their batch, except that ``keep_unprocessed`` leaves batches without ledger setup
    in the interface. Files are validated against ``history``, which defaults to the warehouse history.
    """
    history = history or archive.history(warehouse)
    master = load_master_data(warehouse, run)
    files = measure(billing.validate_files(records))
    staged_lines = materialize(
        billing.stage_lines(
            records, files, master, run, ledger_code, history.last_line_id
        )
    )
    posted = posting.post_staged_files(staged_lines, history, master, in_sequence)
    accepted_lines = posted.lines.filter("accepted")
    summary = measure(
        billing.summarize_files(files.rows, accepted_lines, master),
        return_code=OVERALL_RETURN_CODE,
        unprocessed="bool_or(unprocessed_lines > 0)",
    )

    changes: dict[str, Change] = {}
    completed_lines = posted.lines
    completed_files = summary.rows
    if keep_unprocessed and summary.figures["unprocessed"]:
        completed_lines = posted.lines.filter("record_status <> 'U'")
        completed_files = summary.rows.filter("unprocessed_lines = 0")
        changes["interface_lines"] = Append(
            as_stored_lines(accepted_lines.filter("record_status = 'U'"), "INTERFACE")
        )
        changes["interface_batches"] = Append(
            billing.batch_rows(summary.rows.filter("unprocessed_lines > 0"), run)
        )

    rejected_records = billing.filter_records_by_file(
        records, files, "NOT (accepted OR orphaned)"
    )
    affected_partitions = warehouse.partitions_of("billing_staging", files.rows)
    retained_records = billing.filter_records_by_file(
        warehouse.table("billing_staging", affected_partitions), files, how="left_anti"
    )
    file_log = summary.rows.selectExpr(
        *billing.FILE_SUMMARY_COLUMNS,
        "received_at",
        f"{lit(SKIPPED_CHECKS)} AS skipped_checks",
    )
    lines_to_archive = completed_lines.unionByName(
        posted.reversals, allowMissingColumns=True
    )
    changes |= {
        **archive.build_archive_changes(warehouse, lines_to_archive),
        "archive_batches": Append(billing.batch_rows(completed_files, run)),
        **events.build_event_changes(
            warehouse, run, "process_feeder_files", posted.events, affected_partitions
        ),
        "billing_files": Append(with_audit_columns(file_log, run)),
        "billing_staging": Replace(
            rejected_records.unionByName(retained_records), affected_partitions
        ),
        "file_overlaps": Append(
            with_audit_columns(find_file_overlaps(staged_lines, files), run)
        ),
    }
    return BillingRun(accepted_lines, posted.reversals, summary, changes)


def post_staged_files(
    warehouse: Warehouse, run: Run, ledger_code: int = 1
) -> JobResult:
    """Post the staged billing files, validating each independently. Rejected files stay in staging.

    The report contains the batch row of each accepted file.
    """
    billing_run = process_records(
        warehouse, run, warehouse.table("billing_staging"), ledger_code
    )
    counts = warehouse.publish("post_staged_files", billing_run.changes)
    return JobResult(
        warehouse.last_written("archive_batches"), counts, billing_run.return_code
    )


def process_feeder_files(
    warehouse: Warehouse, run: Run, inbox: Inbox, ledger_code: int = 1
) -> JobResult:
    """Post the new billing files in the inbox, validating each independently against the ledger.

    Documents that appear in multiple files are listed in ``file_overlaps``, since each of those
    files was checked against the full balance. The report contains every line of the accepted files.
    """
    feed = Feed(warehouse, run, inbox, "billing")
    intake = feed.take()
    billing_run = process_records(warehouse, run, intake.records, ledger_code)
    counts = feed.publish("process_feeder_files", intake, billing_run.changes)
    return JobResult(
        billing_run.lines,
        counts,
        adjust_return_code_for_rejections(billing_run.return_code, intake),
    )


def run_scheduled_billing(
    warehouse: Warehouse, run: Run, inbox: Inbox, ledger_code: int = 1
) -> JobResult:
    """Post the new billing files and publish a report of file-level and line-level errors.

    Unprocessed lines stay in the interface. The returned report contains each file's counts and return
    code. For an unreadable file, the error is the ``problem`` reported by the inbox.
    """
    feed = Feed(warehouse, run, inbox, "billing")
    intake = feed.take()
    billing_run = process_records(
        warehouse, run, intake.records, ledger_code, keep_unprocessed=True
    )
    problems_by_file = intake.objects.filter("problem IS NOT NULL").groupBy("file_name")
    unreadable_files = problems_by_file.agg(
        *to_aliased_columns(
            file_error="min_by(problem, struct(problem = 'INCOMPLETE', problem))",
            return_code=lit(FAILURE),
        )
    )
    files = (
        billing_run.files.rows.select(*billing.FILE_SUMMARY_COLUMNS)
        .unionByName(unreadable_files, allowMissingColumns=True)
        .fillna(0)
    )
    file_errors = files.filter("file_error IS NOT NULL").selectExpr(
        "file_name",
        "1 AS error_count",
        "'File' AS error_level",
        "coalesce(file_message, file_error) AS message",
    )
    line_errors = render_error_report(
        billing_run.lines, load_master_data(warehouse, run)
    )
    report_changes = build_error_report_changes(
        line_errors.unionByName(file_errors, allowMissingColumns=True), run
    )
    counts = feed.publish(
        "run_scheduled_billing", intake, billing_run.changes | report_changes
    )
    return JobResult(
        files,
        counts,
        adjust_return_code_for_rejections(billing_run.return_code, intake),
    )
