"""Command-line interface. Each subcommand runs one job, prints its counts and exits with its return code."""

import argparse
import getpass
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.sql import lit
from ledgerloom.plans import (
    archive,
    billing,
    cards,
    corrections,
    events,
    funds,
    interface,
    invoices,
    journals,
    loading,
    prices,
    projects,
    reports,
    review,
    staging,
)
from ledgerloom.plans.common import FAILURE, SUCCESS, WARNING
from ledgerloom.session import build_session
from ledgerloom.settings import Codes, Run
from ledgerloom.sources.inbox import DELIVERY_SCHEMA, Inbox
from ledgerloom.sources.tables import RESPONSE_COLUMNS, stream_table
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.balances import stream_ledger_balances
from ledgerloom.streaming.bank_accounts import stream_bank_accounts
from ledgerloom.streaming.billing import process_arriving_files
from ledgerloom.streaming.card_exceptions import stream_card_exceptions

log = logging.getLogger(__name__)

JOBS: Sequence[Callable] = (
    loading.load_payroll_files,
    loading.load_bank_files,
    loading.load_files_by_layout,
    loading.report_deliveries,
    billing.process_feeder_files,
    billing.run_scheduled_billing,
    billing.post_staged_files,
    staging.stage_to_interface,
    staging.quarantine_orphans,
    staging.purge_staged_files,
    interface.request_funds,
    funds.record_funds_replies,
    interface.check_funds,
    funds.audit_funds_approvals,
    interface.record_replies,
    interface.correct_lines,
    interface.post_interface_batches,
    interface.post_approved_batches,
    interface.correct_waiting_lines,
    interface.reprocess_corrected_batches,
    interface.post_and_reprocess,
    interface.reset_for_reprocessing,
    interface.reject_documents,
    interface.record_batch_status,
    interface.record_line_status,
    interface.enforce_error_policy,
    interface.archive_records,
    archive.audit_archive_totals,
    interface.build_accounting_events,
    events.reconcile_accounting_events,
    interface.publish_error_report,
    journals.export_ledger_journals,
    projects.backfill_posted_coding,
    projects.post_project_charges,
    projects.report_period_postings,
    cards.track_card_exceptions,
    cards.waive_card_exceptions,
    cards.resolve_unapproved_orders,
    cards.close_card_period,
    cards.report_card_statements,
    invoices.repair_interface_invoices,
    invoices.adjust_card_invoices,
    invoices.rebook_final_match_holds,
    invoices.cap_billed_quantity,
    invoices.clear_pay_alone,
    prices.snapshot_item_prices,
    reports.publish_reports,
    corrections.clear_credit_disputes,
    corrections.reassign_journal_ledger,
    review.predict_line_failure,
    review.suggest_card_labels,
    process_arriving_files,
    stream_bank_accounts,
    stream_ledger_balances,
    stream_card_exceptions,
)

# Log table in which each inbox-reading streaming job records the outcome of every object.
OBJECT_LOGS = {
    process_arriving_files: "billing_objects",
    stream_bank_accounts: "bank_account_objects",
}

# argparse settings for every job parameter other than the warehouse and the run.
OPTIONS = {
    "inbox": {"metavar": "FOLDER", "help": "folder of fixed-width text files"},
    "ledger_code": {"type": int, "help": "ledger to book to"},
    "files_per_trigger": {"type": int, "help": "publish after about this many files"},
    "bytes_per_trigger": {
        "type": int,
        "help": "publish after about this many bytes of files",
    },
    "layouts": {
        "metavar": "CSV",
        "help": "record layouts, one row per field; the header names the columns",
    },
    "feed": {
        "help": "the one feed whose files the inbox holds (default: a subfolder for each feed)"
    },
    "register": {
        "help": "the feed as its log of objects names it, e.g. payroll for payroll_objects"
    },
    "corrections": {"metavar": "CSV", "help": "line_id and the columns to set"},
    "keep_rejected": {
        "action": "store_true",
        "help": "leave rejected lines in the interface",
    },
    "hold_reversals": {
        "action": "store_true",
        "help": "book suspense reversals only after the next posting",
    },
    "program": {"help": "card program (default: the site's own)"},
    "runs": {"metavar": "CSV", "help": "runs to archive: file_name,request_id"},
    "document_years": {
        "metavar": "CSV",
        "help": "documents to archive: file_name,document_ref,document_number,can_fy",
    },
    "keys": {
        "metavar": "CSV",
        "help": "what to work on; the header names the columns, e.g. file_name,batch_number",
    },
    "replies": {
        "metavar": "PARQUET",
        "help": f"line_id, request_digest and any of {', '.join(RESPONSE_COLUMNS)}",
    },
    "statuses": {
        "nargs": "+",
        "metavar": "STATUS",
        "help": "only lines in these statuses",
    },
    "status": {"choices": list("NEU"), "help": "the new status"},
    "error_code": {"help": "the code to record with it"},
    "message": {"help": "why, for the people who look at it"},
    "failed_only": {"action": "store_true", "help": "reset only failed lines"},
    "include_posted": {"action": "store_true", "help": "reset posted lines too"},
    "repair": {
        "action": "store_true",
        "help": "also set right what is found to be wrong",
    },
    "program_only": {"action": "store_true", "help": "leave other card programs alone"},
    "period": {"metavar": "YYYY-MM", "help": "card statement period"},
    "batch_ids": {
        "metavar": "CSV",
        "help": "journal batches whose headers move, in a column batch_id",
    },
    "header_ids": {
        "metavar": "CSV",
        "help": "journals whose lines move, in a column header_id",
    },
    "reports": {
        "nargs": "+",
        "choices": list(reports.REPORTS),
        "metavar": "NAME",
        "help": "any of %(choices)s",
    },
    "test_from": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "learn only from lines created before this",
    },
    "ledger_lines": {
        "metavar": "FOLDER",
        "help": "folder in whose ledger_lines.parquet new files arrive",
    },
    "card_changes": {
        "metavar": "FOLDER",
        "help": "folder in whose card_changes.parquet new files arrive",
    },
}


def _site_codes(path: str) -> Codes:
    with open(path, encoding="utf-8") as file:
        overrides = json.load(file)
    return Codes(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
    )


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Finance back-office jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--warehouse",
            required=True,
            metavar="FOLDER",
            help="where jobs publish their tables",
        )
        command.add_argument(
            "--opening",
            metavar="FOLDER",
            help="the tables as they stood before the first job",
        )
        command.add_argument(
            "--buckets",
            type=int,
            help="hash partitions per table, fixed by the first job",
        )
        command.add_argument(
            "--as-of",
            required=True,
            type=datetime.fromisoformat,
            help="date or time of the run",
        )
        command.add_argument(
            "--request-id",
            required=True,
            type=int,
            help="number under which the run is recorded",
        )
        command.add_argument(
            "--user", help="who is recorded as running it (default: the login)"
        )
        command.add_argument(
            "--codes",
            type=_site_codes,
            default=Codes(),
            metavar="JSON",
            help="the site's own codes",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in _job_parameters(job):
            required = parameter.default is parameter.empty
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                **OPTIONS[parameter.name],
            )
            if parameter.name == "inbox":
                command.add_argument(
                    "--deliveries",
                    metavar="PARQUET",
                    help="the log of what was delivered when",
                )
    return parser


def _resolve_input(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> Inbox | DataFrame | object:
    """Resolve an input path option to an Inbox or DataFrame. Other option values are returned unchanged."""
    value = getattr(options, name)
    if name == "inbox":
        return Inbox(
            value,
            (
                spark.read.schema(DELIVERY_SCHEMA).parquet(options.deliveries)
                if options.deliveries
                else None
            ),
        )
    if name in (
        "keys",
        "runs",
        "document_years",
        "batch_ids",
        "header_ids",
        "layouts",
        "corrections",
    ):
        return spark.read.csv(value, header=True)
    if name == "replies":
        return spark.read.parquet(value)
    if name in ("ledger_lines", "card_changes"):
        return stream_table(spark, value, name)
    return value


def _run_job(options: argparse.Namespace) -> tuple[int, dict]:
    spark = build_session(
        config=dict(setting.split("=", 1) for setting in options.conf)
    )
    run = Run(
        options.as_of,
        options.request_id,
        options.user or getpass.getuser(),
        options.codes,
    )
    supplied_params = [
        parameter.name
        for parameter in _job_parameters(options.job)
        if getattr(options, parameter.name) is not None
    ]
    warehouse = Warehouse(spark, options.warehouse, options.opening, options.buckets)
    result = options.job(
        warehouse,
        run,
        **{name: _resolve_input(spark, name, options) for name in supplied_params},
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        log_df = (
            warehouse.find(OBJECT_LOGS[options.job])
            if options.job in OBJECT_LOGS
            else None
        )
        run_filter = f"request_id = {run.request_id} AND created_at = {lit(run.as_of)}"
        has_rejects = (
            log_df is not None
            and not log_df.filter(f"problem IS NOT NULL AND {run_filter}").isEmpty()
        )
        return WARNING if has_rejects else SUCCESS, {"version": warehouse.version}
    return result.return_code, {"version": warehouse.version, **result.counts}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The return code is 0 for success, 1 for a warning and 2 for a failure."""
    options = build_parser().parse_args(argv)
    try:
        return_code, counts = _run_job(options)
    except Exception:
        # An uncaught exception would exit with code 1, which the scheduler treats as only a warning.
        log.exception("%s failed", options.job.__name__)
        return FAILURE
    print(
        json.dumps({"job": options.job.__name__, "return_code": return_code, **counts})
    )
    return return_code
