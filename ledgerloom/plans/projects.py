"""Jobs that report postings by project and by period."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map
from ledgerloom.operators import coding
from ledgerloom.operators.coding import IS_CODED
from ledgerloom.plans import archive, billing, interface, reports
from ledgerloom.plans.common import SUCCESS, WARNING, JobResult, load_master_data
from ledgerloom.plans.steps import run_steps
from ledgerloom.settings import Run
from ledgerloom.sources.partitions import NO_PERIOD_PARTITION
from ledgerloom.sources.tables import CODING_COLUMNS, PERIOD_COLUMNS, as_stored_lines
from ledgerloom.sources.warehouse import Append, Merge, Replace, Update, Warehouse

_CODING_AND_PERIOD_COLUMNS = (*CODING_COLUMNS, *PERIOD_COLUMNS)


def backfill_posted_coding(warehouse: Warehouse, run: Run) -> JobResult:
    """Backfill uncoded posted lines with the coding in effect on their load date.

    Archived lines move to their period's partition, and only the no-period partition is rewritten. The report
    contains every posted line with a ``resolved`` flag. Unresolved lines remain posted, are listed in
    ``unresolved_lines`` and cause a warning.
    """
    job_name = "backfill_posted_coding"
    is_uncoded = f"(record_status <=> 'P' AND NOT {IS_CODED})"
    no_period_lines = warehouse.table("archive_lines", [NO_PERIOD_PARTITION])
    lines = warehouse.table("interface_lines").withColumns(
        to_column_map(in_archive="false")
    )
    lines = lines.unionByName(
        no_period_lines.withColumns(to_column_map(in_archive="true"))
    )
    backfilled = coding.with_load_date_coding(
        lines.filter(is_uncoded), warehouse.ledger(), load_master_data(warehouse, run)
    )
    interface_updates = as_stored_lines(
        backfilled.filter(f"NOT in_archive AND {IS_CODED}"), "INTERFACE"
    )
    archive_updates = backfilled.filter("in_archive").withColumns(
        to_column_map(changed=IS_CODED, tier=f"IF({IS_CODED}, 'ARCHIVE', tier)")
    )
    unchanged = no_period_lines.filter(f"NOT {is_uncoded}").withColumns(
        to_column_map(changed="false")
    )
    partition_update = Update(
        unchanged.unionByName(archive_updates.select(*unchanged.columns)),
        [NO_PERIOD_PARTITION],
    )
    changes = {
        "interface_lines": Merge(interface_updates, ["line_id"]),
        "archive_lines": (
            Append(no_period_lines.limit(0))
            if archive_updates.filter("changed").isEmpty()
            else partition_update
        ),
    }
    with warehouse.together(job_name):
        counts = warehouse.publish(job_name, changes)
        posted = warehouse.ledger().filter("record_status = 'P'")
        report = posted.selectExpr(
            "line_id", *_CODING_AND_PERIOD_COLUMNS, f"{coding.IS_RESOLVED} AS resolved"
        )
        counts |= warehouse.publish(
            job_name, {"unresolved_lines": Replace(report.filter("NOT resolved"))}
        )
    return JobResult(report, counts, WARNING if counts["unresolved_lines"] else SUCCESS)


def post_project_charges(
    warehouse: Warehouse, run: Run, ledger_code: int = 1
) -> JobResult:
    """Post the waiting batches and the staged billing files, and refresh ``project_charges``.

    Lines posted in the past are coded first. Both postings are judged against the ledger as the run
    found it, also after a restart. The report is that table; ``publish_reports`` can refresh it
    later without posting.
    """

    def post_staged_files(opening_snapshot: Warehouse) -> JobResult:
        history = archive.history(opening_snapshot)._replace(
            line_ids=archive.history(warehouse).line_ids
        )
        records = warehouse.table("billing_staging")
        result = billing.process_records(
            warehouse, run, records, ledger_code, history=history
        )
        return JobResult(
            result.lines,
            warehouse.publish("post_staged_files", result.changes),
            result.return_code,
        )

    steps = {
        "backfill_posted_coding": lambda _: backfill_posted_coding(warehouse, run),
        "post_interface_batches": lambda _: interface.post_interface_batches(
            warehouse, run
        ),
        "post_staged_files": post_staged_files,
        "publish_reports": lambda _: reports.publish_reports(
            warehouse, run, ["project_charges"]
        ),
    }
    run_result = run_steps(
        warehouse,
        run,
        "post_project_charges",
        steps,
        pinned=("interface_lines", "archive_lines"),
    )
    return JobResult(
        warehouse.table("project_charges"), run_result.counts, run_result.return_code
    )


def report_period_postings(
    warehouse: Warehouse, run: Run, keys: DataFrame | None = None
) -> JobResult:
    """Aggregate posted archive lines for the periods in ``keys`` (default: all), reading only their partitions.

    The report overwrites those periods in ``period_postings``. Historical postings need a coding backfill first.
    """
    periods = (
        load_master_data(warehouse, run).periods if keys is None else keys
    ).select("period_name")
    totals = coding.period_postings(
        archive.read_period_rows(warehouse, "archive_lines", periods)
    )
    counts = warehouse.publish(
        "report_period_postings",
        {"period_postings": Merge(totals, ["period_name"], periods)},
    )
    return JobResult(warehouse.last_written("period_postings"), counts)
