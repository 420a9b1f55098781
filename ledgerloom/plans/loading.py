"""Loading fixed-width files into their staging tables.

Each load publishes a register of its files together with their rows, and skips the files that are
in it. So the inbox need not be emptied between runs, and a restart loads nothing twice. An object
that cannot be loaded is logged with its problem, and the job ends with a warning.
"""

from collections import defaultdict

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import lit, to_aliased_columns
from ledgerloom.operators.bank import parse_bank_records, stage_accounts
from ledgerloom.operators.deliveries import IS_NOT_LOADED, get_latest_delivery_states
from ledgerloom.operators.routing import profile_fields, route_records, union_all
from ledgerloom.operators.scale import measure, running_count
from ledgerloom.plans.common import (
    SUCCESS,
    WARNING,
    Feed,
    JobResult,
    with_audit_columns,
    adjust_return_code_for_rejections,
)
from ledgerloom.settings import Run
from ledgerloom.sources.folders import HadoopFolder
from ledgerloom.sources.inbox import Inbox
from ledgerloom.sources.layouts import STANDARD_FEEDS, FeedLayout, read_layouts
from ledgerloom.sources.partitions import PARTITIONED_TABLES
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Append, Replace, Warehouse

# Registers owned by jobs that process files beyond staging. Layout-driven loads must not mark files as loaded in them.
_INGESTED_FILE_REGISTERS = ("billing", "bank", "bank_account")


def _number_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numbered records and one register row per file."""
    numbered = materialize(
        running_count(records, "record_no").select(
            "file_name", "record_no", "record_text"
        )
    )
    return numbered, numbered.groupBy("file_name").agg(
        *to_aliased_columns(record_count="count(*)")
    )


def _load_feed_layouts(layouts: DataFrame | None) -> dict[str, FeedLayout]:
    return STANDARD_FEEDS if layouts is None else read_layouts(layouts)


def _stage_new_files(
    warehouse: Warehouse,
    run: Run,
    job_name: str,
    inboxes: list[tuple[FeedLayout, Inbox]],
) -> dict[str, int]:
    """Stage the records of each feed's new files, and append to its file register and object log."""
    for target in (target for layout, _ in inboxes for target in layout.targets):
        existing_table = warehouse.find(target)
        if (
            target in PARTITIONED_TABLES
            or existing_table is not None
            and "record_type" not in existing_table.columns
        ):
            raise ValueError(f"{target} is not a staging table")
    outputs, rejected_count = defaultdict(list), 0
    for layout, inbox in inboxes:
        register = layout.name.lower() + (
            "_raw" if layout.name.lower() in _INGESTED_FILE_REGISTERS else ""
        )
        batch = Feed(warehouse, run, inbox, register).take()
        (records, files), rejected_count = (
            _number_records(batch.records),
            rejected_count + batch.refused,
        )
        tables = route_records(records, layout) | {
            f"{register}_files": files,
            f"{register}_objects": batch.objects,
        }
        for table, df in tables.items():
            outputs[table].append(df)
    changes = {
        table: Append(with_audit_columns(union_all(dfs), run))
        for table, dfs in outputs.items()
    }
    return {**warehouse.publish(job_name, changes), "refused_objects": rejected_count}


def load_files_by_layout(
    warehouse: Warehouse,
    run: Run,
    inbox: Inbox,
    layouts: DataFrame | None = None,
    feed: str | None = None,
) -> JobResult:
    """Append the records of any feed to the staging tables that its layout names, and profile their fields.

    The inbox holds the files of ``feed`` or, without one, a subfolder for each feed. The report has the
    figures of the rows that were staged, and is appended to ``load_log``.
    """
    feed_layouts = _load_feed_layouts(layouts)
    job_name = "load_files_by_layout"
    if feed is None:
        folder = HadoopFolder(warehouse.spark, inbox.folder)
        inboxes = [
            (layout, inbox.subfolder(name))
            for name, layout in feed_layouts.items()
            if folder.has(name)
        ]
    else:
        inboxes = [(feed_layouts[feed], inbox)] if feed in feed_layouts else []
    if not inboxes:
        raise ValueError(
            f"Nothing to load: the layouts have the feeds {', '.join(feed_layouts)}"
        )
    with warehouse.together(job_name):
        counts, loaded_layouts = _stage_new_files(warehouse, run, job_name, inboxes), [
            layout for layout, _ in inboxes
        ]
        staged_tables = {
            target: warehouse.last_written(target)
            for layout in loaded_layouts
            for target in layout.targets
        }
        profile = profile_fields(staged_tables, loaded_layouts)
        counts |= warehouse.publish(
            job_name, {"load_log": Append(with_audit_columns(profile, run))}
        )
    report = warehouse.last_written("load_log").select(*profile.columns)
    return JobResult(report, counts, WARNING if counts["refused_objects"] else SUCCESS)


def load_payroll_files(
    warehouse: Warehouse, run: Run, inbox: Inbox, layouts: DataFrame | None = None
) -> JobResult:
    """Append payroll records to the header, control, detail and discard tables using the PAYROLL feed layout.

    The report contains every loaded record with its ``target``.
    """
    layout = _load_feed_layouts(layouts)["PAYROLL"]
    counts = _stage_new_files(warehouse, run, "load_payroll_files", [(layout, inbox)])
    report = union_all(
        warehouse.last_written(table).selectExpr(
            "*", f"{lit(table.removeprefix('payroll_'))} AS target"
        )
        for table in (*layout.targets, layout.discards)
    )
    return JobResult(report, counts, WARNING if counts["refused_objects"] else SUCCESS)


def load_bank_files(
    warehouse: Warehouse, run: Run, inbox: Inbox, layouts: DataFrame | None = None
) -> JobResult:
    """Append direct-deposit records to staging, and quarantine those with an unparseable pay date.

    Records are parsed using the BANK feed's single record type. The report contains every record after
    each file's header, with a ``rejected`` flag.
    """
    feed = Feed(warehouse, run, inbox, "bank")
    batch = feed.take()
    records, files = _number_records(batch.records)
    accounts = stage_accounts(
        parse_bank_records(records, _load_feed_layouts(layouts)["BANK"])
    )
    outputs = {
        "bank_staging": accounts.filter("NOT rejected").drop("record_text", "rejected"),
        "bank_rejects": accounts.filter("rejected").select(
            "file_name", "record_no", "record_text"
        ),
        "bank_files": files,
    }
    changes = {
        name: Append(with_audit_columns(df, run)) for name, df in outputs.items()
    }
    counts = feed.publish("load_bank_files", batch, changes)
    return JobResult(
        accounts.drop("record_text"),
        counts,
        adjust_return_code_for_rejections(SUCCESS, batch),
    )


def report_deliveries(warehouse: Warehouse, run: Run, register: str) -> JobResult:
    """Report which of a feed's files are loaded and which are blocked, including why and for how long.

    Reads only the ``<register>_objects`` log, not the inbox. The report overwrites ``<register>_deliveries``.
    Any blocked file causes a warning.
    """
    states = measure(
        get_latest_delivery_states(warehouse.table(f"{register}_objects"), run.today),
        held_up_files=f"count_if({IS_NOT_LOADED})",
    )
    counts = warehouse.publish(
        "report_deliveries",
        {f"{register}_deliveries": Replace(with_audit_columns(states.rows, run))},
    )
    return JobResult(
        states.rows,
        {**counts, **states.figures},
        WARNING if states.figures["held_up_files"] else SUCCESS,
    )
