"""Storage for accounting events, and the job that reconciles them with the ledger.

An event whose run posted lines is ``archived`` to its period's append-only partition.
Other events remain in the table's hash partitions, where a later run can replace them.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, lit
from ledgerloom.operators import events
from ledgerloom.operators.scale import measure
from ledgerloom.plans.common import SUCCESS, WARNING, JobResult, with_audit_columns
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import (
    Append,
    Change,
    Merge,
    Partitions,
    Replace,
    Warehouse,
)

_TABLE = "accounting_events"


def build_event_changes(
    warehouse: Warehouse,
    run: Run,
    job_name: str,
    new_events: DataFrame,
    partitions: Partitions = None,
    posts: bool = True,
) -> dict[str, Change]:
    """Build the change that upserts a job's events in ``partitions``; ``posts`` is False if it only assigns event IDs."""
    new_events = with_audit_columns(
        new_events.withColumns(
            to_column_map(
                raised_by=lit(job_name), archived=f"{posts} AND posted_lines > 0"
            )
        ),
        run,
    )
    existing_events = warehouse.unarchived(_TABLE, partitions)
    if existing_events is None:
        return {_TABLE: Append(new_events)}
    new_events = materialize(new_events)
    return {
        _TABLE: Merge(
            new_events,
            ["event_id"],
            events.find_superseded_events(existing_events, new_events),
            materialized=True,
        )
    }


def reconcile_accounting_events(warehouse: Warehouse, run: Run) -> JobResult:
    """Reconcile stored events with posted lines by event ID, and aggregate the events per document.

    The report is written to ``event_reconciliation`` and the totals to ``document_events``. Returns a
    warning if an event has posted lines whose amount differs from the submitted amount.
    """
    reconciled = measure(
        events.reconcile_events(warehouse.table(_TABLE), warehouse.ledger()),
        differing_events="count_if(posted_lines > 0 AND difference <> 0)",
    )
    reports = {
        "event_reconciliation": reconciled.rows,
        "document_events": events.roll_up_events(reconciled.rows),
    }
    counts = warehouse.publish(
        "reconcile_accounting_events",
        {name: Replace(df) for name, df in reports.items()},
    )
    return_code = WARNING if reconciled.figures["differing_events"] else SUCCESS
    return JobResult(reconciled.rows, {**counts, **reconciled.figures}, return_code)
