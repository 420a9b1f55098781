"""Maintain the archive and its precomputed totals, which let posting avoid scanning archived lines.

Lines are append-only and partitioned by period. Totals have one row per key and are hash partitioned:
a run reads the partitions that hold its documents and merges the newly archived lines into them.
Balances are also partitioned by fiscal year, so a run of any size touches only the years it references.
"""

from pyspark.sql import DataFrame

from ledgerloom.operators.history import (
    ENTRY_KEY,
    SCHEDULE_KEY,
    History,
    Lookup,
    find_balance_drift,
    balance_entries,
    select_lowest_two_lines,
    find_schedule_drift,
    stored_schedules,
    summed,
)
from ledgerloom.operators.scale import null_safe_join, measure
from ledgerloom.plans.common import SUCCESS, WARNING, JobResult, with_audit_columns
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import as_stored_lines, with_doc_key
from ledgerloom.sources.warehouse import (
    Append,
    Change,
    Combine,
    Merge,
    Replace,
    Warehouse,
)

# Maps each totals table to two functions: one derives its entries from lines, the other aggregates them.
TOTALS = {
    "archive_balances": (balance_entries, summed),
    "archive_schedules": (
        stored_schedules,
        lambda schedules: select_lowest_two_lines(schedules).drop("place"),
    ),
    "archive_line_ids": (
        lambda lines: lines.select("line_id"),
        lambda ids: ids.selectExpr("max(line_id) AS line_id"),
    ),
}


def _has_totals(warehouse: Warehouse) -> bool:
    return warehouse.has_stored("archive_line_ids")


def _load_archive_history(warehouse: Warehouse) -> History:
    """Load history from the archive totals, or from the initial archive lines if no job has archived yet."""
    if not _has_totals(warehouse):
        return History.of(with_doc_key(warehouse.table("archive_lines")))

    def make_lookup(name: str) -> Lookup:
        return lambda keys: warehouse.table(name, warehouse.partitions_of(name, keys))

    return History(
        make_lookup("archive_balances"),
        make_lookup("archive_schedules"),
        warehouse.table("archive_line_ids"),
    )


def history(warehouse: Warehouse) -> History:
    """Return the combined interface and archive history. Held reversals are in neither, but their IDs are reserved."""
    combined = History.of(warehouse.interface()).plus(_load_archive_history(warehouse))
    if not warehouse.has_stored("held_reversals"):
        return combined
    return combined._replace(
        line_ids=combined.line_ids.union(
            warehouse.table("held_reversals").select("line_id")
        )
    )


def build_archive_changes(warehouse: Warehouse, lines: DataFrame) -> dict[str, Change]:
    """Build the changes that archive ``lines`` and update the totals. The first update also backfills the initial lines."""
    stored_lines = as_stored_lines(lines, "ARCHIVE")
    lines_to_aggregate = with_doc_key(
        stored_lines
        if _has_totals(warehouse)
        else stored_lines.unionByName(warehouse.table("archive_lines"))
    )
    totals_changes = {
        name: Combine(build_entries(lines_to_aggregate), combine)
        for name, (build_entries, combine) in TOTALS.items()
    }
    return {"archive_lines": Append(stored_lines), **totals_changes}


def read_period_rows(
    warehouse: Warehouse, table_name: str, periods: DataFrame
) -> DataFrame:
    """Read rows whose ``period_name`` is in ``periods`` from a table such as ``archive_lines``, pruning other partitions."""
    period_names = periods.select("period_name")
    return warehouse.table(
        table_name, warehouse.partitions_of(table_name, period_names)
    ).join(period_names, "period_name", "left_semi")


def audit_archive_totals(
    warehouse: Warehouse, run: Run, repair: bool = False
) -> JobResult:
    """Reconcile the totals used by posting against the archived lines, for example after an external load or purge.

    The ``balance_drift`` report lists mismatched balances. The counts also show how many suspense schedules
    differ and whether the stored maximum line ID is too low, which could cause ID reuse. Any drift results in
    a warning. With ``repair``, the totals are corrected and only the affected partitions are rewritten.
    """
    lines = with_doc_key(warehouse.table("archive_lines"))
    if _has_totals(warehouse):
        stored_totals = {name: warehouse.table(name) for name in TOTALS}
    else:
        # Posting still reads the lines directly, so there can be no drift.
        lines = lines.limit(0)
        stored_totals = {
            name: build_entries(lines) for name, (build_entries, _) in TOTALS.items()
        }

    def recompute_totals(name: str) -> DataFrame:
        build_entries, combine = TOTALS[name]
        return materialize(combine(build_entries(lines)))

    expected_schedules = recompute_totals("archive_schedules")
    max_line_id = recompute_totals("archive_line_ids")
    balance_drift = measure(
        find_balance_drift(stored_totals["archive_balances"], lines)
    )
    schedule_drift = measure(
        find_schedule_drift(stored_totals["archive_schedules"], expected_schedules)
    )
    id_drift = max_line_id.filter(
        max_line_id["line_id"]
        > stored_totals["archive_line_ids"].selectExpr("max(line_id)").scalar()
    )
    drift_counts = {
        "drifted_balances": balance_drift.count,
        "drifted_schedules": schedule_drift.count,
        "lagging_ids": id_drift.count(),
    }

    changes: dict[str, Change] = {
        "balance_drift": Replace(with_audit_columns(balance_drift.rows, run))
    }
    if repair and balance_drift.count:
        corrected_rows = balance_drift.rows.filter("line_count > 0").select(
            *stored_totals["archive_balances"].columns
        )
        changes["archive_balances"] = Merge(
            corrected_rows, ENTRY_KEY, balance_drift.rows
        )
    if repair and schedule_drift.count:
        corrected_rows = null_safe_join(
            expected_schedules, schedule_drift.for_join(), SCHEDULE_KEY, "left_semi"
        )
        changes["archive_schedules"] = Merge(
            corrected_rows, SCHEDULE_KEY, schedule_drift.rows
        )
    if repair and drift_counts["lagging_ids"]:
        changes["archive_line_ids"] = Replace(max_line_id)
    counts = warehouse.publish("audit_archive_totals", changes)
    return JobResult(
        balance_drift.rows,
        counts | drift_counts,
        WARNING if any(drift_counts.values()) else SUCCESS,
    )
