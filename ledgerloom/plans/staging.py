"""Jobs that process staged billing files."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, to_aliased_columns
from ledgerloom.operators import billing
from ledgerloom.operators.file_relations import find_resent_files
from ledgerloom.operators.scale import MeasuredFrame, measure
from ledgerloom.plans.archive import build_archive_changes, history
from ledgerloom.plans.common import JobResult, load_master_data
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import as_stored_lines
from ledgerloom.sources.warehouse import Append, Replace, Warehouse


def _split_staged_records(
    warehouse: Warehouse, run: Run, ledger_code: int, condition: str
) -> tuple[MeasuredFrame, DataFrame, DataFrame]:
    """Return file validation results, ledger lines for files matching ``condition``, and the remaining records."""
    records = warehouse.table("billing_staging")
    files = measure(billing.validate_files(records))
    master = load_master_data(warehouse, run)
    last_line_id = history(warehouse).last_line_id
    lines = billing.stage_lines(
        billing.filter_records_by_file(records, files, condition),
        files,
        master,
        run,
        ledger_code,
        last_line_id,
        condition,
    )
    return (
        files,
        lines,
        billing.filter_records_by_file(records, files, f"NOT {condition}"),
    )


def stage_to_interface(
    warehouse: Warehouse, run: Run, ledger_code: int = 1
) -> JobResult:
    """Move accepted files to the interface, leaving rejected files in staging.

    The report contains the new interface lines.
    """
    files, lines, remaining_records = _split_staged_records(
        warehouse, run, ledger_code, "accepted"
    )
    changes = {
        "interface_lines": Append(as_stored_lines(lines, "INTERFACE")),
        "interface_batches": Append(billing.build_new_batch_rows(files.rows, run)),
        "billing_staging": Replace(remaining_records),
    }
    counts = warehouse.publish("stage_to_interface", changes)
    return JobResult(warehouse.last_written("interface_lines"), counts)


def quarantine_orphans(
    warehouse: Warehouse, run: Run, ledger_code: int = 1
) -> JobResult:
    """Move detail records of files without a control record from staging to the archive, marked as failed.

    The report contains those records with their position in the file.
    """
    records = warehouse.table("billing_staging")
    files, lines, remaining_records = _split_staged_records(
        warehouse, run, ledger_code, "orphaned"
    )
    changes = {
        **build_archive_changes(warehouse, materialize(lines)),
        "billing_staging": Replace(remaining_records),
    }
    return JobResult(
        billing.get_orphan_details(records, files),
        warehouse.publish("quarantine_orphans", changes),
    )


def purge_staged_files(
    warehouse: Warehouse, run: Run, keys: DataFrame | None = None
) -> JobResult:
    """Delete the files in ``keys`` (default: rejected and resent files) from staging without processing them.

    Deduplication keeps the earliest accepted copy. The report contains every staged file with its purge
    ``reason``, if any, and counts of the control and detail records removed and retained.
    """
    records = warehouse.table("billing_staging")
    files = measure(billing.validate_files(records))
    if keys is None:
        accepted_records = billing.filter_records_by_file(
            records, files, "accepted"
        ).withColumns(to_column_map(feed="'BILLING'"))
        purge_keys = find_resent_files(accepted_records)
        reason_expr = "coalesce(error_code, IF(listed, 'RESENT', NULL))"
    else:
        purge_keys = keys
        reason_expr = "IF(listed, 'REQUESTED', NULL)"
    flagged_files = files.rows.join(
        purge_keys.groupBy("file_name").agg(*to_aliased_columns(listed="count(*) > 0")),
        "file_name",
        "left",
    )
    report = measure(
        flagged_files.selectExpr(
            "file_name",
            f"{reason_expr} AS reason",
            "reason IS NOT NULL AS purged",
            "IF(purged, control_count, 0) AS controls_removed",
            "IF(purged, detail_count, 0) AS details_removed",
            "IF(purged, 0, control_count + detail_count) AS records_kept",
        )
    )
    changes = {
        "billing_staging": Replace(
            billing.filter_records_by_file(records, report, "NOT purged")
        )
    }
    return JobResult(report.rows, warehouse.publish("purge_staged_files", changes))
