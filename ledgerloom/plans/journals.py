"""Exactly-once export of posted lines to the general ledger."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import lit
from ledgerloom.operators.coding import IS_CODED, with_load_date_coding
from ledgerloom.operators.journals import build_balanced_journals, journal_lines
from ledgerloom.operators.scale import measure
from ledgerloom.plans.common import (
    SUCCESS,
    WARNING,
    JobResult,
    load_master_data,
    with_audit_columns,
)
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Append, Warehouse

_JOB = "export_ledger_journals"


def _load_unexported_lines(
    warehouse: Warehouse, since_version: int | None
) -> tuple[DataFrame, bool]:
    """Return the posted lines not yet exported to a journal, and whether any may be uncoded.

    After the first export, the archive is read incrementally from ``since_version``, and the
    ``exported_lines`` lookup is limited to the ID range of the candidate lines.
    """
    if since_version is None:
        return warehouse.ledger().filter("record_status = 'P'"), True
    recent_lines = warehouse.table("interface_lines").unionByName(
        warehouse.written_since("archive_lines", since_version)
    )
    posted = recent_lines.filter("record_status = 'P'")
    min_id, max_id = map(lit, posted.selectExpr("min(line_id)", "max(line_id)").first())
    exported = warehouse.table("exported_lines").filter(
        f"line_id BETWEEN {min_id} AND {max_id}"
    )
    unexported = measure(
        posted.join(exported, "line_id", "left_anti"),
        uncoded=f"bool_or(NOT {IS_CODED})",
    )
    return unexported.rows, bool(unexported.figures["uncoded"])


def export_ledger_journals(warehouse: Warehouse, run: Run) -> JobResult:
    """Append the lines posted since the last export to ``journal_import`` as balanced journals.

    Lines are grouped into journals by ledger, feeder and period. ``exported_lines`` maps each line to
    its journal. Lines without an account combination are exported under combination 0, are listed in
    ``lines_without_account`` and cause a warning. The report contains the new journals.
    """
    master = load_master_data(warehouse, run)
    last_export = warehouse.notes.get(_JOB, {"export_no": 0, "version": None})
    posted, may_be_uncoded = _load_unexported_lines(warehouse, last_export["version"])
    if may_be_uncoded:
        backfilled = with_load_date_coding(
            posted.filter(f"NOT {IS_CODED}"), warehouse.ledger(), master
        )
        posted = posted.filter(IS_CODED).unionByName(backfilled)
    lines = materialize(journal_lines(posted, master, last_export["export_no"] + 1))
    journals = build_balanced_journals(lines, master)
    outputs = {
        "journal_import": journals,
        "exported_lines": lines.select(
            "line_id", "journal_id", "period_name", "combination_id", "new_tcode"
        ),
        "lines_without_account": lines.filter("combination_id = 0").select(
            "line_id", "journal_id", "account_string"
        ),
    }
    with warehouse.together(_JOB) as notes:
        counts = warehouse.publish(
            _JOB,
            {name: Append(with_audit_columns(df, run)) for name, df in outputs.items()},
        )
        notes[_JOB] = {
            "export_no": last_export["export_no"] + 1,
            "version": warehouse.version,
        }
    report = warehouse.last_written("journal_import").select(*journals.columns)
    return JobResult(
        report, counts, WARNING if counts["lines_without_account"] else SUCCESS
    )
