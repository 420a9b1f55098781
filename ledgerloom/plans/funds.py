"""Storage for funds requests, and the jobs that record responses and audit approvals.

A request remains in the table's hash partitions while its line is in the interface. It is then
``archived`` to its period's partition, which later runs neither read nor rewrite.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, is_in
from ledgerloom.operators import funds
from ledgerloom.operators.scale import measure
from ledgerloom.plans.common import SUCCESS, WARNING, JobResult, with_audit_columns
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import with_doc_key
from ledgerloom.sources.warehouse import (
    Append,
    Change,
    Merge,
    Partitions,
    Replace,
    Update,
    Warehouse,
)

_TABLE = "funds_requests"


def load_live_requests(
    warehouse: Warehouse, partitions: Partitions = None
) -> DataFrame | None:
    """Load the requests for interface lines, optionally limited to ``partitions``; return None if there are none."""
    return warehouse.unarchived(_TABLE, partitions)


def _build_upsert_changes(updated_requests: DataFrame) -> dict[str, Change]:
    updated_requests = materialize(updated_requests)
    previous_keys = updated_requests.selectExpr(
        "line_id", "file_name", "period_name", "false AS archived"
    )
    return {_TABLE: Merge(updated_requests, ["line_id"], previous_keys)}


def build_request_changes(
    warehouse: Warehouse,
    run: Run,
    new_requests: DataFrame,
    checked_lines: DataFrame,
    partitions: Partitions = None,
) -> dict[str, Change]:
    """Build the change that stores a run's requests for the given interface ``partitions``; see ``revise_requests``."""
    existing_requests = load_live_requests(warehouse, partitions)
    new_requests = with_audit_columns(new_requests, run)
    if existing_requests is None:
        return {_TABLE: Append(new_requests)}
    partitions = warehouse.hash_partitions if partitions is None else partitions
    return {
        _TABLE: Update(
            funds.revise_requests(existing_requests, new_requests, checked_lines),
            partitions,
        )
    }


def build_lapse_changes(run: Run, lapses: DataFrame | None) -> dict[str, Change]:
    """Build the change that logs to ``funds_lapses`` why a run rechecked valid lines."""
    return (
        {}
        if lapses is None
        else {"funds_lapses": Append(with_audit_columns(lapses, run))}
    )


def build_withdrawal_changes(
    warehouse: Warehouse, corrected_lines: DataFrame
) -> dict[str, Change]:
    """Build the change that withdraws requests made stale by line corrections."""
    existing_requests = load_live_requests(warehouse)
    return (
        {}
        if existing_requests is None
        else {
            _TABLE: Merge(
                funds.withdraw_stale_requests(existing_requests, corrected_lines),
                ["line_id"],
            )
        }
    )


def archiving(
    warehouse: Warehouse, lines_to_archive: DataFrame, partitions: Partitions
) -> dict[str, Change]:
    """Build the change that archives the requests for lines being archived from the given interface partitions."""
    existing_requests = load_live_requests(warehouse, partitions)
    if existing_requests is None:
        return {}
    return _build_upsert_changes(
        existing_requests.join(lines_to_archive, "line_id", "left_semi").withColumns(
            to_column_map(archived="true")
        )
    )


def build_response_changes(
    run: Run, replies: DataFrame, requests: DataFrame
) -> tuple[dict[str, Change], JobResult]:
    """Return the changes that record responses, and a result with each response's outcome."""
    matched = measure(
        funds.match_responses(replies, requests),
        void="count_if(outcome NOT IN ('ACCEPTED', 'REPEATED'))",
    )
    changes = {
        _TABLE: Merge(
            funds.get_answered_requests(matched.rows), ["line_id"], materialized=True
        ),
        "funds_replies": Append(
            with_audit_columns(matched.rows.filter("outcome <> 'REPEATED'"), run)
        ),
    }
    invalid_count = matched.figures["void"]
    return changes, JobResult(
        matched.rows,
        {"void_replies": invalid_count},
        WARNING if invalid_count else SUCCESS,
    )


def record_funds_replies(
    warehouse: Warehouse, run: Run, replies: DataFrame
) -> JobResult:
    """Record the funds system's responses on their matching requests without modifying any lines.

    ``replies`` has ``line_id``, ``request_digest`` and ``funds_verdict``. Response outcomes appear in
    the report and the ``funds_replies`` log. A response that matches no active request grants no
    approval and results in a warning.
    """
    changes, result = build_response_changes(
        run, replies, warehouse.table(_TABLE, warehouse.hash_partitions)
    )
    counts = warehouse.publish("record_funds_replies", changes)
    return JobResult(result.report, {**counts, **result.counts}, result.return_code)


def audit_funds_approvals(warehouse: Warehouse, run: Run) -> JobResult:
    """Verify that lines with funds requests were posted only as approved, and report the status of unposted lines.

    ``funds_audit`` has one finding per request. Findings for archived requests are final, so each run reads only
    the interface and rows archived since the last audit. The report contains this run's findings. Returns
    a warning if a line was posted without approval or differs from what was approved.
    """
    job_name = "audit_funds_approvals"
    live_partitions = warehouse.hash_partitions
    last_audit_version = warehouse.notes.get(job_name, 0)
    requests = warehouse.table(_TABLE, live_partitions).unionByName(
        warehouse.written_since(_TABLE, last_audit_version).filter("archived")
    )
    lines = warehouse.table("interface_lines").unionByName(
        warehouse.written_since("archive_lines", last_audit_version)
    )
    findings = measure(
        funds.audit_requests(requests, with_doc_key(lines)),
        breaches=f"count_if({is_in('finding', funds.AUDIT_VIOLATIONS)})",
    )
    with warehouse.together(job_name) as metadata:
        counts = warehouse.publish(
            job_name,
            {
                "funds_audit": Replace(
                    with_audit_columns(findings.rows, run), live_partitions
                )
            },
        )
        metadata[job_name] = warehouse.version
    return JobResult(
        findings.rows,
        {**counts, **findings.figures},
        WARNING if findings.figures["breaches"] else SUCCESS,
    )
