"""Jobs that post, correct and archive pending interface lines.

For jobs that accept ``keys``, its columns define the scope: ``request_id`` for a request,
``file_name`` and ``batch_number`` for batches, ``doc_key`` and ``can_fy`` for a document's fiscal year.
Posting always processes whole batches. If the keys include file names, reads of lines, requests and events
are pruned to those files' partitions. Other pending lines are read only for their contribution to the history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import BATCH, IS_PENDING
from ledgerloom.functions.sql import to_column_map, is_in, lit
from ledgerloom.operators import documents, lifecycle
from ledgerloom.operators.coding import with_coding
from ledgerloom.operators.derivation import assign_posting_period
from ledgerloom.operators.errors import render_error_report, resolve_error_policy
from ledgerloom.operators.events import accounting_events
from ledgerloom.operators.funds import Approvals, create_requests
from ledgerloom.operators.posting import (
    PostingResult,
    find_lines_requesting_funds,
    post_stored_batches,
)
from ledgerloom.operators.scale import MeasuredFrame, measure
from ledgerloom.plans import events, funds
from ledgerloom.plans.archive import build_archive_changes, history
from ledgerloom.plans.common import (
    SUCCESS,
    WARNING,
    JobResult,
    load_master_data,
    with_audit_columns,
)
from ledgerloom.plans.steps import run_steps
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import PERIOD_COLUMNS, as_stored_lines
from ledgerloom.sources.warehouse import (
    Append,
    Change,
    Merge,
    Partitions,
    Replace,
    Warehouse,
)


def build_error_report_changes(messages: DataFrame, run: Run) -> dict[str, Change]:
    """Build the change that appends messages to the error report, sorted by file and line."""
    return {
        "error_report": Append(
            with_audit_columns(messages, run).orderBy("file_name", "line_id")
        )
    }


def _get_file_partitions(warehouse: Warehouse, keys: DataFrame | None) -> Partitions:
    """Return the partitions for the files in ``keys``, or None (all partitions) if it has no ``file_name`` column."""
    if keys is None or "file_name" not in keys.columns:
        return None
    return warehouse.partitions_of(
        "interface_lines", keys.selectExpr("string(file_name) AS file_name")
    )


def _batches(
    warehouse: Warehouse, keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Load the lines of the batches matching ``keys``, and all live funds requests in the same partitions."""
    partitions = _get_file_partitions(warehouse, keys)
    return lifecycle.select_batches(
        warehouse.interface(partitions), keys
    ), funds.load_live_requests(warehouse, partitions)


def _merge_interface_lines(
    lines: DataFrame, materialized: bool = False
) -> dict[str, Change]:
    return {
        "interface_lines": Merge(
            as_stored_lines(lines, "INTERFACE"), ["line_id"], materialized=materialized
        )
    }


def _update_batch_rows(warehouse: Warehouse, summary: DataFrame) -> dict[str, Change]:
    """Build the changes that update the status of staged batch rows, if any, and archive completed batches."""
    if warehouse.find("interface_batches", ()) is None:
        return {}
    affected_partitions = _get_file_partitions(warehouse, summary)
    batches = warehouse.table("interface_batches", affected_partitions)
    status_updates = summary.selectExpr(
        *BATCH,
        "batch_status",
        f"{lifecycle.BATCH_ERROR} AS error_code",
        "message",
        "batch_archived",
    )
    updated_batches = lifecycle.set_batch_status(batches, status_updates)
    return {
        "interface_batches": Replace(
            updated_batches.filter("NOT batch_archived <=> true").select(
                *batches.columns
            ),
            affected_partitions,
        ),
        "archive_batches": Append(
            updated_batches.filter("batch_archived").select(*batches.columns)
        ),
    }


def _publish_posting(
    warehouse: Warehouse,
    run: Run,
    job_name: str,
    posting: PostingResult,
    archive_statuses: Sequence[str],
    extra_changes: dict[str, Change],
    hold_reversals: bool = False,
) -> JobResult:
    """Publish the processed lines, archiving those in ``archive_statuses`` and keeping the rest in the interface.

    A reversal that failed along with its triggering line is also archived, since reposting that line generates
    a new one. Only the interface partitions containing the processed batches are rewritten.
    """
    archive_condition = is_in("record_status", archive_statuses)
    batches = measure(
        lifecycle.summarize_archival(
            lifecycle.mark_selected(posting.lines, None, archive_statuses)
        ),
        return_code=lifecycle.OVERALL_RETURN_CODE,
    )
    affected_partitions = warehouse.partitions_of("interface_lines", batches.rows)
    other_batch_lines = batches.attach(
        warehouse.table("interface_lines", affected_partitions),
        batches.rows,
        BATCH,
        "left_anti",
        spread_by="line_id",
    )
    processed_lines = lines = posting.lines.withColumns(
        to_column_map(moves=archive_condition)
    )
    reversals = posting.reversals.withColumns(
        to_column_map(moves=f"{archive_condition} OR trigger_status <> 'P'")
    )
    if not hold_reversals:
        lines = lines.unionByName(reversals, allowMissingColumns=True)
        reversals = reversals.limit(0)
    if warehouse.has_stored("held_reversals"):
        lines = lines.unionByName(
            warehouse.table("held_reversals"), allowMissingColumns=True
        )
    if hold_reversals or warehouse.has_stored("held_reversals"):
        extra_changes = {
            **extra_changes,
            "held_reversals": Replace(
                reversals.select(*other_batch_lines.columns, "moves")
            ),
        }
    remaining_lines = as_stored_lines(lines.filter("NOT moves"), "INTERFACE")
    changes = {
        "interface_lines": Replace(
            remaining_lines.unionByName(other_batch_lines), affected_partitions
        ),
        **build_archive_changes(warehouse, lines.filter("moves")),
        **funds.build_request_changes(
            warehouse,
            run,
            create_requests(processed_lines, archived="moves"),
            processed_lines,
            affected_partitions,
        ),
        **funds.build_lapse_changes(run, posting.lapses),
        **events.build_event_changes(
            warehouse, run, job_name, posting.events, affected_partitions
        ),
        **_update_batch_rows(warehouse, batches.rows),
        **extra_changes,
    }
    return JobResult(
        posting.lines,
        warehouse.publish(job_name, changes),
        batches.figures["return_code"],
    )


def request_funds(
    warehouse: Warehouse, run: Run, keys: DataFrame | None = None
) -> JobResult:
    """Validate the waiting batches and publish their funds requests, without changing any line.

    A request that was made before keeps its reply. It is opened afresh if its line now gives
    another, also if that is valid by now, and withdrawn if its new line gives none. The report has
    the requests that were opened.
    """
    partitions = _get_file_partitions(warehouse, keys)
    lines = lifecycle.select_batches(warehouse.interface(partitions), keys)
    requests = funds.load_live_requests(warehouse, partitions)
    requesting_lines = find_lines_requesting_funds(
        lines, history(warehouse), load_master_data(warehouse, run), requests
    )
    new_requests = create_requests(
        requesting_lines.withColumns(to_column_map(funds_verdict="string(NULL)"))
    )
    new_requests = (
        materialize(new_requests)
        if warehouse.has_stored("funds_requests")
        else new_requests
    )
    checked_lines = lines.selectExpr(
        "line_id", "record_status = 'N' AS was_new", "false AS moves"
    )
    counts = warehouse.publish(
        "request_funds",
        funds.build_request_changes(
            warehouse, run, new_requests, checked_lines, partitions
        ),
    )
    return JobResult(
        warehouse.last_written("funds_requests").filter("request_state = 'OPEN'"),
        counts,
    )


def record_replies(warehouse: Warehouse, run: Run, replies: DataFrame) -> JobResult:
    """Record responses from the funds and accounting systems on interface lines for use during posting.

    ``replies`` has one row per ``line_id``. Once a request has been opened for a line, its ``funds_verdict``
    is subject to the rules in ``record_funds_replies``. The report contains the lines that received a response.
    """
    changes = _merge_interface_lines(
        lifecycle.with_responses(warehouse.interface(), replies)
    )
    requests = funds.load_live_requests(warehouse)
    if requests is not None and "funds_verdict" in replies.columns:
        changes |= funds.build_response_changes(
            run, replies.join(requests, "line_id", "left_semi"), requests
        )[0]
    counts = warehouse.publish("record_replies", changes)
    return JobResult(warehouse.last_written("interface_lines"), counts)


def correct_lines(warehouse: Warehouse, run: Run, corrections: DataFrame) -> JobResult:
    """Update lines awaiting posting and withdraw any funds requests that become stale.

    ``corrections`` has ``line_id`` and the columns to update. The report contains each correction's outcome
    and is also appended to ``line_corrections``. Returns a warning if any correction could not be applied.
    """
    correction_results = measure(
        lifecycle.apply_corrections(warehouse.interface(), corrections),
        refused="count_if(outcome NOT IN ('APPLIED', 'UNCHANGED'))",
    )
    corrected_lines = correction_results.rows.filter("outcome = 'APPLIED'")
    json_exprs = (
        f"to_json({name}, map('ignoreNullFields', 'false')) AS {name}"
        for name in ("old_values", "new_values")
    )
    changes = {
        **_merge_interface_lines(corrected_lines, materialized=True),
        **funds.build_withdrawal_changes(warehouse, corrected_lines),
        "line_corrections": Append(
            with_audit_columns(
                correction_results.rows.selectExpr("line_id", "outcome", *json_exprs),
                run,
            )
        ),
    }
    counts = warehouse.publish("correct_lines", changes)
    return_code = WARNING if correction_results.figures["refused"] else SUCCESS
    return JobResult(warehouse.last_written("line_corrections"), counts, return_code)


def post_interface_batches(
    warehouse: Warehouse,
    run: Run,
    keys: DataFrame | None = None,
    keep_rejected: bool = False,
    hold_reversals: bool = False,
) -> JobResult:
    """Validate, funds-check and post batches with pending lines, including partially processed batches.

    A line whose funds request has been opened requires a response; other lines use their own ``funds_verdict``.
    A valid line whose approval has lapsed is rechecked as a new line, and the reason is logged to ``funds_lapses``.
    Posted lines are archived, as are rejected lines unless ``keep_rejected`` is set. Failed lines remain
    for correction. With ``hold_reversals``, suspense reversals are not added to the ledger until the end
    of the next posting run. The report contains every line in the processed batches with its ``old_status``.
    """
    (lines, requests), master_data = _batches(warehouse, keys), load_master_data(
        warehouse, run
    )
    posting = post_stored_batches(
        lines, history(warehouse), master_data, requests=requests
    )
    archive_statuses = ("P",) if keep_rejected else ("P", "R")
    return _publish_posting(
        warehouse,
        run,
        "post_interface_batches",
        posting,
        archive_statuses,
        {},
        hold_reversals,
    )


def post_approved_batches(
    warehouse: Warehouse, run: Run, keys: DataFrame | None = None
) -> JobResult:
    """Post the waiting batches from recorded funds replies alone, whatever verdicts their lines carry.

    A request that is new, changed or unanswered fails its document and is left open. Otherwise this is
    ``post_interface_batches``.
    """
    (lines, requests), master_data = _batches(warehouse, keys), load_master_data(
        warehouse, run
    )
    posting = post_stored_batches(
        lines, history(warehouse), master_data, requests=requests, recorded_only=True
    )
    return _publish_posting(
        warehouse, run, "post_approved_batches", posting, ("P", "R"), {}
    )


def correct_waiting_lines(
    warehouse: Warehouse, run: Run, corrections: DataFrame
) -> JobResult:
    """Apply corrections, regenerate funds requests and post only lines whose current values are approved.

    The report contains each pending line that has had a request, with the request's state and verdict,
    the line's amount before and after correction, and its final status.
    """
    steps = {
        "correct_lines": lambda _: correct_lines(warehouse, run, corrections),
        "post_approved_batches": lambda _: post_approved_batches(warehouse, run),
    }
    # Hash the corrections so a run with different input is not mistaken for a restart of this one.
    digest = corrections.selectExpr(
        "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38,0)))"
    ).first()[0]
    result = run_steps(
        warehouse,
        run,
        "correct_waiting_lines",
        steps,
        inputs=f"{corrections.columns} {digest}",
    )
    original_amounts = result.opening.interface().selectExpr(
        "line_id", "amount AS old_amount"
    )
    archived_lines = warehouse.written_since("archive_lines", result.opening.version)
    current_lines = warehouse.table("interface_lines").unionByName(archived_lines)
    requests = warehouse.table("funds_requests").selectExpr(
        "line_id", "request_state", "funds_verdict AS verdict"
    )
    report = requests.join(original_amounts, "line_id").join(current_lines, "line_id")
    report_columns = (
        "line_id",
        "old_amount",
        "amount",
        "request_state",
        "verdict",
        "record_status",
        "error_codes",
    )
    return JobResult(report.select(*report_columns), result.counts, result.return_code)


def reprocess_corrected_batches(
    warehouse: Warehouse, run: Run, keys: DataFrame | None = None
) -> JobResult:
    """Reset and repost batches with failed or unprocessed lines.

    All lines except unprocessed ones are then archived, and repeat failures are added to the error report.
    """
    (lines, requests), master_data = _batches(warehouse, keys), load_master_data(
        warehouse, run
    )
    reset_lines = materialize(
        lifecycle.reset_lines(
            lifecycle.select_lines(
                lines, lifecycle.find_batches_by_status(lines, "E", "U")
            )
        )
    )
    posting = post_stored_batches(
        reset_lines, history(warehouse), master_data, was_reset=True, requests=requests
    )
    report_changes = build_error_report_changes(
        render_error_report(posting.lines, master_data), run
    )
    return _publish_posting(
        warehouse,
        run,
        "reprocess_corrected_batches",
        posting,
        ("P", "E", "R"),
        report_changes,
    )


def post_and_reprocess(
    warehouse: Warehouse, run: Run, hold_reversals: bool = False
) -> JobResult:
    """Post the waiting batches, give the failed ones a second run, and reconcile the events of both.

    Only posted lines leave the interface in between. With ``hold_reversals`` the second run does not see
    the suspense reversals of the first. The report is that of ``reconcile_accounting_events``.
    """
    steps = {
        "post_interface_batches": lambda _: post_interface_batches(
            warehouse, run, None, True, hold_reversals
        ),
        "reprocess_corrected_batches": lambda _: reprocess_corrected_batches(
            warehouse, run
        ),
        "reconcile_accounting_events": lambda _: events.reconcile_accounting_events(
            warehouse, run
        ),
    }
    result = run_steps(warehouse, run, "post_and_reprocess", steps)
    return JobResult(
        warehouse.table("event_reconciliation"), result.counts, result.return_code
    )


def reset_for_reprocessing(
    warehouse: Warehouse,
    run: Run,
    keys: DataFrame | None = None,
    failed_only: bool = False,
    include_posted: bool = False,
) -> JobResult:
    """Reset lines to the new status, defaulting to all lines in batches with a failed or unprocessed line.

    ``failed_only`` resets only failed lines. ``include_posted`` also resets posted lines,
    causing them to be posted again. The report contains every selected line.
    """
    lines = warehouse.interface(_get_file_partitions(warehouse, keys))
    selected_lines = lifecycle.select_lines(
        lines,
        lifecycle.find_batches_by_status(lines, "E", "U") if keys is None else keys,
    )
    reset_lines = materialize(
        lifecycle.reset_lines(
            (
                selected_lines.filter("record_status = 'E'")
                if failed_only
                else selected_lines
            ),
            include_posted,
        )
    )
    changed_lines = reset_lines.filter("was_reset")
    reset_columns = to_column_map(
        batch_status="'N'", message="NULL", batch_archived="false"
    )
    batches = changed_lines.select(*BATCH).distinct().withColumns(reset_columns)
    changes = _merge_interface_lines(changed_lines) | _update_batch_rows(
        warehouse, batches
    )
    return JobResult(reset_lines, warehouse.publish("reset_for_reprocessing", changes))


def reject_documents(
    warehouse: Warehouse, run: Run, keys: DataFrame | None = None
) -> JobResult:
    """Reject documents keyed by file, feeder, ref and number, defaulting to all documents with a failed line.

    The report contains the updated lines.
    """
    lines = warehouse.interface(_get_file_partitions(warehouse, keys))
    rejected_lines = materialize(
        lifecycle.reject_documents(
            lines, lines.filter("record_status = 'E'") if keys is None else keys
        )
    )
    return JobResult(
        rejected_lines,
        warehouse.publish("reject_documents", _merge_interface_lines(rejected_lines)),
    )


def record_batch_status(
    warehouse: Warehouse,
    run: Run,
    status: str,
    keys: DataFrame | None = None,
    error_code: str | None = None,
    message: str | None = None,
) -> JobResult:
    """Set the status and reason on batch rows matching ``keys`` (all by default) without modifying their lines.

    The report contains all interface batch rows.
    """
    partitions = _get_file_partitions(warehouse, keys)
    batches = warehouse.table("interface_batches", partitions)
    status_columns = to_column_map(
        batch_status=lit(status), error_code=lit(error_code), message=lit(message)
    )
    status_updates = (
        (batches if keys is None else keys)
        .select(*BATCH)
        .distinct()
        .withColumns(status_columns)
    )
    changes = {
        "interface_batches": Replace(
            lifecycle.set_batch_status(batches, status_updates), partitions
        )
    }
    counts = warehouse.publish("record_batch_status", changes)
    return JobResult(warehouse.table("interface_batches"), counts)


def record_line_status(
    warehouse: Warehouse,
    run: Run,
    status: str,
    keys: DataFrame | None = None,
    message: str | None = None,
) -> JobResult:
    """Set the status and reason on the lines of a document's fiscal year or a batch, defaulting to all failed lines.

    Rejected lines are updated only if ``keys`` identifies their document. The report contains the updated lines.
    """
    lines = lifecycle.select_lines(
        warehouse.interface(_get_file_partitions(warehouse, keys)), keys
    )
    if keys is None:
        lines = lines.filter("record_status = 'E'")
    elif not {"doc_key", "document_number"} & set(keys.columns):
        lines = lines.filter("record_status <> 'R'")
    counts = warehouse.publish(
        "record_line_status",
        _merge_interface_lines(lifecycle.set_line_status(lines, status, message)),
    )
    return JobResult(warehouse.last_written("interface_lines"), counts)


def _build_archive_move_changes(
    warehouse: Warehouse, marked_lines: DataFrame, summary: DataFrame
) -> dict[str, Change]:
    affected_partitions = warehouse.partitions_of(
        "interface_lines", summary.filter("moved_lines > 0")
    )
    remaining_lines = as_stored_lines(
        warehouse.within(
            "interface_lines", marked_lines.filter("NOT moves"), affected_partitions
        ),
        "INTERFACE",
    )
    return {
        **build_archive_changes(warehouse, marked_lines.filter("moves")),
        **funds.archiving(warehouse, marked_lines.filter("moves"), affected_partitions),
        "interface_lines": Replace(remaining_lines, affected_partitions),
        **_update_batch_rows(warehouse, summary),
    }


def enforce_error_policy(
    warehouse: Warehouse,
    run: Run,
    runs: DataFrame | None = None,
    document_years: DataFrame | None = None,
) -> JobResult:
    """Reject and archive runs and documents according to the error policy, leaving the rest for correction.

    Passing ``runs`` (file_name, request_id) or ``document_years`` (file_name, document_ref,
    document_number, can_fy) overrides the policy. Posted lines keep their status. The report contains
    the archived lines and whether only unprocessed lines remain in their batch.
    """
    lines = warehouse.interface()
    if runs is None and document_years is None:
        policy_actions = resolve_error_policy(
            lines,
            load_master_data(warehouse, run),
            "request_id",
            *lifecycle.DOCUMENT_YEAR_KEY,
        )
        policy_actions = materialize(
            policy_actions.filter("reject_file OR reject_document")
        )
        runs, document_years = policy_actions.filter(
            "reject_file"
        ), policy_actions.filter("reject_document AND NOT hold_document")
    selections = (
        lines.limit(0) if keys is None else keys for keys in (runs, document_years)
    )
    rejection_columns = to_column_map(
        old_status="record_status",
        record_status="IF(moves AND record_status <> 'P', 'R', record_status)",
    )
    marked_lines = lifecycle.mark_runs_and_documents(lines, *selections).withColumns(
        rejection_columns
    )
    summary = measure(
        lifecycle.summarize_archival(
            marked_lines.withColumns(to_column_map(scope="'POLICY'"))
        ).filter("moved_lines > 0")
    )
    archive_flags = summary.rows.select(*BATCH, "batch_archived")
    report = summary.attach(
        marked_lines.filter("moves"), archive_flags, BATCH, spread_by="line_id"
    )
    return JobResult(
        report,
        warehouse.publish(
            "enforce_error_policy",
            _build_archive_move_changes(warehouse, marked_lines, summary.rows),
        ),
    )


def archive_records(
    warehouse: Warehouse,
    run: Run,
    keys: DataFrame | None = None,
    statuses: Sequence[str] | None = None,
) -> JobResult:
    """Archive lines matching ``keys`` and ``statuses``, or all finished lines if neither is given.

    The report summarizes the archived and remaining lines per batch.
    """
    lines = warehouse.interface()
    has_filter = keys is not None or statuses is not None
    marked_lines = (
        lifecycle.mark_selected(lines, keys, statuses)
        if has_filter
        else lifecycle.mark_finished(lines)
    )
    summary = measure(lifecycle.summarize_archival(marked_lines))
    return JobResult(
        summary.rows,
        warehouse.publish(
            "archive_records",
            _build_archive_move_changes(warehouse, marked_lines, summary.rows),
        ),
    )


def _with_posting_period(lines: DataFrame, periods: MeasuredFrame) -> DataFrame:
    return periods.attach(
        lines.drop(*PERIOD_COLUMNS), periods.rows, BATCH, spread_by="line_id"
    )


def check_funds(warehouse: Warehouse, run: Run) -> JobResult:
    """Run only the funds check, writing its requests and storing the results on the checked documents."""
    stored_lines = warehouse.interface()
    master_data = load_master_data(warehouse, run)
    requests = funds.load_live_requests(warehouse)
    periods = measure(assign_posting_period(stored_lines, master_data))
    approvals = Approvals(
        lambda: with_coding(
            _with_posting_period(stored_lines.filter(IS_PENDING), periods), master_data
        ),
        requests,
    )
    lines = approvals.answer(approvals.reopen(stored_lines)).withColumns(
        to_column_map(was_new="record_status = 'N'", moves="false")
    )
    groups = documents.check_funds(
        documents.aggregate_line_groups(lines), master_data
    ).filter("funds_checked")
    checked_lines = materialize(
        documents.with_funds_request_flag(
            documents.apply_group_results(lines, groups, "asks_funds")
        )
    )
    new_requests = create_requests(
        with_coding(_with_posting_period(checked_lines, periods), master_data)
    )
    changes = funds.build_request_changes(
        warehouse, run, new_requests, checked_lines
    ) | funds.build_lapse_changes(run, approvals.lapses)
    return JobResult(
        checked_lines,
        warehouse.publish(
            "check_funds",
            changes | _merge_interface_lines(checked_lines, materialized=True),
        ),
    )


def build_accounting_events(warehouse: Warehouse, run: Run) -> JobResult:
    """Create one event per document with valid lines, and assign its ID to all of the document's lines.

    An earlier event for the document is kept if it has a posted line, and replaced otherwise.
    """
    lines = warehouse.interface()
    master_data = load_master_data(warehouse, run)
    job_name = "build_accounting_events"
    groups = documents.mark_event_submissions(
        documents.aggregate_line_groups(lines)
    ).filter("has_event")
    event_lines = materialize(
        documents.assign_event_ids(
            documents.apply_group_results(lines, groups, *documents.EVENT_FACTS)
        )
    )
    new_events = accounting_events(
        _with_posting_period(
            event_lines, measure(assign_posting_period(lines, master_data))
        ),
        master_data,
    )
    counts = warehouse.publish(
        job_name,
        {
            **events.build_event_changes(
                warehouse, run, job_name, new_events, posts=False
            ),
            **_merge_interface_lines(event_lines),
        },
    )
    return JobResult(
        warehouse.last_written("accounting_events").select(*new_events.columns), counts
    )


def publish_error_report(
    warehouse: Warehouse, run: Run, keys: DataFrame | None = None
) -> JobResult:
    """Append the messages for failed lines in both the interface and the archive to the error report."""
    messages = materialize(
        render_error_report(
            lifecycle.select_lines(warehouse.ledger(), keys),
            load_master_data(warehouse, run),
        )
    )
    return JobResult(
        messages,
        warehouse.publish(
            "publish_error_report", build_error_report_changes(messages, run)
        ),
    )
