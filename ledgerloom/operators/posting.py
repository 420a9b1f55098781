"""Batch posting pipeline: batch setup checks, then line checks, then document checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ledgerloom.functions.lines import BATCH, ERROR_CODES, IS_ACTIVE, IS_PENDING
from ledgerloom.functions.sql import to_column_map, first_label, is_in
from ledgerloom.operators import documents
from ledgerloom.operators.coding import with_coding
from ledgerloom.operators.derivation import assign_posting_period
from ledgerloom.operators.events import accounting_events
from ledgerloom.operators.funds import Approvals
from ledgerloom.operators.history import History
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.replay import (
    SEGMENT_LINES,
    LineCheckReplay,
    replay_line_checks,
)
from ledgerloom.operators.scale import measure, with_new_ids
from ledgerloom.operators.suspense import (
    build_batch_suspense_reversals,
    build_staged_suspense_reversals,
)
from ledgerloom.settings import Codes
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import PERIOD_COLUMNS

REQUIRED_SETTINGS = ("INITIAL_ACCOUNT", "JOURNAL_SOURCE", "JOURNAL_CATEGORY")


@dataclass(frozen=True)
class PostingResult:
    """The processed ``lines``, their suspense ``reversals`` and accounting ``events``, and any approval ``lapses``."""

    lines: DataFrame
    reversals: DataFrame
    events: DataFrame
    lapses: DataFrame | None = None


def check_batch_setup(lines: DataFrame, master: MasterData) -> DataFrame:
    """Return one row per batch that has pending lines, with its ``outcome``.

    The outcome is CLOSED if there is no open posting period, NO_SETUP if the ledger lacks a
    required setting or has no mapping rules, and READY otherwise.
    """
    settings = master.sole(
        master.lookups("SETUP", active=True), "setting", value="meaning"
    )
    has_required_settings = f"count_if({is_in('setting', REQUIRED_SETTINGS)} AND value IS NOT NULL) = {len(REQUIRED_SETTINGS)}"
    batches = assign_posting_period(
        lines,
        master,
        line_count="count(*)",
        new_lines="count_if(record_status = 'N')",
        waiting=f"bool_or({IS_PENDING})",
    )
    outcome_expr = first_label(
        ("CLOSED", "posting_date IS NULL"),
        ("READY", "has_settings AND has_rules"),
        otherwise="NO_SETUP",
    )
    return (
        batches.filter("waiting")
        .withColumns(
            {
                "has_settings": settings.selectExpr(has_required_settings).scalar(),
                "has_rules": master.lookups("TCODE_RULE")
                .selectExpr("count(*) > 0")
                .scalar(),
            }
        )
        .withColumns(to_column_map(outcome=outcome_expr))
        .selectExpr(
            *BATCH,
            "outcome",
            "IF(outcome = 'READY', 'N', 'U') AS batch_status",
            "IF(outcome = 'CLOSED', line_count, 0) AS failed_lines",
            "IF(outcome = 'NO_SETUP', new_lines, 0) AS unprocessed_lines",
            "period_name",
            "posting_date",
        )
    )


def _split_ready_batches(
    lines: DataFrame, master: MasterData
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those in READY batches and the rest, marking the latter with any batch setup failure."""
    batches = measure(
        check_batch_setup(lines, master).select(*BATCH, "outcome", *PERIOD_COLUMNS)
    )
    batch_outcomes = batches.rows.selectExpr(
        *BATCH, "outcome", "struct(period_name, posting_date) AS period"
    )
    lines_with_outcome = batches.attach(
        lines, batch_outcomes, BATCH, "left", spread_by="line_id"
    )
    failure_columns = to_column_map(
        record_status="""CASE WHEN outcome = 'CLOSED' THEN 'E'
            WHEN outcome = 'NO_SETUP' AND record_status = 'N' THEN 'U' ELSE record_status END""",
        error_codes=f"IF(outcome = 'CLOSED', array_append({ERROR_CODES}, 'TXN030'), error_codes)",
    )
    return lines_with_outcome.filter("outcome = 'READY'"), lines_with_outcome.filter(
        "NOT outcome <=> 'READY'"
    ).withColumns(failure_columns)


def _assign_reversal_ids(reversals: DataFrame, last_id: Column) -> DataFrame:
    return materialize(with_new_ids(reversals, "line_id", ["trigger_line_id"], last_id))


def _with_coding_and_period(
    lines: DataFrame, master: MasterData, condition: str
) -> DataFrame:
    """Set the coding and batch period on lines matching ``condition``. Requires the ``period`` struct column."""
    period_columns = to_column_map(
        **{name: f"IF({condition}, period.{name}, {name})" for name in PERIOD_COLUMNS}
    )
    return (
        with_coding(lines, master, condition).withColumns(period_columns).drop("period")
    )


def _run_document_checks(checked_lines: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate lines into groups and apply the document rules.

    The last two rules fail whole documents, so their errors need no further propagation.
    """
    groups = documents.propagate_errors(documents.aggregate_line_groups(checked_lines))
    return documents.check_funds(documents.check_amounts(groups, master.codes), master)


def _build_approvals(
    ready_lines: DataFrame,
    master: MasterData,
    requests: DataFrame | None,
    recorded_only: bool,
) -> Approvals:
    return Approvals(
        lambda: _with_coding_and_period(ready_lines.filter(IS_PENDING), master, "true"),
        requests,
        recorded_only,
    )


def find_lines_requesting_funds(
    lines: DataFrame,
    history: History,
    master: MasterData,
    requests: DataFrame | None = None,
) -> DataFrame:
    """The lines, coded, that posting the waiting batches from recorded replies would mark ``requested``.

    For a new line that depends on no reply. A valid one asks again if its approval among ``requests`` has lapsed.
    """
    ready_lines = _split_ready_batches(lines, master)[0]
    checked_lines = replay_line_checks(
        _build_approvals(ready_lines, master, requests, recorded_only=True).reopen(
            ready_lines
        ),
        history,
        master,
    )
    requesting_groups = _run_document_checks(checked_lines, master).filter("asks_funds")
    flagged_lines = documents.with_funds_request_flag(
        documents.apply_group_results(checked_lines, requesting_groups, "asks_funds")
    )
    return _with_coding_and_period(flagged_lines.filter("requested"), master, "true")


def post_stored_batches(
    lines: DataFrame,
    history: History,
    master: MasterData,
    was_reset: bool = False,
    requests: DataFrame | None = None,
    recorded_only: bool = False,
) -> PostingResult:
    """Validate and post each batch in ``lines`` that has pending lines, independently of the others.

    The lines are part of ``history`` and include the external systems' responses. A stored request in
    ``requests`` overrides a line's funds check result, and is its only source with ``recorded_only``.
    Lines validated by an earlier run skip the line checks unless their approval has lapsed, but can
    still fail with their document. The result keeps the stored status in ``old_status``, which the
    caller must supply if ``was_reset`` is set, and flags lines that are new to this run in ``was_new``.
    """
    was_new_column = to_column_map(was_new="record_status = 'N'")
    lines = lines.withColumns(was_new_column)
    if not was_reset:
        lines = lines.withColumns(to_column_map(old_status="record_status"))
    ready_lines, skipped_lines = _split_ready_batches(lines, master)
    approvals = _build_approvals(ready_lines, master, requests, recorded_only)
    ready_lines = approvals.reopen(ready_lines).withColumns(was_new_column)
    reactivated_lines = (
        ready_lines.filter(f"{IS_ACTIVE} AND old_status NOT IN ('N', 'V', 'P')")
        if was_reset
        else None
    )
    checked_lines = approvals.answer(
        replay_line_checks(ready_lines, history, master, unstored=reactivated_lines)
    )

    result_columns = (
        *documents.EVENT_FACTS,
        "status AS funded_status",
        "asks_funds",
        "event_failed",
        "transfer_refused",
    )
    group_results = measure(
        documents.select_validation_results(
            documents.mark_event_submissions(
                _run_document_checks(checked_lines, master)
            ),
            *result_columns,
        )
    )
    propagated_columns = (
        *documents.EVENT_FACTS,
        "asks_funds",
        "funded_status",
        "event_failed",
        "transfer_failed",
    )
    posted_lines = documents.post_lines(
        documents.apply_group_results(
            checked_lines,
            group_results.for_join(documents.apply_event_responses(group_results.rows)),
            *propagated_columns,
        )
    )
    processed_lines = posted_lines.unionByName(
        skipped_lines.filter("outcome IS NOT NULL"), allowMissingColumns=True
    )
    processed_lines = documents.with_funds_request_flag(
        documents.assign_event_ids(processed_lines)
    )
    processed_lines = materialize(
        _with_coding_and_period(
            processed_lines, master, "(requested OR funded_status = 'V')"
        )
    )

    reversals = _assign_reversal_ids(
        build_batch_suspense_reversals(processed_lines, history, master),
        history.last_line_id,
    )
    return PostingResult(
        processed_lines,
        reversals,
        accounting_events(processed_lines, master),
        approvals.lapses,
    )


def _post_without_responses(checked_lines: DataFrame, codes: Codes) -> DataFrame:
    """Apply the document rules and mark the lines that pass as posted."""
    groups = documents.check_amounts(
        documents.propagate_errors(documents.aggregate_line_groups(checked_lines)),
        codes,
    )
    groups = documents.mark_event_submissions(
        documents.advance_status(groups, "N", "V")
    )
    group_results = measure(
        documents.select_validation_results(
            documents.advance_status(groups, "V", "P"), *documents.EVENT_FACTS
        )
    )
    return documents.assign_event_ids(
        documents.apply_group_results(
            checked_lines, group_results.for_join(), *documents.EVENT_FACTS
        )
    )


def post_staged_files(
    lines: DataFrame,
    history: History,
    master: MasterData,
    in_sequence: bool = False,
    stretch_lines: int = SEGMENT_LINES,
) -> PostingResult:
    """Validate and post newly staged files. They have no external responses, so valid lines post directly.

    Each file is validated against ``history`` and its own lines. With ``in_sequence``, postings from
    earlier files also count, exactly as in a sequential run, although all files are validated at once.
    """
    ready_lines, skipped_lines = _split_ready_batches(lines, master)
    replay = LineCheckReplay(
        ready_lines,
        history,
        master,
        unstored=ready_lines,
        in_sequence=in_sequence,
        stretch_lines=stretch_lines,
    )

    def finalize_lines(checked_lines: DataFrame, blocked_lines: DataFrame) -> DataFrame:
        combined_lines = _post_without_responses(
            checked_lines, master.codes
        ).unionByName(blocked_lines, allowMissingColumns=True)
        return _with_coding_and_period(combined_lines, master, "record_status = 'P'")

    failures = replay.failures()
    processed_lines = first_pass_lines = materialize(
        finalize_lines(replay.apply(failures), skipped_lines)
    )
    while True:
        reversals = build_staged_suspense_reversals(
            processed_lines.filter("record_status = 'P'"), history, master, in_sequence
        )
        if not in_sequence:
            break
        # A reversal takes its coding from another document, so the replay cannot compute it in
        # advance. Feed the reversals back until the results converge; each iteration finalizes
        # at least the earliest unresolved file.
        measured_reversals = measure(reversals)
        reversals = measured_reversals.rows
        revised_failures = replay.revise(failures, measured_reversals)
        if revised_failures is None:
            break
        failures = revised_failures
        reprocessed_lines = finalize_lines(
            replay.revisable(replay.apply(failures)), replay.revisable(skipped_lines)
        )
        processed_lines = materialize(
            replay.revisable(first_pass_lines, "left_anti").unionByName(
                reprocessed_lines
            )
        )
    reversals = _assign_reversal_ids(
        reversals, processed_lines.selectExpr("max(line_id)").scalar()
    )
    return PostingResult(
        processed_lines, reversals, accounting_events(processed_lines, master)
    )
