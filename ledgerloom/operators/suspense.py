"""Match suspense deposits to their clearing lines by schedule number."""

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import BATCH, IS_ACTIVE, total
from ledgerloom.functions.sql import (
    to_column_map,
    first_label,
    lit,
    to_aliased_columns,
    non_null_array,
)
from ledgerloom.operators.coding import with_coding
from ledgerloom.operators.history import (
    BATCH_KEY,
    MATCHED_LINE_COLUMNS,
    History,
    select_lowest_two_lines,
    get_clearing_candidates,
)
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import MeasuredFrame, null_safe_join, measure
from ledgerloom.settings import Codes
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import CODING_COLUMNS, LINE_COLUMNS, RESPONSE_COLUMNS

IS_CLEARING = "(suspense_code <=> 'C')"

_SCHEDULE_KEY = ["schedule_number", "tcode"]
_IS_SELF_MATCH = "lowest.line_id = line_id"


def _select_scheduled_lines(lines: DataFrame) -> DataFrame:
    """Materialize the few lines that have a schedule number, so that matching does not scan the rest."""
    return materialize(lines.filter("schedule_number IS NOT NULL"))


def _find_clearing_lines(
    lines: DataFrame, master: MasterData
) -> tuple[DataFrame, MeasuredFrame]:
    """Return the clearing lines with their ``suspense_tcode``, and the distinct schedule keys to look up."""
    suspense_tcodes = master.tcodes.filter("suspense_tcode IS NOT NULL").select(
        "tcode", "suspense_tcode"
    )
    clearing_lines = master.attach(
        lines.filter(f"{IS_CLEARING} AND schedule_number IS NOT NULL"),
        suspense_tcodes,
        "tcode",
        "inner",
    )
    lookup_keys = measure(
        clearing_lines.selectExpr(
            "schedule_number", "suspense_tcode AS tcode"
        ).distinct()
    )
    # With no clearing lines, limit(0) lets the optimizer prune the entire lookup.
    return clearing_lines if lookup_keys.count else clearing_lines.limit(0), lookup_keys


def _load_stored_schedules(history: History, lookup_keys: MeasuredFrame) -> DataFrame:
    return lookup_keys.prefilter(history.schedules_for(lookup_keys.rows), _SCHEDULE_KEY)


def _with_clearing_match(
    clearing_lines: DataFrame,
    candidates: DataFrame,
    output_column: str,
    skip_condition: str,
    *extra_keys: str,
) -> DataFrame:
    """Add each clearing line's candidate with the lowest ID, or the second lowest if ``skip_condition`` holds."""
    lowest_two_aggs = to_aliased_columns(
        lowest="max(IF(place = 1, line, NULL))",
        runner_up="max(IF(place = 2, line, NULL))",
    )
    candidate_pairs = (
        select_lowest_two_lines(candidates, *extra_keys)
        .groupBy(
            "schedule_number", *to_aliased_columns(suspense_tcode="tcode"), *extra_keys
        )
        .agg(*lowest_two_aggs)
    )
    return (
        null_safe_join(
            clearing_lines,
            candidate_pairs,
            ["schedule_number", "suspense_tcode", *extra_keys],
            "left",
        )
        .withColumns(
            to_column_map(**{output_column: f"IF({skip_condition}, runner_up, lowest)"})
        )
        .drop("lowest", "runner_up")
    )


def _reversals(clearing_lines: DataFrame, master: MasterData) -> DataFrame:
    """Reverse each clearing line that matched a ``deposit``, using the deposit's coding. No ``line_id`` is assigned yet."""
    null_columns = ("suspense_code", "error_codes", *RESPONSE_COLUMNS)
    reversal_columns = to_column_map(
        trigger_line_id="line_id",
        match_line_id="deposit.line_id",
        reverse_code="'2'",
        **{name: f"CAST(NULL AS {LINE_COLUMNS[name]})" for name in null_columns},
        **{name: f"deposit.{name}" for name in MATCHED_LINE_COLUMNS},
        **{name: f"deposit.coding.{name}" for name in CODING_COLUMNS},
    )
    reversals = clearing_lines.filter("deposit IS NOT NULL").withColumns(
        reversal_columns
    )
    coded_reversals = with_coding(
        reversals,
        master,
        "deposit.coding IS NULL",
        f"coalesce(deposit.coded_on, {lit(master.today)})",
    )
    return coded_reversals.drop("line_id", "deposit", "suspense_tcode", "batch", "own")


def build_suspense_reversals(
    lines: DataFrame, history: History, master: MasterData
) -> DataFrame:
    """Build the reversal that moves each clearing line's matching deposit out of suspense."""
    clearing_lines, lookup_keys = _find_clearing_lines(lines, master)
    return _reversals(
        _with_clearing_match(
            clearing_lines,
            _load_stored_schedules(history, lookup_keys),
            "deposit",
            _IS_SELF_MATCH,
        ),
        master,
    )


def build_batch_suspense_reversals(
    validated_lines: DataFrame, history: History, master: MasterData
) -> DataFrame:
    """Build reversals, with their final status, for the clearing lines that were valid after the funds check.

    A clearing line is matched against its own batch as of the funds check, and all other lines as stored. The
    reversal is added to the batch as a valid line, so it fails if its document's year, event or transfer fails.
    """
    funds_checked = validated_lines.withColumns(
        to_column_map(
            trigger_status="record_status",
            record_status="funded_status",
            batch=BATCH_KEY,
        )
    )
    scheduled_lines = _select_scheduled_lines(funds_checked)
    clearing_lines, lookup_keys = _find_clearing_lines(
        scheduled_lines.filter("record_status = 'V'"), master
    )
    stored_candidates = _load_stored_schedules(history, lookup_keys)
    first_per_batch = (
        stored_candidates.groupBy(*_SCHEDULE_KEY, "line.batch")
        .agg(*to_aliased_columns(line="min(line)"))
        .drop("batch")
    )
    batch_candidates = lookup_keys.prefilter(
        get_clearing_candidates(scheduled_lines, "batch", "old_status = 'P'"),
        _SCHEDULE_KEY,
    ).select("*", "line.batch")
    matched = _with_clearing_match(
        clearing_lines, first_per_batch, "deposit", "lowest.batch = batch"
    )
    matched = _with_clearing_match(
        matched, batch_candidates, "own", _IS_SELF_MATCH, "batch"
    ).withColumns(to_column_map(deposit="least(deposit, own)"))

    year_key = [*BATCH, "doc_key", "can_fy"]
    failed_lines = funds_checked.filter(
        "record_status = 'E' AND doc_key IS NOT NULL AND can_fy IS NOT NULL"
    )
    failed_years = failed_lines.groupBy(*year_key).agg(
        *to_aliased_columns(year_failed="count(*) > 0")
    )
    error_conditions = {
        "TXN018": "year_failed",
        "EVENT": "event_failed",
        "TRANSFER": "transfer_failed",
    }
    status_columns = to_column_map(
        record_status=f"IF({' OR '.join(error_conditions.values())}, 'E', 'P')",
        error_codes=non_null_array(*map(first_label, error_conditions.items())),
    )
    return (
        null_safe_join(_reversals(matched, master), failed_years, year_key, "left")
        .withColumns(status_columns)
        .drop("year_failed")
    )


def build_staged_suspense_reversals(
    staged_lines: DataFrame, history: History, master: MasterData, in_sequence: bool
) -> DataFrame:
    """Build reversals for posted staged lines, which are not in the ledger yet and carry their file's ``last_line_id``.

    A clearing line with no ledger match falls back to its own file or, with ``in_sequence``, to all
    files up to and including its own. Fallback matches are flagged as ``match_staged``.
    """
    scheduled_lines = _select_scheduled_lines(staged_lines)
    clearing_lines, lookup_keys = _find_clearing_lines(
        scheduled_lines.withColumns(to_column_map(batch="file_name")), master
    )
    staged_candidates = lookup_keys.prefilter(
        get_clearing_candidates(scheduled_lines, "file_name", "false"), _SCHEDULE_KEY
    ).select("*", "line.batch")
    matched = _with_clearing_match(
        clearing_lines,
        _load_stored_schedules(history, lookup_keys),
        "deposit",
        _IS_SELF_MATCH,
    )
    matched = _with_clearing_match(
        matched,
        staged_candidates,
        "own",
        _IS_SELF_MATCH,
        *([] if in_sequence else ["batch"]),
    )
    deposit_columns = to_column_map(
        match_staged="deposit IS NULL",
        deposit="coalesce(deposit, IF(own.line_id <= last_line_id, own, NULL))",
    )
    return _reversals(matched.withColumns(deposit_columns), master)


def uncleared_suspense(ledger: DataFrame, codes: Codes) -> DataFrame:
    """Return the deposited and cleared suspense totals and the resulting ``state`` for each schedule number."""
    state = first_label(
        ("NO_DEPOSIT", "deposit_lines = 0"),
        ("OPEN", "deposited > cleared"),
        ("CLEARED", "deposited = cleared"),
        otherwise="OVERCLEARED",
    )
    return (
        ledger.filter(
            f"{IS_ACTIVE} AND schedule_number IS NOT NULL AND ({IS_CLEARING} OR tcode = {lit(codes.suspense)})"
        )
        .groupBy("schedule_number")
        .agg(
            *to_aliased_columns(
                deposit_lines=f"count_if(NOT {IS_CLEARING})",
                clearing_lines=f"count_if({IS_CLEARING})",
                deposited=total(where=f"NOT {IS_CLEARING}"),
                cleared=total(where=IS_CLEARING),
                first_deposit=f"min(IF({IS_CLEARING}, NULL, accounting_date))",
            )
        )
        .withColumns(to_column_map(state=state))
    )
