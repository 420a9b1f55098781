"""Lifecycle operations on interface lines between runs: correct, reject, reset and archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import BATCH, DOC_KEY, ERROR_CODES, IS_PENDING, total
from ledgerloom.functions.sql import (
    to_column_map,
    first_label,
    is_in,
    lit,
    to_aliased_columns,
)
from ledgerloom.operators.scale import measure
from ledgerloom.sources.tables import LINE_COLUMNS, RESPONSE_COLUMNS

DOCUMENT_REQUEST_KEY = ["document_number", "document_ref", *BATCH]
DOCUMENT_YEAR_KEY = ["document_number", "document_ref", "file_name", "can_fy"]
RUN_KEY = ["file_name", "request_id"]
# Columns that a clerk is allowed to correct.
CORRECTABLE_COLUMNS = (
    *(
        "accounting_date",
        "tcode",
        "reverse_code",
        "document_ref",
        "document_number",
        "can",
        "task_number",
        "can_fy",
    ),
    *(
        "object_class",
        "amount",
        "expenditure_item_date",
        "schedule_number",
        "suspense_code",
        "ier",
        "gl_code",
    ),
    "primary_ein",
)

RETURN_CODE = first_label(
    (0, "total_lines > 0 AND posted_lines = total_lines"),
    (1, "posted_lines > 0 AND failed_lines > 0"),
    otherwise=2,
)
# Return code across files or batches: 0 if all fully posted (or there are none), 1 if any line posted, else 2.
OVERALL_RETURN_CODE = first_label(
    (0, "count_if(total_lines = 0 OR posted_lines < total_lines) = 0"),
    (1, "sum(posted_lines) > 0"),
    otherwise=2,
)
_STATUS_CONDITIONS = {
    "total_lines": "true",
    "posted_lines": "record_status = 'P'",
    "failed_lines": "record_status = 'E'",
    "rejected_lines": "record_status = 'R'",
}
STATUS_COUNTS = {
    name: f"count_if({condition})" for name, condition in _STATUS_CONDITIONS.items()
}
# Equivalent of ``STATUS_COUNTS`` for the pre-aggregated output of ``aggregate_lines_by_status``.
STATUS_SUMS = {
    name: f"coalesce(sum(lines) FILTER (WHERE {condition}), 0)"
    for name, condition in _STATUS_CONDITIONS.items()
}
# Expressions for a batch's error code and its message, which aggregates the distinct codes of its failed lines.
BATCH_ERROR = first_label(
    ("ERROR", "batch_status = 'E'"), ("UNPROCESSED", "batch_status = 'U'")
)
FAILED_CODES = """nullif(array_join(sort_array(array_distinct(flatten(
    collect_set(IF(record_status = 'E', error_codes, NULL))))), ','), '')"""


def select_lines(lines: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Filter lines with a null-safe semi join on all columns of ``keys``.

    The key columns set the scope: a request, a file, a batch, or a document and year. If ``keys``
    is None, all lines are returned.
    """
    if keys is None:
        return lines
    distinct_keys = measure(keys.distinct())
    return distinct_keys.attach(
        lines, distinct_keys.rows, keys.columns, "left_semi", spread_by="line_id"
    )


def select_batches(lines: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Return all lines of every batch that has a line matched by :func:`select_lines`."""
    return (
        lines
        if keys is None
        else select_lines(lines, select_lines(lines, keys).select(*BATCH))
    )


def find_batches_by_status(lines: DataFrame, *statuses: str) -> DataFrame:
    """Return the keys of batches with at least one line in any of the given statuses."""
    return lines.filter(is_in("record_status", statuses)).select(*BATCH).distinct()


def reject_documents(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Set lines matching ``requests`` to rejected (R) and return the changed lines with their ``old_status``."""
    return select_lines(
        lines.filter("record_status <> 'R'"), requests.select(*DOCUMENT_REQUEST_KEY)
    ).withColumns(
        to_column_map(
            old_status="record_status",
            record_status="'R'",
            error_codes=f"array_append({ERROR_CODES}, 'REJECT')",
        )
    )


def reset_lines(lines: DataFrame, include_posted: bool = False) -> DataFrame:
    """Reset lines to new (N) and clear their errors, adding ``old_status`` and ``was_reset``.

    Rejected lines are never reset. Posted lines are reset only if ``include_posted`` is set,
    which allows them to be posted a second time.
    """
    should_reset = (
        "record_status <> 'R'" if include_posted else "record_status NOT IN ('P', 'R')"
    )
    return lines.withColumns(
        to_column_map(
            old_status="record_status",
            was_reset=should_reset,
            record_status=f"IF({should_reset}, 'N', record_status)",
            error_codes=f"IF({should_reset}, NULL, error_codes)",
        )
    )


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per ``line_id`` in ``corrections``, with its ``outcome``, ``old_values`` and ``new_values``.

    Every column in ``corrections`` is overwritten, even with null. An APPLIED row is the corrected
    line, with ``funds_verdict`` cleared and a valid (V) status reset to new (N). The other outcomes
    are NOT_WAITING, FINISHED, CONFLICTING (differing corrections for one line) and UNCHANGED.
    """
    update_columns = [name for name in corrections.columns if name != "line_id"]
    if not update_columns or not set(update_columns) <= set(CORRECTABLE_COLUMNS):
        raise ValueError(
            f"Corrections need line_id and some of {', '.join(CORRECTABLE_COLUMNS)}"
        )
    values_struct = (
        "struct("
        + ", ".join(
            f"CAST({name} AS {LINE_COLUMNS[name]}) AS {name}" for name in update_columns
        )
        + ")"
    )
    corrections_by_line = corrections.groupBy(
        *to_aliased_columns(line_id="bigint(line_id)")
    ).agg(
        *to_aliased_columns(
            new_values=f"max({values_struct})",
            conflicting=f"NOT min({values_struct}) <=> max({values_struct})",
        )
    )
    outcome = first_label(
        ("NOT_WAITING", "record_status IS NULL"),
        ("FINISHED", "record_status IN ('P', 'R')"),
        ("CONFLICTING", "conflicting"),
        ("UNCHANGED", "new_values <=> old_values"),
        otherwise="APPLIED",
    )
    updates = to_column_map(
        **{name: f"new_values.{name}" for name in update_columns},
        outcome=outcome,
        record_status="IF(record_status = 'V', 'N', record_status)",
        funds_verdict="string(NULL)",
    )
    joined = corrections_by_line.join(
        lines.withColumns(to_column_map(old_values=values_struct)), "line_id", "left"
    )
    return (
        joined.withColumns(updates)
        .withColumns(to_column_map(doc_key=DOC_KEY))
        .drop("conflicting")
    )


def with_responses(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join lines to ``responses`` on ``line_id``, overwriting the response columns it provides."""
    update_columns = [name for name in RESPONSE_COLUMNS if name in responses.columns]
    responses_by_line = responses.groupBy("line_id").agg(
        *to_aliased_columns(
            answers="count(*)", **{name: f"first({name})" for name in update_columns}
        )
    )
    measured_responses = measure(responses_by_line, repeated="count_if(answers > 1)")
    if measured_responses.figures["repeated"]:
        raise ValueError(
            f"{measured_responses.figures['repeated']} lines have more than one reply"
        )
    return lines.drop(*update_columns).join(
        measured_responses.for_join().drop("answers"), "line_id"
    )


def set_batch_status(batches: DataFrame, status_updates: DataFrame) -> DataFrame:
    """Set ``batch_status`` and ``error_code`` from ``status_updates`` on matching batches, and append its ``message``.

    A batch already in the target status is unchanged, and one reset to new (N) has its error code
    and messages cleared. Other columns of ``status_updates`` are passed through.
    """
    field_exprs = {
        "batch_status": "new_batch_status",
        "error_code": "IF(new_batch_status = 'N', NULL, new_error_code)",
        "message": "IF(new_batch_status = 'N', NULL, nullif(concat_ws('; ', message, new_message), ''))",
    }
    rename_map = {name: f"new_{name}" for name in field_exprs}
    updates = to_column_map(
        **{
            name: f"IF(new_batch_status <> batch_status, {expr}, {name})"
            for name, expr in field_exprs.items()
        }
    )
    return (
        batches.join(status_updates.withColumnsRenamed(rename_map), BATCH, "left")
        .withColumns(updates)
        .drop(*rename_map.values())
    )


def set_line_status(lines: DataFrame, status: str, message: str | None) -> DataFrame:
    """Set ``status``, append any ``message`` to the error codes, and return only the lines whose status changed.

    Setting the status to new (N) clears the error codes.
    """
    error_codes = (
        ERROR_CODES
        if message is None
        else f"array_append({ERROR_CODES}, {lit(message)})"
    )
    updates = to_column_map(
        record_status=lit(status),
        error_codes=f"IF({status == 'N'}, NULL, {error_codes})",
    )
    return lines.filter(f"record_status <> {lit(status)}").withColumns(updates)


def mark_runs_and_documents(
    lines: DataFrame, runs: DataFrame, documents: DataFrame
) -> DataFrame:
    """Flag lines that match ``runs`` or ``documents`` for archival, adding ``moves`` and ``scope``.

    The scope is REQUEST if the line's run is listed, otherwise DOCUMENT if its document and year
    are. Null keys never match.
    """
    for flag, keys, key_columns in (
        ("in_run", runs, RUN_KEY),
        ("in_document", documents, DOCUMENT_YEAR_KEY),
    ):
        distinct_keys = measure(
            keys.select(*key_columns)
            .dropna()
            .distinct()
            .selectExpr("*", f"true AS {flag}")
        )
        lines = distinct_keys.attach(
            lines, distinct_keys.rows, key_columns, "left", spread_by="line_id"
        )
    scope = first_label(("REQUEST", "in_run"), ("DOCUMENT", "in_document"))
    return lines.withColumns(
        to_column_map(scope=scope, moves=f"{scope} IS NOT NULL")
    ).drop("in_run", "in_document")


def mark_finished(lines: DataFrame) -> DataFrame:
    """Flag finished lines for archival, adding ``moves`` and the batch's archival ``scope``.

    A batch with no pending lines gets FILE scope, which archives all but its unprocessed lines.
    Any other batch gets STATUS scope, which archives only its posted lines.
    """
    batch_scopes = measure(
        lines.groupBy(*BATCH).agg(
            *to_aliased_columns(scope=f"IF(bool_or({IS_PENDING}), 'STATUS', 'FILE')")
        )
    )
    should_archive = "IF(scope = 'FILE', record_status <> 'U', record_status = 'P')"
    return batch_scopes.attach(
        lines, batch_scopes.rows, BATCH, spread_by="line_id"
    ).withColumns(to_column_map(moves=should_archive))


def mark_selected(
    lines: DataFrame, keys: DataFrame | None, statuses: Sequence[str] | None
) -> DataFrame:
    """Flag lines that match ``keys`` and ``statuses`` for archival, adding the same columns as :func:`mark_finished`."""
    should_archive = "true" if statuses is None else is_in("record_status", statuses)
    if keys is not None:
        distinct_keys = measure(keys.distinct().selectExpr("*", "true AS moves"))
        lines = distinct_keys.attach(
            lines, distinct_keys.rows, keys.columns, "left", spread_by="line_id"
        )
        should_archive = f"moves IS NOT NULL AND {should_archive}"
    return lines.withColumns(to_column_map(scope="'SELECTION'", moves=should_archive))


def aggregate_lines_by_status(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the line count (``lines``) and ``signed`` total per group, status and, for failed lines, error codes.

    Collecting codes in an aggregation makes Spark sort its input, so summaries start from this
    small pre-aggregated result.
    """
    error_codes = to_aliased_columns(
        error_codes="IF(record_status = 'E', error_codes, NULL)"
    )
    return lines.groupBy(*group_columns, "record_status", *error_codes).agg(
        *to_aliased_columns(lines="count(*)", signed=total())
    )


def summarize_archival(marked_lines: DataFrame) -> DataFrame:
    """Summarize archived and retained lines per batch. The batch itself is archived once only unprocessed lines remain."""
    status = first_label(
        ("U", "bool_or(record_status = 'U')"),
        ("N", f"bool_or({IS_PENDING})"),
        ("P", "bool_and(record_status = 'P')"),
        otherwise="E",
    )
    return (
        aggregate_lines_by_status(marked_lines, *BATCH, "scope", "moves")
        .groupBy(*BATCH, "scope")
        .agg(
            *to_aliased_columns(
                moved_lines="coalesce(sum(lines) FILTER (WHERE moves), 0)",
                kept_lines="coalesce(sum(lines) FILTER (WHERE NOT moves), 0)",
                moved_amount=total("signed", "moves"),
                batch_archived="bool_or(moves) AND bool_and(moves OR record_status = 'U')",
                batch_status=status,
                message=FAILED_CODES,
                **STATUS_SUMS,
            )
        )
    )


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Count lines by status per file and request, and add a return code: 0 if all posted, 1 on partial failure, else 2."""
    return (
        lines.groupBy("file_name", "request_id")
        .agg(*to_aliased_columns(**STATUS_COUNTS))
        .selectExpr(
            "*",
            f"{RETURN_CODE} AS return_code",
            "IF(return_code = 0, 'P', 'E') AS batch_status",
        )
    )
