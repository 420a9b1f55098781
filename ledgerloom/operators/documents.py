"""Document-level validation rules, which pass or fail a document's lines together.

Lines with the same batch, document, fiscal year, ledger, transaction code and status are equivalent
under these rules. :func:`aggregate_line_groups` therefore pre-aggregates them to one row per group,
the rules run on that smaller DataFrame with a shared partitioning, and :func:`apply_group_results`
joins the results back to the lines. Groups are salted so no task holds all lines of a large document.

In the aggregated rows, ``record_status`` is the input status and ``status`` is the current status.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import (
    BATCH,
    COUNTED_AMOUNT,
    ERROR_CODES,
    IS_REVERSAL,
    MONEY_TOTAL_TYPE,
    total,
)
from ledgerloom.functions.sql import (
    EMPTY_STRING_ARRAY,
    to_column_map,
    composite_key,
    first_label,
    is_in,
    lit,
    to_aliased_columns,
)
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import LINE_SALT, null_safe_join
from ledgerloom.settings import Codes

EVENT_KEY = [*BATCH, "ledger_code", "doc_key"]
# Line group columns required by ``assign_event_ids`` and the event aggregation.
EVENT_FACTS = ("has_event", "submitted", "event_lines")

_LINE_GROUP_KEY = [
    "doc_key",
    *BATCH,
    "can_fy",
    "ledger_code",
    "tcode",
    "record_status",
    "salt",
]

# A funds packet rejects a line on any F result code except the advisory F06, unless the packet is a
# summary (it has a template), is an encumbrance (E) or has no debit.
_PACKET_REJECTED = """exists(packets, p -> startswith(p.result_code, 'F') AND p.result_code <> 'F06'
    AND p.template_id IS NULL AND p.actual_flag <> 'E' AND p.entered_dr <> 0)"""


def _document_window_expr(agg_expr: str, *partition_cols: str) -> str:
    """Build a window aggregate over a document's line groups. The result is null when doc_key is null.

    Keys tend to share a prefix, so leading with their hash makes the sort much faster.
    """
    return f"nvl2(doc_key, {agg_expr} OVER (PARTITION BY {', '.join(['doc_hash', 'doc_key', *BATCH, *partition_cols])}), NULL)"


def _mark_failed(
    groups: DataFrame, condition: str, error_code: str, replacing: bool = False
) -> DataFrame:
    new_codes = (
        f"array({lit(error_code)})"
        if replacing
        else f"array_append(gained, {lit(error_code)})"
    )
    return groups.withColumns(
        to_column_map(
            status=f"IF({condition}, 'E', status)",
            gained=f"IF({condition}, {new_codes}, gained)",
            keeps_codes=f"IF({condition}, keeps_codes AND {not replacing}, keeps_codes)",
        )
    )


def aggregate_line_groups(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per salted group key, with the metrics the validation rules need."""
    return (
        lines.withColumns(to_column_map(salt=LINE_SALT))
        .groupBy(*_LINE_GROUP_KEY)
        .agg(
            *to_aliased_columns(
                line_count="count(*)",
                first_line_id="min(line_id)",
                ids="bit_xor(bigint(conv(left(md5(string(line_id)), 15), 16, 10)))",
                counted_amount=total(COUNTED_AMOUNT),
                funds_refused=f"bool_or(NOT {IS_REVERSAL} AND NOT funds_verdict <=> 'PASS')",
                event_refused="bool_or(event_result <> 'SUCCESS')",
                transfer_refused="bool_or(transfer_error IS NOT NULL)",
            )
        )
        .selectExpr(
            "*",
            "record_status AS status",
            f"{EMPTY_STRING_ARRAY} AS gained",
            "true AS keeps_codes",
        )
        .repartition("doc_key", *BATCH)
        .withColumns(to_column_map(doc_hash=f"xxhash64(doc_key, {', '.join(BATCH)})"))
    )


def select_validation_results(groups: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the group key, validation results and ``extra_cols``, dropping intermediate columns."""
    return groups.selectExpr(
        *_LINE_GROUP_KEY, "status", "gained", "keeps_codes", *extra_cols
    )


def apply_group_results(
    lines: DataFrame, groups: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the lines of the given groups with updated status and error codes, plus ``extra_cols``.

    Accounting system codes (EVENT, TRANSFER) already present from an earlier run are not duplicated.
    """
    new_codes = "gained"
    for code in map(lit, ("EVENT", "TRANSFER")):
        new_codes = f"array_remove({new_codes}, IF(NOT array_contains({ERROR_CODES}, {code}), '', {code}))"
    return (
        null_safe_join(
            lines.withColumns(to_column_map(salt=LINE_SALT)),
            select_validation_results(groups, *extra_cols),
            _LINE_GROUP_KEY,
        )
        .withColumns(
            to_column_map(
                record_status="status",
                error_codes=f"IF(keeps_codes, {ERROR_CODES} || {new_codes}, gained)",
            )
        )
        .drop("salt", "status", "gained", "keeps_codes")
    )


def advance_status(groups: DataFrame, from_status: str, to_status: str) -> DataFrame:
    """Move all groups in ``from_status`` to ``to_status``. Used when a check is skipped."""
    return groups.withColumns(
        to_column_map(
            status=f"IF(status = {lit(from_status)}, {lit(to_status)}, status)"
        )
    )


def propagate_errors(groups: DataFrame) -> DataFrame:
    """Fail new, valid and posted lines sharing a document and year with a failed line (``cause_line_id``)."""
    first_failed_id = _document_window_expr(
        "min(IF(status = 'E', first_line_id, NULL))", "can_fy"
    )
    with_cause = groups.withColumns(
        to_column_map(
            cause_line_id=f"IF(status IN ('N', 'V', 'P') AND can_fy IS NOT NULL, {first_failed_id}, NULL)"
        )
    )
    return _mark_failed(
        with_cause, "cause_line_id IS NOT NULL", "TXN018", replacing=True
    )


def check_amounts(groups: DataFrame, codes: Codes) -> DataFrame:
    """Check that all transaction codes have the same total in each document that still has new lines.

    Adds ``lowest_sum``, ``highest_sum`` and ``amounts_outcome`` (null for documents with no new lines).
    """
    with_tcode_sums = groups.withColumns(
        to_column_map(
            tcode_sum=f"CAST({_document_window_expr('sum(counted_amount)', 'tcode')} AS {MONEY_TOTAL_TYPE})"
        )
    )
    with_document_stats = with_tcode_sums.withColumns(
        to_column_map(
            has_new=_document_window_expr("bool_or(status = 'N')"),
            lowest_tcode=_document_window_expr(
                "min(IF(status IN ('N', 'V'), tcode, NULL))"
            ),
            lowest_sum=_document_window_expr("min(tcode_sum)"),
            highest_sum=_document_window_expr("max(tcode_sum)"),
        )
    )
    outcome = first_label(
        (None, "NOT has_new <=> true"),
        ("SKIPPED", is_in("lowest_tcode", codes.one_sided)),
        ("EQUAL", "lowest_sum = highest_sum"),
        otherwise="TXN016",
    )
    return _mark_failed(
        with_document_stats.withColumns(to_column_map(amounts_outcome=outcome)),
        "amounts_outcome = 'TXN016'",
        "TXN016",
    )


def summarize_document_amounts(groups: DataFrame) -> DataFrame:
    """Return one summary row per document evaluated by :func:`check_amounts`."""
    return (
        groups.filter("amounts_outcome IS NOT NULL")
        .groupBy(*BATCH, "doc_key", "lowest_sum", "highest_sum", "amounts_outcome")
        .agg(*to_aliased_columns(line_count="sum(line_count)"))
        .selectExpr(
            *BATCH,
            "doc_key",
            "line_count",
            "lowest_sum",
            "highest_sum",
            "amounts_outcome AS outcome",
        )
    )


def check_funds(groups: DataFrame, master: MasterData) -> DataFrame:
    """Fail a whole document if any of its funds requests did not pass; otherwise mark its new lines valid.

    Adds ``funds_checked`` for documents with a new line, and ``asks_funds`` for groups whose
    non-reversal lines require a funds request.
    """
    funds_tcodes = master.first_lookup("FUNDS_CHECK_TCODE", "tcode", asks_funds="true")
    with_funds_flags = (
        master.attach(groups, funds_tcodes, "tcode")
        .withColumns(
            to_column_map(
                asks_funds="status = 'N' AND asks_funds IS NOT NULL AND doc_key IS NOT NULL"
            )
        )
        .withColumns(
            to_column_map(
                funds_checked=_document_window_expr("bool_or(status = 'N')"),
                lacks_funds=_document_window_expr(
                    "bool_or(asks_funds AND funds_refused)"
                ),
            )
        )
    )
    with_funds_errors = _mark_failed(
        with_funds_flags, "lacks_funds", "FUNDS", replacing=True
    )
    return with_funds_errors.withColumns(
        to_column_map(status="IF(funds_checked AND status = 'N', 'V', status)")
    )


def with_funds_request_flag(lines: DataFrame) -> DataFrame:
    """Replace the joined group-level ``asks_funds`` flag with a line-level ``requested`` flag."""
    return lines.withColumns(
        to_column_map(requested=f"asks_funds <=> true AND NOT {IS_REVERSAL}")
    ).drop("asks_funds")


def mark_event_submissions(groups: DataFrame) -> DataFrame:
    """Flag valid lines as ``submitted``, and all lines in the same document and ledger as ``has_event``.

    ``event_lines`` is a hash of the line IDs in both sets.
    """
    all_ids_hash, submitted_ids_hash = (
        _document_window_expr(f"bit_xor({ids_expr})", "ledger_code")
        for ids_expr in ("ids", "IF(status = 'V', ids, 0)")
    )
    return groups.withColumns(
        to_column_map(
            submitted="status = 'V'",
            has_event=_document_window_expr("bool_or(status = 'V')", "ledger_code"),
            event_failed=_document_window_expr(
                "bool_or(status = 'V' AND event_refused)", "ledger_code"
            ),
            event_lines=f"{all_ids_hash} + {submitted_ids_hash}",
        )
    )


def assign_event_ids(lines: DataFrame) -> DataFrame:
    """Derive ``event_id`` from the event key and joined ``EVENT_FACTS``. Lines with no event keep their existing ID."""
    event_id = f"sha2({composite_key(*EVENT_KEY, 'event_lines')}, 256)"
    return lines.withColumns(
        to_column_map(event_id=f"IF(has_event, {event_id}, event_id)")
    ).drop("event_lines")


def apply_event_responses(groups: DataFrame) -> DataFrame:
    """Fail documents with a rejected event and batches with a transfer error. Run after :func:`mark_event_submissions`."""
    failed_batches = (
        groups.filter("submitted AND transfer_refused")
        .groupBy(*BATCH)
        .agg(*to_aliased_columns(transfer_failed="count(*) > 0"))
    )
    with_event_errors = _mark_failed(groups, "event_failed", "EVENT")
    return _mark_failed(
        null_safe_join(with_event_errors, failed_batches, BATCH, "left"),
        "transfer_failed",
        "TRANSFER",
    )


def post_lines(lines: DataFrame) -> DataFrame:
    """Fail ``submitted`` lines (flag joined from their group) rejected by a funds packet; post the remaining valid lines."""
    is_rejected = f"submitted AND {_PACKET_REJECTED}"
    is_new_error = "NOT array_contains(error_codes, 'TXN029')"
    updates = to_column_map(
        record_status=f"CASE WHEN {is_rejected} THEN 'E' WHEN record_status = 'V' THEN 'P' ELSE record_status END",
        error_codes=f"IF({is_rejected} AND {is_new_error}, array_append(error_codes, 'TXN029'), error_codes)",
    )
    return lines.withColumns(updates)
