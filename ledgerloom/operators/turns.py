"""Evaluate a document's lines in order with a Spark SQL fold. This is the only sequential part of posting.

A *chain* is an ordered sequence of *steps*, which are rows with the columns of ``STEP_SCHEMA``:

* A line step lists its rule checks in ``tests``. Each has the balance pools it ``reads`` and its margin in
  a snapshot where all lines are active. If a check fails or the line is ``invalid``, its deltas (``moves``)
  are withdrawn from their pools for the rest of its file.
* A file's ``closing`` step lists the ``years`` it could post, each with a check that fails if any
  line of that year has failed. Posted amounts apply to all later files.

A long chain is split into *segments* (the ``stretch`` column), which are folded in parallel from assumed
opening balances. Each records the margins closest to changing a check result, and is recomputed only if
its actual opening balances would change one of those results. No row ever holds more than one segment.
"""

from itertools import count

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, is_in, let, lit, to_aliased_columns
from ledgerloom.operators.scale import null_safe_join, measure, running_count
from ledgerloom.settings import Codes
from ledgerloom.sources.scratch import create_scratch_folder, write_through
from ledgerloom.sources.tables import BLOCK_BITS

# Addition preserves this type, which is required for a fold's accumulator.
AMOUNT = "DECIMAL(38,2)"
DELTAS_TYPE = f"ARRAY<STRUCT<pool STRING, amount {AMOUNT}>>"
READS_TYPE = "ARRAY<STRUCT<pool STRING, sign INT>>"
STEP_SCHEMA = {
    "line_id": "BIGINT",
    "closing": f"STRUCT<uneven BOOLEAN, years ARRAY<STRUCT<has_new BOOLEAN, lowest_tcode STRING, moves {DELTAS_TYPE}>>>",
    "file_name": "STRING",
    "invalid": "BOOLEAN",
    "tests": f"ARRAY<STRUCT<code STRING, margin {AMOUNT}, reads {READS_TYPE}, exact BOOLEAN, final BOOLEAN>>",
    "moves": DELTAS_TYPE,
}

_SEGMENT_KEY = ["chain", "stretch"]
_EMPTY_DELTAS = f"CAST(map() AS MAP<STRING, {AMOUNT}>)"
_EMPTY_MARGINS = f"CAST(array() AS ARRAY<ARRAY<{AMOUNT}>>)"
# Pool deltas relative to the snapshot: amounts posted by earlier files, and withdrawn for this file's failed lines.
_EMPTY_BALANCES = f"struct({_EMPTY_DELTAS} AS posted, {_EMPTY_DELTAS} AS withdrawn)"
# Appending copies the array, so margins are collected in chunks of this many steps.
_CHUNK_SIZE = 128


def as_steps(rows: DataFrame, **column_exprs: str) -> DataFrame:
    """Select ``chain`` and the ``STEP_SCHEMA`` columns, using null for any column without an expression."""
    step_columns = {
        name: f"CAST({column_exprs.get(name, 'NULL')} AS {sql_type})"
        for name, sql_type in STEP_SCHEMA.items()
    }
    return rows.select("chain", *to_aliased_columns(**step_columns))


def _merge_deltas_expr(left: str, operator: str, right: str) -> str:
    return f"map_zip_with({left}, {right}, (pool, one, other) -> coalesce(one, 0) {operator} coalesce(other, 0))"


def _adjusted_margin_expr(
    margin: str, reads: str, balances: str, same_file: str = "true"
) -> str:
    pool_delta = f"coalesce({balances}.posted[r.pool], 0) + IF({same_file}, coalesce({balances}.withdrawn[r.pool], 0), 0)"
    return f"aggregate({reads}, CAST({margin} AS {AMOUNT}), (shifted, r) -> shifted + r.sign * ({pool_delta}))"


def _violation_sign_expr(margin: str, exact: str) -> str:
    """Build SQL that returns 0 if a check passes, otherwise the sign of its margin. A null margin fails an exact check."""
    return f"CASE WHEN {margin} < 0 THEN -1 WHEN {exact} AND NOT {margin} <=> 0 THEN 1 ELSE 0 END"


def _apply_step_expr(balances: str, codes: Codes) -> str:
    """Build SQL for the balances after applying a ``step``, given the ``margins`` of its checks.

    A file posts its error-free years unless its transaction codes are required to balance and do not.
    """
    violation_signs = f"zip_with(step.tests, margins, (test, margin) -> {_violation_sign_expr('margin', 'test.exact')})"
    is_one_sided = is_in("array_min(years.lowest_tcode)", codes.one_sided)
    is_rejected = f"step.closing.uneven AND array_contains(years.has_new, true) AND NOT {is_one_sided}"
    add_year_deltas = _merge_deltas_expr("sums", "+", "map_from_entries(year.moves)")
    posted = let(
        f"IF({is_rejected}, {balances}.posted, aggregate(years, {balances}.posted, (sums, year) -> {add_year_deltas}))",
        years="filter(step.closing.years, (year, n) -> margins[n] >= 0)",
    )
    withdrawn = _merge_deltas_expr(
        f"{balances}.withdrawn", "-", "map_from_entries(step.moves)"
    )
    return f"""CASE WHEN step.closing IS NOT NULL THEN struct({posted} AS posted, {_EMPTY_DELTAS} AS withdrawn)
        WHEN step.invalid OR exists({violation_signs}, side -> side <> 0)
            THEN struct({balances}.posted AS posted, {withdrawn} AS withdrawn)
        ELSE {balances} END"""


def _fold_steps_expr(opening: str, codes: Codes) -> str:
    """Build SQL that folds ``steps`` into the final balances (``books``) and a ``log`` of each step's margins."""
    next_state = let(
        f"struct({_apply_step_expr('so_far.books', codes)} AS books, so_far.log || array(margins) AS log)",
        margins=f"transform(step.tests, test -> {_adjusted_margin_expr('test.margin', 'test.reads', 'so_far.books')})",
    )
    chunk_fold = f"""aggregate(slice(steps, place, {_CHUNK_SIZE}), struct(done.books AS books, {_EMPTY_MARGINS} AS log),
        (so_far, step) -> {next_state}, taken -> struct(taken.books AS books, done.log || taken.log AS log))"""
    initial_state = f"struct({opening} AS books, {_EMPTY_MARGINS} AS log)"
    return f"aggregate(sequence(1, size(steps), {_CHUNK_SIZE}), {initial_state}, (done, place) -> {chunk_fold})"


def _check_results_expr() -> str:
    """Build SQL for each check's margin and violation sign. Net totals exclude a line that failed an earlier check."""
    margin = "margins[n] - IF(test.exact AND array_min(slice(margins, 1, n)) < 0, get(step.moves, 0).amount, 0)"
    check_result = f"struct(test AS test, {margin} AS margin, {_violation_sign_expr(f'({margin})', 'test.exact')} AS side)"
    return f"transform(step.tests, (test, n) -> {check_result})"


def _failed_lines_expr(margin_log: str) -> str:
    """Build SQL for the lines in ``steps`` that fail a check, with error codes through the first ``final`` failure."""
    error_codes = let(
        "filter(broken, (b, n) -> NOT array_contains(slice(broken.final, 1, n), true)).code",
        broken=f"filter({_check_results_expr()}, verdict -> verdict.side <> 0 AND step.closing IS NULL).test",
    )
    lines = f"zip_with(steps, {margin_log}, (step, margins) -> struct(step.line_id AS line_id, {error_codes} AS earned))"
    return f"filter({lines}, line -> size(line.earned) > 0)"


def _margin_bounds_expr() -> str:
    """Build SQL for the margins closest to zero on each side per set of pools, net of the assumed ``opening``.

    Only margins from a segment's first file carry a file name, since earlier withdrawals do not affect later files.
    Margins are grouped by the hash of their ``kind``, which sorts much faster than an array of pools.
    """
    margin_entry = let(
        "struct(xxhash64(kind), abs(v.margin), step.line_id, kind AS kind, v.margin AS margin)",
        kind="""struct(IF(step.file_name = steps[0].file_name, step.file_name, NULL) AS file_name,
            v.test.reads AS reads, v.test.exact AS exact, v.side AS side)""",
    )
    margin_entries = f"transform(filter({_check_results_expr()}, v -> v.margin IS NOT NULL), v -> {margin_entry})"
    opening_offset = _adjusted_margin_expr(
        "0", "c.kind.reads", "opening", "c.kind.file_name IS NOT NULL"
    )
    closest_to_zero = "filter(ranked, (c, n) -> NOT c.kind <=> get(ranked, n - 1).kind)"
    return let(
        f"transform({closest_to_zero}, c -> struct(c.kind AS kind, c.margin - {opening_offset} AS net))",
        ranked=f"sort_array(flatten(zip_with(steps, folded.log, (step, margins) -> {margin_entries})))",
    )


def _segment_deltas_expr() -> str:
    """Build SQL for a segment's balance deltas: permanent postings, and withdrawals scoped to the file still open."""

    def delta_entries_expr(file_name: str, deltas: str) -> str:
        delta_entry = f"struct({file_name} AS file_name, entry.key AS pool, entry.value AS amount)"
        return f"transform(map_entries({deltas}), entry -> {delta_entry})"

    carried_withdrawals = f"IF(exists(steps, step -> step.closing IS NOT NULL), {_EMPTY_DELTAS}, opening.withdrawn)"
    posted = delta_entries_expr(
        "string(NULL)", _merge_deltas_expr("folded.books.posted", "-", "opening.posted")
    )
    withdrawn = delta_entries_expr(
        "element_at(steps, -1).file_name",
        _merge_deltas_expr("folded.books.withdrawn", "-", carried_withdrawals),
    )
    return f"{posted} || {withdrawn}"


def _collect_ordered_steps(
    steps: DataFrame, key: list[str], **extra_aggs: str
) -> DataFrame:
    """Collect each key's ``steps`` into a sorted array. A closing step sorts after the line with the same ID."""
    sorted_steps = f"sort_array(collect_list(nvl2(line_id, struct({', '.join(STEP_SCHEMA)}), NULL)))"
    return (
        steps.repartition(*key)
        .groupBy(*key)
        .agg(*to_aliased_columns(steps=sorted_steps, **extra_aggs))
    )


def evaluate_steps(steps: DataFrame, codes: Codes) -> DataFrame:
    """Return ``chain``, ``line_id`` and error codes (``earned``) of lines that fail a check, for chains of bounded length."""
    failures = _failed_lines_expr(f"{_fold_steps_expr(_EMPTY_BALANCES, codes)}.log")
    return _collect_ordered_steps(steps, ["chain"]).selectExpr(
        "chain", f"inline({failures})"
    )


def _fold_segments(steps: DataFrame, codes: Codes) -> DataFrame:
    """Return each segment's failed lines and one ``summary`` row. An input row with no line ID may supply its ``opening``."""
    opening_aggs = {
        "opening": f"coalesce(first(opening, true), {_EMPTY_BALANCES})",
        "certain": "bool_or(certain) IS TRUE",
    }
    failure = (
        "struct(failure.line_id AS line_id, failure.earned AS earned, NULL AS summary)"
    )
    failed_lines = (
        f"transform({_failed_lines_expr('folded.log')}, failure -> {failure})"
    )
    summary = f"struct(certain, {_margin_bounds_expr()} AS limits, {_segment_deltas_expr()} AS shifts)"
    results = f"{failed_lines} || array(struct(NULL AS line_id, NULL AS earned, {summary} AS summary))"
    fold_expr = let(results, folded=_fold_steps_expr("opening", codes))
    return _collect_ordered_steps(steps, _SEGMENT_KEY, **opening_aggs).selectExpr(
        *_SEGMENT_KEY, f"inline({fold_expr})"
    )


def _correct_opening_balances(summaries: DataFrame) -> DataFrame:
    """Return segments whose results are invalidated by the sum of preceding deltas, with that sum as their ``opening``.

    The opening is ``certain`` for the first such segment in a chain and speculative for the rest. Lookahead is limited to
    twice as many segments as the last pass finalized, so k segments need at most 3k folds even if speculation fails.
    """
    pool_lookups = """array_distinct(flatten(transform(summary.limits.kind, kind -> flatten(transform(kind.reads, r ->
        transform(array(NULL, kind.file_name), name ->
            struct(name AS file_name, r.pool AS pool, NULL AS amount)))))))"""
    preceding_window = "PARTITION BY chain, file_name, pool ORDER BY stretch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    posted, withdrawn = (
        f"map_from_entries(collect_list(IF(file_name IS {null_check}, struct(pool, opened), NULL)))"
        for null_check in ("NULL", "NOT NULL")
    )
    opening_balances = (
        summaries.selectExpr(*_SEGMENT_KEY, f"inline(summary.shifts || {pool_lookups})")
        .withColumns(to_column_map(opened=f"sum(amount) OVER ({preceding_window})"))
        .filter("amount IS NULL AND opened <> 0")
        .groupBy(*_SEGMENT_KEY)
        .agg(
            *to_aliased_columns(
                opening=f"struct({posted} AS posted, {withdrawn} AS withdrawn)"
            )
        )
    )
    margin = _adjusted_margin_expr(
        "l.net", "l.kind.reads", "opening", "l.kind.file_name IS NOT NULL"
    )
    result_changed = f"exists(summary.limits, l -> l.kind.side <> {let(_violation_sign_expr('margin', 'l.kind.exact'), margin=margin)})"
    checked_segments = summaries.join(
        opening_balances, _SEGMENT_KEY, "left"
    ).withColumns(to_column_map(tipped=result_changed))
    frontiers = checked_segments.groupBy("chain").agg(
        *to_aliased_columns(
            front="min(IF(tipped, stretch, NULL))",
            last_front="max(IF(summary.certain, stretch, 0))",
        )
    )
    stale_segments = null_safe_join(
        checked_segments.filter("tipped"), frontiers, ["chain"]
    ).filter("stretch < front + 2 * (front - last_front)")
    return stale_segments.selectExpr(
        *_SEGMENT_KEY, "opening", "stretch = front AS certain"
    )


def evaluate_steps_in_segments(
    steps: DataFrame, codes: Codes, segment_size: int
) -> DataFrame:
    """Evaluate steps like :func:`evaluate_steps`, but for chains of any length.

    Each pass reads only the range of segments that it recomputes, and appends only their results to a log.
    """
    order_columns = to_column_map(
        block=f"shiftright(line_id, {BLOCK_BITS})",
        ordinal="struct(line_id, closing IS NOT NULL)",
    )
    numbered_steps = running_count(
        steps.withColumns(order_columns), "turn", per=["chain"]
    )
    numbered_steps = numbered_steps.selectExpr(
        "chain", f"(turn - 1) DIV {segment_size} AS stretch", *STEP_SCHEMA
    )
    segmented_steps = write_through(
        numbered_steps.repartitionByRange("stretch", "chain").sortWithinPartitions(
            "stretch"
        )
    )
    spark = steps.sparkSession
    results_path = f"{create_scratch_folder(steps.sparkSession)}/results"
    pending_steps = segmented_steps.withColumns(
        to_column_map(opening=f"IF(false, {_EMPTY_BALANCES}, NULL)", certain="false")
    )
    for attempt in count():
        results = _fold_segments(pending_steps, codes)
        results = results.withColumns(
            to_column_map(attempt=lit(attempt), kind="nvl2(summary, 'summary', 'line')")
        )
        results.write.mode("append").partitionBy("kind").parquet(results_path)
        results_log = spark.read.schema(results.schema).parquet(results_path)
        latest_attempt_aggs = to_aliased_columns(
            attempt="max(attempt)", summary="max_by(summary, attempt)"
        )
        summaries = (
            results_log.filter("kind = 'summary'")
            .groupBy(*_SEGMENT_KEY)
            .agg(*latest_attempt_aggs)
        )
        corrections = measure(
            _correct_opening_balances(summaries),
            low="min(stretch)",
            high="max(stretch)",
        )
        if not corrections.count:
            failed_lines = results_log.filter("kind = 'line'").join(
                summaries, [*_SEGMENT_KEY, "attempt"], "left_semi"
            )
            return failed_lines.select("chain", "line_id", "earned")
        steps_in_range = segmented_steps.filter(
            "stretch BETWEEN {low} AND {high}".format(**corrections.figures)
        )
        steps_to_recompute = steps_in_range.join(
            corrections.for_join(corrections.rows.select(*_SEGMENT_KEY)),
            _SEGMENT_KEY,
            "left_semi",
        )
        pending_steps = steps_to_recompute.unionByName(
            corrections.rows, allowMissingColumns=True
        )
