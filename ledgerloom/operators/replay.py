"""Compute exact per-line errors, removing each failed line from the balances before checking the next.

With 100 obligated and two payments of 60, the first fails and the second then passes. The result
is order-dependent, but only within a document that contains a failure, so:

1. Every line is checked in parallel against a snapshot in which all lines are active.
2. The snapshot result is final if a document's minimum margin exceeds the most its other lines
   could subtract, or if no check follows a failure. Only the remaining documents are evaluated
   sequentially, each as a *chain* of steps.
3. ``turns`` folds each chain in order, splitting long chains into segments that run in parallel.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import (
    BALANCE_KEY,
    BATCH,
    COUNTED_AMOUNT,
    SIGNED_AMOUNT,
    obligation_feeder,
)
from ledgerloom.functions.sql import (
    to_column_map,
    composite_key,
    is_in,
    lit,
    to_aliased_columns,
    non_null_array,
)
from ledgerloom.operators import turns
from ledgerloom.operators.balances import (
    Balances,
    BalanceRule,
    pool_contributions,
    figures,
    build_balance_rules,
)
from ledgerloom.operators.history import History
from ledgerloom.operators.line_checks import validate_lines
from ledgerloom.operators.master_data import MasterData, with_tcode_setup
from ledgerloom.operators.scale import MeasuredFrame, measure
from ledgerloom.operators.suspense import IS_CLEARING
from ledgerloom.settings import Codes
from ledgerloom.sources.scratch import materialize

SEGMENT_LINES = 20_000

# Per-year pool that is decremented by a failed line and read only by its file's closing step.
_YEAR_POOL = "string(can_fy)"
_RULE_INPUT_COLUMNS = (
    *BATCH,
    *BALANCE_KEY,
    "line_id",
    "record_status",
    "line_errors",
    "document_number",
    "tcode",
    "reverse_code",
    "suspense_code",
    "amount",
    "new_fy",
    "balance_flag",
    "paired_tcode",
)


def _status_if_clean(codes: Codes) -> str:
    """Build the status expression for a line that passes the line checks.

    Obligations, receivables and lines from the trusted feeder become valid without document checks.
    """
    is_exempt_tcode = is_in("tcode", (codes.obligation, *codes.receivables))
    return (
        f"IF({is_exempt_tcode} OR batch_number = {lit(codes.trusted_feeder)}, 'V', 'N')"
    )


def _balance_deltas_expr(
    contributions: list[tuple[str, str]], live: str = "true"
) -> str:
    delta_structs = ", ".join(
        f"struct({pool} AS pool, CAST({amount} AS {turns.AMOUNT}) AS amount)"
        for pool, amount in contributions
    )
    return f"filter(array({delta_structs}), m -> {live} AND m.pool IS NOT NULL)"


def _rule_check_expr(rule: BalanceRule, codes: Codes) -> str:
    """Encode a rule as a SQL struct with its snapshot margin and the pools that increase or decrease it."""
    available, *claimed = (figures(codes)[name] for name in rule.figures)
    added_pools = [
        *available.plus,
        *(pool for balance in claimed for pool in balance.minus),
    ]
    subtracted_pools = [
        *available.minus,
        *(pool for balance in claimed for pool in balance.plus),
    ]
    signed_pools = (
        (pool, sign)
        for sign, pools in ((1, added_pools), (-1, subtracted_pools))
        for pool in pools
    )
    pool_structs = ", ".join(
        f"struct({pool.name} AS pool, {sign} AS sign)" for pool, sign in signed_pools
    )
    return f"""IF(clean AND {rule.applies}, struct({lit(rule.code)}, CAST({rule.margin} AS {turns.AMOUNT}),
        filter(array({pool_structs}), r -> r.pool IS NOT NULL), {rule.exact}, {rule.final}), NULL)"""


def _build_line_steps(lines: DataFrame, codes: Codes) -> DataFrame:
    """Build steps for lines that are balance-checked or invalid. No other line changes its own file's balances."""
    return turns.as_steps(
        lines.filter("tested OR NOT clean"),
        line_id="line_id",
        file_name="file_name",
        invalid="NOT clean",
        tests=non_null_array(
            *(
                _rule_check_expr(rule, codes)
                for rule in build_balance_rules(codes).values()
            )
        ),
        moves=_balance_deltas_expr(
            [*pool_contributions(codes), (_YEAR_POOL, "1")], live="record_status = 'N'"
        ),
    )


def _build_closing_steps(lines: DataFrame, codes: Codes) -> DataFrame:
    """Build one closing step per chain and file with the amounts that each year would post.

    Reversals are included and years with an invalid line are excluded. Lines are pre-aggregated,
    so a step's size scales with the number of accounts charged, not the number of lines.
    """
    file_keys = ["chain", "file_name"]
    posting_deltas = _balance_deltas_expr(pool_contributions(codes), live="clean")
    if "reversal_moves" in lines.columns:
        posting_deltas += " || coalesce(reversal_moves, array())"
    year_aggs = {
        "line_id": "max(line_id)",
        "clean": "bool_and(clean)",
        "has_new": "bool_or(has_new)",
    }
    tcode_aggs = {
        "lowest_tcode": "min(lowest_tcode)",
        "lowest_sum": "min(lowest_sum)",
        "highest_sum": "max(highest_sum)",
    }
    tcode_sum = "sum(counted) OVER (PARTITION BY chain, file_name, tcode)"
    year_failure_check = f"struct(NULL, 0, array(struct({_YEAR_POOL}, 1)), false, true)"
    year_struct = f"IF(clean, struct({year_failure_check} AS test, struct(has_new, lowest_tcode, moves) AS posting), NULL)"
    file_summaries = (
        lines.withColumns(to_column_map(has_new=f"{_status_if_clean(codes)} = 'N'"))
        .selectExpr("*", f"posexplode_outer({posting_deltas}) AS (nth, move)")
        .groupBy(*file_keys, "can_fy", "tcode", "move.pool")
        .agg(
            *to_aliased_columns(
                moved="sum(move.amount)",
                counted=f"sum(IF(nth > 0, 0, {COUNTED_AMOUNT}))",
                **year_aggs,
            )
        )
        .repartition(*file_keys)
        .withColumns(
            to_column_map(
                lowest_tcode="tcode", lowest_sum=tcode_sum, highest_sum=tcode_sum
            )
        )
        .groupBy(*file_keys, "can_fy", "pool")
        .agg(*to_aliased_columns(moved="sum(moved)", **year_aggs, **tcode_aggs))
        .groupBy(*file_keys, "can_fy")
        .agg(
            *to_aliased_columns(
                moves="collect_list(nvl2(pool, struct(pool, moved), NULL))",
                **year_aggs,
                **tcode_aggs,
            )
        )
        .groupBy(*file_keys)
        .agg(
            *to_aliased_columns(
                line_id="max(line_id)",
                uneven="min(lowest_sum) < max(highest_sum)",
                years=f"collect_list({year_struct})",
            )
        )
    )
    closing_struct = "struct(uneven, years.posting)"
    return turns.as_steps(
        file_summaries,
        line_id="line_id",
        closing=closing_struct,
        file_name="file_name",
        tests="years.test",
    )


def _sufficient_funds_expr(codes: Codes, in_sequence: bool) -> str:
    """Build a per-chain aggregate that is true if no clean line can fail, regardless of other lines' results.

    A line changes any margin by at most its amount. This happens if it is invalid and removed from the
    balances or, for later files, if it posts as a claim, as a decrease, or with a suspense reversal.
    """
    count_rule, *amount_rules = build_balance_rules(codes).values()
    margins = (
        f"IF({rule.applies}, {-1 if rule.exact else rule.margin}, NULL)"
        for rule in amount_rules
    )
    reduces_margin = f"{SIGNED_AMOUNT} < 0 OR balance_flag = 'Y' OR {is_in('tcode', (*codes.payments, codes.revenue))}"
    multiplier = f"IF(NOT clean OR {in_sequence} AND ({reduces_margin}), 1, 0) + IF({in_sequence} AND {IS_CLEARING}, 1, 0)"
    is_funded = f"min(IF(clean, least({', '.join(margins)}), NULL)) >= sum(abs({SIGNED_AMOUNT}) * ({multiplier}))"
    # An obligation counts once under the charged year and once under the spending year.
    is_obligated = f"""min(IF(clean AND {count_rule.applies}, {count_rule.margin}, NULL))
        >= 2 * count_if(NOT clean AND tcode = {lit(codes.obligation)})"""
    return f"({is_funded}) IS NOT FALSE AND ({is_obligated}) IS NOT FALSE"


class LineCheckReplay:
    """Replays the line checks for the new lines in ``lines``, in ``line_id`` order.

    Each batch is validated independently against ``history`` and its own ``unstored`` lines. With
    ``in_sequence``, the batches are newly staged files with ids in arrival order, and postings from
    earlier files also count. ``contested`` holds the lines that require sequential evaluation.
    """

    def __init__(
        self,
        lines: DataFrame,
        history: History,
        master: MasterData,
        unstored: DataFrame | None = None,
        in_sequence: bool = False,
        stretch_lines: int = SEGMENT_LINES,
    ):
        self._lines, self._codes = lines, master.codes
        self._in_sequence = in_sequence
        self._stretch_lines = stretch_lines
        rules = build_balance_rules(master.codes).values()
        balance_columns = list(figures(master.codes))
        if in_sequence:
            # Lines that failed at staging still affect what their document posts.
            candidate_lines = lines
            scope_keys = [obligation_feeder(master.codes)]
            needs_replay = "line_id <= last_tested"
            spans_files = "min(file_name) <> max(file_name)"
        else:
            candidate_lines = lines.filter("record_status = 'N'")
            scope_keys = BATCH
            needs_replay = (
                "line_id BETWEEN first_failed AND last_tested AND (tested OR fails)"
            )
            spans_files = "false"

        any_rule_applies = " OR ".join(rule.applies for rule in rules)
        balances = Balances(
            history,
            with_tcode_setup(candidate_lines, master).filter(any_rule_applies),
            master,
            unstored,
        )
        lines_with_balances = balances.attach(
            validate_lines(candidate_lines, master), balance_columns
        )
        self._snapshot = materialize(
            lines_with_balances.selectExpr(*_RULE_INPUT_COLUMNS, *balance_columns)
        ).selectExpr(
            "*",
            f"{composite_key('doc_key', *scope_keys)} AS chain",
            "record_status = 'N' AND line_errors IS NULL AS clean",
            f"clean AND ({any_rule_applies}) AS tested",
            f"NOT clean OR {' OR '.join(rule.fails for rule in rules)} AS fails",
        )
        self._chains = measure(
            self._snapshot.groupBy("chain")
            .agg(
                *to_aliased_columns(
                    first_failed="min(IF(fails, line_id, NULL))",
                    last_tested="max(IF(tested, line_id, NULL))",
                    spans_files=spans_files,
                    well_funded=_sufficient_funds_expr(master.codes, in_sequence),
                    length="count(*)",
                    clears=f"min(IF({IS_CLEARING}, line_id, NULL)) < max(IF(tested, line_id, NULL)) AND {spans_files}",
                )
            )
            .filter("(first_failed <= last_tested OR spans_files) AND NOT well_funded"),
            longest="coalesce(max(length), 0)",
            any_clears="bool_or(clears)",
        )
        chain_lines = self._chains.attach(
            self._snapshot, self._chains.rows, ["chain"], spread_by="line_id"
        )
        self.contested = chain_lines.filter(needs_replay)

    def _balance_failures(self, replay_lines: DataFrame) -> DataFrame:
        def build_steps(condition: str) -> DataFrame:
            line_steps = _build_line_steps(replay_lines.filter(condition), self._codes)
            return (
                line_steps.union(
                    _build_closing_steps(replay_lines.filter(condition), self._codes)
                )
                if self._in_sequence
                else line_steps
            )

        results = turns.evaluate_steps(
            build_steps(f"length <= {self._stretch_lines}"), self._codes
        )
        if self._chains.figures["longest"] > self._stretch_lines:
            long_chain_steps = materialize(
                build_steps(f"length > {self._stretch_lines}")
            )
            results = results.unionByName(
                turns.evaluate_steps_in_segments(
                    long_chain_steps, self._codes, self._stretch_lines
                )
            )
        return results

    def failures(self) -> MeasuredFrame:
        """Return each failed line's ``line_id``, error codes (``earned``) and, if order-dependent, its ``chain``."""
        validation_failures = self._snapshot.filter(
            "record_status = 'N' AND NOT clean"
        ).selectExpr(
            "line_id", "split(line_errors, ',') AS earned", "string(NULL) AS chain"
        )
        return measure(
            self._balance_failures(self.contested).unionByName(validation_failures)
            if self._chains.count
            else validation_failures
        )

    def revise(
        self, failures: MeasuredFrame, reversals: MeasuredFrame
    ) -> MeasuredFrame | None:
        """Recompute failures with each suspense reversal applied when its trigger posts; return None if unchanged.

        Only documents with a clearing line before a later file's balance checks are re-evaluated.
        """
        if not (reversals.count and self._chains.figures["any_clears"]):
            return None
        deltas_expr = _balance_deltas_expr(pool_contributions(self._codes))
        reversal_deltas = reversals.rows.selectExpr(
            "trigger_line_id AS line_id", f"{deltas_expr} AS reversal_moves"
        )
        affected_lines = self.contested.filter("clears").join(
            reversals.for_join(reversal_deltas), "line_id", "left"
        )
        clearing_chains = self._chains.rows.filter("clears")
        unaffected_failures = self._chains.attach(
            failures.rows, clearing_chains, ["chain"], "left_anti", spread_by="line_id"
        )
        revised_failures = measure(
            unaffected_failures.unionByName(self._balance_failures(affected_lines))
        )
        is_unchanged = (
            revised_failures.count == failures.count
            and revised_failures.rows.join(
                failures.for_join(), ["line_id", "earned"], "left_anti"
            ).isEmpty()
        )
        return None if is_unchanged else revised_failures

    @cached_property
    def _revisable_documents(self) -> MeasuredFrame:
        return measure(self.contested.filter("clears").select("doc_key").distinct())

    def revisable(self, lines: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter lines to the documents that :meth:`revise` can change, or exclude them with ``left_anti``."""
        documents = self._revisable_documents
        return documents.attach(
            lines, documents.rows, ["doc_key"], how, spread_by="line_id"
        )

    def apply(self, failures: MeasuredFrame) -> DataFrame:
        """Return all lines, overwriting the status and error codes of new lines with their check results."""
        result_columns = to_column_map(
            record_status=f"IF(record_status = 'N', nvl2(earned, 'E', {_status_if_clean(self._codes)}), record_status)",
            error_codes="IF(record_status = 'N', earned, error_codes)",
        )
        return (
            self._lines.join(failures.for_join(), "line_id", "left")
            .withColumns(result_columns)
            .drop("earned", "chain")
        )


def replay_line_checks(
    lines: DataFrame,
    history: History,
    master: MasterData,
    unstored: DataFrame | None = None,
) -> DataFrame:
    """Run the master data and balance checks on the new lines, validating each batch independently."""
    replay = LineCheckReplay(lines, history, master, unstored)
    return replay.apply(replay.failures())
