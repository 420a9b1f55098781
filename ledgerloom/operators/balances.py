"""Ledger balances and the rules that validate new lines against them.

Every rule has the form ``available - claimed - needed``. The first two terms are balance *measures*:
sums and differences of a document's running totals (*pools*). Rules are declarative so that the
snapshot checks in this module and the ordered replay share one definition.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import (
    BALANCE_KEY,
    BATCH,
    HAS_BALANCE_KEY,
    IS_REVERSAL,
    MONEY_TOTAL_TYPE,
    SIGNED_AMOUNT,
    obligation_feeder,
    payment_feeder,
)
from ledgerloom.functions.sql import to_column_map, first_label, is_in, lit
from ledgerloom.operators.derivation import with_spending_year
from ledgerloom.operators.history import History, balance_entries, summed
from ledgerloom.operators.master_data import MasterData, with_tcode_setup
from ledgerloom.operators.scale import LINE_SALT, measure
from ledgerloom.settings import Codes
from ledgerloom.sources.scratch import materialize

SUSPENSE_DOCUMENT_PATTERN = "(?i)^SUSP"

# Columns of a position row that hold the document's pools.
_POOLS = ("balances", "paid_in_year", "obligations_by_year")
_POSITION_KEY = [*BALANCE_KEY, "family", "salt"]


class Pool(NamedTuple):
    """A document's running total, defined by per-line SQL expressions for its name and its value in a position row."""

    name: str
    value: str

    def only_if(self, condition: str) -> "Pool":
        return Pool(
            f"IF({condition}, {self.name}, NULL)", f"IF({condition}, {self.value}, 0)"
        )


class BalanceMeasure(NamedTuple):
    """The ``plus`` pools less the ``minus`` pools, optionally subtracting ``own_share`` to exclude the current line."""

    plus: Sequence[Pool]
    minus: Sequence[Pool] = ()
    own_share: str | None = None

    @property
    def value(self) -> str:
        sum_expr = " + ".join(pool.value for pool in self.plus)
        deductions = [pool.value for pool in self.minus] + (
            [self.own_share] if self.own_share else []
        )
        return f"CAST({' - '.join([sum_expr, *deductions])} AS {MONEY_TOTAL_TYPE})"


class BalanceRule(NamedTuple):
    """A check that fails a line if its margin is negative or, when ``exact`` is set, nonzero or null."""

    code: str
    applies: str
    available: str
    claimed: str | None = None
    needed: str = "0"
    exact: bool = False
    final: bool = True

    @property
    def figures(self) -> list[str]:
        return [self.available, self.claimed] if self.claimed else [self.available]

    @property
    def margin(self) -> str:
        return "(" + " - ".join([*self.figures, self.needed]) + ")"

    @property
    def fails(self) -> str:
        is_violated = f"NOT {self.margin} <=> 0" if self.exact else f"{self.margin} < 0"
        return f"coalesce({self.applies} AND {is_violated}, false)"


def _pool_name(*parts: str) -> str:
    return "(" + " || chr(31) || ".join(["can", *parts]) + ")"


def _balance_pool(feeder: str, tcode: str) -> Pool:
    """Return the pool for a feeder and transaction code under the line's balance key."""
    map_key = f"{feeder} || ':' || {tcode}"
    return Pool(
        _pool_name("can_fy", "object_class", map_key),
        f"coalesce(balances[{map_key}], 0)",
    )


def _paid_in_year_pool(feeder: str) -> Pool:
    """Return the pool of a feeder's payments for the fiscal year across all object classes."""
    return Pool(_pool_name("can_fy", feeder), "coalesce(paid_in_year, 0)")


def _obligation_count_pool(feeder: str, year: str) -> Pool:
    """Return the pool that counts a feeder's obligation lines for a fiscal year."""
    return Pool(
        _pool_name(year, "object_class", feeder, "'count'"),
        f"coalesce(obligations_by_year[{year}], 0)",
    )


def pool_contributions(codes: Codes) -> list[tuple[str, str]]:
    """Return a live line's contributions to its document's pools as (pool name or null, amount) SQL expressions."""
    is_obligation = f"tcode = {lit(codes.obligation)}"
    is_payment = f"{is_in('tcode', codes.payments)} AND object_class IS NOT NULL"
    return [
        (_balance_pool("batch_number", "tcode").name, SIGNED_AMOUNT),
        (_paid_in_year_pool("batch_number").only_if(is_payment).name, SIGNED_AMOUNT),
        (
            _obligation_count_pool("batch_number", "can_fy")
            .only_if(is_obligation)
            .name,
            "1",
        ),
    ]


def figures(codes: Codes) -> dict[str, BalanceMeasure]:
    """Return all balance measures used by the rules, keyed by column name."""
    obligation_feeder_expr = obligation_feeder(codes)
    payment_feeder_expr = payment_feeder(codes)

    def build_balance_excluding_line(feeder: str, tcode: str) -> BalanceMeasure:
        is_own_pool = f"{feeder} = batch_number AND {tcode} = tcode"
        return BalanceMeasure(
            [_balance_pool(feeder, tcode)],
            own_share=f"IF({is_own_pool}, {SIGNED_AMOUNT}, 0)",
        )

    booking_feeder_expr = f"""CASE WHEN {is_in("tcode", (codes.obligation, codes.budget))} THEN {obligation_feeder_expr}
        WHEN {is_in("tcode", (*codes.payments, codes.revenue))} THEN {payment_feeder_expr} ELSE batch_number END"""
    is_obligation = f"tcode = {lit(codes.obligation)}"
    payment_pools = [
        _balance_pool(payment_feeder_expr, lit(tcode)) for tcode in codes.payments
    ]
    return {
        "obligations": BalanceMeasure(
            [
                _obligation_count_pool(obligation_feeder_expr, "can_fy"),
                _obligation_count_pool(obligation_feeder_expr, "new_fy"),
            ]
        ),
        "obligated": build_balance_excluding_line(
            obligation_feeder_expr, lit(codes.obligation)
        ),
        "paid": BalanceMeasure(payment_pools),
        "provided": build_balance_excluding_line(
            obligation_feeder_expr, "paired_tcode"
        ),
        "drawn": BalanceMeasure([_balance_pool("batch_number", "tcode")]),
        "billed": build_balance_excluding_line("batch_number", "tcode"),
        "booked": build_balance_excluding_line(booking_feeder_expr, "tcode"),
        # Revenue draws down a budget; payments in other object classes draw down an obligation.
        "used": BalanceMeasure(
            plus=[
                _balance_pool(payment_feeder_expr, lit(codes.revenue)).only_if(
                    f"tcode = {lit(codes.budget)}"
                ),
                _paid_in_year_pool(payment_feeder_expr).only_if(is_obligation),
            ],
            minus=[pool.only_if(is_obligation) for pool in payment_pools],
        ),
    }


def build_balance_rules(codes: Codes) -> dict[str, BalanceRule]:
    """Return the balance rules in evaluation order."""
    is_payment = is_in("tcode", codes.payments)
    is_checked_payment = f"balance_flag = 'Y' AND {is_payment} AND NOT {IS_REVERSAL}"
    is_adjustment = f"batch_number = {lit(codes.adjustment_feeder)}"
    is_suspense_entry = f"""batch_number = {lit(codes.cash_feeder)} AND tcode = {lit(codes.suspense)}
        AND document_number RLIKE {lit(SUSPENSE_DOCUMENT_PATTERN)}"""
    return {
        "obligation_exists": BalanceRule(
            "TXN014",
            is_checked_payment,
            "obligations",
            needed=f"IF({is_adjustment}, 0, 1)",
        ),
        "obligation_balance": BalanceRule(
            "TXN015", is_checked_payment, "obligated", "paid"
        ),
        "receivable_balance": BalanceRule(
            "TXN032",
            f"balance_flag = 'Y' AND NOT ({is_payment} AND {IS_REVERSAL})",
            "provided",
            "drawn",
            final=False,
        ),
        # A missing or non-positive amount makes the margin null, which fails an exact rule.
        "suspense_netting": BalanceRule(
            "TXN039",
            is_suspense_entry,
            "drawn",
            needed="IF(amount > 0, 0, NULL)",
            exact=True,
        ),
        "reversal_amount": BalanceRule(
            "TXN036",
            f"{IS_REVERSAL} AND tcode IS NOT NULL AND NOT {is_adjustment}",
            "booked",
            "used",
            "amount",
        ),
        "deobligation": BalanceRule(
            "TXN017",
            f"{IS_REVERSAL} AND tcode = {lit(codes.obligation)}",
            "obligated",
            "paid",
            "amount",
        ),
        "receivable_reversal": BalanceRule(
            "TXN031",
            f"{IS_REVERSAL} AND {is_in('tcode', codes.receivables)}",
            "billed",
            needed="amount",
        ),
    }


def compute_ledger_balances(lines: DataFrame) -> DataFrame:
    """Aggregate live lines into a signed ``balance`` and ``line_count`` per balance key, feeder and transaction code."""
    return summed(balance_entries(lines))


def _positions(
    balances: DataFrame,
    lookup_keys: DataFrame,
    scope_columns: Sequence[str],
    codes: Codes,
) -> DataFrame:
    """Build a position row of pool values for each balance key, feeder family and salt in ``lookup_keys``.

    Windows run over pre-aggregated totals rather than lines, and salting keeps the join back to the lines
    parallel for skewed documents. The windows sort by a hash first because most keys share a prefix.
    """
    key_columns = [*BALANCE_KEY, *scope_columns]
    family_expr = f"{obligation_feeder(codes)} AS family"
    partition_key = ", ".join(["doc_hash", "doc_key", "can", *scope_columns, "family"])
    is_payment = (
        f"batch_number = {payment_feeder(codes)} AND {is_in('tcode', codes.payments)}"
    )
    is_obligation = f"batch_number = family AND tcode = {lit(codes.obligation)}"
    return (
        balances.selectExpr("*", family_expr)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .repartition("doc_key", "can", *scope_columns)
        .withColumns(to_column_map(doc_hash="xxhash64(doc_key, can)"))
        .selectExpr(
            *key_columns,
            "family",
            "salt",
            f"""map_from_entries(collect_list(nvl2(tcode, struct(batch_number || ':' || tcode, balance), NULL))
                OVER (PARTITION BY {partition_key}, can_fy, object_class)) AS balances""",
            f"sum(IF({is_payment}, balance, NULL)) OVER (PARTITION BY {partition_key}, can_fy) AS paid_in_year",
            f"""map_from_entries(collect_list(IF({is_obligation}, struct(can_fy, line_count), NULL))
                OVER (PARTITION BY {partition_key}, object_class)) AS obligations_by_year""",
        )
        .filter("salt IS NOT NULL")
    )


def _sum_maps(left: str, right: str) -> str:
    return (
        f"map_zip_with({left}, {right}, (key, a, b) -> coalesce(a, 0) + coalesce(b, 0))"
    )


class Balances:
    """Balance lookup for a set of lines, using the balances in ``history`` with no exclusions.

    ``unstored`` holds live lines that are missing from the ledger or stored as failed. They affect only
    lines in the same batch. History is queried only for the fiscal years that the lines charge or spend in.
    """

    def __init__(
        self,
        history: History,
        lines: DataFrame,
        master: MasterData,
        unstored: DataFrame | None = None,
    ):
        self._codes = codes = master.codes
        self._key = _POSITION_KEY if unstored is None else [*_POSITION_KEY, *BATCH]
        lookup_keys = materialize(
            self._keyed(lines.filter(HAS_BALANCE_KEY)).select(*self._key).distinct()
        )
        documents = measure(lookup_keys.select("doc_key").distinct())
        document_years = with_spending_year(lines, master).selectExpr(
            "doc_key", "explode(array(can_fy, new_fy)) AS can_fy"
        )

        def sum_relevant_entries(entries: DataFrame, *extra_keys: str) -> DataFrame:
            totals = summed(documents.prefilter(entries, ["doc_key"]), *extra_keys)
            return (
                totals
                if documents.is_small
                else totals.join(documents.rows, "doc_key", "left_semi")
            )

        history_keys = (
            lookup_keys
            if unstored is None
            else lookup_keys.select(*_POSITION_KEY).distinct()
        )
        self._positions = _positions(
            sum_relevant_entries(history.balances_for(document_years)),
            history_keys,
            [],
            codes,
        )
        if unstored is not None:
            batch_positions = _positions(
                sum_relevant_entries(
                    balance_entries(unstored, "file_name"), "file_name"
                ),
                lookup_keys,
                BATCH,
                codes,
            )
            rename_map = {name: f"own_{name}" for name in _POOLS}
            # Sum per position first so that the much larger set of lines is joined only once.
            joined_positions = batch_positions.withColumnsRenamed(rename_map).join(
                self._positions, _POSITION_KEY
            )
            pool_sums = to_column_map(
                balances=_sum_maps("balances", "own_balances"),
                paid_in_year="coalesce(paid_in_year, 0) + coalesce(own_paid_in_year, 0)",
                obligations_by_year=_sum_maps(
                    "obligations_by_year", "own_obligations_by_year"
                ),
            )
            self._positions = joined_positions.withColumns(pool_sums).drop(
                *rename_map.values()
            )

    def _keyed(self, lines: DataFrame) -> DataFrame:
        return lines.withColumns(
            to_column_map(family=obligation_feeder(self._codes), salt=LINE_SALT)
        )

    def attach(self, lines: DataFrame, measure_names: Iterable[str]) -> DataFrame:
        """Add the named balance measures as columns. Values are valid only for lines passed to the constructor."""
        measures = figures(self._codes)
        joined_lines = self._keyed(lines).join(self._positions, self._key, "left")
        return joined_lines.withColumns(
            to_column_map(**{name: measures[name].value for name in measure_names})
        ).drop("family", "salt", *_POOLS)


def check_balance_rule(
    lines: DataFrame, history: History, master: MasterData, rule_name: str
) -> DataFrame:
    """Evaluate one rule and return the applicable lines with its balance measures and ``error_code``.

    This is a snapshot check: every live ledger line counts, and a failed line does not affect other lines.
    """
    rule = build_balance_rules(master.codes)[rule_name]
    applicable_lines = with_tcode_setup(lines, master).filter(
        f"{HAS_BALANCE_KEY} AND {rule.applies}"
    )
    lines_with_measures = Balances(history, applicable_lines, master).attach(
        with_spending_year(applicable_lines, master), rule.figures
    )
    return lines_with_measures.withColumns(
        to_column_map(error_code=first_label((rule.code, rule.fails)))
    )
