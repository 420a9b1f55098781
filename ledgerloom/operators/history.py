"""The ledger history needed for posting, as three narrow tables that can be aggregated incrementally."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from ledgerloom.functions.lines import (
    BALANCE_KEY,
    BATCH,
    HAS_BALANCE_KEY,
    IS_ACTIVE,
    MONEY_TOTAL_TYPE,
    SIGNED_AMOUNT,
    total,
)
from ledgerloom.functions.sql import (
    to_column_map,
    composite_key,
    first_label,
    to_aliased_columns,
)
from ledgerloom.sources.tables import CODING_COLUMNS

BATCH_KEY = composite_key(*BATCH)
# Columns that a suspense reversal copies from its matched line.
MATCHED_LINE_COLUMNS = (
    "tcode",
    "can_fy",
    "can",
    "task_number",
    "object_class",
    "gl_code",
    "expenditure_item_date",
)

ENTRY_KEY = [*BALANCE_KEY, "batch_number", "tcode"]
SCHEDULE_KEY = ["schedule_number", "tcode"]

# Takes a DataFrame of keys and returns a superset of the rows matching those keys.
Lookup = Callable[[DataFrame], DataFrame]


def balance_entries(lines: DataFrame, *per: str) -> DataFrame:
    """Return each active line's contribution to ``balance`` and ``line_count``."""
    return lines.filter(f"{IS_ACTIVE} AND {HAS_BALANCE_KEY}").selectExpr(
        *ENTRY_KEY,
        *per,
        f"CAST({SIGNED_AMOUNT} AS {MONEY_TOTAL_TYPE}) AS balance",
        "1L AS line_count",
    )


def summed(entries: DataFrame, *per: str) -> DataFrame:
    """Aggregate entries by balance key, feeder, transaction code and any ``per`` columns."""
    return entries.groupBy(*ENTRY_KEY, *per).agg(
        *to_aliased_columns(balance=total("balance"), line_count="sum(line_count)")
    )


def get_clearing_candidates(
    lines: DataFrame, batch_expr: str, already_posted_expr: str
) -> DataFrame:
    """Return the active lines that a clearing line may match, each as a ``line`` struct. Reversals are excluded.

    Lines that satisfy ``already_posted_expr`` include their coding as-of date and any stored coding.
    """
    coding = f"IF({already_posted_expr} AND posting_date IS NOT NULL, struct({', '.join(CODING_COLUMNS)}), NULL) AS coding"
    coded_on = f"IF({already_posted_expr}, CAST(created_at AS DATE), NULL) AS coded_on"
    return lines.filter(
        f"{IS_ACTIVE} AND schedule_number IS NOT NULL AND trigger_line_id IS NULL"
    ).selectExpr(
        "schedule_number",
        "tcode",
        f"struct(line_id, {batch_expr} AS batch, {', '.join(MATCHED_LINE_COLUMNS)}, {coding}, {coded_on}) AS line",
    )


def select_lowest_two_lines(candidates: DataFrame, *per: str) -> DataFrame:
    """Return the two lines with the lowest ids per schedule and transaction code, ranked in ``place``.

    Spark applies the window group limit before the shuffle.
    """
    partition_key = ", ".join([*SCHEDULE_KEY, *per])
    ranked = candidates.withColumns(
        to_column_map(
            place=f"row_number() OVER (PARTITION BY {partition_key} ORDER BY line.line_id)"
        )
    )
    return ranked.filter("place <= 2")


def stored_schedules(lines: DataFrame) -> DataFrame:
    """Return the clearing candidates among stored lines. Only interface lines get a batch key."""
    return get_clearing_candidates(
        lines, f"IF(tier = 'INTERFACE', {BATCH_KEY}, NULL)", "record_status = 'P'"
    )


def _union_stored_and_actual(stored: DataFrame, actual: DataFrame) -> DataFrame:
    return stored.withColumns(to_column_map(is_stored="true")).unionByName(
        actual.withColumns(to_column_map(is_stored="false"))
    )


def find_balance_drift(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the keys whose ``stored`` totals differ from the line totals, with both totals and a ``finding``.

    The finding is MISSING if there is no stored entry, STRAY if there is no active line, and otherwise
    DIFFERENT. Both sides are summed in one aggregation, so partial aggregation reduces a hot key to
    one row per task before the shuffle.
    """
    aggregations = to_aliased_columns(
        stored_balance=total("balance", "is_stored"),
        stored_lines="sum(IF(is_stored, line_count, 0))",
        balance=total("balance", "NOT is_stored"),
        line_count="sum(IF(is_stored, 0, line_count))",
    )
    finding = first_label(
        ("MISSING", "stored_lines = 0"),
        ("STRAY", "line_count = 0"),
        otherwise="DIFFERENT",
    )
    totals = (
        _union_stored_and_actual(stored, balance_entries(lines))
        .groupBy(*ENTRY_KEY)
        .agg(*aggregations)
    )
    return totals.filter(
        "stored_balance <> balance OR stored_lines <> line_count"
    ).withColumns(to_column_map(finding=finding))


def find_schedule_drift(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the schedule keys whose ``stored`` and ``actual`` lines differ. Later backfills affect neither side."""
    compare_columns = [
        *SCHEDULE_KEY,
        *to_aliased_columns(
            **{
                f"match_{name}": f"line.{name}"
                for name in ("line_id", *MATCHED_LINE_COLUMNS)
            }
        ),
    ]
    count_diffs = (
        _union_stored_and_actual(stored, actual)
        .groupBy(*compare_columns)
        .agg(*to_aliased_columns(surplus="sum(IF(is_stored, 1, -1))"))
    )
    return count_diffs.filter("surplus <> 0").select(*SCHEDULE_KEY).distinct()


class History(NamedTuple):
    """Lookups for balance entries (by ``doc_key``, ``can_fy``) and scheduled lines (by ``schedule_number``), plus line ids.

    Histories are additive: combining those of several sets of lines gives the history of their union.
    """

    balances_for: Lookup
    schedules_for: Lookup
    line_ids: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "History":
        return cls(
            lambda _: balance_entries(lines),
            lambda _: stored_schedules(lines),
            lines.select("line_id"),
        )

    def plus(self, other: "History") -> "History":
        return History(
            lambda keys: self.balances_for(keys).unionByName(other.balances_for(keys)),
            lambda keys: self.schedules_for(keys).unionByName(
                other.schedules_for(keys)
            ),
            self.line_ids.unionByName(other.line_ids),
        )

    @property
    def last_line_id(self) -> Column:
        return self.line_ids.selectExpr("max(line_id)").scalar()
