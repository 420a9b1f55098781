"""Derive line attributes from master data: fiscal years, posting period, transaction code and account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, when

from ledgerloom.functions import accounts
from ledgerloom.functions.lines import BATCH
from ledgerloom.functions.sql import (
    to_column_map,
    first_label,
    is_in,
    let,
    lit,
    to_aliased_columns,
)
from ledgerloom.functions.text import parse_digits
from ledgerloom.operators.master_data import MasterData

# Inclusive range of day offsets from today that covers most expenditure dates.
USUAL_DAYS = (-1500, 100)

# The fields a mapping rule matches on, most specific first. "class" is the full object class and
# "major" is its first two characters.
RULE_PRECEDENCE = (
    {"class", "ier", "feeder"},
    {"major", "ier", "feeder"},
    {"class", "feeder"},
    {"major", "feeder"},
    {"class", "ier"},
    {"major", "ier"},
    {"ier", "feeder"},
    {"class"},
    {"major"},
    {"feeder"},
    {"ier"},
    set(),
)


def with_charged_year(details: DataFrame, master: MasterData) -> DataFrame:
    """Add ``is_royalty`` and ``can_fy``, the fiscal year charged.

    The year is the first four digits of the task number. Royalty funds remain available after their fiscal
    year, so royalty reversals use the year of the original charge, whose last digit is in ``orig_fy``.
    """
    decade = master.codes.royalty_decade
    fund_year = parse_digits("substr(account_string, 7, 4)", 4)
    is_royalty_account = (
        f"{accounts.has_fixed_year('account_string')} AND {fund_year} < {decade + 10}"
    )
    royalty_tasks = (
        master.current_projects.filter("project_status NOT IN ('REJECTED', 'CLOSED')")
        .selectExpr(
            "can", "account_string", "explode(tasks.task_number) AS task_number"
        )
        .groupBy("can", "task_number")
        .agg(
            *to_aliased_columns(
                is_royalty=f"count(*) = 1 AND bool_or({is_royalty_account})"
            )
        )
        .filter("is_royalty")
    )
    original_year = f"{decade} + {parse_digits('orig_fy', 1)}"
    task_year = parse_digits("substr(task_number, 1, 4)", 4)
    return master.attach(details, royalty_tasks, ["can", "task_number"]).withColumns(
        to_column_map(
            can_fy=f"IF(is_royalty AND reverse_code = '2', {original_year}, {task_year})",
            is_royalty="is_royalty IS NOT NULL",
        )
    )


def with_spending_year(lines: DataFrame, master: MasterData) -> DataFrame:
    """Add ``new_fy``, the fiscal year of the expenditure date (falling back to ``can_fy``), and ``in_regular_period``.

    The calendar is a sorted array of period boundaries, at most two per period, and dates are resolved
    by binary search. Results are precomputed for the ``USUAL_DAYS`` range, so most lines only need
    an array index lookup.
    """
    boundaries = "sort_array(array_distinct(periods.opens || periods.closes))"
    calendar_entry = let(
        "struct(day, array_max(covering.period_year) AS year, array_contains(covering.regular, true) AS regular)",
        covering="filter(periods, p -> p.opens <= day AND day < p.closes)",
    )
    period_struct = "struct(unix_date(start_date) AS opens, unix_date(end_date) + 1 AS closes, period_year, regular)"
    collected_periods = master.periods.filter("start_date <= end_date").selectExpr(
        f"collect_list({period_struct}) AS periods"
    )
    calendar_expr = f"transform({boundaries}, day -> {calendar_entry})"
    bit_positions = "sequence(CAST(log2(size(days) + 1) AS INT), 0)"

    def search_calendar(day: str) -> str:
        is_on_or_before = f"get(days, at + shiftleft(1, bit)).day <= {day}"
        return f"get(days, aggregate({bit_positions}, -1, (at, bit) -> IF({is_on_or_before}, at + shiftleft(1, bit), at)))"

    expenditure_day = "unix_date(expenditure_item_date)"
    first_day, last_day = (
        f"(unix_date({lit(master.today)}) + {offset})" for offset in USUAL_DAYS
    )
    precomputed = collected_periods.selectExpr(
        let(
            f"transform(sequence({first_day}, {last_day}), usual -> {search_calendar('usual')})",
            days=calendar_expr,
        )
    )
    is_precomputed = F.expr(
        f"{expenditure_day} >= {first_day} AND {expenditure_day} <= {last_day}"
    )
    precomputed_entry = when(
        is_precomputed,
        get(precomputed.scalar(), F.expr(f"{expenditure_day} - {first_day}")),
    )
    return (
        lines.withColumn(
            "calendar", collected_periods.selectExpr(calendar_expr).scalar()
        )
        .withColumn(
            "calendar",
            precomputed_entry.otherwise(
                F.expr(let(search_calendar(expenditure_day), days="calendar"))
            ),
        )
        .withColumns(
            to_column_map(
                new_fy="coalesce(calendar.year, can_fy)",
                in_regular_period="calendar.regular <=> true",
            )
        )
        .drop("calendar")
    )


def with_first_period(
    rows: DataFrame, periods: DataFrame, latest: str, day: str
) -> DataFrame:
    """Add ``period_name`` and ``posting_date`` for the first period starting in or after the month of ``latest``."""
    sorted_periods = periods.selectExpr(
        "sort_array(collect_list(struct(start_date, lookup_id, period_name)))"
    )
    return (
        rows.withColumn("period", sorted_periods.scalar())
        .withColumns(
            to_column_map(
                period=f"get(filter(period, p -> p.start_date >= trunc({latest}, 'month')), 0)"
            )
        )
        .withColumns(
            to_column_map(
                period_name="period.period_name",
                posting_date=f"nvl2(period, greatest({day}, period.start_date), NULL)",
            )
        )
        .drop("period")
    )


def assign_posting_period(
    lines: DataFrame, master: MasterData, **aggregates: str
) -> DataFrame:
    """Return one row per batch with its ``latest_date``, ``period_name`` and ``posting_date``.

    The period is the first open one starting in or after the month of the latest accounting date, so a late
    batch rolls forward. Additional ``aggregates`` over the batch's lines are computed in the same pass.
    """
    today = lit(master.today)
    batches = lines.groupBy(*BATCH).agg(
        *to_aliased_columns(
            latest_date=f"coalesce(max(accounting_date), {today})", **aggregates
        )
    )
    batches_with_period = with_first_period(
        batches, master.periods.filter("regular AND status = 'O'"), "latest_date", today
    )
    return batches_with_period.select(
        *BATCH, "latest_date", "period_name", "posting_date", *aggregates
    )


def _with_fund(lines: DataFrame, master: MasterData, **parts: str) -> DataFrame:
    """Add the ``fund`` for the line's fiscal year, plus any ``parts`` derived from the project account's ``segments``."""
    account_segments = master.accounts.selectExpr(
        "can", f"{accounts.split_segments('project_account')} AS segments"
    )
    funds = account_segments.select(
        "can", *to_aliased_columns(fund="segments[0]", **parts)
    )
    return master.attach(lines, funds, "can").withColumns(
        to_column_map(fund=accounts.fund_for_year("fund", "can_fy"))
    )


def _mapping_rules(master: MasterData) -> DataFrame:
    """Build a map from (ier, feeder) to the new code for each legacy code, fund type and object class.

    A null object class, ier or feeder represents a wildcard for that field.
    """
    return (
        master.lookups("TCODE_RULE", active=True)
        .filter("attribute1 IS NOT NULL")
        .groupBy(
            *to_aliased_columns(
                tcode="attribute2",
                fund_type="attribute3",
                class_key="array(attribute4)",
                rest="array(attribute5, attribute6)",
            )
        )
        .agg(*to_aliased_columns(new_tcode="min_by(attribute1, lookup_id)"))
        .groupBy("tcode", "fund_type", "class_key")
        .agg(
            *to_aliased_columns(
                rules="map_from_entries(collect_list(struct(rest, new_tcode)))"
            )
        )
    )


def map_transaction_codes(lines: DataFrame, master: MasterData) -> DataFrame:
    """Add ``fund_type`` and the ``new_tcode`` and ``rule_rank`` of the most specific active rule.

    Each precedence level is a direct key lookup, so the cost per line does not grow with the number of rules.
    """
    fund_types = master.first_lookup("FUND", "fund", fund_type="attribute2")
    lines = master.attach(_with_fund(lines, master), fund_types, "fund")
    rules = _mapping_rules(master)
    class_key_exprs = {
        "by_class": "object_class",
        "by_major": "substr(object_class, 1, 2)",
        "by_neither": None,
    }
    for name, expr in class_key_exprs.items():
        class_key = (
            "array(CAST(NULL AS STRING))"
            if expr is None
            else f"nvl2(object_class, array({expr}), NULL)"
        )
        lines = master.attach(
            lines.withColumns(to_column_map(class_key=class_key)),
            rules,
            ["tcode", "fund_type", "class_key"],
        )
        lines = lines.withColumnRenamed("rules", name)

    def build_rule_lookup(match_fields: set[str]) -> str:
        rule_map = (
            "by_class"
            if "class" in match_fields
            else "by_major" if "major" in match_fields else "by_neither"
        )
        feeder = "batch_number" if "feeder" in match_fields else "NULL"
        if "ier" in match_fields:
            return f"nvl2(ier, {rule_map}[array(ier, {feeder})], NULL)"
        return f"{rule_map}[array(NULL, {feeder})]"

    candidates = [build_rule_lookup(match_fields) for match_fields in RULE_PRECEDENCE]
    rank_expr = first_label(
        *(
            (rank, f"{candidate} IS NOT NULL")
            for rank, candidate in enumerate(candidates, 1)
        )
    )
    mapped = lines.withColumns(
        to_column_map(
            new_tcode=f"coalesce({', '.join(candidates)})", rule_rank=rank_expr
        )
    )
    return mapped.drop("fund", "class_key", *class_key_exprs)


def with_account_string(lines: DataFrame, master: MasterData) -> DataFrame:
    """Add ``account_string``, the project's account with the line's fiscal year, object class and ledger account.

    The result is null if any of these is missing or the project's account is malformed.
    """
    is_well_formed = f"array_size(segments) = {accounts.SEGMENT_COUNT}"
    lines_with_fund = _with_fund(
        lines,
        master,
        third_to_ninth=f"IF({is_well_formed}, array_join(slice(segments, 3, 7), '.'), NULL)",
        last_three="array_join(slice(segments, 12, 3), '.')",
    )
    account_expr = " || '.' || ".join(
        ("fund", "can_fy", "third_to_ninth", "object_class", "gl_code", "last_three")
    )
    return lines_with_fund.withColumns(to_column_map(account_string=account_expr)).drop(
        "fund", "third_to_ninth", "last_three"
    )


def derive_accounts(lines: DataFrame, master: MasterData) -> DataFrame:
    """Add ``account_string`` and its ``combination_id``; if the lookup has no match, the id is 0 and ``failed`` is true."""
    combinations = master.first_lookup(
        "COMBINATION", "account_string", combination_id="lookup_id"
    )
    return master.attach(
        with_account_string(lines, master), combinations, "account_string"
    ).withColumns(
        to_column_map(
            failed="combination_id IS NULL",
            combination_id="coalesce(combination_id, 0)",
        )
    )


def apply_budget_segments(lines: DataFrame, master: MasterData) -> DataFrame:
    """Add ``budget_account``, the ``account_string`` rolled up to its fund's budget level.

    Segments the budget does not track (flagged N) are replaced with values from the fund's budget spread.
    If ``match_count`` is not 1, the level is unknown or ambiguous and the account is left unchanged.
    """
    levels = master.lookups("BUDGET_LEVEL", active=True).selectExpr(
        "lookup_code AS budget_gl", "attribute1"
    )
    replacements = f"""transform(sequence(1, {accounts.SEGMENT_COUNT}), n -> IF(
        substr(attribute3, n, 1) = 'N' AND NOT {is_in("n", (accounts.FUND, accounts.LEDGER_ACCOUNT))},
        coalesce(split_part(attribute2, '.', n), ''), NULL))"""
    spreads = (
        master.attach(master.lookups("BUDGET_SPREAD"), levels, "attribute1", "inner")
        .groupBy("budget_gl", *to_aliased_columns(budget_fund="lookup_code"))
        .agg(
            *to_aliased_columns(
                match_count="count(*)", replacements=f"any_value({replacements})"
            )
        )
    )
    lines_with_keys = lines.withColumns(
        to_column_map(segments=accounts.split_segments("account_string"))
    ).withColumns(
        to_column_map(
            budget_fund=f"get(segments, {accounts.FUND - 1})",
            budget_gl=f"get(segments, {accounts.LEDGER_ACCOUNT - 1})",
        )
    )
    merged_segments = ", ".join(
        f"coalesce(replacements[{n}], segments[{n}])"
        for n in range(accounts.SEGMENT_COUNT)
    )
    budget_account_expr = f"concat_ws('.', {merged_segments}, slice(segments, {accounts.SEGMENT_COUNT + 1}, array_size(segments)))"
    return (
        master.attach(lines_with_keys, spreads, ["budget_fund", "budget_gl"])
        .withColumns(
            to_column_map(
                budget_account=f"IF(match_count = 1, {budget_account_expr}, account_string)",
                match_count="coalesce(match_count, 0)",
            )
        )
        .drop("segments", "budget_fund", "budget_gl", "replacements")
    )
