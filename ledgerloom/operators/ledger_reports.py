"""Ledger-wide reports."""

from pyspark.sql import DataFrame

from ledgerloom.functions.fiscal import fiscal_year
from ledgerloom.functions.lines import (
    BALANCE_KEY,
    HAS_BALANCE_KEY,
    IS_ACTIVE,
    IS_REVERSAL,
    MONEY_TOTAL_TYPE,
    SIGNED_AMOUNT,
    obligation_feeder,
    payment_feeder,
    total,
)
from ledgerloom.functions.sql import to_column_map, is_in, lit, to_aliased_columns
from ledgerloom.operators.master_data import MasterData, with_tcode_setup
from ledgerloom.operators.scale import (
    assign_range_blocks,
    null_safe_join,
    measure,
    running_total,
)
from ledgerloom.settings import Codes, Run
from ledgerloom.sources.tables import MONEY

# 2**15 buckets give distinct counts a standard error of about 0.6 percent.
SKETCH_BITS = 15
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_UNSPENT = f"CAST(obligated - paid AS {MONEY_TOTAL_TYPE})"


def _obligated_and_paid(codes: Codes) -> dict[str, str]:
    return {
        "obligated": total(where=f"tcode = {lit(codes.obligation)}"),
        "paid": total(where=is_in("tcode", codes.payments)),
    }


def open_obligations(ledger: DataFrame, run: Run) -> DataFrame:
    """Return posted obligations whose obligated and paid totals differ, with the days since their last activity."""
    codes = run.codes
    is_obligation = (
        f"tcode = {lit(codes.obligation)} AND batch_number = {obligation_feeder(codes)}"
    )
    is_payment = (
        f"{is_in('tcode', codes.payments)} AND batch_number = {payment_feeder(codes)}"
    )
    return (
        ledger.filter(
            f"record_status = 'P' AND {HAS_BALANCE_KEY} AND ({is_obligation} OR {is_payment})"
        )
        .groupBy(*BALANCE_KEY, *to_aliased_columns(feeder=obligation_feeder(codes)))
        .agg(
            *to_aliased_columns(
                **_obligated_and_paid(codes), last_activity="max(accounting_date)"
            )
        )
        .filter("obligated <> paid")
        .selectExpr(
            "* EXCEPT (last_activity)",
            f"{_UNSPENT} AS open_amount",
            "last_activity",
            f"datediff({lit(run.today)}, last_activity) AS idle_days",
        )
    )


def open_receivables(ledger: DataFrame, master: MasterData) -> DataFrame:
    """Return posted bills that remain open after applying collections and reversals in FIFO order, with their age.

    Running totals are computed in range blocks, so a skewed receivable is spread across many tasks.
    """
    codes = master.codes
    receivable_key = [*BALANCE_KEY, "batch_number", "tcode"]
    posted_lines = ledger.filter(
        f"record_status = 'P' AND {HAS_BALANCE_KEY}"
    ).withColumns(to_column_map(signed=SIGNED_AMOUNT))
    receivable_lines = posted_lines.filter(is_in("tcode", codes.receivables))
    collections = with_tcode_setup(posted_lines, master).filter(
        is_in("paired_tcode", codes.receivables)
    )
    credits = (
        receivable_lines.filter("signed < 0")
        .selectExpr(*receivable_key, "-signed AS credit")
        .union(
            collections.selectExpr(
                *BALANCE_KEY, obligation_feeder(codes), "paired_tcode", "signed"
            )
        )
        .groupBy(*receivable_key)
        .agg(*to_aliased_columns(credit=total("credit")))
    )
    sort_key = "struct(accounting_date IS NULL, accounting_date, line_id) AS ordinal"
    bill_columns = ["line_id", *receivable_key, "primary_ein", "accounting_date"]
    bills = measure(
        receivable_lines.filter("signed > 0").selectExpr(
            *bill_columns, f"CAST(signed AS {MONEY}) AS billed", sort_key
        )
    )
    cumulative_bills = running_total(
        assign_range_blocks(bills, *receivable_key, "ordinal"),
        "through",
        "billed",
        receivable_key,
    )
    settled_amount = f"CAST(least(billed, greatest(coalesce(credit, 0) - through + billed, 0)) AS {MONEY})"
    return (
        null_safe_join(cumulative_bills, credits, receivable_key, "left")
        .withColumns(to_column_map(settled=settled_amount))
        .filter("settled < billed")
        .selectExpr(
            *bill_columns,
            "billed",
            "settled",
            f"CAST(billed - settled AS {MONEY}) AS open_amount",
            f"datediff({lit(master.today)}, accounting_date) AS age_days",
        )
    )


def trial_balance(journals: DataFrame, master: MasterData) -> DataFrame:
    """Compute opening balance, debits, credits and closing balance of posted journals per ledger, account and period.

    Each account gets a row for every regular period from its first posting through today, including
    periods with no activity. Lines are pre-aggregated by day before being expanded across periods.
    """
    today = lit(master.today)
    started_periods = master.periods.filter(
        f"regular AND start_date <= end_date AND start_date <= {today}"
    )
    periods = started_periods.selectExpr(
        "collect_list(struct(lookup_id AS period_id, period_name, start_date, end_date))"
    )
    daily_totals = (
        journals.filter("posted_date IS NOT NULL")
        .selectExpr("CAST(posted_date AS DATE) AS day", "inline(journal_lines)")
        .groupBy("ledger_code", "gl_code", "day")
        .agg(
            *to_aliased_columns(
                debit=total("amount", "amount > 0"),
                credit=total("-amount", "amount < 0"),
                lines="count(*)",
            )
        )
    )
    in_period = "day >= start_date"
    return (
        daily_totals.withColumn("periods", periods.scalar())
        .selectExpr(
            "* EXCEPT (periods)",
            "inline(filter(periods, period -> period.end_date >= day))",
        )
        .groupBy("ledger_code", "gl_code", "period_id", "period_name")
        .agg(
            *to_aliased_columns(
                opening=total("debit - credit", f"NOT {in_period}"),
                debits=total("debit", in_period),
                credits=total("credit", in_period),
                closing=total("debit - credit"),
                line_count=f"sum(IF({in_period}, lines, 0))",
                first_day="min(day)",
            )
        )
        .filter(f"first_day <= {today}")
        .drop("first_day")
    )


def account_balances(lines: DataFrame, codes: Codes) -> DataFrame:
    """Compute obligated, paid and available amounts per account code and year. Also supports streaming input."""
    is_obligation_or_payment = is_in("tcode", (codes.obligation, *codes.payments))
    return (
        lines.filter(
            f"{IS_ACTIVE} AND can IS NOT NULL AND can_fy IS NOT NULL AND {is_obligation_or_payment}"
        )
        .groupBy("can", "can_fy")
        .agg(
            *to_aliased_columns(
                **_obligated_and_paid(codes),
                line_count="count(*)",
                last_created_at="max(created_at)",
            )
        )
        .selectExpr(
            "can",
            "can_fy",
            "obligated",
            "paid",
            f"{_UNSPENT} AS available",
            "line_count",
            "last_created_at",
        )
    )


def estimate_feeder_documents(lines: DataFrame) -> DataFrame:
    """Estimate distinct documents and payees per feeder and fiscal year using fixed-size HyperLogLog sketches."""

    def estimate_distinct_count(column: str) -> str:
        # Add a prefix because the sketch ignores empty strings, which should count as a value.
        return f"hll_sketch_estimate(hll_sketch_agg('=' || {column}, {SKETCH_BITS}))"

    return lines.groupBy(
        "batch_number", *to_aliased_columns(fiscal_year=fiscal_year("created_at"))
    ).agg(
        *to_aliased_columns(
            line_count="count(*)",
            documents=estimate_distinct_count("doc_key"),
            payees=estimate_distinct_count("primary_ein"),
        )
    )


def estimate_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of posted amounts per feeder and transaction code.

    Each result is an amount that occurs in the data. The sketch uses doubles, which are precise to
    15 digits, so a second pass looks up the exact amounts only if an estimate exceeds that precision.
    """
    group_columns = ["batch_number", "tcode"]
    amounts = lines.filter(
        f"record_status = 'P' AND amount IS NOT NULL AND NOT {IS_REVERSAL}"
    ).selectExpr(*group_columns, "amount", "CAST(amount AS DOUBLE) AS rough")
    estimates = f"percentile_approx(rough, array({', '.join(map(str, QUANTILES.values()))}), {QUANTILE_ACCURACY})"
    approx_stats = measure(
        amounts.groupBy(*group_columns).agg(
            *to_aliased_columns(
                line_count="count(*)", max_amount="max(amount)", estimates=estimates
            )
        ),
        exact="coalesce(max(greatest(-array_min(estimates), array_max(estimates))) < 1E13, true)",
    )
    if approx_stats.figures["exact"]:
        quantiles = {
            name: f"CAST(estimates[{i}] AS DECIMAL(18,2))"
            for i, name in enumerate(QUANTILES)
        }
        return approx_stats.rows.select(
            *group_columns, "line_count", *to_aliased_columns(**quantiles), "max_amount"
        )
    quantiles = {
        name: f"min(IF(rough = estimates[{i}], amount, NULL))"
        for i, name in enumerate(QUANTILES)
    }
    return (
        null_safe_join(amounts, approx_stats.for_join(), group_columns)
        .groupBy(*group_columns)
        .agg(
            *to_aliased_columns(
                line_count="count(*)", **quantiles, max_amount="max(amount)"
            )
        )
    )
