"""Jobs that track and resolve purchase-card transaction exceptions and close card statements.

New actions are appended to the ``card_actions`` log, one row each, rather than to the transaction's
nested array. Otherwise a transaction with millions of requests would become one oversized row.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, lit
from ledgerloom.operators import card_orders, cards, statements
from ledgerloom.operators.corrections import UNMATCH_REASON
from ledgerloom.operators.scale import measure
from ledgerloom.plans import invoices
from ledgerloom.plans.common import (
    AUDIT_COLUMNS,
    SUCCESS,
    WARNING,
    JobResult,
    load_master_data,
    with_audit_columns,
)
from ledgerloom.plans.steps import run_steps
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Append, Merge, Replace, Warehouse


def _build_unmatch_actions(df: DataFrame, source: str, run: Run) -> Append:
    """Build an append with one NEW action for each input row's transaction."""
    reason_prefix = lit(f"{UNMATCH_REASON} by {source} for transaction ")
    actions = df.selectExpr(
        "transaction_id",
        f"{lit(run.as_of)} AS action_date",
        "'NEW' AS action_code",
        f"{reason_prefix} || transaction_id AS action_reason",
    )
    return Append(with_audit_columns(actions, run))


def track_card_exceptions(warehouse: Warehouse, run: Run) -> JobResult:
    """Classify the card program's blocked change requests and append them to the tracking table."""
    exceptions = cards.classify_exceptions(
        warehouse.table("card_changes"),
        warehouse.table("card_transactions"),
        load_master_data(warehouse, run),
    )
    counts = warehouse.publish(
        "track_card_exceptions",
        {"card_tracking": Append(with_audit_columns(exceptions, run))},
    )
    return JobResult(
        warehouse.last_written("card_tracking").select(*exceptions.columns), counts
    )


def waive_card_exceptions(
    warehouse: Warehouse, run: Run, program_only: bool = False
) -> JobResult:
    """Track blocked change requests, then delete the waivable ones and unmatch their transactions.

    Only the card program's transactions are reset. Requests and reconciliation lines are deleted across
    all programs unless ``program_only`` is set. The report contains one row per affected transaction ID.
    """
    master_data = load_master_data(warehouse, run)
    program = run.codes.card_program
    card_changes = warehouse.table("card_changes")
    transactions = warehouse.table("card_transactions")
    requests = cards.with_waiver_flag(card_changes, master_data)
    if program_only:
        requests = requests.join(
            transactions.select("transaction_id", "program_code"),
            "transaction_id",
            "left",
        )
        requests = requests.withColumns(
            to_column_map(waivable=f"waivable AND program_code <=> {lit(program)}")
        )
    waived = materialize(cards.waive_exceptions(requests, transactions, program))
    affected_partitions = warehouse.partitions_of("card_changes", waived)
    remaining_requests = warehouse.within(
        "card_changes", requests.filter("NOT waivable"), affected_partitions
    )
    changes = {
        "card_tracking": Append(
            with_audit_columns(
                cards.classify_exceptions(card_changes, transactions, master_data), run
            )
        ),
        "card_transactions": Merge(
            waived.filter("found").selectExpr(*transactions.columns), ["transaction_id"]
        ),
        "card_actions": _build_unmatch_actions(
            requests.filter("waivable"), "waiver run", run
        ),
        "card_changes": Replace(
            remaining_requests.select(*card_changes.columns), affected_partitions
        ),
    }
    return JobResult(waived, warehouse.publish("waive_card_exceptions", changes))


def resolve_unapproved_orders(
    warehouse: Warehouse, run: Run, keys: DataFrame | None = None
) -> JobResult:
    """Relink transactions blocked by an unapproved order to the latest order, or unmatch them.

    ``keys`` restricts the job to the given ``transaction_id`` values. All requests awaiting approval are
    tracked regardless. The report contains the transactions that were relinked or reset.
    """
    master_data = load_master_data(warehouse, run)
    card_changes = warehouse.table("card_changes")
    transactions = warehouse.table("card_transactions")
    selected = (
        transactions
        if keys is None
        else transactions.join(keys, "transaction_id", "left_semi")
    )
    replacements = measure(
        card_orders.find_replacement_orders(
            card_changes, selected, warehouse.table("purchase_orders"), master_data
        )
    )
    relinked = card_orders.relink_orders(
        transactions, replacements, run.codes.card_program
    )
    resolved = materialize(
        card_orders.unmatch_transactions(relinked, replacements).filter(
            "relinked_by IS NOT NULL OR unreconciled"
        )
    )
    exceptions = cards.classify_exceptions(
        card_changes.filter(card_orders.IS_AWAITING_APPROVAL), transactions, master_data
    )
    affected_partitions = warehouse.partitions_of("card_changes", replacements.rows)
    changes = {
        "card_tracking": Append(with_audit_columns(exceptions, run)),
        "card_transactions": Merge(
            resolved.selectExpr(*transactions.columns), ["transaction_id"]
        ),
        "card_actions": _build_unmatch_actions(
            resolved.filter("unmatched_by IS NOT NULL"), "order check", run
        ),
        "card_changes": Replace(
            card_orders.resolve_change_requests(
                warehouse.table("card_changes", affected_partitions), replacements
            ),
            affected_partitions,
        ),
    }
    counts = warehouse.publish("resolve_unapproved_orders", changes)
    return JobResult(
        resolved.filter("relinked_by IS NOT NULL OR unmatched_by IS NOT NULL"), counts
    )


def _build_statements(warehouse: Warehouse, run: Run, period: str) -> DataFrame:
    tables = map(warehouse.table, ("card_transactions", "card_changes", "invoices"))
    return statements.build_card_statements(*tables, period, run.codes.card_program)


def report_card_statements(warehouse: Warehouse, run: Run, period: str) -> JobResult:
    """Report which of a period's card statements can currently be closed, with a warning if any cannot.

    The report replaces the program's rows for that period in ``card_statements``.
    """
    card_statements = measure(
        _build_statements(warehouse, run, period),
        open_statements="count_if(NOT can_close)",
    )
    merge_keys = to_column_map(
        stmt_period=lit(period), program_code=lit(run.codes.card_program)
    )
    statement_rows = with_audit_columns(
        card_statements.rows.withColumns(merge_keys), run
    )
    change = Merge(
        statement_rows,
        list(merge_keys),
        old=warehouse.spark.range(1).withColumns(merge_keys),
    )
    counts = {
        **warehouse.publish("report_card_statements", {"card_statements": change}),
        **card_statements.figures,
    }
    return JobResult(
        card_statements.rows, counts, WARNING if counts["open_statements"] else SUCCESS
    )


def close_card_period(
    warehouse: Warehouse, run: Run, period: str, program: str | None = None
) -> JobResult:
    """Run the month-end close: resolve orders, waive exceptions, repair and adjust invoices, then report statements.

    Each step reads the previous step's output, and a restart resumes from the first incomplete step.
    ``program`` defaults to the site's card program. Returns each step's counts and the statements as the report.
    """
    run = replace(
        run, codes=replace(run.codes, card_program=program or run.codes.card_program)
    )
    steps = {
        "resolve_unapproved_orders": lambda _: resolve_unapproved_orders(
            warehouse, run
        ),
        "waive_card_exceptions": lambda _: waive_card_exceptions(warehouse, run),
        "repair_interface_invoices": lambda _: invoices.repair_interface_invoices(
            warehouse, run
        ),
        "adjust_card_invoices": lambda _: invoices.adjust_card_invoices(
            warehouse, run, period
        ),
        "report_card_statements": lambda _: report_card_statements(
            warehouse, run, period
        ),
    }
    result = run_steps(
        warehouse, run, f"close_card_period {period} {run.codes.card_program}", steps
    )
    statement_filter = (
        f"stmt_period = {lit(period)} AND program_code = {lit(run.codes.card_program)}"
    )
    report = (
        warehouse.table("card_statements")
        .filter(statement_filter)
        .drop("stmt_period", "program_code", *AUDIT_COLUMNS)
    )
    return JobResult(report, result.counts, result.return_code)
