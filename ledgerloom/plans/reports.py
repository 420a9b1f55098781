"""Job that publishes read-only reports from the current warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.operators import (
    awards,
    balances,
    cards,
    errors,
    grants,
    invoices,
    ledger_reports,
    lifecycle,
    suspense,
)
from ledgerloom.operators.coding import project_charges
from ledgerloom.operators.master_data import fund_types
from ledgerloom.operators.statements import order_billing
from ledgerloom.plans.common import JobResult, load_master_data
from ledgerloom.settings import Run
from ledgerloom.sources.warehouse import Replace, Warehouse


def _grant_ledger(warehouse: Warehouse, run: Run) -> DataFrame:
    return grants.reconcile_grants(
        *map(warehouse.table, ("grant_transactions", "journals")),
        load_master_data(warehouse, run)
    )


def _vendor_changes(warehouse: Warehouse, run: Run) -> DataFrame:
    return awards.list_vendor_changes(
        *map(warehouse.table, ("award_versions", "purchase_orders")),
        load_master_data(warehouse, run)
    )


def _card_backlog(warehouse: Warehouse, run: Run) -> DataFrame:
    return cards.summarize_exception_aging(
        *map(warehouse.table, ("card_changes", "card_transactions")),
        load_master_data(warehouse, run)
    )


def _card_purchases(warehouse: Warehouse, run: Run) -> DataFrame:
    return invoices.trace_card_purchases(
        *map(warehouse.table, ("card_transactions", "invoices"))
    )


def _error_policy(warehouse: Warehouse, run: Run) -> DataFrame:
    return errors.resolve_error_policy(
        warehouse.interface(), load_master_data(warehouse, run)
    )


def _open_receivables(warehouse: Warehouse, run: Run) -> DataFrame:
    return ledger_reports.open_receivables(
        warehouse.ledger(), load_master_data(warehouse, run)
    )


def _trial_balance(warehouse: Warehouse, run: Run) -> DataFrame:
    return ledger_reports.trial_balance(
        warehouse.table("journals"), load_master_data(warehouse, run)
    )


REPORTS: dict[str, Callable[[Warehouse, Run], DataFrame]] = {
    "ledger_balances": lambda warehouse, run: balances.compute_ledger_balances(
        warehouse.ledger()
    ),
    "open_obligations": lambda warehouse, run: ledger_reports.open_obligations(
        warehouse.ledger(), run
    ),
    "open_receivables": _open_receivables,
    "project_charges": lambda warehouse, run: project_charges(warehouse.ledger()),
    "trial_balance": _trial_balance,
    "uncleared_suspense": lambda warehouse, run: suspense.uncleared_suspense(
        warehouse.ledger(), run.codes
    ),
    "run_summaries": lambda warehouse, run: lifecycle.summarize_runs(
        warehouse.table("archive_lines")
    ),
    "feeder_errors": lambda warehouse, run: errors.summarize_feeder_errors(
        warehouse.ledger()
    ),
    "feeder_documents": lambda warehouse, run: ledger_reports.estimate_feeder_documents(
        warehouse.ledger()
    ),
    "amount_quantiles": lambda warehouse, run: ledger_reports.estimate_amount_quantiles(
        warehouse.ledger()
    ),
    "error_policy": _error_policy,
    "fund_types": lambda warehouse, run: fund_types(load_master_data(warehouse, run)),
    "grant_ledger": _grant_ledger,
    "grant_totals": lambda warehouse, run: grants.summarize_grants(
        _grant_ledger(warehouse, run)
    ),
    "vendor_changes": _vendor_changes,
    "card_backlog": _card_backlog,
    "card_purchases": _card_purchases,
    "order_billing": lambda warehouse, run: order_billing(
        *map(warehouse.table, ("purchase_orders", "invoices"))
    ),
}


def publish_reports(
    warehouse: Warehouse, run: Run, reports: Sequence[str] = tuple(REPORTS)
) -> JobResult:
    """Overwrite the given report tables (default: all) from a consistent warehouse snapshot.

    The job's own report lists each table with its row count.
    """
    counts = warehouse.publish(
        "publish_reports",
        {name: Replace(REPORTS[name](warehouse, run)) for name in reports},
    )
    return JobResult(
        warehouse.spark.createDataFrame(
            list(counts.items()), "report STRING, row_count BIGINT"
        ),
        counts,
    )
