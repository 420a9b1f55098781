"""Queries on card invoice repairs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import to_column_map
from ledgerloom.operators import invoices, statements
from ledgerloom.plans import invoices as jobs
from ledgerloom.queries.snapshot import (
    RUN,
    STATEMENT_PERIOD,
    Snapshot,
    create_temp_warehouse,
)
from ledgerloom.sources.tables import MONEY


def clear_pay_alone(spark: SparkSession, folder: str) -> DataFrame:
    """Clear the pay-alone flag on card invoices and return the updated invoices."""
    cleared = jobs.clear_pay_alone(create_temp_warehouse(spark, folder), RUN).report
    return cleared.select(
        "invoice_id", "tier", "invoice_source", "exclusive_payment_flag"
    )


def repair_interface_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Repair card invoices rejected at import and return their resulting lines."""
    lines = jobs.repair_interface_invoices(
        create_temp_warehouse(spark, folder), RUN
    ).report
    return lines.select(
        "invoice_id",
        "invoice_line_id",
        "outcome",
        "po_number",
        *invoices.CODING,
        "exclusive_payment_flag",
    )


def rebook_final_match_holds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reversals and rebookings for distributions matched to finally closed shipments."""
    new_dists = jobs.rebook_final_match_holds(
        create_temp_warehouse(spark, folder), RUN, STATEMENT_PERIOD
    ).report
    return new_dists.withColumns(
        to_column_map(amount=f"CAST(amount AS {MONEY})")
    ).selectExpr(
        "invoice_id",
        "source_dist_id",
        "kind",
        "* EXCEPT (invoice_id, source_dist_id, kind, dist_id, description)",
    )


def balance_invoice_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balancing distribution for each card invoice with a variance hold."""
    return invoices.balance_variance(
        Snapshot(spark, folder).table("invoices"), RUN
    ).selectExpr(
        "invoice_id",
        "source_dist_id",
        "line_number",
        "amount",
        "description",
        "reversal_flag",
        "quantity_variance",
        "po_distribution_id",
        "quantity_invoiced",
        "pa_quantity",
        "unit_price",
        "posted_flag",
        "accounting_date",
    )


def cap_billed_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shipments that cause quantity holds, with their billed quantity before and after capping."""
    shipments = jobs.cap_billed_quantity(
        create_temp_warehouse(spark, folder), RUN, STATEMENT_PERIOD
    ).report
    return shipments.select(
        "po_header_id",
        "line_location_id",
        "quantity",
        "old_quantity_billed",
        "quantity_billed",
        "capped",
    )


def adjust_card_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booked invoices changed by the period-end repair."""
    return jobs.adjust_card_invoices(
        create_temp_warehouse(spark, folder), RUN, STATEMENT_PERIOD
    ).report


def trace_card_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Match card transactions to their invoices and report the stage at which each purchase is blocked."""
    snapshot = Snapshot(spark, folder)
    return invoices.trace_card_purchases(
        snapshot.table("card_transactions"), snapshot.table("invoices")
    )


def reconcile_order_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each shipment's ordered and billed quantities against its invoices."""
    return statements.order_billing(
        *map(Snapshot(spark, folder).table, ("purchase_orders", "invoices"))
    )
