"""Jobs that repair card invoices. Each job is idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest

from ledgerloom.functions.lines import MONEY_TOTAL_TYPE
from ledgerloom.functions.sql import list_size, to_aliased_columns
from ledgerloom.operators import invoices as repairs
from ledgerloom.operators.scale import measure, with_new_ids
from ledgerloom.plans.common import SUCCESS, WARNING, JobResult, with_audit_columns
from ledgerloom.settings import Run
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Merge, Warehouse


def _merge_invoices(updates: DataFrame, invoices: DataFrame) -> Merge:
    return Merge(updates.selectExpr(*invoices.columns), ["invoice_id"])


def _merge_shipments(orders: DataFrame, shipments: DataFrame) -> Merge:
    updated_orders = repairs.merge_items(
        orders,
        "po_header_id",
        "shipments",
        "line_location_id",
        shipments.filter("capped"),
    )
    return Merge(updated_orders, ["po_header_id"])


def _last_dist_id(invoices: DataFrame) -> Column:
    return invoices.selectExpr("max(array_max(dists.dist_id))").scalar()


def _build_rebookings(
    warehouse: Warehouse, run: Run, period: str, invoices: DataFrame
) -> DataFrame:
    orders = warehouse.table("purchase_orders")
    transactions = warehouse.table("card_transactions")
    new_dists = repairs.rebook_final_match_holds(
        invoices, orders, transactions, period, run
    )
    return with_new_ids(
        new_dists, "dist_id", ["source_dist_id", "kind"], _last_dist_id(invoices)
    )


def clear_pay_alone(warehouse: Warehouse, run: Run) -> JobResult:
    """Clear the pay-alone flag on unpaid and unprocessed card invoices, and report the updated invoices."""
    invoices = warehouse.table("invoices")
    cleared = repairs.clear_pay_alone(invoices).filter("flag_cleared")
    counts = warehouse.publish(
        "clear_pay_alone", {"invoices": _merge_invoices(cleared, invoices)}
    )
    return JobResult(warehouse.last_written("invoices"), counts)


def repair_interface_invoices(warehouse: Warehouse, run: Run) -> JobResult:
    """Recode and unmatch the lines of invoices rejected at import, and clear pay-alone flags.

    Lines whose purchase order has multiple codings are written to ``invoice_conflicts`` and cause a warning.
    The report contains every line of the rejected invoices with its outcome.
    """
    invoices = warehouse.table("invoices")
    cleared = repairs.clear_pay_alone(invoices)
    lines = measure(
        repairs.repair_interface_lines(cleared, warehouse.table("purchase_orders")),
        lines_recoded="count_if(outcome IN ('RECODED', 'NO_ORDER'))",
        lines_unmatched="count_if(outcome = 'RECODED' AND po_number IS NULL)",
    )
    recoded_lines = lines.rows.filter("outcome IN ('RECODED', 'NO_ORDER')")
    repaired_ids = lines.for_join(
        recoded_lines.select("invoice_id")
        .distinct()
        .selectExpr("*", "true AS repaired")
    )
    affected_invoices = cleared.join(repaired_ids, "invoice_id", "left").filter(
        "repaired OR flag_cleared"
    )
    updated_invoices = measure(
        repairs.merge_items(
            affected_invoices,
            "invoice_id",
            "interface_lines",
            "invoice_line_id",
            recoded_lines,
            "left",
        ),
        flags_cleared="count_if(flag_cleared)",
    )
    changes = {
        "invoices": _merge_invoices(updated_invoices.rows, invoices),
        "invoice_conflicts": Merge(
            with_audit_columns(lines.rows.filter("outcome = 'CONFLICT'"), run),
            ["invoice_line_id"],
        ),
    }
    counts = {
        **warehouse.publish("repair_interface_invoices", changes),
        **lines.figures,
        **updated_invoices.figures,
    }
    return JobResult(
        lines.rows, counts, WARNING if counts["invoice_conflicts"] else SUCCESS
    )


def rebook_final_match_holds(warehouse: Warehouse, run: Run, period: str) -> JobResult:
    """Reverse and rebook distributions held on finally closed shipments, and report the new distributions."""
    invoices = warehouse.table("invoices")
    new_dists = materialize(_build_rebookings(warehouse, run, period, invoices))
    changes = {
        "invoices": _merge_invoices(
            repairs.add_rebookings(invoices, new_dists), invoices
        )
    }
    return JobResult(new_dists, warehouse.publish("rebook_final_match_holds", changes))


def cap_billed_quantity(warehouse: Warehouse, run: Run, period: str) -> JobResult:
    """Cap the over-billed quantities causing the period's quantity holds, and report the affected shipments."""
    orders, invoices, transactions = map(
        warehouse.table, ("purchase_orders", "invoices", "card_transactions")
    )
    shipments = materialize(
        repairs.cap_billed_quantity(
            orders, invoices, transactions, period, run.codes.card_program
        )
    )
    return JobResult(
        shipments,
        warehouse.publish(
            "cap_billed_quantity",
            {"purchase_orders": _merge_shipments(orders, shipments)},
        ),
    )


def adjust_card_invoices(warehouse: Warehouse, run: Run, period: str) -> JobResult:
    """Run the period-end repairs: rebook holds, balance variances, cap quantities and clear pay-alone flags.

    The report contains one row per booked invoice with a new distribution or a cleared flag.
    """
    orders, invoices, transactions = map(
        warehouse.table, ("purchase_orders", "invoices", "card_transactions")
    )
    count_exprs = {
        "reversals": "count_if(kind = 'REVERSAL')",
        "rebookings": "count_if(kind = 'REBOOKING')",
    }
    new_dists = measure(
        _build_rebookings(warehouse, run, period, invoices), **count_exprs
    )
    new_dist_counts = new_dists.for_join(
        new_dists.rows.groupBy("invoice_id").agg(*to_aliased_columns(**count_exprs))
    )
    affected_invoices = repairs.clear_pay_alone(
        invoices.filter(repairs.IS_BOOKED)
    ).join(new_dist_counts, "invoice_id", "left")
    affected_invoices = affected_invoices.filter(
        f"reversals > 0 OR flag_cleared OR {repairs.HAS_VARIANCE_HOLD}"
    )
    rebooked = measure(
        repairs.add_rebookings(affected_invoices, new_dists.rows, "left"),
        flags_cleared="count_if(flag_cleared)",
    )

    max_dist_id = greatest(_last_dist_id(invoices), _last_dist_id(rebooked.rows))
    adjustments = measure(
        with_new_ids(
            repairs.balance_variance(rebooked.rows, run),
            "dist_id",
            ["invoice_id"],
            max_dist_id,
        ),
        adjustments="count(*)",
    )
    adjustment_amounts = adjustments.for_join(
        adjustments.rows.selectExpr("invoice_id", "amount AS adjustment")
    )
    updated_invoices = rebooked.rows.join(
        adjustment_amounts, "invoice_id", "left"
    ).filter("reversals > 0 OR flag_cleared OR adjustment IS NOT NULL")
    shipments = measure(
        repairs.cap_billed_quantity(
            orders, invoices, transactions, period, run.codes.card_program
        ),
        shipments_capped="count_if(capped)",
    )

    changes = {
        "invoices": _merge_invoices(
            repairs.merge_items(
                updated_invoices,
                "invoice_id",
                "dists",
                "dist_id",
                adjustments.rows,
                "left",
            ),
            invoices,
        ),
        "purchase_orders": _merge_shipments(orders, shipments.rows),
    }
    counts = warehouse.publish("adjust_card_invoices", changes)
    report = updated_invoices.selectExpr(
        "invoice_id",
        "coalesce(reversals, 0) AS reversals",
        "coalesce(rebookings, 0) AS rebookings",
        "adjustment",
        f"{list_size('dists')} + nvl2(adjustment, 1, 0) AS dist_count",
        f"CAST({repairs.DIST_TOTAL} + coalesce(adjustment, 0) AS {MONEY_TOTAL_TYPE}) AS dist_total",
        "exclusive_payment_flag",
    )
    step_metrics = {
        **new_dists.figures,
        **adjustments.figures,
        **shipments.figures,
        **rebooked.figures,
    }
    return JobResult(report, {**counts, **step_metrics})
