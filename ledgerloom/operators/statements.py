"""Period-end purchasing reconciliations: card statements, and shipments against their invoices."""

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import MONEY_TOTAL_TYPE, total
from ledgerloom.functions.sql import to_column_map, first_label, lit, to_aliased_columns
from ledgerloom.operators.cards import IS_STUCK
from ledgerloom.operators.invoices import DIST_TOTAL, IS_BOOKED, IS_CARD_INVOICE
from ledgerloom.operators.scale import null_safe_join

_QUANTITY_TOTAL = "DECIMAL(28,5)"
_RECONCILED = f"""aggregate(array_compact(recon_lines.amount), CAST(0 AS {MONEY_TOTAL_TYPE}),
    (so_far, next) -> CAST(so_far + next AS {MONEY_TOTAL_TYPE}))"""


def build_card_statements(
    transactions: DataFrame,
    change_requests: DataFrame,
    invoices: DataFrame,
    period: str,
    program: str,
) -> DataFrame:
    """Summarize each card with transactions in a period and program, with outstanding items and a ``can_close`` flag.

    Change requests and invoices are aggregated before the joins to avoid duplicating transactions.
    """
    stuck_request_counts = (
        change_requests.filter(IS_STUCK)
        .groupBy("transaction_id")
        .agg(*to_aliased_columns(stuck="count(*)"))
    )
    unbalanced_count = (
        f"count_if(coalesce(invoice_amount, 0) <> coalesce({DIST_TOTAL}, 0))"
    )
    booked_invoices = invoices.filter(
        f"{IS_BOOKED} AND {IS_CARD_INVOICE} AND invoice_num IS NOT NULL"
    ).groupBy("invoice_num")
    transaction_aggs = {
        "transaction_count": "count(*)",
        "unmatched_count": "count_if(txn_status = 'NEW')",
        "statement_amount": total("amount"),
        "reconciled_amount": total(_RECONCILED),
        "stuck_requests": "sum(stuck)",
    }
    invoice_aggs = {
        "invoice_count": "count(*)",
        "unbalanced_invoices": unbalanced_count,
    }
    transaction_totals = (
        transactions.filter(
            f"stmt_period = {lit(period)} AND program_code = {lit(program)}"
        )
        .join(stuck_request_counts, "transaction_id", "left")
        .groupBy("account_num", "invoice_num")
        .agg(*to_aliased_columns(**transaction_aggs))
    )
    account_aggs = {
        name: total(name) if "amount" in name else f"coalesce(sum({name}), 0)"
        for name in transaction_aggs | invoice_aggs
    }
    can_close = "statement_amount = reconciled_amount AND unmatched_count + stuck_requests + unbalanced_invoices = 0"
    joined = null_safe_join(
        transaction_totals,
        booked_invoices.agg(*to_aliased_columns(**invoice_aggs)),
        ["invoice_num"],
        "left",
    )
    return (
        joined.groupBy("account_num")
        .agg(*to_aliased_columns(**account_aggs))
        .withColumns(to_column_map(can_close=can_close))
    )


def order_billing(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile each shipment's ordered and billed quantities against booked invoices and assign a ``state``.

    Both reversed and reversing distributions are included. Distributions and holds that match no shipment are excluded.
    """
    shipment_key = ["po_header_id", "line_location_id"]
    booked_invoices = invoices.filter(IS_BOOKED)
    order_dists = orders.selectExpr("po_header_id", "inline(distributions)").select(
        *shipment_key, "po_distribution_id"
    )
    invoice_dists = booked_invoices.selectExpr("invoice_id", "inline(dists)").filter(
        "po_distribution_id IS NOT NULL"
    )
    invoice_totals = (
        invoice_dists.join(order_dists, "po_distribution_id")
        .groupBy(*shipment_key)
        .agg(
            *to_aliased_columns(
                invoices="count(DISTINCT invoice_id)",
                invoiced="sum(quantity_invoiced)",
                amount="sum(amount)",
            )
        )
    )
    open_hold_counts = (
        booked_invoices.selectExpr("inline(holds)")
        .filter("release_code IS NULL")
        .groupBy("line_location_id")
        .count()
    )
    state = first_label(
        ("OVER_INVOICED", "quantity_invoiced > quantity"),
        ("AGREES", "quantity_invoiced = coalesce(quantity_billed, 0)"),
        ("NO_INVOICE", "invoice_count = 0"),
        otherwise="DIFFERS",
    )
    metric_columns = to_aliased_columns(
        invoice_count="coalesce(invoices, 0)",
        quantity_invoiced=f"CAST(coalesce(invoiced, 0) AS {_QUANTITY_TOTAL})",
        amount_invoiced=f"CAST(coalesce(amount, 0) AS {MONEY_TOTAL_TYPE})",
        open_holds="coalesce(count, 0)",
    )
    return (
        orders.selectExpr("po_header_id", "po_number", "inline(shipments)")
        .join(invoice_totals, shipment_key, "left")
        .join(open_hold_counts, "line_location_id", "left")
        .select(
            *shipment_key,
            "po_number",
            "closed_code",
            "quantity",
            "quantity_billed",
            *metric_columns,
        )
        .withColumns(to_column_map(state=state))
    )
