"""Repairs for card invoices that were rejected at import or are on hold.

Each invoice row stores its dists (distribution lines), holds and interface lines as nested arrays.
Arrays are exploded only for joins, and re-collected arrays are bounded by the row's original array.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.lines import MONEY_TOTAL_TYPE, total
from ledgerloom.functions.sql import (
    to_column_map,
    first_label,
    is_in,
    list_size,
    lit,
    to_aliased_columns,
    upsert_items,
)
from ledgerloom.operators.scale import null_safe_join
from ledgerloom.settings import Run

IS_CARD_INVOICE = is_in(
    "invoice_source", ("PCARD_PARTIAL", "PCARD_FINAL", "PCARD_CREDIT")
)
IS_BOOKED = "(tier = 'BOOKED')"
IS_PAY_ALONE = f"""coalesce(startswith(invoice_source, 'PCARD') AND exclusive_payment_flag = 'Y' AND (
    {IS_BOOKED} AND coalesce(amount_paid, 0) = 0 OR tier = 'INTERFACE' AND import_status <> 'PROCESSED'), false)"""
HAS_VARIANCE_HOLD = f"""({IS_BOOKED} AND {IS_CARD_INVOICE}
    AND exists(holds, h -> h.hold_code = 'DIST VARIANCE' AND h.release_code IS NULL))"""
DIST_TOTAL = f"""aggregate(array_compact(dists.amount), CAST(NULL AS {MONEY_TOTAL_TYPE}),
    (so_far, next) -> CAST(coalesce(so_far, 0) + next AS {MONEY_TOTAL_TYPE}))"""

CODING = (
    "project_number",
    "task_number",
    "expenditure_type",
    "expenditure_item_date",
    "expenditure_org",
)
BALANCING_LINE_NUMBER = 99

_HAD_FINAL_MATCH_HOLD = (
    f"{IS_BOOKED} AND array_contains(holds.hold_code, 'FINAL MATCHING')"
)


def merge_items(
    parents: DataFrame,
    join_key: str,
    array_column: str,
    id_field: str,
    changes: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Upsert items into an array column. ``changes`` has one flat row per item, with its parent's ``join_key``."""
    item_fields = ", ".join(parents.schema[array_column].dataType.elementType.names)
    changes_by_parent = changes.groupBy(join_key).agg(
        *to_aliased_columns(changes=f"sort_array(collect_list(struct({item_fields})))")
    )
    return (
        parents.join(changes_by_parent, join_key, how)
        .withColumns(
            to_column_map(
                **{array_column: upsert_items(array_column, "changes", id_field)}
            )
        )
        .drop("changes")
    )


def clear_pay_alone(invoices: DataFrame) -> DataFrame:
    """Clear the exclusive payment flag on unpaid or unprocessed card invoices, and add ``flag_cleared``."""
    return invoices.withColumns(
        to_column_map(
            flag_cleared=IS_PAY_ALONE,
            exclusive_payment_flag=f"IF({IS_PAY_ALONE}, 'N', exclusive_payment_flag)",
        )
    )


def repair_interface_lines(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Repair the lines of card invoices rejected at import for an invalid shipment type, adding an ``outcome``.

    If the purchase order has exactly one coding, the line inherits it and is unmatched from the order
    (RECODED). If it has none, the line's coding is cleared (NO_ORDER). If it has several, the line is
    left unchanged (CONFLICT).
    """
    order_codings = (
        orders.selectExpr("po_number", "inline(distributions)")
        .selectExpr("po_number", f"struct({', '.join(CODING)}) AS coding")
        .groupBy("po_number")
        .agg(
            *to_aliased_columns(
                ordered="min(coding)", several="min(coding) <> max(coding)"
            )
        )
    )
    has_invalid_shipment_type = "exists(interface_lines, line -> array_contains(line.reject_codes, 'INVALID SHIPMENT TYPE'))"
    pending_invoices = invoices.filter(
        f"tier = 'INTERFACE' AND {IS_CARD_INVOICE} AND NOT import_status <=> 'PROCESSED'"
    )
    lines = pending_invoices.filter(has_invalid_shipment_type).selectExpr(
        "invoice_id", "exclusive_payment_flag", "inline(interface_lines)"
    )
    outcome = first_label(
        ("UNMATCHED", "po_number IS NULL"),
        ("NO_ORDER", "ordered IS NULL"),
        ("CONFLICT", "several"),
        otherwise="RECODED",
    )
    updates = to_column_map(
        outcome=outcome,
        po_number="IF(NOT several AND ordered.project_number IS NOT NULL, NULL, po_number)",
        **{
            name: f"IF(po_number IS NULL OR several, {name}, ordered.{name})"
            for name in CODING
        },
    )
    return (
        null_safe_join(lines, order_codings, ["po_number"], "left")
        .withColumns(updates)
        .drop("ordered", "several")
    )


def _holds_in_period(
    invoices: DataFrame,
    transactions: DataFrame,
    period: str,
    program: str,
    condition: str,
) -> DataFrame:
    """Return holds matching ``condition`` on booked card invoices with a transaction in the statement period."""
    invoice_numbers = transactions.filter(
        f"stmt_period = {lit(period)} AND program_code = {lit(program)}"
    ).select("invoice_num")
    holds = invoices.filter(
        f"{IS_BOOKED} AND {IS_CARD_INVOICE} AND invoice_num IS NOT NULL"
    ).selectExpr("invoice_id", "invoice_num", "inline(holds)")
    return null_safe_join(
        holds.filter(condition),
        invoice_numbers.distinct(),
        ["invoice_num"],
        "left_semi",
    )


def _new_dist_exprs(
    run: Run, overrides: Mapping[str, str], dist_fields: list[str]
) -> list[str]:
    """Build select expressions for an unposted copy of the ``source`` struct. The copy has no ``dist_id`` yet."""
    field_exprs = {name: f"source.{name}" for name in dist_fields if name != "dist_id"}
    field_exprs.update(overrides, posted_flag="'N'", accounting_date=lit(run.today))
    return [
        "source.dist_id AS source_dist_id",
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
    ]


def _find_held_dists(
    invoices: DataFrame,
    orders: DataFrame,
    transactions: DataFrame,
    period: str,
    program: str,
) -> DataFrame:
    """Return unreversed dists matched to a finally closed shipment that keeps their invoice on hold.

    Each row has the dist as ``source`` and the invoice's highest line number as ``last_line``.
    """
    is_open_hold = "hold_code = 'FINAL MATCHING' AND release_code IS NULL"
    closed_shipments = orders.selectExpr("inline(shipments)").filter(
        "closed_code = 'FINALLY CLOSED'"
    )
    holds = _holds_in_period(invoices, transactions, period, program, is_open_hold)
    shipment_lookup = orders.selectExpr("inline(distributions)").select(
        "po_distribution_id", "line_location_id"
    )
    candidate_invoices = invoices.filter(_HAD_FINAL_MATCH_HOLD)
    reversed_dists = candidate_invoices.selectExpr(
        "invoice_id", "explode(array_compact(dists.parent_reversal_id)) AS dist_id"
    )
    return (
        candidate_invoices.selectExpr(
            "invoice_id",
            "coalesce(array_max(dists.line_number), 0) AS last_line",
            "dists",
        )
        .selectExpr("invoice_id", "last_line", "explode(dists) AS source")
        .selectExpr("*", "source.dist_id", "source.po_distribution_id")
        .filter("coalesce(source.reversal_flag, 'N') = 'N'")
        .join(shipment_lookup, "po_distribution_id")
        .join(
            holds.join(closed_shipments, "line_location_id", "left_semi"),
            ["invoice_id", "line_location_id"],
            "left_semi",
        )
        .join(reversed_dists, ["invoice_id", "dist_id"], "left_anti")
    )


def rebook_final_match_holds(
    invoices: DataFrame,
    orders: DataFrame,
    transactions: DataFrame,
    period: str,
    run: Run,
) -> DataFrame:
    """Build the dists that resolve holds on invoices matched to a finally closed shipment.

    Each held dist gets a REVERSAL and, if its amount is positive, an unmatched REBOOKING. Dists
    that are already reversed are skipped, so reruns are idempotent.
    """
    held_dists = _find_held_dists(
        invoices, orders, transactions, period, run.codes.card_program
    )

    def choose_by_kind(reversal_expr: str, rebooking_expr: str = "NULL") -> str:
        return f"IF(kind = 'REVERSAL', {reversal_expr}, {rebooking_expr})"

    window_spec = "PARTITION BY invoice_id ORDER BY kind = 'REBOOKING', source.dist_id"
    overrides = {
        "line_number": f"last_line + row_number() OVER ({window_spec})",
        "amount": choose_by_kind("-source.amount", "source.amount"),
        "quantity_invoiced": choose_by_kind("-source.quantity_invoiced"),
        "pa_quantity": choose_by_kind("-source.pa_quantity", "source.pa_quantity"),
        "quantity_variance": choose_by_kind("-source.quantity_variance"),
        "base_quantity_variance": choose_by_kind("-source.base_quantity_variance"),
        "unit_price": choose_by_kind("source.unit_price"),
        "po_distribution_id": choose_by_kind("source.po_distribution_id"),
        "reversal_flag": choose_by_kind("'Y'"),
        "parent_reversal_id": choose_by_kind("source.dist_id"),
    }
    kind_expr = "explode(IF(source.amount > 0, array('REVERSAL', 'REBOOKING'), array('REVERSAL'))) AS kind"
    return held_dists.selectExpr(
        "invoice_id", "last_line", "source", kind_expr
    ).selectExpr(
        "invoice_id",
        "kind",
        *_new_dist_exprs(run, overrides, held_dists.schema["source"].dataType.names),
    )


def add_rebookings(
    invoices: DataFrame, new_dists: DataFrame, how: str = "inner"
) -> DataFrame:
    """Merge reversals and rebookings, with ``dist_id`` assigned, into their invoices and flag the rebooked originals."""
    rebooked_ids = new_dists.filter("kind = 'REBOOKING'").selectExpr(
        "source_dist_id AS dist_id"
    )
    original_dists = (
        invoices.filter(_HAD_FINAL_MATCH_HOLD)
        .selectExpr("invoice_id", "inline(dists)")
        .join(rebooked_ids, "dist_id", "left_semi")
        .withColumns(to_column_map(reversal_flag="'Y'"))
    )
    changes = original_dists.unionByName(new_dists.drop("kind", "source_dist_id"))
    return merge_items(invoices, "invoice_id", "dists", "dist_id", changes, how)


def balance_variance(invoices: DataFrame, run: Run) -> DataFrame:
    """Build a balancing dist for each card invoice on hold because its dists do not sum to its amount.

    The new dist is an unmatched copy of the invoice's largest dist, with the variance as its amount.
    """
    largest_dist = "array_max(transform(filter(dists, d -> d.amount IS NOT NULL), d -> struct(d.amount, d AS dist))).dist"
    unbalanced_invoices = (
        invoices.filter(HAS_VARIANCE_HOLD)
        .selectExpr(
            "invoice_id",
            f"CAST(invoice_amount - {DIST_TOTAL} AS {MONEY_TOTAL_TYPE}) AS gap",
            f"{largest_dist} AS source",
        )
        .filter("gap <> 0")
    )
    dist_schema = unbalanced_invoices.schema["source"].dataType
    null_fields = (
        "po_distribution_id",
        "quantity_invoiced",
        "pa_quantity",
        "unit_price",
    )
    overrides = {
        "line_number": lit(BALANCING_LINE_NUMBER),
        "amount": "gap",
        "description": "IF(gap > 0, 'P-Card Upward Adjustment', 'P-Card Downward Adjustment')",
        **{
            name: f"CAST(NULL AS {dist_schema[name].dataType.simpleString()})"
            for name in null_fields
        },
    }
    return unbalanced_invoices.selectExpr(
        "invoice_id", *_new_dist_exprs(run, overrides, dist_schema.names)
    )


def cap_billed_quantity(
    orders: DataFrame,
    invoices: DataFrame,
    transactions: DataFrame,
    period: str,
    program: str,
) -> DataFrame:
    """Return the shipments with a quantity hold in the period, capping billed quantity at the ordered quantity."""
    is_unresolved = "hold_code = 'QTY ORD' AND NOT status_flag <=> 'R'"
    held_shipment_ids = (
        _holds_in_period(invoices, transactions, period, program, is_unresolved)
        .select("line_location_id")
        .distinct()
    )
    return (
        orders.selectExpr("po_header_id", "inline(shipments)")
        .join(held_shipment_ids, "line_location_id", "left_semi")
        .withColumns(
            to_column_map(
                old_quantity_billed="quantity_billed",
                quantity_billed="IF(quantity_billed > quantity, quantity, quantity_billed)",
                capped="coalesce(quantity_billed > quantity, false)",
            )
        )
    )


def trace_card_purchases(transactions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile card transactions with invoices by invoice number, and report each purchase's ``state``."""
    transaction_totals = (
        transactions.filter("invoice_num IS NOT NULL")
        .groupBy("invoice_num")
        .agg(
            *to_aliased_columns(
                transaction_count="count(*)", card_amount=total("amount")
            )
        )
    )
    open_hold_count = list_size("filter(holds, h -> h.release_code IS NULL)")
    invoice_totals = (
        invoices.filter(f"invoice_num IS NOT NULL AND {IS_CARD_INVOICE}")
        .groupBy("invoice_num")
        .agg(
            *to_aliased_columns(
                booked_count=f"count_if({IS_BOOKED})",
                booked_amount=total("invoice_amount", IS_BOOKED),
                open_holds=f"sum(IF({IS_BOOKED}, {open_hold_count}, 0))",
            )
        )
    )
    state = first_label(
        ("NO_TRANSACTION", "transaction_count IS NULL"),
        ("NO_INVOICE", "booked_count IS NULL"),
        ("IN_INTERFACE", "booked_count = 0"),
        ("ON_HOLD", "open_holds > 0"),
        ("DIFFERS", "card_amount <> booked_amount"),
        otherwise="AGREES",
    )
    metric_columns = (
        "transaction_count",
        "card_amount",
        "booked_count",
        "booked_amount",
        "open_holds",
    )
    return transaction_totals.join(invoice_totals, "invoice_num", "full").selectExpr(
        "invoice_num",
        *(f"coalesce({name}, 0) AS {name}" for name in metric_columns),
        f"{state} AS state",
    )
