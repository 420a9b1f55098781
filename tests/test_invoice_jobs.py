"""Tests for the warehouse state written by the invoice repair jobs."""

from decimal import Decimal

from ledgerloom import Warehouse
from ledgerloom.operators.invoices import DIST_TOTAL
from ledgerloom.plans import invoices
from ledgerloom.queries.snapshot import RUN, STATEMENT_PERIOD
from tests.support.random_tables import MAX_AMOUNT
from tests.support.tables import collect_sorted

IN_PERIOD = [
    {"invoice_num": "INV1", "stmt_period": STATEMENT_PERIOD, "program_code": "PRG1"}
]


def make_invoice(**columns):
    return {
        "tier": "BOOKED",
        "invoice_num": "INV1",
        "invoice_source": "PCARD_FINAL",
        **columns,
    }


def test_period_end_repair_updates_distributions_and_shipments(warehouse_of):
    shipments = [
        {
            "line_location_id": n,
            "closed_code": "FINALLY CLOSED",
            "quantity": Decimal(10),
            "quantity_billed": Decimal(billed),
        }
        for n, billed in enumerate(("10.3", "12", "9", "11"), 1)
    ]
    holds = [
        ("FINAL MATCHING", 1),
        ("FINAL MATCHING", 1),
        ("DIST VARIANCE", None),
        ("QTY ORD", 1),
        ("QTY ORD", 2),
        ("QTY ORD", 3),
    ]
    invoice_on_hold = make_invoice(
        invoice_amount=Decimal(120),
        exclusive_payment_flag="Y",
        dists=[
            {
                "dist_id": 8,
                "line_number": 1,
                "amount": Decimal(100),
                "po_distribution_id": 5,
            },
            {
                "dist_id": 7,
                "line_number": 2,
                "amount": Decimal(-5),
                "po_distribution_id": 5,
            },
        ],
        holds=[
            {"hold_code": code, "line_location_id": location_id}
            for code, location_id in holds
        ],
    )
    warehouse = warehouse_of(
        card_transactions=IN_PERIOD,
        purchase_orders=[
            {
                "po_number": "PO1",
                "shipments": shipments,
                "distributions": [{"po_distribution_id": 5, "line_location_id": 1}],
            }
        ],
        invoices=[invoice_on_hold],
    )
    counts = invoices.adjust_card_invoices(warehouse, RUN, STATEMENT_PERIOD).counts

    step_counts = {
        "reversals": 2,
        "rebookings": 1,
        "adjustments": 1,
        "shipments_capped": 2,
        "flags_cleared": 1,
    }
    assert counts == {"invoices": 1, "purchase_orders": 1, **step_counts}
    dists_df = warehouse.table("invoices").selectExpr("inline(dists)")
    assert collect_sorted(
        dists_df,
        "line_number",
        "amount",
        "po_distribution_id",
        "reversal_flag",
        "parent_reversal_id",
    ) == [
        (1, 100, 5, "Y", None),
        (2, -5, 5, None, None),
        (3, 5, 5, "Y", 7),
        (4, -100, 5, "Y", 8),
        (5, 100, None, None, None),
        (99, 20, None, None, None),
    ]
    assert collect_sorted(
        warehouse.table("purchase_orders"), "shipments.quantity_billed"
    ) == [[10, 10, 9, 11]]


def test_repair_balances_invoices_with_unique_ids_and_is_idempotent(
    spark, sample_folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), sample_folder)
    invoice_count = warehouse.table("invoices").count()
    report_df = invoices.adjust_card_invoices(warehouse, RUN, STATEMENT_PERIOD).report

    stored_df = warehouse.table("invoices")
    assert stored_df.count() == invoice_count
    changed_df = stored_df.join(report_df, "invoice_id", "left_semi")
    assert collect_sorted(
        changed_df, "invoice_id", "coalesce(size(dists), 0)", DIST_TOTAL
    ) == collect_sorted(report_df, "invoice_id", "dist_count", "dist_total")
    dist_ids = collect_sorted(stored_df, "explode(dists.dist_id)")
    assert len(dist_ids) == len(set(dist_ids))
    assert set(
        invoices.adjust_card_invoices(warehouse, RUN, STATEMENT_PERIOD).counts.values()
    ) == {0}


def test_large_variance_is_adjusted_once_without_overflow(warehouse_of):
    warehouse = warehouse_of(
        invoices=[
            make_invoice(
                invoice_amount=MAX_AMOUNT,
                dists=[{"dist_id": 1, "amount": -MAX_AMOUNT}],
                holds=[{"hold_code": "DIST VARIANCE"}],
            )
        ]
    )
    result = invoices.adjust_card_invoices(warehouse, RUN, STATEMENT_PERIOD)
    assert result.return_code == 0
    assert collect_sorted(result.report, "adjustment", "dist_count", "dist_total") == [
        (2 * MAX_AMOUNT, 2, MAX_AMOUNT)
    ]
    assert set(
        invoices.adjust_card_invoices(warehouse, RUN, STATEMENT_PERIOD).counts.values()
    ) == {0}
    assert collect_sorted(warehouse.table("invoices"), "dists.amount") == [
        [-MAX_AMOUNT, 2 * MAX_AMOUNT]
    ]


def test_conflicting_line_is_reported_while_other_lines_are_repaired(warehouse_of):
    projects_by_po = {"ONE": ["P1", "P1"], "TWO": ["P1", "P2"]}
    lines = [
        {
            "invoice_line_id": 9 - n,
            "po_number": po_number,
            "project_number": "OLD",
            "reject_codes": ["INVALID SHIPMENT TYPE"],
        }
        for n, po_number in enumerate(("ONE", "TWO", "NONE", None))
    ]
    warehouse = warehouse_of(
        purchase_orders=[
            {
                "po_number": po_number,
                "distributions": [{"project_number": p} for p in projects],
            }
            for po_number, projects in projects_by_po.items()
        ],
        invoices=[
            make_invoice(tier="INTERFACE", interface_lines=lines),
            make_invoice(exclusive_payment_flag="Y"),
        ],
    )
    result = invoices.repair_interface_invoices(warehouse, RUN)

    assert result.return_code == 1
    assert result.counts == {
        "invoices": 2,
        "invoice_conflicts": 1,
        "lines_recoded": 2,
        "lines_unmatched": 1,
        "flags_cleared": 1,
    }
    columns = (
        "invoice_id",
        "interface_lines.po_number",
        "interface_lines.project_number",
        "exclusive_payment_flag",
    )
    assert collect_sorted(warehouse.table("invoices"), *columns) == [
        (1, [None, "TWO", "NONE", None], ["P1", "OLD", None, "OLD"], None),
        (2, None, None, "N"),
    ]
