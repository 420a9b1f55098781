"""Tests for the warehouse tables written by the card jobs."""

from datetime import datetime

import pytest

from ledgerloom.operators import master_data
from ledgerloom.plans import cards, corrections
from ledgerloom.queries.snapshot import RUN
from tests.support.tables import RECEIVED_AT, LOOKUPS, make_lookup, collect_sorted

WAIVABLE_MESSAGE = "Request 7 awaits sign-off"
UNAPPROVED = "PO 7 is not yet approved"


def make_transaction(**columns):
    defaults = {
        "program_code": "PRG1",
        "account_num": "CARD-1",
        "req_num": "RQ1",
        "po_num": "OLD",
        "paid_status": "N",
    }
    return {
        **defaults,
        "txn_status": "MATCHED",
        "dispute_txn_id": 9,
        "recon_lines": [{"line_number": 1}],
        **columns,
    }


def make_request(transaction_id, message, status="I"):
    return {
        "transaction_id": transaction_id,
        "record_status": status,
        "error_message": message,
        "creation_date": RECEIVED_AT,
    }


def make_purchase_order(req_num, po_number, day, status="APPROVED"):
    return {
        "po_number": po_number,
        "po_status": status,
        "account_num": "CARD-2",
        "req_num": req_num,
        "req_created": datetime(2025, 1, day),
    }


def collect_transactions(warehouse):
    return collect_sorted(
        warehouse.table("card_transactions"),
        "transaction_id",
        "txn_status",
        "po_num",
        "size(recon_lines)",
    )


@pytest.fixture
def stuck(warehouse_of):
    return warehouse_of(
        card_transactions=[
            make_transaction(),
            make_transaction(program_code="PRG2", transaction_type="CREDIT"),
            make_transaction(),
        ],
        card_changes=[
            make_request(1, WAIVABLE_MESSAGE),
            make_request(1, WAIVABLE_MESSAGE),
            make_request(1, WAIVABLE_MESSAGE, "P"),
            make_request(2, WAIVABLE_MESSAGE),
            make_request(3, f"Error: {WAIVABLE_MESSAGE}"),
        ],
    )


def test_waiver_publishes_atomically(stuck, stop_once):
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        cards.waive_card_exceptions(stuck, RUN)
    assert stuck.find("card_tracking") is None
    assert stuck.table("card_changes").count() == 5

    cards.waive_card_exceptions(stuck, RUN)
    assert collect_transactions(stuck) == [
        (1, "NEW", None, 0),
        (2, "MATCHED", "OLD", 0),
        (3, "MATCHED", "OLD", 1),
    ]
    assert collect_sorted(stuck.table("card_tracking"), "transaction_id", "label") == [
        (n, "Request unsigned") for n in (1, 2, 3)
    ]
    assert collect_sorted(
        stuck.table("card_actions"), "transaction_id", "action_code"
    ) == [(1, "NEW"), (1, "NEW"), (2, "NEW")]
    assert collect_sorted(
        stuck.table("card_changes"), "transaction_id", "record_status"
    ) == [(1, "P"), (3, "I")]
    assert cards.waive_card_exceptions(stuck, RUN).report.isEmpty()


def test_program_only_waiver_skips_other_programs(stuck):
    cards.waive_card_exceptions(stuck, RUN, program_only=True)
    assert collect_transactions(stuck)[1] == (2, "MATCHED", "OLD", 1)
    assert collect_sorted(stuck.table("card_changes"), "transaction_id") == [1, 2, 3]


def test_clear_credit_disputes_selects_credits_logged_by_waiver(stuck):
    cards.waive_card_exceptions(stuck, RUN)
    assert corrections.clear_credit_disputes(stuck, RUN).return_code == 0
    assert collect_sorted(
        stuck.table("card_transactions"), "transaction_id", "dispute_txn_id"
    ) == [
        (1, None),
        (2, None),
        (3, 9),
    ]


def test_resolve_relinks_unmatches_and_settles_only_for_listed_transactions(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        card_transactions=[
            make_transaction(),
            make_transaction(req_num="RQ1-A"),
            make_transaction(paid_status="Y"),
            make_transaction(req_num="RQ2", paid_status="Y"),
            make_transaction(req_num="RQ2", program_code="PRG2"),
            make_transaction(req_num="RQ3"),
        ],
        card_changes=[
            make_request(1, UNAPPROVED),
            make_request(4, "Purchase order not yet created"),
            make_request(6, UNAPPROVED),
        ],
        purchase_orders=[
            make_purchase_order("RQ1", "OLD", 1, "OPEN"),
            make_purchase_order("RQ1-B", "NEWEST", 3),
            make_purchase_order("RQ1-A", "NEWER", 2),
        ],
    )
    cards.resolve_unapproved_orders(
        warehouse, RUN, spark.sql("SELECT explode(array(1, 4)) AS transaction_id")
    )
    assert collect_transactions(warehouse) == [
        (1, "MATCHED", "NEWEST", 1),
        (2, "MATCHED", "NEWEST", 1),
        (3, "MATCHED", "OLD", 1),
        (4, "MATCHED", "OLD", 0),
        (5, "NEW", None, 0),
        (6, "MATCHED", "OLD", 1),
    ]
    assert collect_sorted(
        warehouse.table("card_changes"),
        "transaction_id",
        "record_status",
        "error_message",
    ) == [
        (1, "P", None),
        (6, "I", UNAPPROVED),
    ]
    assert collect_sorted(warehouse.table("card_actions"), "transaction_id") == [5]
    assert collect_sorted(warehouse.table("card_tracking"), "transaction_id") == [1, 6]


@pytest.mark.parametrize(
    "small_bytes", [master_data.SMALL_BYTES, -1], ids=["one array", "blocks"]
)
def test_waiver_handles_thousands_of_patterns(warehouse_of, monkeypatch, small_bytes):
    monkeypatch.setattr(master_data, "SMALL_BYTES", small_bytes)
    monkeypatch.setattr("ledgerloom.operators.cards.PATTERN_BLOCK_BYTES", 100_000)
    lookup_types = ("CARD_LABEL", "CARD_WAIVER")
    patterns = [
        make_lookup(lookup_type, f"%fault {n}.%", meaning=f"Label {n}")
        for lookup_type in lookup_types
        for n in range(6000)
    ]
    changes = [
        make_request(1, "fault 7. and fault 5999."),
        make_request(1, "fault 6000."),
        make_request(1, None, "P"),
    ]
    warehouse = warehouse_of(
        lookups=LOOKUPS + patterns,
        card_transactions=[make_transaction()],
        card_changes=changes,
    )
    assert collect_sorted(
        cards.waive_card_exceptions(warehouse, RUN).report,
        "waived_requests",
        "remaining_requests",
    ) == [(1, 2)]
    assert collect_sorted(warehouse.table("card_tracking"), "label") == [
        "Label 5999",
        "Label 7",
        "fault 6000.",
    ]


def test_empty_requisition_number_matches_nothing(warehouse_of):
    empty_req_txn = make_transaction(req_num="")
    warehouse = warehouse_of(
        card_transactions=[empty_req_txn, empty_req_txn, make_transaction()],
        card_changes=[make_request(1, UNAPPROVED)],
    )
    report = cards.resolve_unapproved_orders(warehouse, RUN).report
    assert collect_sorted(report, "transaction_id", "relinked_by", "unmatched_by") == [
        (1, None, 1)
    ]
