"""Tests that a document posted in parts has one event per part and that the events reconcile to its posted lines."""

import pytest

from ledgerloom import Warehouse
from ledgerloom.plans import events, interface
from ledgerloom.queries.snapshot import RUN
from tests.support.tables import make_line, posted, collect_sorted

REFUSED = [{"result_code": "F01", "actual_flag": "A", "entered_dr": 1}]


def test_later_run_appends_event_and_replaces_only_unposted_events(
    warehouse_of, stop_once
):
    warehouse = warehouse_of(
        ledger_lines=[
            make_line("050", 100),
            make_line(
                "050", 40, can_fy=2024, record_status="E", error_codes=["TXN009"]
            ),
            make_line("050", 7, document_number="NO", event_result="REFUSED"),
            make_line("050", 5, document_number="PART"),
            make_line("050", 3, document_number="PART", packets=REFUSED),
            make_line(
                "220", 9, document_number="CLR", schedule_number="S1", suspense_code="C"
            ),
            posted("241", 9, document_number="DEP", schedule_number="S1"),
        ]
    )
    stop_once(after_publishing=True)
    with pytest.raises(OSError, match="stopped"):
        interface.post_and_reprocess(warehouse, RUN, hold_reversals=True)
    warehouse = Warehouse(warehouse.spark, warehouse.root)
    assert warehouse.ledger().filter("trigger_line_id IS NOT NULL").isEmpty()

    report = interface.post_and_reprocess(warehouse, RUN, hold_reversals=True).report
    assert collect_sorted(
        report,
        "doc_key",
        "left(raised_by, 4)",
        "event_amount",
        "posted_amount",
        "state",
    ) == [
        ("410CLR", "post", 9, 9, "WHOLE"),
        ("410DOC1", "post", 100, 100, "PARTS"),
        ("410DOC1", "repr", 40, 40, "PARTS"),
        ("410NO", "repr", 7, 0, "FAILED"),
        ("410PART", "post", 8, 5, "PARTS"),
        ("410PART", "repr", 3, 0, "FAILED"),
    ]
    assert collect_sorted(
        warehouse.ledger().filter("trigger_line_id = 6"), "tier", "record_status"
    ) == [("ARCHIVE", "P")]

    reconciliation = events.reconcile_accounting_events(warehouse, RUN)
    assert (
        collect_sorted(reconciliation.report) == collect_sorted(report)
        and reconciliation.counts["differing_events"] == reconciliation.return_code == 1
    )
    summary_columns = (
        "doc_key",
        "parts",
        "event_amount",
        "posted_lines",
        "posted_amount",
        "difference",
        "failed_amount",
    )
    assert collect_sorted(warehouse.table("document_events"), *summary_columns)[1:] == [
        ("410DOC1", 2, 140, 2, 140, 0, 0),
        ("410NO", 0, 0, 0, 0, 0, 7),
        ("410PART", 1, 8, 1, 5, 3, 3),
    ]


def test_rebuild_does_not_duplicate_events_even_if_linked_to_posted_line(
    spark, warehouse_of
):
    lines = [("DOC1", "P"), ("DOC1", "V"), ("DOC2", "V"), ("DOC2", "V")]
    warehouse = warehouse_of(
        ledger_lines=[
            make_line("050", 2, document_number=n, record_status=s) for n, s in lines
        ]
    )
    initial_event_ids = dict(
        collect_sorted(
            interface.build_accounting_events(warehouse, RUN).report,
            "doc_key",
            "event_id",
        )
    )
    interface.record_line_status(warehouse, RUN, "U", spark.sql("SELECT 4L AS line_id"))
    interface.build_accounting_events(warehouse, RUN)
    unchanged_event, replaced_event = collect_sorted(
        warehouse.table("accounting_events"), "doc_key", "valid_amount", "event_id"
    )
    assert unchanged_event == ("410DOC1", 2, initial_event_ids["410DOC1"])
    assert (
        replaced_event[:2] == ("410DOC2", 2)
        and replaced_event[2] != initial_event_ids["410DOC2"]
    )
