"""Tests that a funds response approves only its matching request."""

import pytest

from ledgerloom.functions.lines import ERROR_TEXT
from ledgerloom.operators.funds import Approvals
from ledgerloom.plans import funds, interface
from ledgerloom.queries.snapshot import RUN
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Replace
from tests.support.plans import recorded_frames
from tests.support.tables import CLASS_B, OTHER_CAN, make_line, posted, collect_sorted


def payments(count, **columns):
    """Build payments of 10 (line IDs starting at 1), each with its own posted obligation of 1000."""
    document_numbers = [f"DOC{n}" for n in range(count)]
    payment_lines = [
        make_line("191", 10, document_number=number, **columns)
        for number in document_numbers
    ]
    return [
        *payment_lines,
        *(posted("050", 1000, document_number=number) for number in document_numbers),
    ]


def make_responses(requests, verdict_expr="'PASS'"):
    return materialize(
        requests.selectExpr(
            "line_id", "request_digest", f"string({verdict_expr}) AS funds_verdict"
        )
    )


def collect_requests(warehouse):
    return collect_sorted(
        warehouse.table("funds_requests"),
        "line_id",
        "revision",
        "request_state",
        "funds_verdict",
    )


def test_corrected_line_fails_until_revised_request_is_approved(spark, warehouse_of):
    warehouse = warehouse_of(ledger_lines=payments(1))
    original_responses = make_responses(interface.request_funds(warehouse, RUN).report)
    funds.record_funds_replies(warehouse, RUN, original_responses)
    interface.correct_lines(
        warehouse, RUN, spark.sql("SELECT 1 AS line_id, 900 AS amount")
    )
    assert collect_requests(warehouse) == [(1, 1, "WITHDRAWN", None)]

    revised_responses = make_responses(interface.request_funds(warehouse, RUN).report)
    stale_result = funds.record_funds_replies(warehouse, RUN, original_responses)
    assert (
        collect_sorted(stale_result.report, "outcome"),
        stale_result.return_code,
    ) == (["OUTDATED"], 1)
    interface.record_replies(warehouse, RUN, original_responses.drop("request_digest"))
    assert collect_sorted(warehouse.interface(), "funds_verdict") == ["PASS"]
    assert collect_sorted(
        interface.post_interface_batches(warehouse, RUN).report, "amount", ERROR_TEXT
    ) == [(900, "FUNDS")]
    assert collect_requests(warehouse) == [(1, 2, "OPEN", None)]

    funds.record_funds_replies(warehouse, RUN, revised_responses)
    assert collect_sorted(
        interface.reprocess_corrected_batches(warehouse, RUN).report, "record_status"
    ) == ["P"]
    assert (
        collect_requests(warehouse) == [(1, 2, "ANSWERED", "PASS")]
        and funds.load_live_requests(warehouse) is None
    )
    logged_responses = collect_sorted(
        warehouse.table("funds_replies"), "outcome", "request.amount"
    )
    assert logged_responses == [
        ("ACCEPTED", 10),
        ("ACCEPTED", 900),
        ("AMBIGUOUS", None),
        ("OUTDATED", None),
    ]


def test_only_request_changes_invalidate_response(spark, warehouse_of, stop_once):
    warehouse = warehouse_of(ledger_lines=payments(5))
    requests = interface.request_funds(warehouse, RUN).report
    funds.record_funds_replies(
        warehouse,
        RUN,
        make_responses(requests.filter("line_id < 5"), "IF(line_id = 4, NULL, 'PASS')"),
    )
    corrections = (
        warehouse.interface()
        .filter("line_id < 4")
        .selectExpr(
            "line_id",
            "'new' AS ier",
            "IF(line_id = 2, '2024-01', task_number) AS task_number",
            f"IF(line_id = 3, '{CLASS_B}', object_class) AS object_class",
        )
    )
    stop_once(after_publishing=True)
    with pytest.raises(OSError, match="stopped"):
        interface.correct_waiting_lines(warehouse, RUN, corrections)
    expected = [
        (1, "ANSWERED", "PASS", None),
        (2, "OPEN", None, "FUNDS"),
        (3, "WITHDRAWN", None, "TXN014"),
        (4, "ANSWERED", None, "FUNDS"),
        (5, "OPEN", None, "FUNDS"),
    ]
    for _ in range(2):
        report = interface.correct_waiting_lines(
            type(warehouse)(spark, warehouse.root), RUN, corrections
        ).report
        assert (
            collect_sorted(report, "line_id", "request_state", "verdict", ERROR_TEXT)
            == expected
        )


def test_each_response_has_one_outcome(spark, warehouse_of):
    warehouse = warehouse_of(ledger_lines=payments(3))
    requests = materialize(interface.request_funds(warehouse, RUN).report)
    funds.record_funds_replies(
        warehouse, RUN, make_responses(requests.filter("line_id = 1"))
    )
    unmatched_response = spark.sql("SELECT 99L, 'unknown', 'PASS'")
    responses = (
        make_responses(requests.union(requests))
        .union(make_responses(requests.filter("line_id = 2"), "'FAIL'"))
        .union(unmatched_response)
    )
    outcomes = collect_sorted(
        funds.record_funds_replies(warehouse, RUN, responses).report,
        "line_id",
        "outcome",
    )
    assert outcomes == [
        (1, "REPEATED"),
        (2, "CONFLICTING"),
        (2, "CONFLICTING"),
        (3, "ACCEPTED"),
        (99, "NO_REQUEST"),
    ]

    checked_lines = interface.check_funds(warehouse, RUN).report
    assert collect_sorted(checked_lines, "line_id", "record_status") == list(
        enumerate("VEV", 1)
    )
    interface.archive_records(warehouse, RUN, statuses=["E"])
    assert collect_requests(warehouse) == [
        (1, 1, "ANSWERED", "PASS"),
        (2, 1, "OPEN", None),
        (3, 1, "ANSWERED", "PASS"),
    ]
    assert collect_sorted(funds.load_live_requests(warehouse), "line_id") == [1, 3]


def test_line_level_verdict_is_ignored_when_responses_are_required(warehouse_of):
    warehouse = warehouse_of(ledger_lines=payments(1, funds_verdict="PASS"))
    assert collect_sorted(
        interface.post_approved_batches(warehouse, RUN).report, ERROR_TEXT
    ) == ["FUNDS"]
    assert collect_requests(warehouse) == [(1, 1, "OPEN", None)]


def test_corrections_apply_only_to_pending_lines_and_are_idempotent(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        ledger_lines=[
            *(make_line("050", 1, record_status=s) for s in "NVEPNN"),
            posted("050", 1),
        ]
    )
    rows = "(1, 5), (1, 5), (2, NULL), (3, 5), (4, 5), (5, 5), (5, 6), (6, 1), (7, 5), (NULL, 5)"
    corrections = spark.sql(f"VALUES {rows} AS t(line_id, amount)")
    result = interface.correct_lines(warehouse, RUN, corrections)
    expected = [
        "NOT_WAITING",
        *["APPLIED"] * 3,
        "FINISHED",
        "CONFLICTING",
        "UNCHANGED",
        "NOT_WAITING",
    ]
    assert (
        [row[1] for row in collect_sorted(result.report, "line_id", "outcome")],
        result.return_code,
    ) == (expected, 1)
    assert collect_sorted(
        result.report.filter("line_id = 2"), "old_values", "new_values"
    ) == [('{"amount":1.00}', '{"amount":null}')]
    lines = collect_sorted(
        warehouse.interface(), "line_id", "amount", "record_status", "funds_verdict"
    )
    assert lines[:4] == [
        (1, 5, "N", None),
        (2, None, "N", None),
        (3, 5, "E", None),
        (4, 1, "P", "PASS"),
    ]
    assert (
        interface.correct_lines(warehouse, RUN, corrections).counts["interface_lines"]
        == 0
    )
    with pytest.raises(ValueError, match="Corrections need"):
        interface.correct_lines(
            warehouse, RUN, spark.sql("SELECT 1 AS line_id, 'P' AS record_status")
        )


def set_up_approved_payments(warehouse_of, *extra_lines):
    """Return a warehouse where payments 1, 2 and 5 passed the funds check, and their requests. Payment 5 has its own project."""
    other_project_lines = [
        make_line("191", 10, can=OTHER_CAN, document_number="M"),
        posted("050", 99, can=OTHER_CAN, document_number="M"),
    ]
    warehouse = warehouse_of(
        ledger_lines=[*payments(2), *other_project_lines, *extra_lines]
    )
    requests = materialize(interface.request_funds(warehouse, RUN).report)
    funds.record_funds_replies(warehouse, RUN, make_responses(requests))
    interface.check_funds(warehouse, RUN)
    return warehouse, requests


def revoke_approval_and_change_org(warehouse, requests):
    """Revoke the approval of payment 2 and move the project of payment 5 to a new organization."""
    funds.record_funds_replies(
        warehouse, RUN, make_responses(requests.filter("line_id = 2"), "'FAIL'")
    )
    projects = warehouse.table("projects")
    updated_projects = projects.withColumn(
        "org_code", projects.org_code + (projects.can == OTHER_CAN).cast("int")
    )
    warehouse.publish("reorganize", {"projects": Replace(updated_projects)})


def collect_lapses(warehouse):
    return collect_sorted(
        warehouse.table("funds_lapses"), "line_id", "lapse", "changed_fields"
    )


def test_valid_line_is_not_posted_after_approval_lapses(warehouse_of, stop_once):
    warehouse, requests = set_up_approved_payments(
        warehouse_of, make_line("191", 1, document_number="DOC1")
    )
    revoke_approval_and_change_org(warehouse, requests)
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        interface.post_interface_batches(warehouse, RUN)
    report = interface.post_interface_batches(warehouse, RUN).report
    expected_failures = [(line_id, "V", "FUNDS") for line_id in (2, 5, 7)]
    assert collect_sorted(report, "line_id", "old_status", ERROR_TEXT) == [
        (1, "V", None),
        *expected_failures,
    ]
    assert collect_lapses(warehouse) == [
        (2, "REFUSED", []),
        (5, "CHANGED", ["org_code"]),
    ]
    assert collect_requests(warehouse)[1:3] == [
        (2, 1, "ANSWERED", "FAIL"),
        (5, 2, "OPEN", None),
    ]
    audit = funds.audit_funds_approvals(warehouse, RUN)
    assert collect_findings(audit.report) == {
        1: "POSTED",
        2: "REFUSED",
        5: "UNANSWERED",
        7: "UNUSED",
    }


def test_changed_valid_line_can_be_reapproved_before_posting(warehouse_of):
    warehouse, requests = set_up_approved_payments(warehouse_of)
    revoke_approval_and_change_org(warehouse, requests)
    revised_requests = materialize(interface.request_funds(warehouse, RUN).report)
    assert collect_sorted(revised_requests, "line_id", "revision", "org_code") == [
        (5, 2, 8)
    ]
    assert collect_sorted(warehouse.interface(), "record_status") == ["V"] * 3

    funds.record_funds_replies(warehouse, RUN, make_responses(revised_requests))
    assert collect_sorted(
        interface.check_funds(warehouse, RUN).report, "line_id", ERROR_TEXT
    ) == [(2, "FUNDS")]
    interface.post_approved_batches(warehouse, RUN)
    assert collect_findings(funds.audit_funds_approvals(warehouse, RUN).report) == {
        1: "POSTED",
        2: "REFUSED",
        5: "POSTED",
    }
    assert collect_lapses(warehouse) == [(2, "REFUSED", [])]


def test_valid_status_does_not_bypass_required_response(spark, warehouse_of):
    """Line 1 passes on its line-level verdict, 2 and 3 are manually marked valid, and 7 was valid before any request."""
    first_payment, *other_lines = payments(3, funds_verdict=None)
    prevalidated_line = make_line("191", 1, document_number="OLD", record_status="V")
    warehouse = warehouse_of(
        ledger_lines=[
            first_payment | {"funds_verdict": "PASS"},
            *other_lines,
            prevalidated_line,
        ]
    )
    interface.check_funds(warehouse, RUN)
    interface.correct_lines(
        warehouse, RUN, spark.sql("SELECT 3 AS line_id, 900 AS amount")
    )
    interface.record_line_status(warehouse, RUN, "V")
    report = interface.post_approved_batches(warehouse, RUN).report
    assert collect_sorted(report, "line_id", ERROR_TEXT) == [
        (1, "FUNDS"),
        (2, "FUNDS"),
        (3, "FUNDS"),
        (7, None),
    ]
    assert collect_lapses(warehouse) == [
        (1, "UNANSWERED", []),
        (2, "UNANSWERED", []),
        (3, "WITHDRAWN", ["amount"]),
    ]
    assert collect_requests(warehouse) == [
        (1, 2, "OPEN", None),
        (2, 1, "OPEN", None),
        (3, 2, "OPEN", None),
    ]


def collect_findings(report):
    return dict(collect_sorted(report, "line_id", "finding"))


def test_audit_detects_changes_between_funds_check_and_posting(
    warehouse_of, stop_once, monkeypatch
):
    """Posting is patched to ignore lapsed approvals, since the audit must detect them independently."""
    warehouse, requests = set_up_approved_payments(warehouse_of)
    audit_before = funds.audit_funds_approvals(warehouse, RUN)
    assert (
        collect_sorted(audit_before.report, "finding"),
        audit_before.return_code,
    ) == (["PENDING"] * 3, 0)

    revoke_approval_and_change_org(warehouse, requests)
    monkeypatch.setattr(Approvals, "lapses", None)
    interface.post_interface_batches(warehouse, RUN)
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        funds.audit_funds_approvals(warehouse, RUN)
    audit_after = funds.audit_funds_approvals(warehouse, RUN)
    expected = {1: "POSTED", 2: "UNAPPROVED", 5: "CHANGED"}
    assert (
        collect_findings(audit_after.report),
        audit_after.counts["breaches"],
        audit_after.return_code,
    ) == (expected, 2, 1)

    with recorded_frames() as dfs:
        assert funds.audit_funds_approvals(warehouse, RUN).counts == {
            "funds_audit": 0,
            "breaches": 0,
        }
    assert not any("stored_in=period" in path for df in dfs for path in df.inputFiles())
    assert collect_sorted(warehouse.table("funds_audit"), "line_id", "finding") == list(
        expected.items()
    )


def test_audit_reports_status_of_unposted_requests(spark, warehouse_of):
    warehouse = warehouse_of(ledger_lines=payments(5))
    requests = interface.request_funds(warehouse, RUN).report.filter("line_id > 1")
    funds.record_funds_replies(
        warehouse, RUN, make_responses(requests, "IF(line_id = 2, NULL, 'PASS')")
    )
    interface.correct_lines(
        warehouse, RUN, spark.sql("SELECT 3 AS line_id, 900 AS amount")
    )
    interface.record_line_status(warehouse, RUN, "E", spark.sql("SELECT 4L AS line_id"))
    remaining_lines = warehouse.table("interface_lines").filter("line_id < 5")
    warehouse.publish("lose a line", {"interface_lines": Replace(remaining_lines)})
    report = funds.audit_funds_approvals(warehouse, RUN).report
    assert collect_findings(report) == {
        1: "UNANSWERED",
        2: "REFUSED",
        3: "WITHDRAWN",
        4: "UNUSED",
        5: "NO_LINE",
    }
    assert collect_sorted(
        report.filter("line_id = 3"), "requested_amount", "line_amount"
    ) == [(10, 900)]
