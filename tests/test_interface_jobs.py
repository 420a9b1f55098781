"""Tests that posting, correcting and archiving never drop or duplicate a line."""

import pytest

from ledgerloom.functions.lines import ERROR_TEXT
from ledgerloom.plans import interface
from ledgerloom.queries.posting import apply_posting_results
from ledgerloom.queries.snapshot import RUN
from tests.support.tables import make_line, posted, collect_sorted

MIXED_LINES = [
    make_line("050", 1, record_status="E", error_codes=["TXN009"]),
    make_line("050", 1, record_status="E", error_codes=["TXN009"], can_fy=2024),
    make_line("050", 1, record_status="P"),
    make_line("050", 1, record_status="U", document_number="DOC2"),
    make_line("050", 1, record_status="R", document_number="DOC3"),
    make_line("050", 1, record_status="P", file_name="busy.dat", request_id=2),
    make_line(
        "050",
        1,
        record_status="V",
        file_name="busy.dat",
        request_id=2,
        document_ref=None,
    ),
]


def collect_statuses(warehouse):
    """Concatenate line statuses in line ID order, using lowercase for archived lines."""
    return "".join(
        row[1]
        for row in collect_sorted(
            warehouse.ledger(),
            "line_id",
            "IF(tier = 'ARCHIVE', lower(record_status), record_status)",
        )
    )


def test_posting_recovers_from_failure_and_is_idempotent(warehouse_of, stop_once):
    warehouse = warehouse_of(
        ledger_lines=[
            posted("050", 100),
            make_line("191", 40),
            make_line("181", 5, document_number="NONE"),
            make_line(
                "241",
                9,
                document_number="BAD",
                schedule_number="S1",
                object_class="nope",
            ),
            make_line(
                "241", 9, document_number="DEP", schedule_number="S1", can_fy=2024
            ),
            make_line(
                "220",
                9,
                document_number="CLR",
                schedule_number="S1",
                suspense_code="C",
                record_status="V",
            ),
        ]
    )
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        interface.post_interface_batches(warehouse, RUN)
    assert collect_statuses(warehouse) == "pNNNNV"

    assert interface.post_interface_batches(warehouse, RUN).return_code == 1
    assert interface.post_interface_batches(warehouse, RUN).counts["archive_lines"] == 0
    assert collect_statuses(warehouse) == "ppEEppp"
    assert collect_sorted(
        warehouse.ledger().filter("trigger_line_id = 6"),
        "tcode",
        "can_fy",
        "document_number",
    ) == [("241", 2024, "CLR")]
    assert collect_sorted(
        warehouse.table("funds_requests"), "line_id", "amount", "can_fy"
    ) == [(2, 40, 2025)]
    assert collect_sorted(warehouse.table("accounting_events"), "doc_key") == [
        "410CLR",
        "410DEP",
        "410DOC1",
    ]


def test_responses_update_only_specified_lines_and_columns(spark, warehouse_of):
    warehouse = warehouse_of(
        ledger_lines=[
            make_line("191", 1, funds_verdict=None),
            make_line("191", 1, funds_verdict=None),
        ]
    )
    response = spark.sql("SELECT 2L AS line_id, 'PASS' AS funds_verdict")
    with pytest.raises(ValueError, match="more than one reply"):
        interface.record_replies(warehouse, RUN, response.union(response))
    interface.record_replies(warehouse, RUN, response)
    actual = collect_sorted(
        warehouse.interface(), "line_id", "funds_verdict", "event_result"
    )
    assert actual == [(1, None, "SUCCESS"), (2, "PASS", "SUCCESS")]


def test_posting_by_document_key_processes_entire_batch(spark, warehouse_of):
    warehouse = warehouse_of(
        ledger_lines=[
            make_line("050", 1),
            make_line("050", 1, document_number="D2"),
            make_line("050", 1, file_name="other"),
        ]
    )
    interface.post_interface_batches(
        warehouse, RUN, spark.sql("SELECT '410D2' AS doc_key")
    )
    assert collect_statuses(warehouse) == "ppN"


def test_reprocesses_only_specified_batches(spark, warehouse_of):
    error_fields = {"record_status": "E", "error_codes": ["TXN009"]}
    warehouse = warehouse_of(
        ledger_lines=[
            make_line("050", 1, **error_fields),
            make_line("181", 9, document_number="D2", **error_fields),
            make_line("050", 1, file_name="other", **error_fields),
        ]
    )
    interface.reprocess_corrected_batches(
        warehouse,
        RUN,
        spark.sql("SELECT 'waiting.dat' AS file_name, 'A4' AS batch_number"),
    )
    assert collect_statuses(warehouse) == "peE"
    assert collect_sorted(warehouse.table("error_report"), "line_id", "message") == [
        (2, "TXN014")
    ]


@pytest.mark.parametrize(
    ("keys", "options", "expected"),
    [
        (None, {}, "NNPNRPV"),
        (None, {"failed_only": True}, "NNPURPV"),
        (None, {"include_posted": True}, "NNNNRPV"),
        ("'410DOC1' AS doc_key, 2024 AS can_fy", {}, "ENPURPV"),
    ],
)
def test_reset_scopes(spark, warehouse_of, keys, options, expected):
    warehouse = warehouse_of(ledger_lines=MIXED_LINES)
    interface.reset_for_reprocessing(
        warehouse, RUN, keys and spark.sql(f"SELECT {keys}"), **options
    )
    assert collect_statuses(warehouse) == expected
    assert set(
        collect_sorted(warehouse.ledger().filter("record_status = 'N'"), ERROR_TEXT)
    ) == {None}


@pytest.mark.parametrize(
    ("keys", "only", "expected"),
    [
        (None, None, "eepUrpV"),
        ("2 AS request_id", None, "EEPURpv"),
        ("'waiting.dat' AS file_name", ["E"], "eePURPV"),
        ("'410DOC1' AS doc_key, 2025 AS can_fy", None, "eEpURpV"),
    ],
)
def test_archive_scopes(spark, warehouse_of, keys, only, expected):
    warehouse = warehouse_of(ledger_lines=MIXED_LINES)
    keys = keys and spark.sql(f"SELECT {keys}")
    rows_before = collect_sorted(warehouse.ledger().drop("tier"))
    interface.archive_records(warehouse, RUN, keys, only)
    assert collect_statuses(warehouse) == expected
    assert (
        interface.archive_records(warehouse, RUN, keys, only).counts["archive_lines"]
        == 0
    )
    assert collect_sorted(warehouse.ledger().drop("tier")) == rows_before


def test_reject_documents_is_idempotent_and_null_safe(spark, warehouse_of):
    warehouse = warehouse_of(ledger_lines=MIXED_LINES)
    request = spark.sql(
        "SELECT 'busy.dat' AS file_name, 'A4' AS batch_number, NULL AS document_ref, 'DOC1' AS document_number"
    )
    assert interface.reject_documents(
        warehouse, RUN, request.union(request)
    ).counts == {"interface_lines": 1}
    assert interface.reject_documents(warehouse, RUN, request).counts == {
        "interface_lines": 0
    }
    assert collect_statuses(warehouse) == "EEPURPR"


def test_event_is_created_once_and_linked_to_all_document_lines(warehouse_of):
    warehouse = warehouse_of(
        ledger_lines=[
            make_line("050", 1, record_status="V"),
            make_line("050", 2, record_status="R"),
            make_line("050", 3, document_number="D2"),
        ]
    )
    interface.build_accounting_events(warehouse, RUN)
    interface.build_accounting_events(warehouse, RUN)
    (event_id,) = collect_sorted(warehouse.table("accounting_events"), "event_id")
    assert collect_sorted(warehouse.interface(), "line_id", "event_id") == [
        (1, event_id),
        (2, event_id),
        (3, None),
    ]


@pytest.mark.parametrize(
    "first_job", [interface.post_interface_batches, interface.build_accounting_events]
)
def test_rebuilt_event_is_not_duplicated(spark, warehouse_of, first_job):
    warehouse = warehouse_of(
        ledger_lines=[make_line("050", 5, record_status="V", transfer_error="down")]
    )
    first_job(warehouse, RUN)
    interface.record_replies(
        warehouse,
        RUN,
        spark.sql("SELECT 1L AS line_id, string(NULL) AS transfer_error"),
    )
    has_failed = collect_statuses(warehouse) == "E"
    (
        interface.reprocess_corrected_batches
        if has_failed
        else interface.post_interface_batches
    )(warehouse, RUN)
    assert collect_statuses(warehouse) == "p"
    assert collect_sorted(warehouse.table("accounting_events"), "valid_amount") == [5]


def test_response_does_not_duplicate_existing_error_code(spark, tables):
    line_with_errors = make_line(
        "050",
        5,
        record_status="V",
        error_codes=["EVENT", "OLD"],
        event_result="NO",
        transfer_error="down",
    )
    assert collect_sorted(
        apply_posting_results(spark, tables(ledger_lines=[line_with_errors])),
        "error_codes",
    ) == ["EVENT,OLD,TRANSFER"]


def test_funds_are_requested_once_and_lines_fail_only_at_posting(spark, warehouse_of):
    payments = [
        make_line("191", 10, document_number=number, funds_verdict=None)
        for number in ("DOC1", "DOC2")
    ]
    warehouse = warehouse_of(
        ledger_lines=[
            *payments,
            posted("050", 99),
            posted("050", 99, document_number="DOC2"),
        ]
    )
    assert interface.request_funds(warehouse, RUN).counts == {"funds_requests": 2}
    assert collect_statuses(warehouse) == "NNpp"
    interface.record_replies(
        warehouse, RUN, spark.sql("SELECT 1L AS line_id, 'PASS' AS funds_verdict")
    )
    assert interface.request_funds(warehouse, RUN).counts == {"funds_requests": 0}
    interface.post_interface_batches(warehouse, RUN)
    assert collect_statuses(warehouse) == "pEpp"
    requests = collect_sorted(
        warehouse.table("funds_requests"),
        "line_id",
        "task_id",
        "period_name",
        "funds_verdict",
    )
    assert requests == [(1, 101, "2025-03", "PASS"), (2, 101, "2025-03", None)]


def test_reversal_that_fails_with_trigger_line_is_posted_once_after_correction(
    spark, warehouse_of
):
    clearing_line = make_line(
        "220",
        9,
        document_number="CLR",
        schedule_number="S1",
        suspense_code="C",
        event_result="NO",
    )
    warehouse = warehouse_of(
        ledger_lines=[posted("241", 9, schedule_number="S1"), clearing_line]
    )
    interface.post_interface_batches(warehouse, RUN)
    interface.record_replies(
        warehouse, RUN, spark.sql("SELECT 2L AS line_id, 'SUCCESS' AS event_result")
    )
    interface.reprocess_corrected_batches(warehouse, RUN)
    reversals = warehouse.ledger().filter("trigger_line_id = 2")
    assert collect_sorted(reversals, "record_status", ERROR_TEXT) == [
        ("E", "EVENT"),
        ("P", None),
    ]


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        (None, "UUPURPV"),
        ("'waiting.dat' AS file_name, 'A4' AS batch_number", "UUUURPV"),
        ("'410DOC3' AS doc_key, 2025 AS can_fy", "EEPUUPV"),
    ],
)
def test_line_status_scopes(spark, warehouse_of, keys, expected):
    warehouse = warehouse_of(ledger_lines=MIXED_LINES)
    updated_lines = interface.record_line_status(
        warehouse, RUN, "U", keys and spark.sql(f"SELECT {keys}"), "held"
    ).report
    assert collect_statuses(warehouse) == expected
    assert set(collect_sorted(updated_lines, "element_at(error_codes, -1)")) == {"held"}


def test_listed_runs_and_documents_are_rejected_and_archived_once(spark, warehouse_of):
    warehouse = warehouse_of(ledger_lines=MIXED_LINES)
    run_keys = spark.sql("SELECT 'busy.dat' AS file_name, 2 AS request_id")
    document_year_keys = spark.sql(
        "SELECT 'waiting.dat' AS file_name, '410' AS document_ref, 'DOC1' AS document_number, 2024 AS can_fy"
    )
    interface.enforce_error_policy(warehouse, RUN, run_keys, document_year_keys)
    assert (
        interface.enforce_error_policy(warehouse, RUN, run_keys).counts["archive_lines"]
        == 0
    )
    assert collect_statuses(warehouse) == "ErPURpr"
    assert collect_sorted(warehouse.ledger().filter("line_id = 2"), ERROR_TEXT) == [
        "TXN009"
    ]
