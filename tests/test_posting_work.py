"""Tests that posting avoids redundant checkpoints, joins and validation."""

from datetime import date, timedelta

import pytest

from ledgerloom.operators import derivation
from ledgerloom.plans import funds, interface, projects
from ledgerloom.queries.posting import list_posted_reversals
from ledgerloom.queries.snapshot import RUN, Snapshot, get_stored_responses
from ledgerloom.sources.tables import read_table
from tests.support.plans import physical_plan, recorded_frames
from tests.support.tables import (
    make_billing_file,
    make_detail,
    make_inbound_records,
    make_line,
    period,
    posted,
    collect_sorted,
)


@pytest.fixture
def copies(spark, monkeypatch):
    """Record every DataFrame checkpointed during the test, from any thread."""
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return checkpointed_dfs


def filter_frames_with_columns(dfs, *columns):
    return [df for df in dfs if set(columns) <= set(df.columns)]


def make_warehouse_with_approved_payment(warehouse_of):
    warehouse = warehouse_of(ledger_lines=[make_line("191", 10), posted("050", 1000)])
    requests_df = interface.request_funds(warehouse, RUN).report
    funds.record_funds_replies(
        warehouse, RUN, get_stored_responses(warehouse, requests_df)
    )
    return warehouse


def test_backfill_applies_coding_and_repartitions_archive_in_one_pass(warehouse_of):
    archived_rows = [
        *(posted("050", n) for n in range(1, 21)),
        make_line("050", 9, tier="ARCHIVE", record_status="E"),
    ]
    warehouse = warehouse_of(ledger_lines=archived_rows)
    with recorded_frames() as dfs:
        result = projects.backfill_posted_coding(warehouse, RUN)
    assert [count for df in dfs if (count := df.count()) >= 20] == [21]
    assert result.counts == {
        "interface_lines": 0,
        "archive_lines": 20,
        "unresolved_lines": 0,
    }
    stored_rows = collect_sorted(
        warehouse.table("archive_lines"), "record_status", "project_id", "period_name"
    )
    assert stored_rows == [("E", None, None), *[("P", 1, "2025-03")] * 20]

    files_before = warehouse.table("archive_lines").inputFiles()
    projects.backfill_posted_coding(warehouse, RUN)
    assert set(warehouse.table("archive_lines").inputFiles()) == set(files_before)


def test_new_session_uses_shuffled_hash_join_and_preserves_its_config(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.minPartitionNum", "3")
    lines_df = read_table(
        session,
        tables(ledger_lines=[make_line("050", 1), make_line("050", 2)]),
        "ledger_lines",
    )
    joined_df = lines_df.join(lines_df.select("line_id"), "line_id")
    assert len(joined_df.collect()) == 2 and "ShuffledHashJoin" in physical_plan(
        joined_df
    )
    assert session.conf.get("spark.sql.files.minPartitionNum") == "3"


def test_funds_round_trip_writes_requests_without_checkpointing(warehouse_of, copies):
    warehouse = make_warehouse_with_approved_payment(warehouse_of)
    assert interface.post_approved_batches(warehouse, RUN).counts["funds_requests"] == 1
    stored_rows = collect_sorted(
        warehouse.table("funds_requests"),
        "revision",
        "request_state",
        "funds_verdict",
        "archived",
    )
    assert stored_rows == [(1, "ANSWERED", "PASS", True)]
    assert filter_frames_with_columns(copies, "request_state") == []


def test_reversal_matching_only_considers_lines_with_schedule_number(
    spark, tables, copies
):
    clearing_fields = {
        "document_number": "CLR",
        "schedule_number": "S1",
        "suspense_code": "C",
    }
    deposit = posted("241", 25, document_number="DEP", schedule_number="S1")
    folder = tables(
        ledger_lines=[
            deposit,
            make_line("220", 25, **clearing_fields),
            *[make_line("050", 7)] * 5,
        ],
        inbound_records=make_inbound_records(
            {
                "more.txt": make_billing_file(
                    make_detail("220", 25, **clearing_fields),
                    *[make_detail("050", 7)] * 5,
                )
            }
        ),
    )
    reversals = collect_sorted(
        list_posted_reversals(spark, folder),
        "source",
        "trigger_line",
        "match_line",
        "record_status",
    )
    assert reversals == [("FILE", 1, 1, "P"), ("INTERFACE", 2, 1, "P")]
    assert [
        collect_sorted(df, "tcode")
        for df in filter_frames_with_columns(copies, "has_event", "can")
    ].count(["220"]) == 2


def test_corrected_lines_are_checkpointed_once_and_compared_to_requests_without_hashing(
    spark, warehouse_of, copies
):
    warehouse = make_warehouse_with_approved_payment(warehouse_of)
    interface.correct_lines(
        warehouse, RUN, spark.sql("SELECT 1 AS line_id, 'new' AS ier")
    )
    assert len(filter_frames_with_columns(copies, "ier")) == 1
    assert collect_sorted(
        interface.post_approved_batches(warehouse, RUN).report, "ier", "record_status"
    ) == [("new", "P")]
    assert [
        "sha2" in physical_plan(df)
        for df in filter_frames_with_columns(copies, "lapse")
    ] == [False]


def test_funds_check_checkpoints_periods_and_lines_once(warehouse_of, copies):
    warehouse = make_warehouse_with_approved_payment(warehouse_of)
    interface.check_funds(warehouse, RUN)
    assert collect_sorted(warehouse.interface(), "record_status") == ["V"]
    assert (
        len(filter_frames_with_columns(copies, "latest_date")),
        len(filter_frames_with_columns(copies, "ier")),
    ) == (1, 1)


def test_replacement_events_are_checkpointed_once(warehouse_of, copies):
    warehouse = warehouse_of(ledger_lines=[make_line("050", 7, event_result="REFUSED")])
    reconciled_df = interface.post_and_reprocess(warehouse, RUN).report
    assert collect_sorted(reconciled_df, "raised_by", "state") == [
        ("reprocess_corrected_batches", "FAILED")
    ]
    source_jobs = [
        collect_sorted(df, "raised_by")
        for df in filter_frames_with_columns(copies, "raised_by", "valid_lines")
    ]
    assert source_jobs.count(["reprocess_corrected_batches"]) == 1


def test_date_lookup_and_fallback_search_return_same_fiscal_year(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(derivation, "USUAL_DAYS", (-20, 5))
    days = [date(2025, 2, 15) + timedelta(n) for n in range(50)]
    lines = [
        make_line("050", 1, can_fy=1999, expenditure_item_date=day)
        for day in (None, *days)
    ]
    data = Snapshot(spark, tables(lookups=[period(2025, 3, "O")], ledger_lines=lines))
    years = collect_sorted(
        derivation.with_spending_year(data.ledger, data.master),
        "expenditure_item_date",
        "new_fy",
    )
    assert years == [
        (None, 1999),
        *((day, 2025 if day.month == 3 else 1999) for day in days),
    ]
