"""Tests that parallel posting exactly matches the sequential, line-by-line reference model."""

import re
from functools import partial
from itertools import product

import pytest

from ledgerloom.functions.lines import ERROR_TEXT
from ledgerloom.operators import billing, master_data, scale
from ledgerloom.operators.posting import post_staged_files
from ledgerloom.operators.replay import LineCheckReplay
from ledgerloom.operators.scale import measure
from ledgerloom.queries import balances, posting, snapshot
from ledgerloom.queries.files import record_batch_status
from ledgerloom.queries.snapshot import RUN, Snapshot
from ledgerloom.sources.scratch import materialize
from tests.support.ledger_model import LedgerModel
from tests.support.plans import assert_scalable, physical_plan, recorded_frames
from tests.support.tables import (
    assert_same_rows,
    make_billing_file,
    make_detail,
    make_inbound_records,
    posted,
    collect_sorted,
)


def stage_billing_lines(data):
    records = data.records("BILLING")
    files = measure(billing.validate_files(records))
    return materialize(
        billing.stage_lines(
            records, files, data.master, RUN, 1, data.history.last_line_id
        )
    )


def billed_lines(spark, folder, **options):
    data = Snapshot(spark, folder)
    accepted_df = post_staged_files(
        stage_billing_lines(data), data.history, data.master, **options
    ).lines.where("accepted")
    return accepted_df.selectExpr(
        "file_name", "line_number", "doc_key", "amount", "record_status", ERROR_TEXT
    )


def replayed_lines(spark, folder, **options):
    data = Snapshot(spark, folder)
    replay = LineCheckReplay(data.new_lines, data.history, data.master, **options)
    return replay.apply(replay.failures()).selectExpr(
        "line_id", "record_status", ERROR_TEXT
    )


def reconciled_events(spark, folder):
    events_df = posting.reconcile_accounting_events(spark, folder)
    assert events_df.select("event_id").dropna().distinct().count() == events_df.count()
    return events_df.drop("event_id")


bill_lines_sequentially = partial(LedgerModel.billed_lines, in_sequence=True)

JOBS = {
    "line checks": (balances.replay_line_checks, LedgerModel.replayed_lines),
    "waiting batches": (posting.post_interface_batches, LedgerModel.posted_batches),
    "corrected batches": (
        posting.reprocess_corrected_batches,
        LedgerModel.reprocessed_batches,
    ),
    "files alone": (billed_lines, LedgerModel.billed_lines),
    "files in sequence": (
        partial(billed_lines, in_sequence=True),
        bill_lines_sequentially,
    ),
    "funds round trip": (posting.run_funds_round_trip, LedgerModel.funds_requests),
    "funds audit": (posting.audit_funds_approvals, LedgerModel.audited_requests),
    "events of two runs": (reconciled_events, LedgerModel.reconciled_events),
    "reversals": (posting.list_posted_reversals, LedgerModel.posted_reversals),
    "project charges": (posting.post_project_charges, LedgerModel.project_charges),
    "batch rows": (record_batch_status, LedgerModel.batch_rows),
}
CHUNKED_JOBS = {
    "long documents": (
        partial(replayed_lines, stretch_lines=2),
        LedgerModel.replayed_lines,
    ),
    "long runs of files": (
        partial(billed_lines, in_sequence=True, stretch_lines=7),
        bill_lines_sequentially,
    ),
}
CASES = [
    *product(CHUNKED_JOBS, ["contested"]),
    *product(JOBS, ["sample", "hostile", "contested"]),
]


def test_contested_dataset_covers_every_balance_rule(contested_folder):
    model = LedgerModel(contested_folder)
    error_codes = {
        code
        for _, _, codes in model.replayed_lines()
        for code in (codes or "").split(",")
    }
    assert {
        "TXN014",
        "TXN015",
        "TXN017",
        "TXN031",
        "TXN032",
        "TXN036",
        "TXN039",
    } <= error_codes
    assert model.billed_lines(in_sequence=True) != model.billed_lines()


@pytest.mark.parametrize(("case", "data"), CASES)
def test_job_matches_reference_model(request, spark, folders, side_by_side, case, data):
    def assert_matches_model(case, data):
        job, model = (JOBS | CHUNKED_JOBS)[case]
        with recorded_frames() as dfs:
            assert_same_rows(
                job(spark, folders[data]), model(LedgerModel(folders[data]))
            )
        if data == "contested":
            assert_scalable(dfs)
            assert not any(
                re.search("Python|Arrow|Pandas", physical_plan(df)) for df in dfs
            )

    side_by_side(request, assert_matches_model)


def test_posting_matches_model_without_broadcast_joins(
    spark, hostile_folder, settings, monkeypatch
):
    monkeypatch.setattr(scale, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scale, "PIECE_ROWS", 10)
    monkeypatch.setattr(scale, "FILTER_WORDS", 1)
    monkeypatch.setattr(master_data, "SMALL_BYTES", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(
        posting.post_interface_batches(spark, hostile_folder),
        LedgerModel(hostile_folder).posted_batches(),
    )


def test_reconciled_events_match_model_with_multiple_partitions(
    spark, contested_folder, monkeypatch
):
    monkeypatch.setattr(snapshot, "BUCKET_BYTES", 1)
    monkeypatch.setattr(snapshot, "MOST_BUCKETS", 7)
    assert_same_rows(
        reconciled_events(spark, contested_folder),
        LedgerModel(contested_folder).reconciled_events(),
    )


def test_events_from_two_runs_roll_up_by_document(spark, sample_folder):
    expected = LedgerModel(sample_folder).rolled_up_events()
    assert_same_rows(posting.roll_up_accounting_events(spark, sample_folder), expected)


def test_reversal_generated_by_one_file_is_visible_to_next_file(spark, tables):
    """The deposit appears only in the first file; the third file needs its reversal to net to zero."""
    files = {
        "deposit.txt": make_billing_file(
            make_detail("241", 30, document_number="DEP", schedule_number="S1"),
            feeder="CD",
        ),
        "clearing.txt": make_billing_file(
            make_detail(
                "220",
                30,
                document_number="SUSP1",
                schedule_number="S1",
                suspense_code="C",
            ),
            feeder="CD",
        ),
        "entry.txt": make_billing_file(
            make_detail("241", 30, document_number="SUSP1"), feeder="CD"
        ),
    }
    lines_df = billed_lines(
        spark, tables(inbound_records=make_inbound_records(files)), in_sequence=True
    )
    assert collect_sorted(lines_df, "record_status") == ["P", "P", "P"]


@pytest.mark.parametrize(("obligated", "taking_turns"), [(1000, 0), (100, 32)])
def test_fully_funded_document_shared_across_files_skips_sequential_replay(
    spark, tables, obligated, taking_turns
):
    details = [
        make_detail("050", 5000),
        make_detail("181", 10, task_number="2025-99"),
        *[make_detail("181", 10)] * 30,
    ]
    files = {f"{n}.txt": make_billing_file(record) for n, record in enumerate(details)}
    data = Snapshot(
        spark,
        tables(
            ledger_lines=[posted("050", obligated)],
            inbound_records=make_inbound_records(files),
        ),
    )
    staged_df = stage_billing_lines(data)
    assert (
        LineCheckReplay(
            staged_df, data.history, data.master, staged_df, in_sequence=True
        ).contested.count()
        == taking_turns
    )
