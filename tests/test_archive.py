"""Test that jobs read and rewrite only the partitions they need, and that archive totals keep one row per key."""

from datetime import date, datetime

import pytest

from ledgerloom import Warehouse
from ledgerloom.functions.lines import ERROR_TEXT
from ledgerloom.functions.sql import to_column_map
from ledgerloom.plans import archive, cards, interface, journals, projects, staging
from ledgerloom.queries.snapshot import RUN
from ledgerloom.sources.partitions import YEAR_CYCLE
from ledgerloom.sources.tables import with_doc_key
from ledgerloom.sources.warehouse import Replace
from tests.support.plans import physical_plan, recorded_frames
from tests.support.tables import (
    CLASS_A,
    LOOKUPS,
    make_billing_file,
    make_detail,
    make_inbound_records,
    make_line,
    make_lookup,
    posted,
    collect_sorted,
)

LAST_YEAR = {
    "created_at": datetime(2024, 9, 20, 6),
    "accounting_date": date(2024, 9, 2),
    "request_id": 0,
}


def get_scanned_partitions(df):
    return {
        path.rpartition("/")[0].rpartition("=")[2]
        for path in df.inputFiles()
        if "stored_in=" in path
    }


def get_scanned_table_partitions(dfs, table):
    """Return the partitions of ``table`` scanned by any of the DataFrames."""
    paths = (path for df in dfs for path in df.inputFiles() if f"/{table}/" in path)
    return {path.rpartition("/")[0].rpartition("=")[2] for path in paths}


def get_table_files(warehouse, *tables):
    return {path for name in tables for path in warehouse.table(name).inputFiles()}


def test_incremental_runs_use_totals_without_scanning_archive_lines(
    warehouse_of, stop_once, settings
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    clearing_detail = make_detail(
        "220", 25, document_number="CLR", schedule_number="S1", suspense_code="C"
    )
    warehouse = warehouse_of(
        ledger_lines=[
            posted("050", 100),
            *(
                posted("241", 25, document_number=f"DEP{n}", schedule_number="S1")
                for n in range(3)
            ),
            make_line("181", 60),
        ],
        inbound_records=make_inbound_records(
            {"later.txt": make_billing_file(make_detail("181", 60), clearing_detail)}
        ),
    )
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        interface.post_interface_batches(warehouse, RUN)
    interface.post_interface_batches(warehouse, RUN)
    with recorded_frames() as dfs:
        staging.stage_to_interface(warehouse, RUN)
        report = interface.post_interface_batches(warehouse, RUN).report

    def check_archive_scan_markers(df):
        return [
            marker in physical_plan(df)
            for marker in ("/archive_lines/", "Not(EqualTo(tier,INTERFACE))")
        ]

    assert all(check_archive_scan_markers(warehouse.table("archive_lines")))
    assert not any(any(check_archive_scan_markers(df)) for df in dfs)
    assert collect_sorted(report, "line_id", ERROR_TEXT) == [(6, "TXN015"), (7, None)]
    assert collect_sorted(
        warehouse.ledger().filter("trigger_line_id = 7"), "match_line_id"
    ) == [2]
    for name, (build_entries, aggregate) in archive.TOTALS.items():
        recomputed_df = aggregate(
            build_entries(with_doc_key(warehouse.table("archive_lines")))
        )
        assert sorted(map(repr, warehouse.table(name).collect())) == sorted(
            map(repr, recomputed_df.collect())
        )


def test_totals_keep_one_row_per_key_and_prune_unrelated_partitions(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        ledger_lines=[posted("050", 1, document_number=f"D{n}") for n in range(2000)]
    )
    single_line_df = warehouse.table("archive_lines").filter("document_number = 'D7'")
    warehouse.publish("first", archive.build_archive_changes(warehouse, single_line_df))
    files_before = set(warehouse.table("archive_balances").inputFiles())
    for _ in range(19):
        warehouse.publish(
            "again", archive.build_archive_changes(warehouse, single_line_df)
        )
    totals_df = warehouse.table("archive_balances")
    assert (totals_df.count(), warehouse.table("archive_line_ids").count()) == (2000, 1)
    assert collect_sorted(
        totals_df.filter("doc_key = '410D7'"), "balance", "line_count"
    ) == [(21, 21)]
    assert (
        len(totals_df.inputFiles()) == len(files_before) == warehouse.buckets
        and len(files_before - set(totals_df.inputFiles())) == 1
    )

    keys_df = totals_df.filter(f"pmod(hash(doc_key), {warehouse.buckets}) < 24").select(
        "doc_key", "can_fy"
    )
    balances_df = archive.history(warehouse).balances_for(keys_df)
    assert (
        len(get_scanned_partitions(balances_df)) == 24
        and balances_df.count() == keys_df.count() > 600
    )


def get_drift_summary(result):
    return (
        *(
            result.counts[n]
            for n in ("drifted_balances", "drifted_schedules", "lagging_ids")
        ),
        result.return_code,
    )


def test_audit_detects_drift_and_repairs_only_affected_partitions(
    spark, tables, tmp_path, stop_once
):
    """Simulate drift by editing archive lines without updating the totals.

    Delete line 1 and the first deposit, increase the amount of line 2, and copy line 3 to a new key.
    """
    deposits = [
        posted("241", 25, document_number=None, document_ref=None, schedule_number="S1")
        for _ in range(3)
    ]
    initial_tables = tables(
        ledger_lines=[
            *(posted("050", 9, document_number=f"D{n}") for n in range(1, 41)),
            *deposits,
        ]
    )
    warehouse = Warehouse(spark, str(tmp_path), initial_tables, buckets=8)
    assert get_drift_summary(
        archive.audit_archive_totals(warehouse, RUN, repair=True)
    ) == (0, 0, 0, 0)
    warehouse.publish(
        "take in",
        archive.build_archive_changes(warehouse, warehouse.interface().limit(0)),
    )
    lines_df = warehouse.table("archive_lines")
    files_before = get_table_files(warehouse, "archive_balances")
    modified_df = lines_df.filter("line_id NOT IN (1, 41)").withColumns(
        to_column_map(amount="IF(line_id = 2, 10, amount)")
    )
    copied_df = lines_df.filter("line_id = 3").withColumns(
        to_column_map(line_id="99L", document_number="'NEW'")
    )
    warehouse.publish(
        "from outside", {"archive_lines": Replace(modified_df.union(copied_df))}
    )

    audit_result = archive.audit_archive_totals(warehouse, RUN)
    expected = [
        ("410D1", 9, 0, "STRAY"),
        ("410D2", 9, 10, "DIFFERENT"),
        ("410NEW", 0, 9, "MISSING"),
    ]
    assert (
        collect_sorted(
            audit_result.report, "doc_key", "stored_balance", "balance", "finding"
        )
        == expected
    )
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        archive.audit_archive_totals(warehouse, RUN, repair=True)
    assert get_table_files(warehouse, "archive_balances") == files_before

    assert (
        get_drift_summary(archive.audit_archive_totals(warehouse, RUN, repair=True))
        == get_drift_summary(audit_result)
        == (3, 1, 1, 1)
    )
    assert (
        len(files_before) == 8
        and len(files_before - get_table_files(warehouse, "archive_balances")) <= 3
    )
    for name, (build_entries, aggregate) in archive.TOTALS.items():
        recomputed_df = aggregate(
            build_entries(with_doc_key(warehouse.table("archive_lines")))
        )
        assert sorted(map(repr, warehouse.table(name).collect())) == sorted(
            map(repr, recomputed_df.collect())
        )
    projects.backfill_posted_coding(warehouse, RUN)
    assert get_drift_summary(archive.audit_archive_totals(warehouse, RUN)) == (
        0,
        0,
        0,
        0,
    )


def test_posting_to_every_document_prunes_balance_partitions_by_year(
    spark, tables, tmp_path
):
    """The last payment passes the obligation lookup only by matching on its expenditure year."""
    document_numbers = [f"D{n}" for n in range(30)]
    obligations = [
        posted("050", 9, document_number=n, can_fy=year)
        for n in document_numbers
        for year in range(2020, 2025)
    ]
    payments = [
        make_line("181", 4, document_number=number, can_fy=2024)
        for number in (*document_numbers, "LATE")
    ]
    initial_tables = tables(
        ledger_lines=[*obligations, posted("050", 9, document_number="LATE"), *payments]
    )
    warehouse = Warehouse(spark, str(tmp_path), initial_tables, buckets=4)
    warehouse.publish(
        "take in",
        archive.build_archive_changes(warehouse, warehouse.interface().limit(0)),
    )
    files_before = get_table_files(warehouse, "archive_balances")
    with recorded_frames() as dfs:
        report = interface.post_interface_batches(warehouse, RUN).report

    assert collect_sorted(
        report.filter("record_status <> 'P'"), "document_number", ERROR_TEXT
    ) == [("LATE", "TXN015")]
    scanned_years = {
        int(partition.split("-")[1])
        for partition in get_scanned_table_partitions(dfs, "archive_balances")
    }
    assert scanned_years == {2024 % YEAR_CYCLE, 2025 % YEAR_CYCLE}
    assert (
        len(files_before),
        len(files_before - get_table_files(warehouse, "archive_balances")),
    ) == (21, 4)
    tcode_balances_df = (
        warehouse.table("archive_balances").groupBy("tcode").sum("balance")
    )
    assert collect_sorted(tcode_balances_df) == [("050", 9 * 151), ("181", 4 * 30)]


def test_reprocessing_a_file_scans_only_its_request_event_and_batch_partitions(
    spark, warehouse_of, monkeypatch
):
    files = {
        f"{n}.txt": make_billing_file(
            make_detail("191", 1), make_detail("050", 1, document_number=f"D{n}")
        )
        for n in range(8)
    }
    warehouse = warehouse_of(
        ledger_lines=[posted("050", 100)], inbound_records=make_inbound_records(files)
    )
    staging.stage_to_interface(warehouse, RUN)
    interface.record_replies(
        warehouse,
        RUN,
        warehouse.interface().selectExpr("line_id", "'REFUSED' AS event_result"),
    )
    assert set(
        collect_sorted(
            interface.post_interface_batches(warehouse, RUN).report, ERROR_TEXT
        )
    ) == {"FUNDS", "EVENT"}
    table_names = ("funds_requests", "accounting_events", "interface_batches")
    files_before = get_table_files(warehouse, *table_names)
    key_df = spark.sql("SELECT '3.txt' AS file_name")
    dfs, original_read = [], Warehouse._read

    def read_spy(*args):
        dfs.append(df := original_read(*args))
        return df

    monkeypatch.setattr(Warehouse, "_read", read_spy)
    interface.reprocess_corrected_batches(warehouse, RUN, key_df)

    expected_partitions = set(warehouse.partitions_of("interface_lines", key_df))
    assert [get_scanned_table_partitions(dfs, name) for name in table_names] == [
        expected_partitions
    ] * 3
    assert (
        len(files_before) > 15
        and len(files_before - get_table_files(warehouse, *table_names)) == 3
    )
    assert [
        warehouse.table(name).count() for name in (*table_names, "archive_batches")
    ] == [8, 8, 7, 1]


def test_waiver_rewrites_only_partitions_of_affected_transactions(warehouse_of):
    def make_request(number, message):
        error_fields = {
            "record_status": "E",
            "error_message": message,
            "creation_date": datetime(2025, 3, 1),
        }
        return {"transaction_id": number << 16, **error_fields}

    requests = [
        *(make_request(n, "Other") for n in range(6)),
        make_request(2, "Request 7 awaits sign-off"),
    ]
    warehouse = warehouse_of(card_changes=requests)
    warehouse.publish(
        "take in", {"card_changes": Replace(warehouse.table("card_changes"))}
    )
    files_before = get_table_files(warehouse, "card_changes")
    for job in (cards.waive_card_exceptions, cards.resolve_unapproved_orders):
        job(warehouse, RUN)
    assert (
        len(files_before) > 4
        and len(files_before - get_table_files(warehouse, "card_changes")) == 1
    )
    assert (
        collect_sorted(warehouse.table("card_changes"), "error_message")
        == ["Other"] * 6
    )


def test_posting_a_batch_rewrites_only_its_partition(spark, warehouse_of):
    pending_lines = [make_line("181", 1, file_name=f"{n}.dat") for n in range(12)]
    warehouse = warehouse_of(
        ledger_lines=[
            *pending_lines,
            make_line("050", 1, file_name="3.dat", document_number="D2"),
        ]
    )
    warehouse.publish(
        "take in", {"interface_lines": Replace(warehouse.table("interface_lines"))}
    )
    files_before = set(warehouse.interface().inputFiles())
    interface.post_interface_batches(
        warehouse, RUN, spark.sql("SELECT '3.dat' AS file_name")
    )
    files_after = set(warehouse.interface().inputFiles())
    assert (
        len(files_before) > 8
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert (
        "".join(
            row[1]
            for row in collect_sorted(warehouse.ledger(), "line_id", "record_status")
        )
        == "NNNENNNNNNNNP"
    )


def test_backfill_materializes_partitions_and_period_reads_scan_only_one(
    spark, warehouse_of
):
    lines = [
        posted("050", 1, **LAST_YEAR),
        posted("050", 2),
        posted("050", 3, record_status="E"),
    ]
    warehouse = warehouse_of(ledger_lines=lines)
    projects.backfill_posted_coding(warehouse, RUN)
    period_df = spark.sql("SELECT '2024-09' AS period_name")
    archive_df = warehouse.table("archive_lines")
    september_df = archive.read_period_rows(warehouse, "archive_lines", period_df)
    assert "Join" not in physical_plan(archive_df) and len(archive_df.inputFiles()) == 3
    assert collect_sorted(archive_df, "amount", "period_name") == [
        (1, "2024-09"),
        (2, "2025-03"),
        (3, None),
    ]
    assert (
        collect_sorted(september_df, "amount"),
        get_scanned_partitions(september_df),
    ) == ([1], {"period-2024-09"})
    projects.report_period_postings(warehouse, RUN)
    assert collect_sorted(
        projects.report_period_postings(warehouse, RUN, period_df).report, "amount"
    ) == [1]
    assert collect_sorted(warehouse.table("period_postings"), "amount") == [1, 2]


def test_each_posted_line_is_exported_exactly_once(
    spark, warehouse_of, stop_once, settings
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    account = f"40000120250ABC.2025.S3.ORG1..S6.S7.S8.S9.{CLASS_A}.7101.S12..S14"
    warehouse = warehouse_of(
        lookups=[make_lookup("COMBINATION", account), *LOOKUPS],
        ledger_lines=[
            posted("050", 100),
            posted("050", 30, reverse_code="2"),
            posted("132", 5, gl_code="none"),
            make_line("050", 1, record_status="P"),
            make_line("050", 8),
        ],
    )
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        journals.export_ledger_journals(warehouse, RUN)
    first_export = journals.export_ledger_journals(warehouse, RUN)
    entry_columns = (
        "kind",
        "combination_id",
        "new_tcode",
        "line_count",
        "debit",
        "credit",
    )
    assert collect_sorted(first_export.report, *entry_columns) == [
        ("DETAIL", 0, None, 1, 5, 0),
        ("DETAIL", 1, "K100", 3, 101, 30),
        ("OFFSET", None, None, 0, 30, 106),
    ]
    assert (
        first_export.return_code,
        collect_sorted(warehouse.table("lines_without_account"), "line_id"),
    ) == (1, [3])

    interface.post_interface_batches(warehouse, RUN)
    stop_once(after_publishing=True)
    with pytest.raises(OSError, match="stopped"):
        journals.export_ledger_journals(warehouse, RUN)
    warehouse = Warehouse(spark, warehouse.root)
    with recorded_frames() as dfs:
        assert set(journals.export_ledger_journals(warehouse, RUN).counts.values()) == {
            0
        }
    assert not any("/archive_lines/" in physical_plan(df) for df in dfs)
    projects.backfill_posted_coding(warehouse, RUN)
    assert set(journals.export_ledger_journals(warehouse, RUN).counts.values()) == {0}

    exported_ids_df = (
        warehouse.table("exported_lines")
        .groupBy("journal_id")
        .agg({"line_id": "collect_list"})
    )
    totals_df = (
        warehouse.table("journal_import").groupBy("journal_id").sum("debit", "credit")
    )
    by_journal = [
        (sorted(ids), *totals)
        for _, ids, *totals in sorted(
            exported_ids_df.join(totals_df, "journal_id").collect()
        )
    ]
    assert by_journal == [([1, 2, 3, 4], 136, 136), ([5], 8, 8)]
