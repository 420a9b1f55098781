"""Text files reach their staging tables whole, in order and once. Bank details are made up."""

import gzip
from datetime import timedelta

import pytest

from ledgerloom import Inbox, Run
from ledgerloom.operators.scale import running_count
from ledgerloom.plans.loading import (
    load_bank_files,
    load_payroll_files,
    report_deliveries,
)
from ledgerloom.queries.snapshot import RUN
from ledgerloom.sources import inbox as inbox_module
from ledgerloom.sources import layouts
from ledgerloom.sources.inbox import DELIVERY_SCHEMA
from tests.support.plans import physical_plan, recorded_frames
from tests.support.tables import (
    RECEIVED_AT,
    make_deposit,
    write_inbox_file,
    make_header,
    make_record,
    collect_sorted,
    make_trailer,
)


def numbered(records_df):
    return collect_sorted(
        running_count(records_df, "record_no"), "file_name", "record_no", "record_text"
    )


def test_record_order_is_preserved_across_file_splits(spark, tmp_path, settings):
    files = {
        "big é+1 %41.txt": [f"ß{n % 7}" * (n % 5) for n in range(3000)],
        "s{m,a}[l]*?\\.txt": ["", "x", ""],
    }
    for name, records in files.items():
        write_inbox_file(tmp_path, name, records)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = Inbox(str(tmp_path)).take(spark).records
    assert records.select("block").distinct().count() > 10
    assert numbered(records) == [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]


def test_record_positions_are_stable_when_partition_size_changes(
    spark, tmp_path, settings
):
    write_inbox_file(tmp_path, "file.txt", [str(n) for n in range(500)])
    settings(
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.maxPartitionBytes": "100",
        }
    )
    records_df = Inbox(str(tmp_path)).take(spark).records
    rows_before = collect_sorted(records_df, "block", "ordinal", "record_text")
    settings({"spark.sql.files.maxPartitionBytes": "170"})
    assert collect_sorted(records_df, "block", "ordinal", "record_text") == rows_before


def test_crlf_line_endings_are_stripped(spark, tmp_path):
    (tmp_path / "dos.txt").write_bytes(b"a \r\n\r\nb")
    assert numbered(Inbox(str(tmp_path)).take(spark).records) == [
        ("dos.txt", 1, "a "),
        ("dos.txt", 2, ""),
        ("dos.txt", 3, "b"),
    ]


def test_delivery_log_assembles_file_parts_and_assigns_feeder(spark, tmp_path):
    for name, records in {
        "z": ["first"],
        "a": ["second", "third"],
        "unlisted.txt": ["only"],
    }.items():
        write_inbox_file(tmp_path, name, records)
    delivery_log_df = spark.createDataFrame(
        [
            ("z", "whole.txt", 2, RECEIVED_AT, "A4", 2),
            ("a", "whole.txt", 10, RECEIVED_AT, "A4", 2),
        ],
        DELIVERY_SCHEMA,
    )
    records = Inbox(str(tmp_path), delivery_log_df).take(spark).records
    assert [text for _, _, text in numbered(records)] == [
        "only",
        "first",
        "second",
        "third",
    ]
    assert set(
        collect_sorted(records, "file_name", "received_at", "expected_batch")
    ) == {
        ("whole.txt", RECEIVED_AT, "A4"),
        ("unlisted.txt", RECEIVED_AT, None),
    }


def test_payroll_load_preserves_all_fields(warehouse_of, tmp_path):
    text = "2" + "".join(chr(ord("A") + n % 26) for n in range(170))
    write_inbox_file(
        tmp_path,
        "pay.txt",
        [
            make_record("0", layouts.FILE_HEADER, payroll_type="R"),
            make_header(),
            text,
            "",
            text[:20],
            make_trailer(2, "007"),
        ],
    )
    warehouse = warehouse_of()
    result = load_payroll_files(
        warehouse, Run(RECEIVED_AT, 42, "clerk"), Inbox(str(tmp_path))
    )

    assert result.counts == {
        "payroll_headers": 1,
        "payroll_controls": 2,
        "payroll_details": 2,
        "payroll_discards": 1,
        "payroll_files": 1,
        "payroll_objects": 1,
        "refused_objects": 0,
    }
    full_row, truncated_row = (
        warehouse.table("payroll_details").orderBy("record_no").collect()
    )
    assert all(
        full_row[name] == text[start - 1 : end]
        for name, (start, end) in layouts.PAYROLL_DETAIL.items()
    )
    assert (
        truncated_row.record_no,
        truncated_row.document_number,
        truncated_row.amount,
    ) == (5, text[17:20], None)
    assert (
        full_row.file_name,
        full_row.request_id,
        full_row.created_by,
        full_row.created_at,
    ) == ("pay.txt", 42, "clerk", RECEIVED_AT)
    assert collect_sorted(
        warehouse.table("payroll_controls"), "record_type", "lines_total_amount"
    ) == [
        ("1", None),
        ("4", "007"),
    ]


def test_records_load_exactly_once_across_failure_and_reruns(
    warehouse_of, tmp_path, stop_once
):
    warehouse = warehouse_of()
    inbox = Inbox(str(tmp_path))
    write_inbox_file(
        tmp_path,
        "one.txt",
        [
            "title",
            make_deposit("001", "022924", "01", "ZOË"),
            make_deposit("002", "022925", "02"),
            "short",
        ],
    )
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        load_bank_files(warehouse, RUN, inbox)
    load_bank_files(warehouse, RUN, inbox)
    write_inbox_file(
        tmp_path,
        "late.txt",
        ["title", make_deposit("003", "123199", "03")],
        RECEIVED_AT - timedelta(days=9),
    )
    load_bank_files(warehouse, RUN, inbox)
    assert set(load_bank_files(warehouse, RUN, inbox).counts.values()) == {0}

    assert collect_sorted(
        warehouse.table("bank_staging"),
        "file_name",
        "record_no",
        "pay_date",
        "account_number",
    ) == [
        ("late.txt", 2, "12312099", "03"),
        ("one.txt", 2, "02292024", "01"),
        ("one.txt", 4, None, None),
    ]
    assert collect_sorted(
        warehouse.table("bank_rejects"), "record_no", "record_text"
    ) == [(3, make_deposit("002", "022925", "02"))]


@pytest.mark.parametrize(
    ("pieces", "return_codes", "problem", "loaded"),
    [
        (2, [1, 0, 0], "INCOMPLETE", 2),
        (None, [0, 1, 0], "ALREADY_LOADED", 1),
    ],
)
def test_late_arriving_part_defers_load_or_is_reported(
    spark, warehouse_of, tmp_path, pieces, return_codes, problem, loaded
):
    warehouse, log_rows = warehouse_of(), []

    def deliver_and_load(*records):
        if records:
            write_inbox_file(tmp_path, f"piece{len(log_rows)}", records)
            log_rows.append(
                (
                    f"piece{len(log_rows)}",
                    "bank.txt",
                    len(log_rows),
                    RECEIVED_AT,
                    None,
                    pieces,
                )
            )
        return load_bank_files(
            warehouse,
            RUN,
            Inbox(str(tmp_path), spark.createDataFrame(log_rows, DELIVERY_SCHEMA)),
        ).return_code

    assert [
        deliver_and_load("title", make_deposit("001", "030125", "01")),
        deliver_and_load(make_deposit("002", "030125", "02")),
        deliver_and_load(),
    ] == return_codes
    assert collect_sorted(
        warehouse.table("bank_objects").filter("problem IS NOT NULL"), "problem"
    ) == [problem]
    assert warehouse.table("bank_staging").count() == loaded


@pytest.fixture
def scans(monkeypatch):
    """Record the object names passed to each `Inbox._scan` call."""
    scanned_names, original_scan = [], Inbox._scan

    def spy_scan(inbox, spark, names, **options):
        scanned_names.append(set(names))
        return original_scan(inbox, spark, names, **options)

    monkeypatch.setattr(Inbox, "_scan", spy_scan)
    return scanned_names


def make_gzip_content(num_records):
    return gzip.compress(
        "".join(f"record {n * 7919 % 10007}\n" for n in range(num_records)).encode()
    )


def test_corrupt_objects_are_detected_in_one_pass(spark, tmp_path, scans):
    """The bad gzip files are deliberately truncated or plain text. An empty one is also reported as unreadable."""
    for n in range(20):
        (tmp_path / f"bad{n}.gz").write_bytes(
            make_gzip_content(20_000)[: -10 * n] if n % 2 else b"plain text\n"
        )
    (tmp_path / "good.gz").write_bytes(make_gzip_content(3))
    (tmp_path / "empty.gz").write_bytes(make_gzip_content(0))
    write_inbox_file(tmp_path, "good.txt", ["", "one"])
    write_inbox_file(tmp_path, "piece.txt", ["lost with its other piece"])
    log_rows = [
        (name, "whole.txt", n, RECEIVED_AT, None, 2)
        for n, name in enumerate(["piece.txt", "bad1.gz"])
    ]
    with recorded_frames() as dfs:
        intake = Inbox(
            str(tmp_path), spark.createDataFrame(log_rows, DELIVERY_SCHEMA)
        ).take(spark)

    assert collect_sorted(intake.objects.groupBy("problem").count()) == [
        (None, 2),
        ("INCOMPLETE", 1),
        ("UNREADABLE", 21),
    ]
    assert collect_sorted(intake.records.groupBy("file_name").count()) == [
        ("good.gz", 3),
        ("good.txt", 2),
    ]
    assert (intake.taken, intake.refused) == (2, 22)
    # Three scans: the read aborted at the first corrupt object, the probe, and the final read.
    assert sum("good.txt" in names for names in scans) == 3
    assert all(
        physical_plan(df).partition("Location")[0].count(".gz") <= 2 for df in dfs
    )


def test_corruption_beyond_probe_limit_is_detected(spark, tmp_path, scans, monkeypatch):
    """All but one of the gzip files are deliberately truncated."""
    monkeypatch.setattr(inbox_module, "PROBED_BYTES", 1000)
    monkeypatch.setattr(inbox_module, "OBJECTS_PER_READ", 4)
    for n in range(5):
        (tmp_path / f"long{n}.gz").write_bytes(
            make_gzip_content(50_000)[: -10 * n or None]
        )
    intake = Inbox(str(tmp_path)).take(spark)
    assert collect_sorted(intake.records.groupBy("file_name").count()) == [
        ("long0.gz", 50_000)
    ]
    assert intake.refused == 4 and max(map(len, scans)) < 5


def test_large_truncated_objects_do_not_each_trigger_a_rescan(
    spark, tmp_path, scans, monkeypatch
):
    """All but one of the gzip files are deliberately truncated."""
    monkeypatch.setattr(inbox_module, "PROBED_BYTES", 1000)
    for n in range(21):
        (tmp_path / f"long{n}.gz").write_bytes(
            make_gzip_content(50_000)[: -10 * n or None]
        )
    write_inbox_file(tmp_path, "good.txt", ["one"])
    intake = Inbox(str(tmp_path)).take(spark)
    assert collect_sorted(intake.objects.groupBy("problem").count()) == [
        (None, 2),
        ("UNREADABLE", 20),
    ]
    assert collect_sorted(intake.records.groupBy("file_name").count()) == [
        ("good.txt", 1),
        ("long0.gz", 50_000),
    ]
    # Four scans: two aborted reads, the probe, and the final read.
    assert sum("good.txt" in names for names in scans) == 4


def test_delivery_report_tracks_failed_files_until_fixed(spark, warehouse_of, tmp_path):
    """Two objects are deliberately corrupt: plain text with a .gz extension."""
    for name in (
        "good.txt",
        "mended.gz",
        "first.txt",
        "second.gz",
        "half.txt",
        "_hidden.txt",
    ):
        write_inbox_file(tmp_path, name, [make_header()])
    parts = [
        ("first.txt", "whole.txt", 0),
        ("second.gz", "whole.txt", 1),
        ("half.txt", "short.txt", 0),
    ]
    delivery_log_df = spark.createDataFrame(
        [(*part, RECEIVED_AT, None, 2) for part in parts], DELIVERY_SCHEMA
    )
    warehouse = warehouse_of()
    inbox = Inbox(str(tmp_path), delivery_log_df)
    load_payroll_files(warehouse, Run(RECEIVED_AT), inbox)
    (tmp_path / "mended.gz").write_bytes(make_gzip_content(3))
    load_payroll_files(warehouse, Run(RECEIVED_AT + timedelta(days=1)), inbox)

    result = report_deliveries(warehouse, RUN, "payroll")
    assert collect_sorted(result.report) == [
        ("_hidden.txt", "BAD_NAME", "_hidden.txt", 2, 4),
        ("good.txt", "LOADED", None, 0, None),
        ("mended.gz", "LOADED", None, 0, None),
        ("short.txt", "INCOMPLETE", None, 2, 4),
        ("whole.txt", "UNREADABLE", "second.gz", 2, 4),
    ]
    assert (result.counts, result.return_code) == (
        {"payroll_deliveries": 5, "held_up_files": 3},
        1,
    )
