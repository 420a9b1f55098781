"""Tests for metadata-driven loading, where a layout table defines the feeds, record types and fields."""

import pytest

from ledgerloom import Inbox
from ledgerloom.plans.loading import (
    load_bank_files,
    load_files_by_layout,
    load_payroll_files,
)
from ledgerloom.queries.snapshot import RUN
from ledgerloom.sources.layouts import (
    LAYOUT_SCHEMA,
    STANDARD_FEEDS,
    build_layout_table,
    read_layouts,
)
from tests.support.tables import write_inbox_file, make_header, collect_sorted

TRAVEL = [
    ("TRAVEL", "TRIP", "travel_trips", "T", 3, "city", 4, 8, None, 1),
    ("TRAVEL", "TRIP", None, None, None, "initial", 4, 4, None, None),
    ("TRAVEL", "TRIP", None, None, None, "status", None, None, "NEW", None),
    ("TRAVEL", "TAXI", "travel_trips", "TX", 3, "fare", 5, 7, None, None),
]


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(list(rows), LAYOUT_SCHEMA).coalesce(1)


def test_standard_layouts_round_trip_through_layout_table(spark):
    assert read_layouts(build_layout_table(spark)) == STANDARD_FEEDS


def test_new_feed_and_new_field_load_without_code_changes(
    warehouse_of, tmp_path, table, stop_once
):
    warehouse = warehouse_of()
    inbox = Inbox(str(tmp_path))
    write_inbox_file(
        tmp_path / "TRAVEL",
        "may.txt",
        ["01Title", "01TOslo ", "02TÅ", "03TX 12", "04T", "05?", ""],
    )
    # Deliberately corrupt: plain text with a .gz extension.
    write_inbox_file(tmp_path / "TRAVEL", "bad.gz", ["not an archive"])
    stop_once()
    with pytest.raises(OSError, match="stopped"):
        load_files_by_layout(warehouse, RUN, inbox, table(*TRAVEL))
    result = load_files_by_layout(warehouse, RUN, inbox, table(*TRAVEL))
    assert result.return_code == 1
    assert collect_sorted(result.report.drop("feed", "file_name")) == [
        ("TAXI", "fare", 1, 1, 1, "12", "12"),
        ("TRIP", "city", 3, 2, 2, "Oslo", "Å"),
        ("TRIP", "initial", 3, 2, 2, "O", "Å"),
    ]
    assert collect_sorted(
        warehouse.table("travel_discards"), "record_no", "record_text"
    ) == [(6, "05?"), (7, "")]

    write_inbox_file(tmp_path / "TRAVEL", "june.txt", ["title", "06TRome"])
    extended_layout_df = table(
        *TRAVEL, ("TRAVEL", "TRIP", None, None, None, "day", 1, 2, None, None)
    )
    load_files_by_layout(
        warehouse, RUN, inbox.subfolder("TRAVEL"), extended_layout_df, feed="TRAVEL"
    )
    trips_df = warehouse.table("travel_trips")
    assert collect_sorted(
        trips_df, "file_name", "record_no", "day", "city", "status", "created_by"
    ) == [
        ("june.txt", 2, "06", "Rome", "NEW", "batch"),
        ("may.txt", 2, None, "Oslo", "NEW", "batch"),
        ("may.txt", 3, None, "Å", "NEW", "batch"),
        ("may.txt", 4, None, None, None, "batch"),
        ("may.txt", 5, None, None, "NEW", "batch"),
    ]
    assert warehouse.table("load_log").count() == 6


def test_payroll_and_bank_loaders_accept_custom_layouts(
    spark, warehouse_of, tmp_path, table
):
    """The bank details are synthetic."""
    warehouse = warehouse_of()
    standard_layout_df = build_layout_table(spark)
    write_inbox_file(tmp_path / "PAYROLL", "pay.txt", [make_header(), "7on leave"])
    notes_layout_df = standard_layout_df.union(
        table(("PAYROLL", "7", "payroll_notes", "7", None, "note", 2, 40, None, None))
    )
    report_df = load_payroll_files(
        warehouse, RUN, Inbox(f"{tmp_path}/PAYROLL"), notes_layout_df
    ).report
    assert collect_sorted(report_df, "target", "note") == [
        ("controls", None),
        ("notes", "on leave"),
    ]
    assert (
        load_files_by_layout(warehouse, RUN, Inbox(str(tmp_path))).counts[
            "payroll_controls"
        ]
        == 0
    )

    write_inbox_file(tmp_path / "short", "bank.txt", ["030125001"])
    fields_sql = "('pay_date', 1, 6), ('tax_id', 7, 9) AS t(field_name, first_position, last_position)"
    short_layout_df = spark.sql(
        f"SELECT 'BANK' AS feed, 'BANK' AS record_type, 'bank_records' AS target, * FROM VALUES {fields_sql}"
    )
    report_df = load_bank_files(
        warehouse, RUN, Inbox(f"{tmp_path}/short"), short_layout_df
    ).report
    assert collect_sorted(report_df, "tax_id", "pay_date") == [("001", "03012025")]


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (("TRAVEL", "TRIP", None, None, None, "city", 1, 2, None, None), "twice"),
        (
            ("TRAVEL", "TRIP", None, None, None, "file_name", 1, 2, None, None),
            "cannot have",
        ),
        (
            ("TRAVEL", "TRIP", None, None, None, "a`; b", 1, 2, None, None),
            "cannot have",
        ),
        (
            ("TRAVEL", "TRIP", None, None, None, "day", 2, 1, None, None),
            "range of positions",
        ),
        (
            ("TRAVEL", "TRIP", "elsewhere", None, None, "day", 1, 2, None, None),
            "more than one target",
        ),
        (
            ("TRAVEL", "TRAIN", "travel_trains", "T", 3, "day", 1, 2, None, None),
            "different marker",
        ),
        (
            ("TRAVEL", "BUS", "../buses", "B", 3, "day", 1, 2, None, None),
            "staging table",
        ),
        (
            ("TRAVEL", "BUS", "lookups", "B", 3, "day", 1, 2, None, None),
            "staging table",
        ),
    ],
)
def test_invalid_layout_raises_value_error(
    warehouse_of, tmp_path, table, row, complaint
):
    with pytest.raises(ValueError, match=complaint):
        load_files_by_layout(
            warehouse_of(), RUN, Inbox(str(tmp_path)), table(*TRAVEL, row), "TRAVEL"
        )
