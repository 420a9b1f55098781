"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import Inbox, Warehouse
from ledgerloom.functions.lines import ERROR_TEXT
from ledgerloom.queries.balances_sql import ACCOUNT_BALANCES
from ledgerloom.queries.cards_sql import DAILY_EXCEPTIONS
from ledgerloom.queries.snapshot import RUN
from ledgerloom.session import SCALE_SETTINGS
from ledgerloom.sources.inbox import DELIVERY_SCHEMA
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming.balances import stream_ledger_balances
from ledgerloom.streaming.bank_accounts import stream_bank_accounts
from ledgerloom.streaming.billing import process_arriving_files
from ledgerloom.streaming.card_exceptions import stream_card_exceptions
from tests.support.tables import (
    RECEIVED_AT,
    assert_matches_sql,
    make_billing_file,
    connect_duckdb,
    make_deposit,
    make_detail,
    write_inbox_file,
    posted,
    collect_sorted,
    write_table,
)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root, warehouse.opening)


@pytest.mark.parametrize(
    ("job", "source", "target", "sql"),
    [
        (stream_ledger_balances, "ledger_lines", "account_balances", ACCOUNT_BALANCES),
        (
            stream_card_exceptions,
            "card_changes",
            "card_exception_counts",
            DAILY_EXCEPTIONS,
        ),
    ],
    ids=["ledger balances", "card exceptions"],
)
def test_micro_batch_output_matches_sql_after_restart(
    spark, hostile_folder, tmp_path, stop_once, job, source, target, sql
):
    rows = connect_duckdb(hostile_folder).table(source).to_arrow_table().to_pylist()
    source_dir = tmp_path / f"{source}.parquet"
    source_dir.mkdir()
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), hostile_folder)

    def write_and_stream(*parts):
        for part in parts:
            write_table(source_dir / f"{part}.parquet", source, rows[part::3])
        job(
            reopen_warehouse(warehouse),
            RUN,
            stream_table(spark, str(tmp_path), source, files_per_trigger=1),
        ).awaitTermination()

    stop_once(after_publishing=True)
    with pytest.raises(StreamingQueryException, match="stopped"):
        write_and_stream(2)
    write_and_stream(0, 1)
    assert_matches_sql(reopen_warehouse(warehouse).table(target), sql, hostile_folder)


def test_late_file_does_not_overwrite_newer_bank_account(
    warehouse_of, tmp_path, stop_once
):
    """The bank details are synthetic."""
    warehouse = warehouse_of()
    inbox = Inbox(str(tmp_path))
    write_inbox_file(
        tmp_path,
        "march.txt",
        [
            make_deposit("009", "030125", "00"),
            make_deposit("001", "030125", "NEW"),
            make_deposit("002", "030125", "A"),
        ],
    )
    stop_once(after_publishing=True)
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_bank_accounts(warehouse, RUN, inbox).awaitTermination()
    late_records = [
        "title",
        make_deposit("001", "020125", "OLD"),
        make_deposit("001", "020125", "NEW"),
        make_deposit("002", "030125", "B"),
        make_deposit("003", "", "C"),
    ]
    write_inbox_file(
        tmp_path, "february.txt", late_records, RECEIVED_AT + timedelta(days=1)
    )
    warehouse = reopen_warehouse(warehouse)
    stream_bank_accounts(warehouse, RUN, inbox).awaitTermination()

    accounts = warehouse.table("bank_accounts")
    assert collect_sorted(
        accounts,
        "tax_id",
        "pay_date",
        "account_number",
        "record_count",
        "account_count",
    ) == [
        ("001", date(2025, 3, 1), "NEW", 3, 2),
        ("002", date(2025, 3, 1), "B", 2, 2),
    ]
    assert collect_sorted(
        warehouse.table("bank_account_rejects"), "file_name", "record_no"
    ) == [("february.txt", 5)]


@pytest.mark.parametrize("files_per_trigger", [None, 1])
def test_files_draw_down_balance_in_arrival_order(
    warehouse_of, tmp_path, stop_once, files_per_trigger
):
    warehouse = warehouse_of(ledger_lines=[posted("050", 100)])
    inbox = Inbox(str(tmp_path))
    later = RECEIVED_AT + timedelta(days=30)
    for name, amount, received_at in (
        ("z.txt", 60, RECEIVED_AT),
        ("c.txt", 30, later),
        ("a.txt", 60, later),
        ("b.txt", 40, later),
    ):
        write_inbox_file(
            tmp_path, name, make_billing_file(make_detail("181", amount)), received_at
        )
    write_inbox_file(
        tmp_path, "cut.txt", make_billing_file(make_detail("181", 1))[:-1], later
    )
    if files_per_trigger:
        stop_once(after_publishing=True)
        with pytest.raises(StreamingQueryException, match="stopped"):
            process_arriving_files(
                warehouse, RUN, inbox, files_per_trigger=files_per_trigger
            ).awaitTermination()
        warehouse = reopen_warehouse(warehouse)
    process_arriving_files(
        warehouse, RUN, inbox, files_per_trigger=files_per_trigger
    ).awaitTermination()

    lines = warehouse.table("archive_lines").filter("tcode = '181'")
    assert collect_sorted(lines, "line_id", "file_name", ERROR_TEXT) == [
        (2, "z.txt", None),
        (3, "a.txt", "TXN015"),
        (4, "b.txt", None),
        (5, "c.txt", "TXN015"),
    ]
    assert collect_sorted(
        warehouse.table("billing_files").filter("file_error IS NOT NULL"),
        "file_name",
        "file_error",
    ) == [("cut.txt", "BAT006")]


def test_each_record_is_read_once_with_one_file_per_trigger(
    warehouse_of, tmp_path, monkeypatch
):
    """The bank details are synthetic."""
    record_counts, original_read = [], Inbox.read

    def read_spy(*args):
        result = original_read(*args)
        record_counts.append(result.records.count())
        return result

    monkeypatch.setattr(Inbox, "read", read_spy)
    for day, name in enumerate(["a.txt", "b.txt", "c.txt", ".hidden.txt"]):
        write_inbox_file(
            tmp_path,
            name,
            ["title", make_deposit(f"00{day}", "030125", "A")],
            RECEIVED_AT + timedelta(days=day),
        )
    warehouse = warehouse_of()
    stream_bank_accounts(
        warehouse, RUN, Inbox(str(tmp_path)), files_per_trigger=1
    ).awaitTermination()
    assert record_counts == [0, 2, 2, 2]
    assert set(
        collect_sorted(
            warehouse.table("bank_account_objects").filter("problem = 'BAD_NAME'"),
            "file_name",
        )
    ) == {".hidden.txt"}


def test_triggers_respect_byte_limit_and_scan_only_their_own_files(
    spark, warehouse_of, tmp_path, monkeypatch
):
    """The bank details are synthetic. The delivery log order differs from the stream's file discovery order."""
    scanned_files = []
    listings = []
    original_scan = Inbox._scan
    original_waiting = Inbox.waiting
    monkeypatch.setattr(
        Inbox,
        "_scan",
        lambda *args: scanned_files.append(sorted(args[2])) or original_scan(*args),
    )
    monkeypatch.setattr(
        Inbox, "waiting", lambda *args: listings.append(1) or original_waiting(*args)
    )
    delivery_log = [
        (name, name, 0, RECEIVED_AT + timedelta(hours=n), None, 1)
        for n, name in enumerate("abcdefg")
    ]
    warehouse = warehouse_of()
    inbox = Inbox(str(tmp_path), spark.createDataFrame(delivery_log, DELIVERY_SCHEMA))
    for names in ("abfecd", "g"):
        for day, name in enumerate(names):
            write_inbox_file(
                tmp_path,
                name,
                ["title", make_deposit("001", "030125", name)],
                RECEIVED_AT + timedelta(days=day),
            )
        byte_limit = 2 * (tmp_path / "a").stat().st_size
        stream_bank_accounts(
            warehouse, RUN, inbox, bytes_per_trigger=byte_limit
        ).awaitTermination()
    assert (scanned_files, len(listings)) == (
        [["a", "b"], ["c", "d"], ["e", "f"], ["g"]],
        2,
    )
    assert collect_sorted(
        warehouse.table("bank_accounts"), "account_number", "record_count"
    ) == [("g", 7)]


def test_invalid_files_do_not_fail_stream(warehouse_of, tmp_path):
    """The bank details are synthetic. One file intentionally has a .gz extension but contains plain text."""
    for name in ("good.txt", "a:b.txt", "bad.gz"):
        write_inbox_file(tmp_path, name, ["title", make_deposit("001", "030125", "A")])
    warehouse = warehouse_of()
    stream_bank_accounts(warehouse, RUN, Inbox(str(tmp_path))).awaitTermination()
    problems = collect_sorted(
        warehouse.table("bank_account_objects"), "file_name", "problem"
    )
    assert problems == [
        ("a:b.txt", "BAD_NAME"),
        ("bad.gz", "UNREADABLE"),
        ("good.txt", None),
    ]
    assert collect_sorted(warehouse.table("bank_accounts"), "record_count") == [1]


def test_uses_rocksdb_state_store_with_default_session(spark, hostile_folder, tmp_path):
    default_session = spark.newSession()
    for name in SCALE_SETTINGS:
        default_session.conf.unset(name)
    changes = stream_table(default_session, hostile_folder, "card_changes")
    query = stream_card_exceptions(
        Warehouse(default_session, str(tmp_path), hostile_folder), RUN, changes
    )
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert {
        name: default_session.conf.get(name) for name in SCALE_SETTINGS
    } == SCALE_SETTINGS
