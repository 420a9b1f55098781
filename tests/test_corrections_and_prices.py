"""Tests that guards preserve existing data when a correction or refresh fails or gives unexpected results."""

from dataclasses import replace

from ledgerloom import Codes, Warehouse
from ledgerloom.plans import corrections, prices
from ledgerloom.queries.snapshot import RUN
from tests.support.tables import RECEIVED_AT, collect_sorted


def make_journal(batch_id, ledger_code, *line_ledger_codes):
    return {
        "batch_id": batch_id,
        "ledger_code": ledger_code,
        "journal_lines": [
            {"ledger_code": code, "gl_code": "7101"} for code in line_ledger_codes
        ],
    }


def test_fix_exceeding_row_limit_is_backed_up_but_not_applied(spark, warehouse_of):
    warehouse = warehouse_of(
        journals=[
            make_journal(1, 5),
            make_journal(1, 5),
            make_journal(2, 5),
            make_journal(3, 5),
        ]
    )
    selection = spark.sql(
        "VALUES ('wide', 1L), ('wide', 2L), ('narrow', 3L) AS t(fix, header_id)"
    )
    result = corrections.apply_guarded_fix(
        warehouse, RUN, "journals", "header_id", selection, {"ledger_code": 1}
    )

    assert result.return_code == 1
    assert collect_sorted(warehouse.table("journals"), "header_id", "ledger_code") == [
        (1, 5),
        (2, 5),
        (3, 1),
        (4, 5),
    ]
    assert collect_sorted(
        warehouse.table("journals_backup"), "header_id", "ledger_code"
    ) == [(1, 5), (2, 5), (3, 5)]
    assert collect_sorted(
        warehouse.table("fix_outcomes"), "fix", "selected", "applied"
    ) == [
        ("narrow", 1, True),
        ("wide", 2, False),
    ]


def test_reassign_ledger_updates_headers_by_batch_and_lines_by_header(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        journals=[
            make_journal(1, -1, 2),
            make_journal(1, 2, -1, None),
            make_journal(2, 2, 2),
        ]
    )
    counts = corrections.reassign_journal_ledger(warehouse, RUN).counts
    assert counts == {"journals": 2, "headers_updated": 2, "lines_updated": 2}
    corrections.reassign_journal_ledger(
        warehouse, RUN, header_ids=spark.sql("SELECT 3 AS header_id"), ledger_code=7
    )
    assert collect_sorted(
        warehouse.table("journals"),
        "header_id",
        "ledger_code",
        "journal_lines.ledger_code",
    ) == [
        (1, 1, [2]),
        (2, 1, [1, 1]),
        (3, 2, [7]),
    ]


def test_previous_snapshot_is_preserved_on_empty_result_or_failure(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        stock_items=[
            {
                "org_code": 477,
                "item_number": "I1",
                "item_status": "INACTIVE",
                "last_update_date": RECEIVED_AT,
            }
        ]
    )
    prices.snapshot_item_prices(warehouse, RUN)
    refresh_result = prices.snapshot_item_prices(warehouse, replace(RUN, request_id=2))
    empty_result = prices.snapshot_item_prices(
        warehouse, replace(RUN, request_id=3, codes=Codes(price_org=1))
    )
    failed_result = prices.snapshot_item_prices(
        Warehouse(spark, warehouse.root, opening=str(tmp_path / "missing")), RUN
    )

    assert (refresh_result.return_code, refresh_result.counts) == (
        0,
        {"rows_removed": 1, "rows_written": 1},
    )
    assert (empty_result.return_code, failed_result.return_code) == (1, 2)
    for result in (refresh_result, empty_result, failed_result):
        assert collect_sorted(
            result.report, "item_number", "last_change", "request_id"
        ) == [("I1", None, 2)]
