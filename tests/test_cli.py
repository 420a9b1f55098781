"""Tests for running jobs through the CLI, as a scheduler would."""

import json
from pathlib import Path

import pytest

from ledgerloom import Warehouse
from ledgerloom.cli import JOBS, build_parser, main
from ledgerloom.plans.reports import REPORTS
from tests.support.tables import (
    write_inbox_file,
    make_header,
    make_line,
    posted,
    collect_sorted,
)


def run(warehouse, job, *options):
    common_args = [
        "--warehouse",
        warehouse.root,
        "--opening",
        warehouse.opening,
        "--as-of",
        "2025-03-14",
        "--request-id",
        "7",
    ]
    return main([job, *common_args, *map(str, options)]), Warehouse(
        warehouse.spark, warehouse.root, warehouse.opening
    )


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)


def test_load_job_prints_row_counts(warehouse_of, tmp_path, capsys):
    write_inbox_file(tmp_path, "pay.txt", [make_header()])
    return_code, updated_warehouse = run(
        warehouse_of(), "load-payroll-files", "--inbox", tmp_path, "--user", "clerk"
    )
    assert return_code == 0
    assert json.loads(capsys.readouterr().out)["payroll_controls"] == 1
    assert collect_sorted(
        updated_warehouse.table("payroll_controls"), "request_id", "created_by"
    ) == [(7, "clerk")]


def test_reads_keys_from_csv(warehouse_of, tmp_path):
    (tmp_path / "keys.csv").write_text("doc_key,can_fy\n410DOC1,2024\n")
    warehouse = warehouse_of(
        ledger_lines=[make_line("050", 1), make_line("050", 1, can_fy=2024)]
    )
    _, updated_warehouse = run(
        warehouse, "archive-records", "--keys", tmp_path / "keys.csv"
    )
    assert collect_sorted(updated_warehouse.table("archive_lines"), "line_id") == [2]


def test_streaming_job_uses_site_specific_codes(warehouse_of, tmp_path):
    (tmp_path / "codes.json").write_text('{"obligation": "OBL", "payments": ["PAY"]}')
    warehouse = warehouse_of(
        ledger_lines=[make_line("OBL", 10), make_line("PAY", 3), make_line("050", 99)]
    )
    _, updated_warehouse = run(
        warehouse,
        "stream-ledger-balances",
        "--ledger-lines",
        warehouse.opening,
        "--codes",
        tmp_path / "codes.json",
    )
    assert collect_sorted(updated_warehouse.table("account_balances"), "available") == [
        7
    ]


@pytest.mark.parametrize(
    ("job", "return_code"), [("snapshot-item-prices", 1), ("clear-pay-alone", 2)]
)
def test_warnings_and_failures_have_distinct_return_codes(
    warehouse_of, job, return_code
):
    warehouse = warehouse_of()
    # Deliberately corrupted for the test.
    (Path(warehouse.opening) / "invoices.parquet").write_text("not parquet")
    assert run(warehouse, job)[0] == return_code


def test_reports_are_published_as_of_run_date(warehouse_of):
    return_code, updated_warehouse = run(
        warehouse_of(ledger_lines=[posted("050", 10)]),
        "publish-reports",
        "--as-of",
        "2025-04-02",
    )
    assert return_code == 0
    assert all(updated_warehouse.find(name) is not None for name in REPORTS)
    assert collect_sorted(
        updated_warehouse.table("open_obligations"), "open_amount", "idle_days"
    ) == [(10, 30)]
