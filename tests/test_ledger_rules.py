"""Example-based tests for the posting rules. Each example is a separate batch, and all are posted in one run."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.operators import derivation
from ledgerloom.operators.master_data import MasterData
from ledgerloom.queries import balances, files, lines, posting
from ledgerloom.queries.snapshot import Snapshot
from tests.support.tables import (
    CLASS_A,
    CLASS_B,
    LOOKUPS,
    make_billing_file,
    make_detail,
    make_header,
    make_inbound_records,
    make_line,
    make_lookup,
    period,
    posted,
    make_project,
    collect_sorted,
    make_trailer,
    write_tables,
)


def make_reversal(tcode, amount, **columns):
    return make_line(tcode, amount, reverse_code="2", **columns)


def make_packets(result_code, **columns):
    return [
        {
            "result_code": result_code,
            "actual_flag": "A",
            "entered_dr": Decimal(1),
            **columns,
        }
    ]


# Example name -> (feeder, input lines, expected result per interface line: its error codes, or else its status).
EXAMPLES = {
    "payment without obligation": ("A4", [make_line("181", 10)], ["TXN014"]),
    "adjustment without obligation": ("QR", [make_line("181", 10)], ["TXN015"]),
    "exactly paid": (
        "A4",
        [posted("050", 100), make_line("181", 60), make_line("181", 40)],
        ["P", "P"],
    ),
    "first of two overdraws": (
        "A4",
        [posted("050", 100), make_line("181", 60), make_line("181", 60)],
        ["TXN015", "TXN018"],
    ),
    "failed history is not live": (
        "A4",
        [posted("050", 100, record_status="E"), make_line("181", 10)],
        ["TXN014"],
    ),
    "obligation in the spending year": (
        "A4",
        [posted("050", 9), make_line("181", 5, can_fy=2024)],
        ["TXN015"],
    ),
    "paired feeders": (
        "Q2",
        [posted("050", 100, batch_number="Q1"), make_line("181", 100)],
        ["P"],
    ),
    "invalid line is live until its turn": (
        "A4",
        [
            posted("050", 100),
            make_line("181", 60),
            make_line("181", 60, reverse_code="3"),
        ],
        ["TXN015", "TXN013"],
    ),
    "collection beyond receivable": (
        "A4",
        [posted("132", 30), make_line("232", 31)],
        ["TXN032"],
    ),
    "suspense nets": (
        "CD",
        [make_line("241", 50), make_reversal("241", 50)],
        ["P", "P"],
    ),
    "suspense does not net": ("CD", [make_line("241", 50)], ["TXN039"]),
    "paid in another class": (
        "A4",
        [
            posted("050", 100),
            posted("181", 70, object_class=CLASS_B),
            make_reversal("050", 50),
        ],
        ["TXN036"],
    ),
    "paid in the same class": (
        "A4",
        [posted("050", 100), posted("181", 70), make_reversal("050", 50)],
        ["TXN017"],
    ),
    "budget used by revenue": (
        "A4",
        [posted("310", 100), posted("221", 70), make_reversal("310", 31)],
        ["TXN036"],
    ),
    "receivable reversed too far": (
        "A4",
        [posted("132", 30), make_reversal("132", 50)],
        ["TXN036"],
    ),
    "receivable adjusted too far": (
        "QR",
        [posted("132", 30), make_reversal("132", 50)],
        ["TXN031"],
    ),
    "reversal without amount": ("A4", [make_reversal("050", None)], ["P"]),
    "errors stay within the year": (
        "A4",
        [
            make_line("050", 1, can_fy=2024, object_class="nope"),
            make_line("050", 1, can_fy=2024),
            make_line("050", 1),
        ],
        ["TXN007", "TXN018", "P"],
    ),
    "every blank is reported": (
        "A4",
        [
            make_line(
                " ",
                1,
                expenditure_item_date=None,
                can_fy=None,
                object_class="",
                can=None,
                task_number=None,
                reverse_code=None,
            )
        ],
        ["TXN035,TXN002,TXN006,TXN008,TXN033,TXN010,TXN012"],
    ),
    "task does not cover the date": (
        "A4",
        [make_line("050", 1, expenditure_item_date=date(2019, 1, 1))],
        ["NO_PERIOD,TXN037"],
    ),
    "future year": ("A4", [make_line("050", 1, can_fy=2026)], ["TXN004,TXN038,TXN034"]),
    "uneven document": (
        "A4",
        [make_line("310", 10), make_line("221", 9)],
        ["TXN016", "TXN016"],
    ),
    "uneven but trusted": (
        "3Z",
        [make_line("310", 10), make_line("221", 9)],
        ["P", "P"],
    ),
    "uneven but one-sided": (
        "A4",
        [make_line("220", 10), make_line("221", 9)],
        ["P", "P"],
    ),
    "funds refused": (
        "A4",
        [make_line("050", 5), make_line("191", 5, funds_verdict=None)],
        ["FUNDS", "FUNDS"],
    ),
    "no open period": (
        "A4",
        [
            make_line("050", 5, accounting_date=date(2025, 4, 1)),
            make_line("050", 5, record_status="P"),
        ],
        ["TXN030", "TXN030"],
    ),
    "valid line skips line checks": (
        "A4",
        [make_line("zzz", 5, record_status="V")],
        ["P"],
    ),
    "event refused": (
        "A4",
        [
            make_line("050", 5, event_result="FAIL"),
            make_line("050", 5),
            make_line("050", 5, ledger_code=2),
        ],
        ["EVENT", "EVENT", "P"],
    ),
    "transfer refused": (
        "A4",
        [
            make_line("050", 5, transfer_error="down"),
            make_line("050", 5, ledger_code=2),
        ],
        ["TRANSFER", "TRANSFER"],
    ),
    "packet refused": (
        "A4",
        [
            make_line("050", 5, packets=make_packets("F00")),
            make_line("050", 5, packets=make_packets("F06")),
            make_line("050", 5, packets=make_packets("F00", template_id=1)),
        ],
        ["TXN029", "P", "P"],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = [
        {
            **row,
            "file_name": name,
            "document_number": f"SUSP{n}",
            "batch_number": row["batch_number"].replace("A4", feeder),
        }
        for n, (name, (feeder, input_rows, _)) in enumerate(EXAMPLES.items())
        for row in input_rows
    ]
    result_df = posting.post_interface_batches(
        spark, write_tables(tmp_path_factory.mktemp("examples"), ledger_lines=rows)
    )
    return collect_sorted(
        result_df, "line_id", "file_name", "coalesce(error_codes, record_status)"
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_posting_rule_example(results, name):
    assert [
        result for _, file_name, result in results if file_name == name
    ] == EXAMPLES[name][2]


def test_standalone_balance_check_includes_all_stored_lines(spark, tables):
    folder = tables(
        ledger_lines=[posted("050", 100), make_line("181", 60), make_line("181", 60)]
    )
    assert collect_sorted(balances.check_obligation_balance(spark, folder)) == [
        (2, 100, 120, "TXN015"),
        (3, 100, 120, "TXN015"),
    ]


def test_file_validation_returns_expected_error_codes(spark, tables):
    details = [make_detail("050", "100.00"), make_detail("050", 40, reverse_code="2")]
    records_by_file = {
        "accepted": [make_header(), *details, "9 ignored", make_trailer(2, 140)],
        "BAT001 count": [make_header(), *details, make_trailer(3, 140)],
        "BAT001 two headers": [make_header(), make_header(), *details],
        "BAT002 reversals add up too": [make_header(), *details, make_trailer(2, 60)],
        "BAT003": make_billing_file(*details, feeder="B7"),
        "BAT004": [make_header(), *details, make_trailer(2, 140, feeder="B7")],
        "BAT005": [*details, make_trailer(2, 140)],
        "BAT006": [make_header(), *details],
        "BAT009": [*make_billing_file(*details), make_trailer(2, 140)],
        "BAT010": [make_header(), make_trailer(2, 140)],
        "BAT011": [make_header(), *details, make_trailer("two", 140)],
        "BAT012": make_billing_file(make_detail("050", "-1")),
        "BAT013": [make_header(), *details, make_trailer(2, "")],
        "BAT015": make_billing_file(
            make_detail("050", 1, expenditure_item_date="01001900")
        ),
    }
    folder = tables(
        inbound_records=[
            {**row, "expected_batch": "A4"}
            for row in make_inbound_records(records_by_file)
        ]
    )
    status_by_file = dict(
        collect_sorted(
            files.validate_files(spark, folder),
            "file_name",
            "coalesce(error_code, 'accepted')",
        )
    )
    assert status_by_file == {name: name.split()[0] for name in records_by_file}


def test_royalty_reversal_uses_original_fiscal_year(spark, tables):
    details = [
        make_detail("050", 1, can="ROYAL", reverse_code=code, orig_fy=digit)
        for code, digit in ("27", "17", "2x")
    ]
    folder = tables(
        projects=[make_project("ROYAL", "40000120172ABC")],
        inbound_records=make_inbound_records({"f": details}),
    )
    assert collect_sorted(files.assign_fiscal_years(spark, folder)) == [
        (1, True, 2017, 2025),
        (2, True, 2025, 2025),
        (3, True, None, 2025),
    ]


@pytest.mark.parametrize(
    ("today", "posting_date"),
    [(date(2025, 1, 20), date(2025, 2, 1)), (date(2025, 3, 5), date(2025, 3, 5))],
)
def test_late_batch_rolls_forward_to_next_open_period(
    spark, tables, today, posting_date
):
    calendar = [period(2025, 1, "C"), period(2025, 2, "O"), period(2025, 3, "O")]
    data = Snapshot(
        spark,
        tables(
            lookups=calendar,
            ledger_lines=[make_line("050", 1, accounting_date=date(2025, 1, 15))],
        ),
    )
    batches_df = derivation.assign_posting_period(
        data.interface, MasterData(data.table("lookups"), data.table("projects"), today)
    )
    assert collect_sorted(batches_df, "period_name", "posting_date") == [
        ("2025-02", posting_date)
    ]


def test_major_class_and_feeder_take_precedence_over_full_class_and_match_field(
    spark, tables
):
    rules = [
        make_lookup("TCODE_RULE", "R", "BY_IER", "050", "DIRECT", CLASS_A, "E"),
        make_lookup(
            "TCODE_RULE", "R", "BY_FEEDER", "050", "DIRECT", CLASS_A[:2], None, "A4"
        ),
    ]
    input_rows = [
        make_line("050", 1, ier="E"),
        make_line("050", 1, ier="E", batch_number="B7"),
        make_line("050", 1, batch_number="B7"),
        make_line("181", 1),
    ]
    mapped_df = lines.map_transaction_codes(
        spark, tables(lookups=LOOKUPS + rules, ledger_lines=input_rows)
    )
    assert collect_sorted(mapped_df, "line_id", "new_tcode", "rule_rank") == [
        (1, "BY_FEEDER", 4),
        (2, "BY_IER", 5),
        (3, "K100", 12),
        (4, None, None),
    ]


def test_return_codes(spark, tables):
    input_rows = [
        posted("050", 1, file_name=run, record_status=status)
        for run in ("PP", "PE", "EE", "PR")
        for status in run
    ]
    summary_df = posting.summarize_runs(spark, tables(ledger_lines=input_rows))
    assert dict(collect_sorted(summary_df, "file_name", "return_code")) == {
        "PP": 0,
        "PE": 1,
        "EE": 2,
        "PR": 2,
    }
