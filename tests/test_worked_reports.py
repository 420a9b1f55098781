"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

from ledgerloom.queries import balances, cards, files, invoices, lines, posting, reports
from ledgerloom.sources import layouts
from tests.support.tables import (
    RECEIVED_AT,
    CAN,
    CLASS_A,
    CLASS_B,
    LOOKUPS,
    make_billing_file,
    make_detail,
    make_header,
    make_inbound_records,
    make_line,
    make_lookup,
    posted,
    make_record,
    collect_sorted,
    make_trailer,
)

ACCOUNT = "40000120250ABC.2025.S3.ORG1..S6.S7.S8.S9.6110A.7101.S12..S14"


def make_failed_line(*codes, **columns):
    return make_line(
        "050", 10, **{"record_status": "E", "error_codes": list(codes), **columns}
    )


def test_reconciles_and_summarizes_five_grant_ledger_sources(spark, tables):
    def make_grant_row(origin, amount, **columns):
        defaults = {
            "grant_number": "G1",
            "fy": "2025",
            "can": CAN,
            "tcode": "050",
            "creation_date": RECEIVED_AT,
        }
        return {
            **defaults,
            "origin": origin,
            "amount": Decimal(amount),
            "error_code": "STALE",
            **columns,
        }

    legacy = {
        "batch_number": "85",
        "icd": "OWN",
        "tcode": "040",
        "parm_date": date(2024, 10, 1),
    }
    data_dir = tables(
        lookups=[
            make_lookup("ORG", "ORG1", description="Institute"),
            make_lookup("COMBINATION", "a..c.ORG9.e"),
        ],
        journals=[{"posted_date": datetime(2025, 2, 3, 17)}, {}],
        grant_transactions=[
            make_grant_row("HISTORY", 100, record_status="P", journal_id=1),
            make_grant_row(
                "HISTORY",
                30,
                record_status="P",
                journal_id=2,
                increase_or_decrease="2",
                grant_number="G2",
            ),
            make_grant_row("HISTORY", 0, record_status="P", journal_id=1, tcode="040"),
            make_grant_row(
                "INTERFACE", 5, record_status="E", combination_id=2, tcode="181"
            ),
            make_grant_row(
                "LEGACY_STAGING",
                7,
                fy="9",
                ledger_date=datetime(2025, 1, 2, 9),
                **legacy,
            ),
            make_grant_row("LEGACY_ARCHIVE", 8, fy="0", **legacy),
            make_grant_row("LEGACY_ARCHIVE", 1, batch_number="86"),
            make_grant_row("HISTORY", 1, record_status="E"),
        ],
    )
    select_exprs = (
        "record_id",
        "fiscal_year",
        "icd",
        "doc_type",
        "doc_status",
        "post_date",
        "hour(input_date)",
        "error_code",
    )
    assert collect_sorted(reports.reconcile_grants(spark, data_dir), *select_exprs) == [
        (1, "2025", "Institute", "Obligation", "Posted", date(2025, 2, 3), 0, None),
        (2, "2025", "Institute", "Obligation", "Unposted", None, 0, None),
        (3, "2025", "Institute", "Commitment", "Unposted", None, 0, None),
        (4, "2025", "ORG9", None, "Error", None, 0, "STALE"),
        (5, "2029", "OWN", "Obligation", "Posted", date(2025, 1, 2), 6, None),
        (6, "2020", "OWN", "Obligation", "Unposted", None, 6, None),
    ]
    assert collect_sorted(reports.summarize_grants(spark, data_dir)) == [
        ("2020", "OWN", "Obligation", 1, 1, 0, 8, 0),
        ("2025", "Institute", "Commitment", 1, 1, 0, 0, 0),
        ("2025", "Institute", "Obligation", 2, 2, 100, -30, 0),
        ("2025", "ORG9", None, 1, 1, 0, 0, 5),
        ("2029", "OWN", "Obligation", 1, 1, 7, 0, 0),
    ]


def test_derives_award_order_number_for_all_seven_rules(spark, tables):
    cases = [
        ("225", 1, "HHSNabcdefghijk", "HHSN123", "abcdefgijk123"),
        ("225", 1, "75Nabcdefghijk", "75N456", "abcdefijk456"),
        ("225", 1, "HHSNabcdefghijk", "75N456", "abcfgjk456"),
        ("225", 1, " HHSNabcdefghijk", "HHSN123", None),
        ("222", None, "AWARD", "HHSN789 ", "789"),
        ("224", None, "HHSN001", "ORDER", "001"),
        ("221", None, "HHSN001", "ORDER", "HHSN001"),
    ]
    column_names = ("awardtype", "parent_key", "docnum", "ordernum")
    versions = [{"verkey": 1, **dict(zip(column_names, case))} for case in cases]
    data_dir = tables(
        award_versions=versions, purchase_orders=[{"po_number": "HHSN001"}] * 2
    )
    unmatched = [
        (dockey, 1, case[-1], None) for dockey, case in enumerate(cases[:-1], 1)
    ]
    matched = [(7, 1, "HHSN001", 1), (7, 1, "HHSN001", 2)]
    assert (
        collect_sorted(reports.match_awards_to_orders(spark, data_dir))
        == unmatched + matched
    )


def test_vendor_change_pairs_current_version_with_latest_released(spark, tables):
    def make_version_row(dockey, verkey, status, vendor, **columns):
        addresses = [
            {"addrtype": "114", "addresscode": f"{vendor} site"},
            {"addrtype": "123", "addresscode": "other"},
        ]
        defaults = {
            "docnum": "AWARD",
            "ordernum": "PO1",
            "awardtype": "222",
            "doctype": "500",
            "addresses": addresses,
        }
        version_fields = {
            "dockey": dockey,
            "verkey": verkey,
            "award_status": status,
            "vendor_code": vendor,
        }
        return {
            **defaults,
            **version_fields,
            "reason": "V",
            "officer_key": 1,
            "buyer_key": 2,
            **columns,
        }

    data_dir = tables(
        lookups=[
            make_lookup("AWARD_USER", "officer", "RA", meaning="Officer Afar"),
            make_lookup("AWARD_USER", "buyer", "R", meaning="Buyer Afar"),
            make_lookup(
                "LOCAL_USER",
                "officer",
                "officer@example.com",
                "17",
                meaning="Officer Here",
            ),
            make_lookup("AWARD_TYPE", "222", meaning="Order"),
        ],
        purchase_orders=[{"po_number": "PO1"}],
        award_versions=[
            *(
                make_version_row(1, *args)
                for args in [(1, "5", "first"), (2, "5", "old"), (5, "1", "new")]
            ),
            *(
                make_version_row(2, *args, reason="X")
                for args in [(1, "5", "old"), (2, "1", "new")]
            ),
            *(
                make_version_row(3, *args, officer_key=2)
                for args in [(1, "5", "old"), (2, "1", "new")]
            ),
        ],
    )
    expected_award = (
        1,
        5,
        "AWARD",
        "PO1",
        None,
        None,
        "V",
        "222",
        "External Order",
        1,
        "PO1",
    )
    expected_contacts = (
        "Officer Here",
        "officer@example.com",
        "17",
        "Buyer Afar",
        None,
        None,
        None,
        None,
        None,
    )
    assert collect_sorted(reports.list_vendor_changes(spark, data_dir)) == [
        (*expected_award, "new", "new site", "old", "old site", *expected_contacts)
    ]


def test_policy_falls_back_from_role_to_feeder_to_default_and_is_enforced(
    spark, tables
):
    data_dir = tables(
        lookups=[
            make_lookup("POLICY", "X", None, "DT", "N", "N", "Y"),
            make_lookup("POLICY", "X", None, "A4", "N", "Y", "Y"),
            make_lookup("POLICY", "X", "SCHEDULER", "A4", "Y", "N", "N"),
            make_lookup("POLICY", "X", None, "B5", "N", "Y", "Y"),
            make_lookup(
                "POLICY", "X", "SCHEDULER", "B5", "Y", "Y", "Y", enabled_flag=None
            ),
        ],
        ledger_lines=[
            *(
                make_failed_line("X", batch_number=feeder, file_name=feeder)
                for feeder in ("A4", "B5", "C6")
            ),
            make_failed_line("UNKNOWN", file_name="C6", batch_number="C6", can_fy=2024),
            make_line(
                "050",
                1,
                file_name="A4",
                batch_number="Q1",
                record_status="P",
                document_number="OTHER",
            ),
            make_line("050", 1, file_name="A4", request_id=2, record_status="U"),
        ],
    )
    assert collect_sorted(posting.resolve_error_policy(spark, data_dir)) == [
        (1, True, False, False),
        (2, False, True, True),
        (3, False, False, True),
        (4, False, False, False),
    ]
    assert collect_sorted(posting.enforce_error_policy(spark, data_dir)) == [
        (1, "A4", "A4", 1, "REQUEST", "E", "R", True),
        (3, "C6", "C6", 1, "DOCUMENT", "E", "R", False),
        (5, "A4", "Q1", 1, "REQUEST", "P", "P", True),
    ]


def test_resolves_lookups_accounts_and_budget_levels(spark, tables):
    budget_segments = ".".join(f"B{number}" for number in range(1, 15))
    data_dir = tables(
        lookups=[
            make_lookup("COMBINATION", ACCOUNT),
            make_lookup("BUDGET_LEVEL", "7101", "L1"),
            make_lookup(
                "BUDGET_SPREAD",
                "40000120250ABC",
                "L1",
                budget_segments,
                "NYNYYYYYYNNYYN",
            ),
            make_lookup("TCODE", "050", "N"),
            make_lookup("FUND", "UNTYPED"),
            *LOOKUPS,
        ],
        ledger_lines=[
            make_line("232", 1),
            make_line("050", 1, can_fy=2024, batch_number="ZZ"),
            make_line("181", 1, gl_code=None),
        ],
    )
    prior_year_account = ACCOUNT.replace("2025", "2024")
    assert collect_sorted(lines.enrich_from_lookup(spark, data_dir)) == [
        (1, True, "Y", "132", "241", True, "Test feeder", "SERVICE"),
        (2, False, None, None, None, False, None, None),
        (3, True, "Y", "050", None, True, "Test feeder", "SERVICE"),
    ]
    assert collect_sorted(lines.derive_accounts(spark, data_dir)) == [
        (1, ACCOUNT, 1, False),
        (2, prior_year_account, 0, True),
        (3, None, 0, True),
    ]
    assert collect_sorted(lines.apply_budget_segments(spark, data_dir)) == [
        (1, 1, "40000120250ABC.2025.B3.ORG1..S6.S7.S8.S9.B10.7101.S12..B14"),
        (2, 0, prior_year_account),
    ]
    assert collect_sorted(lines.list_fund_types(spark, data_dir)) == [
        ("40000120240ABC", "DIRECT"),
        ("40000120250ABC", "DIRECT"),
        ("UNTYPED", None),
    ]


def test_reports_suspense_status_and_feeder_errors(spark, tables):
    schedules = {"OPEN": (10, 4), "CLEARED": (10, 10), "OVERCLEARED": (1, 2)}
    deposits = [
        posted("241", amount, schedule_number=name)
        for name, (amount, _) in schedules.items()
    ]
    clearings = [
        make_line("220", amount, schedule_number=name, suspense_code="C")
        for name, (_, amount) in schedules.items()
    ]
    unmatched_clearing = make_line(
        "241", 3, schedule_number="NO_DEPOSIT", suspense_code="C"
    )
    failed_lines = [
        make_failed_line("A", "A", "B", schedule_number="OPEN"),
        make_failed_line("A", "TXN018", reverse_code="2"),
        make_failed_line("C"),
    ]
    data_dir = tables(
        ledger_lines=[*deposits, *clearings, unmatched_clearing, *failed_lines]
    )
    day, month = date(2025, 3, 3), date(2025, 3, 1)
    assert collect_sorted(balances.report_uncleared_suspense(spark, data_dir)) == [
        ("CLEARED", 1, 1, 10, 10, day, "CLEARED"),
        ("NO_DEPOSIT", 0, 1, 0, 3, None, "NO_DEPOSIT"),
        ("OPEN", 1, 1, 10, 4, day, "OPEN"),
        ("OVERCLEARED", 1, 1, 1, 2, day, "OVERCLEARED"),
    ]
    assert collect_sorted(posting.summarize_feeder_errors(spark, data_dir)) == [
        ("A4", month, "A", 2, 0, 0.2, 1),
        ("A4", month, "B", 1, 10, 0.1, 2),
        ("A4", month, "C", 1, 10, 0.1, 2),
    ]


def test_credit_settles_oldest_bills_first(spark, tables):
    bills = [(50, None), (30, date(2025, 3, 4)), (20, date(2025, 1, 1))]
    posted_bills = [posted("132", amount, accounting_date=day) for amount, day in bills]
    data_dir = tables(
        ledger_lines=[
            *posted_bills,
            posted("232", 25),
            posted("132", 5, reverse_code="2"),
            make_line("232", 99),
        ]
    )
    aging_df = balances.age_open_receivables(spark, data_dir)
    assert collect_sorted(
        aging_df, "line_id", "billed", "settled", "open_amount", "age_days"
    ) == [
        (1, 50, 0, 50, None),
        (2, 30, 10, 20, 10),
    ]


def test_trial_balance_includes_empty_periods_and_carries_forward_out_of_period_postings(
    spark, tables
):
    def make_journal_row(posted_date, *amounts):
        entries = [
            {"ledger_code": 1, "gl_code": "7101", "amount": amount and Decimal(amount)}
            for amount in amounts
        ]
        return {"ledger_code": -1, "posted_date": posted_date, "journal_lines": entries}

    journals = [
        make_journal_row(datetime(2024, 9, 30, 23), 10, -4, None),
        make_journal_row(datetime(2024, 12, 1), 1),
        make_journal_row(None, 99),
    ]
    select_exprs = (
        "ledger_code",
        "period_name",
        "opening",
        "debits",
        "credits",
        "closing",
        "line_count",
    )
    assert collect_sorted(
        balances.build_trial_balance(spark, tables(journals=journals)), *select_exprs
    ) == [
        (1, "2024-09", 0, 10, 4, 6, 3),
        (1, "2025-02", 7, 0, 0, 7, 0),
        (1, "2025-03", 7, 0, 0, 7, 0),
    ]


def test_reconciles_payroll_batches_and_validates_charges(spark, tables):
    def make_charge_record(amount, **fields):
        defaults = {"can": CAN, "can_fy": 2025, "object_class": CLASS_A}
        return make_record(
            "2", layouts.PAYROLL_DETAIL, amount=amount, **{**defaults, **fields}
        )

    batches = [
        [make_charge_record(1, can="NOWHERE", object_class="")],
        [
            make_header(),
            make_charge_record(5),
            make_charge_record(2, reverse_code=2),
            make_trailer(2, 7),
        ],
        [
            make_header("B5"),
            make_charge_record("x", object_class=CLASS_B),
            make_trailer(1, 3),
        ],
        [make_header(), make_trailer(1, 0)],
        [make_header(), make_trailer(0, 0), make_trailer(0, 0)],
        [make_header()],
    ]
    data_dir = tables(
        inbound_records=make_inbound_records({"pay.txt": sum(batches, [])}, "PAYROLL")
    )
    assert collect_sorted(
        files.reconcile_payroll_batches(spark, data_dir).drop("file_name")
    ) == [
        (0, None, 1, 1, None, None, "NO_HEADER"),
        (1, "A4", 2, 7, 2, 7, "OK"),
        (2, "B5", 1, 0, 1, 3, "AMOUNT"),
        (3, "A4", 0, 0, 1, 0, "COUNT"),
        (4, "A4", 0, 0, 0, 0, "EXTRA_TRAILER"),
        (5, "A4", 0, 0, None, None, "NO_TRAILER"),
    ]
    assert collect_sorted(files.validate_payroll_charges(spark, data_dir)) == [
        (CAN, "2025", CLASS_A, 2, 1, 3, None, None),
        (CAN, "2025", CLASS_B, 1, 1, 0, None, None),
        ("NOWHERE", "2025", None, 1, 1, 1, "TXN009", "TXN006"),
    ]


def test_identifies_resent_linked_and_purged_files(spark, tables):
    original_file = make_billing_file(
        make_detail("050", 1),
        make_detail("241", 2, document_number="DEP", schedule_number="S1"),
    )
    records_by_file = {
        "z.txt": original_file,
        "again.txt": original_file,
        "clears.txt": make_billing_file(
            make_detail(
                "220", 2, document_number="CLR", schedule_number="S1", suspense_code="C"
            )
        ),
        "alone.txt": make_billing_file(
            make_detail("050", 1, document_number="OTHER", schedule_number="S1")
        ),
        "cut.txt": ["unknown", *original_file[:-1]],
    }
    data_dir = tables(inbound_records=make_inbound_records(records_by_file))
    assert collect_sorted(files.find_resent_files(spark, data_dir)) == [
        ("BILLING", "again.txt", "z.txt", 4)
    ]
    assert collect_sorted(files.group_linked_files(spark, data_dir)) == [
        ("again.txt", "again.txt", 3, 5),
        ("alone.txt", "alone.txt", 1, 1),
        ("clears.txt", "again.txt", 3, 5),
        ("z.txt", "again.txt", 3, 5),
    ]
    assert collect_sorted(files.purge_staged_files(spark, data_dir)) == [
        ("again.txt", "RESENT", True, 2, 2, 0),
        ("alone.txt", None, False, 0, 0, 3),
        ("clears.txt", None, False, 0, 0, 3),
        ("cut.txt", "BAT006", True, 1, 2, 0),
        ("z.txt", None, False, 0, 0, 4),
    ]


def test_ages_card_exceptions_and_traces_purchase_status(spark, tables):
    def make_card_change_row(
        transaction_id, creation_date, message="Request awaits sign-off"
    ):
        return {
            "transaction_id": transaction_id,
            "record_status": "E",
            "error_message": message,
            "creation_date": creation_date,
        }

    def make_card_invoice_row(invoice_num, amount=10, **columns):
        return {
            "tier": "BOOKED",
            "invoice_source": "PCARD_FINAL",
            "invoice_num": invoice_num,
            "invoice_amount": amount,
            **columns,
        }

    statuses = ["AGREES", "DIFFERS", "IN_INTERFACE", "NO_INVOICE", "ON_HOLD"]
    data_dir = tables(
        card_transactions=[
            {
                "program_code": "PRG1",
                "account_num": "CARD-1",
                "amount": 10,
                "invoice_num": status,
            }
            for status in statuses
        ],
        card_changes=[
            make_card_change_row(1, datetime(2025, 2, 11, 23)),
            make_card_change_row(2, datetime(2025, 2, 12)),
            make_card_change_row(2, RECEIVED_AT, None),
        ],
        invoices=[
            make_card_invoice_row("AGREES", holds=[{"release_code": "RELEASED"}]),
            make_card_invoice_row("DIFFERS", 9),
            make_card_invoice_row("IN_INTERFACE", tier="INTERFACE"),
            make_card_invoice_row("NO_INVOICE", invoice_source="MANUAL"),
            make_card_invoice_row("NO_TRANSACTION"),
            make_card_invoice_row("ON_HOLD", holds=[{"hold_code": "QTY ORD"}]),
        ],
    )
    assert collect_sorted(cards.age_card_exceptions(spark, data_dir)) == [
        ("CARD-1", 2, 1, 1, 20, 31)
    ]
    assert collect_sorted(invoices.trace_card_purchases(spark, data_dir)) == [
        ("AGREES", 1, 10, 1, 10, 0, "AGREES"),
        ("DIFFERS", 1, 10, 1, 9, 0, "DIFFERS"),
        ("IN_INTERFACE", 1, 10, 0, 0, 0, "IN_INTERFACE"),
        ("NO_INVOICE", 1, 10, 0, 0, 0, "NO_INVOICE"),
        ("NO_TRANSACTION", 0, 0, 1, 10, 0, "NO_TRANSACTION"),
        ("ON_HOLD", 1, 10, 1, 10, 1, "ON_HOLD"),
    ]
