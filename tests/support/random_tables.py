"""Random test tables sampled from low-cardinality value pools, so that keys collide and every rule is exercised.

All data is synthetic, including the deliberately corrupted records and the bank details.
"""

from datetime import date, datetime
from decimal import Decimal
from itertools import count
from random import Random

from tests.support import tables as t

BLANKS = (None, "", "  ")
TCODES = (
    "050",
    "050",
    "181",
    "181",
    "191",
    "132",
    "220",
    "221",
    "232",
    "241",
    "241",
    "310",
)
FEEDERS = ("A4", "Q1", "Q2", "QR", "CD", "CD", "3Z")
DAYS = (
    date(2024, 9, 30),
    date(2024, 10, 1),
    date(2025, 2, 11),
    date(2025, 3, 13),
    date(2025, 3, 14),
    date(2025, 3, 15),
)
TIMESTAMPS = tuple(
    datetime(day.year, day.month, day.day, hour) for day in DAYS for hour in (0, 23)
)
MAX_AMOUNT = Decimal("9999999999999999.99")
MESSAGES = (
    "Sweep: Purchase order not yet created",
    "PO 7\nis not yet created",
    "PO 7 is not yet approved",
    "po 7 is not yet approved",
    "Request 9 awaits sign-off; PO 1 is not yet approved",
    "Request 9 awaits sign-off",
    "Error: Request 9 awaits sign-off",
    "path c:\\x_y (1.5) ${a}",
    "path c:\\x\U0001f600y (1.5) ${a}",
    "path c:\\xy (105) ${a}",
    "it's odd",
    "it's odd\n",
    "",
    None,
)


class RandomValueGenerator(Random):
    def __init__(self, seed, oddness):
        super().__init__(seed)
        self.oddness = oddness
        self.next_id = count(1).__next__

    def of(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < self.oddness else default

    def some(self, factory, max_size=3):
        return self.mostly([factory() for _ in range(self.randint(0, max_size))], None)

    def money(self):
        return self.mostly(
            Decimal(self.of(10, 10, 20, 30, 50)),
            None,
            Decimal(0),
            Decimal("-12.50"),
            Decimal("0.01"),
            MAX_AMOUNT,
        )

    def flag(self):
        return self.of("Y", "N", "N", "y", None)

    def validity(self):
        return {
            "enabled_flag": self.mostly(self.of("Y", "Y", None), "N", "y"),
            "start_date": self.mostly(None, *DAYS),
            "end_date": self.mostly(None, *DAYS),
        }


def _generate_ledger_line(rng, documents, **columns):
    make_packet = lambda: {
        "result_code": rng.of("F00", "F06", "P00", "f01", None),
        "template_id": rng.of(None, None, 4),
        "actual_flag": rng.of("A", "A", "E", None),
        "entered_dr": rng.of(Decimal(5), Decimal(0), None),
    }
    year = rng.of(2024, 2025, 2025)
    return t.make_line(
        rng.mostly(rng.choice(TCODES), *BLANKS, "50", "133", "139"),
        rng.money(),
        reverse_code=rng.mostly(rng.of("1", "1", "1", "2"), *BLANKS, "3"),
        document_ref=rng.mostly("410", *BLANKS, " 410"),
        document_number=rng.mostly(rng.choice(documents), *BLANKS, "susp0", "SUSP0 "),
        can=rng.mostly(t.CAN, t.OTHER_CAN, *BLANKS, "C1", "C2", "C3", "C4", "UNKNOWN"),
        can_fy=rng.mostly(year, None, 2026, 25),
        task_number=rng.mostly(f"{year}-01", *BLANKS, "202", "2017-01"),
        object_class=rng.mostly(
            rng.of(t.CLASS_A, t.CLASS_A, t.CLASS_B), *BLANKS, "61", "69001"
        ),
        accounting_date=rng.mostly(date(2025, 3, 3), None, *DAYS),
        expenditure_item_date=rng.mostly(
            rng.of(date(2025, 3, 1), date(2024, 9, 30)), None, date(1900, 1, 1), *DAYS
        ),
        created_at=rng.choice(TIMESTAMPS),
        request_id=rng.of(1, 2),
        ledger_code=rng.mostly(1, 2),
        schedule_number=rng.of(None, "S1", "S2", "S3"),
        suspense_code=rng.of(None, "C", "C", "c"),
        ier=rng.of("E", "I", None),
        gl_code=rng.mostly(rng.of("7101", "7320"), None, "", "7.1"),
        primary_ein=rng.of("E1", "E2", "e1", "", None),
        error_codes=rng.mostly(
            [],
            rng.some(
                lambda: rng.of("TXN015", "TXN016", "TXN018", "BAT002", "&DOCUMENT")
            ),
        ),
        funds_verdict=rng.mostly("PASS", "FAIL", "pass", None),
        event_result=rng.mostly("SUCCESS", "FAIL", None),
        transfer_error=rng.mostly(None, None, None, None, "down"),
        packets=rng.some(make_packet, 2),
        **columns,
    )


def _generate_ledger(rng, documents, batches, batch_lines):
    lines = [
        _generate_ledger_line(
            rng,
            documents,
            tier="ARCHIVE",
            file_name=rng.of("h1", "h2"),
            batch_number=feeder,
            record_status=rng.of(*"PPPPERN"),
        )
        for feeder in FEEDERS
        for _ in range(2 * len(documents))
    ]
    lines += [
        t.posted(
            tcode,
            rng.of(40, 100, 400),
            batch_number=feeder,
            document_number=number,
            can_fy=rng.of(2024, 2025, 2025),
        )
        for number in documents
        for feeder in FEEDERS
        for tcode in ("050", "132")
    ]
    for n in range(batches):
        feeder, statuses = rng.choice(FEEDERS), rng.of(
            "N", "N", "NNNV", "NNNNNVVPERU", "VVP", "PPEU", "EEUR"
        )
        batch = [
            _generate_ledger_line(
                rng,
                documents,
                file_name=f"f{n // 2}",
                batch_number=feeder,
                record_status=rng.choice(statuses),
            )
            for _ in range(rng.randint(1, batch_lines))
        ]
        for line in batch:
            if line["record_status"] in "ER":
                line["error_codes"] = rng.some(
                    lambda: rng.of("TXN015", "TXN016", "TXN018", "BAT002", "&DOCUMENT")
                )
        batch[0]["accounting_date"] = rng.of(*[date(2025, 3, 3)] * 9, date(2025, 4, 2))
        lines += batch
    rng.shuffle(lines)
    return [{"line_id": 3000 * n, **line} for n, line in enumerate(lines)]


def _generate_detail(rng, documents):
    record = t.make_detail(
        rng.mostly(rng.choice(TCODES), "", "50"),
        rng.mostly(
            rng.of("10", "10.00", "20", "000000000030.0", "50"),
            "",
            "-12.5",
            "1,0",
            "1O",
            "+5",
        ),
        accounting_date=rng.mostly(
            "030325", "", "023025", "03032025", "022924", "0303 5"
        ),
        reverse_code=rng.mostly(rng.of("1", "1", "1", "2"), "", "3"),
        document_ref=rng.mostly("410", "", "é1"),
        document_number=rng.mostly(rng.choice(documents), "", "susp0"),
        can=rng.mostly(t.CAN, t.OTHER_CAN, "", "C1", "C2", "C3", "C4"),
        object_class=rng.mostly(rng.of(t.CLASS_A, t.CLASS_A, t.CLASS_B), "", "69001"),
        task_number=rng.mostly(
            rng.of("2024-01", "2025-01", "2025-01"), "", "202", "2017-01", "٢٠٢٥-01"
        ),
        expenditure_item_date=rng.mostly(
            rng.of("030125", "093024"), "", "13x", "010199"
        ),
        schedule_number=rng.of("", "S1", "S4", "S5", "S6", "S7"),
        suspense_code=rng.of("", "C", "C"),
        orig_fy=rng.of("", "7", "x"),
    )
    return rng.mostly(record, record[:100], record + "overlong")


def _generate_deposit(rng):
    tax_id = rng.of("001", "002", "003", "")
    pay_date = rng.of("030125", "022825", "022925", "", "1")
    record = t.make_deposit(
        tax_id, pay_date, rng.of("01", "02", ""), rng.of("ZOË", "ÅSA")
    )
    return record[: rng.mostly(1349, 0, 30, 1333)]


def _generate_inbound_records(rng, documents, files, file_lines):
    billing, payroll, bank = {}, {}, {}
    for n in range(files):
        feeder, file_documents = rng.choice(FEEDERS), rng.of(
            documents, documents, [f"OWN{n}"]
        )
        records = t.make_billing_file(
            *(
                _generate_detail(rng, file_documents)
                for _ in range(rng.randint(1, file_lines))
            ),
            feeder=feeder,
        )
        header, *details, trailer = records
        invalid_files = (
            details,
            ["", *details],
            [*details, trailer],
            [header, *details],
            [header, header, *details],
            [header, trailer],
            [trailer, *details, header],
            [*records, trailer],
            [*records, "", "9 unknown"],
            [header, *details, details[0], trailer],
            [t.make_header(""), *details, trailer],
            [header, *details, t.make_trailer("x", 5, feeder)],
            [header, *details, t.make_trailer(len(details), "9" * 17, feeder)],
            [header, *details, t.make_trailer(len(details), "", feeder)],
            t.make_billing_file(
                *details,
                t.make_detail("050", 5, expenditure_item_date="01001900"),
                feeder=feeder,
            ),
            t.make_billing_file(
                *details,
                t.make_detail("050", 5, accounting_date="040225"),
                feeder=feeder,
            ),
            t.make_billing_file(
                t.make_detail("050", 5, accounting_date="bad"), feeder=feeder
            ),
            *billing.values(),
        )
        name = rng.mostly(
            f"bill_{rng.randrange(99)}_{n}.txt", f"Bill é+{n} %41.txt", f"_{n}.gz"
        )
        billing[name] = (
            rng.choice(invalid_files) if rng.random() < 3 * rng.oddness else records
        )
        record_pool = (
            header,
            trailer,
            t.make_trailer(1, 10),
            "0VPAY05R03082025FILE0161000042",
            "",
            " 2",
            "2",
            "\ufeff2",
            *details,
        )
        payroll[f"pay_{n}.txt"] = rng.of(
            records,
            records[::-1],
            [rng.choice(record_pool) for _ in range(6)],
            *payroll.values(),
        )
        bank[f"bank_{n}.txt"] = [
            _generate_deposit(rng) for _ in range(rng.randint(1, 5))
        ]
    rows = [
        *t.make_inbound_records(billing),
        *t.make_inbound_records(payroll, "PAYROLL"),
        *t.make_inbound_records(bank, "BANK"),
    ]
    received_at_by_file = {
        name: rng.choice(TIMESTAMPS[4:]) for name in (*billing, *payroll, *bank)
    }
    return [
        {
            **row,
            "record_id": 20_000 * n,
            "received_at": rng.mostly(
                received_at_by_file[row["file_name"]], TIMESTAMPS[0]
            ),
            "expected_batch": rng.mostly(None, None, "A4"),
        }
        for n, row in enumerate(rows)
    ]


def _generate_master_data(rng):
    funds = (
        "40000120240ABC",
        "40000120251ABC",
        "40000120172ABC",
        "08056620240XYZ",
        "08056620251XYZ",
        "4000012024xABC",
        "400001",
    )
    random_lookup = lambda *args, **columns: t.make_lookup(
        *args, **{**rng.validity(), **columns}
    )
    make_task = lambda: {
        "task_number": rng.of("2024-01", "2025-01", "2017-01", None),
        "start_date": rng.of(None, *DAYS),
        "end_date": rng.of(None, *DAYS),
    }
    projects = [
        {
            **t.make_project(
                rng.of("C1", "C2", "C3", "  "),
                rng.choice(funds),
                tasks=rng.some(make_task, 4),
                **rng.validity(),
            ),
            "project_status": rng.of("APPROVED", "APPROVED", "CLOSED", "PENDING"),
            "template_flag": rng.mostly("N", "Y", None),
            **rng.of(
                {}, {}, {}, {"account_string": None}, {"account_string": "A..C.D"}
            ),
        }
        for _ in range(7)
    ]
    lookup_factories = (
        lambda: random_lookup(
            "TCODE",
            rng.of("139", "50", "190"),
            rng.flag(),
            attribute5=rng.of("139", None),
        ),
        lambda: random_lookup(
            "BATCH",
            rng.choice(FEEDERS),
            None,
            rng.of("SERVICE", "CASH", None),
            rng.of("EV", None),
            meaning="feeder",
        ),
        lambda: random_lookup(
            "FUND",
            rng.choice(funds),
            None,
            rng.of("DIRECT", "GIFT", None),
            end_date=rng.of(None, date(2025, 9, 29), date(2025, 9, 30)),
        ),
        lambda: random_lookup("EXPENDITURE_TYPE", rng.of("69001 a", "69001 b", "61")),
        lambda: random_lookup(
            "PERIOD",
            "odd",
            rng.of("2026", "25", None),
            "C",
            rng.flag(),
            start_date=rng.of(None, *DAYS),
            end_date=rng.of(None, *DAYS),
        ),
        lambda: random_lookup(
            "MESSAGE",
            rng.of("TXN016", "BAT005", "BAT001"),
            rng.of("File", "Line", "line", None),
            description=rng.of(None, "&FILE_NAME&X &BATCH_NUMBER $1\\"),
        ),
        lambda: random_lookup(
            "ORG",
            rng.of("ORG1", "D", ""),
            description=rng.of("Institute", "Center", None),
        ),
        lambda: random_lookup(
            "CARD",
            rng.of("CARD-1", "CARD-3"),
            rng.of("PRG1", None),
            meaning=rng.of("Holder One", None),
        ),
        lambda: random_lookup(
            "AWARD_TYPE",
            rng.of("221", "222", "224", "225"),
            meaning=rng.mostly("Award", None),
        ),
        lambda: random_lookup(
            "LOCAL_USER",
            rng.of("u1", "u2"),
            rng.of("u@example.org", None),
            "42",
            meaning=rng.of("Local", None),
        ),
    )
    account = (
        t.make_project(t.CAN, "40000120250ABC")["account_string"]
        .replace("YYYY", "2025")
        .replace("OC.GL", f"{t.CLASS_A}.7101")
    )
    lookups = [
        *(
            t.make_lookup(
                "AWARD_USER",
                f"u{n}",
                rng.of("A", "XA", "a", None),
                meaning=rng.mostly("User", None),
            )
            for n in range(4)
        ),
        *t.LOOKUPS,
        *(factory() for factory in lookup_factories for _ in range(8)),
        *(
            random_lookup(
                "TCODE_RULE",
                "R",
                rng.mostly(f"K{n}", None),
                rng.of("050", "181"),
                rng.mostly("DIRECT", None),
                rng.of(t.CLASS_A, "61", "62", "6", None),
                rng.of("E", "I", None),
                rng.of("CD", "Q1", None),
            )
            for n in range(40)
        ),
        *(
            random_lookup(
                "POLICY",
                rng.of("TXN015", "TXN016"),
                rng.of("SCHEDULER", "CLERK", None, None),
                rng.of(*FEEDERS, "DT", "DT"),
                rng.flag(),
                rng.flag(),
                rng.flag(),
            )
            for _ in range(30)
        ),
        t.make_lookup("BUDGET_LEVEL", "7101", "Allotment"),
        *(
            random_lookup("BUDGET_LEVEL", "7320", rng.of("Allotment", None))
            for _ in range(3)
        ),
        t.make_lookup(
            "BUDGET_SPREAD", "40000120250ABC", "Allotment", "a.b.c..e", "NNYNNNnNYYN"
        ),
        t.make_lookup(
            "BUDGET_SPREAD", "40000120240ABC", "Allotment", None, rng.of("N" * 14, None)
        ),
        *(
            t.make_lookup("COMBINATION", code, lookup_id=900 + n)
            for n, code in enumerate((account, account, "A.B.C.", "A"))
        ),
        t.make_lookup("CARD_LABEL", "path c:\\x_y (1.5) ${a}", meaning="Path"),
        t.make_lookup("CARD_LABEL", "%'s odd", meaning=None),
        t.make_lookup(
            "CARD_LABEL",
            "%not yet approved%",
            meaning="Order unapproved",
            enabled_flag="N",
        ),
        t.make_lookup("CARD_WAIVER", "%PO%is not yet created"),
    ]
    return {
        "lookups": lookups,
        "projects": [*t.PROJECTS, t.make_project("C4", "40000120172ABC"), *projects],
    }


def _generate_card_tables(rng):
    random_req_num = lambda: rng.of(
        "RQ1", "RQ10", "RQ1-A", "RQ2", "RQ2-A", "RQ%", "RQ3", "RQ4", "R", "", None
    )
    random_coding = lambda: {
        "project_number": rng.of("P1", "P1", "P1", None),
        "task_number": rng.mostly("T1", None),
        "expenditure_item_date": rng.mostly(None, DAYS[0]),
    }
    random_quantity = lambda: rng.of(Decimal(10), Decimal("10.00001"), Decimal(9), None)
    orders = []
    for n in range(30):
        shipments = rng.some(
            lambda: {
                "line_location_id": rng.next_id(),
                "closed_code": rng.of("FINALLY CLOSED", "FINALLY CLOSED", "OPEN", None),
                "quantity": random_quantity(),
                "quantity_billed": random_quantity(),
            }
        )
        location_ids = [
            shipment["line_location_id"] for shipment in shipments or ()
        ] or [None]
        orders.append(
            {
                "po_number": rng.of(f"PO{n}", f"PO{n}", "PO1", "2632015", "1234567ZX1"),
                "po_status": rng.of("APPROVED", "APPROVED", "OPEN", None),
                "account_num": rng.of("CARD-1", "CARD-2", "NONE", None, None),
                "req_num": random_req_num(),
                "req_created": rng.mostly(rng.choice(TIMESTAMPS[:3]), None),
                "shipments": shipments,
                "distributions": rng.some(
                    lambda: {
                        "po_distribution_id": rng.next_id(),
                        "line_location_id": rng.choice(location_ids),
                        **random_coding(),
                    }
                ),
            }
        )
    invoices = []
    for n in range(150):
        order = rng.choice(
            [order for order in orders if order["shipments"] and order["distributions"]]
        )
        po_distributions = [
            *order["distributions"] * 4,
            {"po_distribution_id": None, "line_location_id": None},
        ]

        def make_distribution():
            dist_id = rng.next_id()
            numeric_fields = (
                "quantity_invoiced",
                "pa_quantity",
                "quantity_variance",
                "base_quantity_variance",
                "unit_price",
            )
            return {
                "dist_id": dist_id,
                "line_number": rng.of(1, 2, 7, None),
                "amount": rng.money(),
                "po_distribution_id": rng.choice(po_distributions)[
                    "po_distribution_id"
                ],
                "reversal_flag": rng.flag(),
                "parent_reversal_id": rng.of(None, None, None, dist_id - 1, dist_id),
                **{name: random_quantity() for name in numeric_fields},
            }

        make_hold = lambda: {
            "hold_code": rng.of(
                "FINAL MATCHING", "FINAL MATCHING", "DIST VARIANCE", "QTY ORD", None
            ),
            "line_location_id": rng.choice(po_distributions)["line_location_id"],
            "release_code": rng.of(None, None, None, "OK"),
            "status_flag": rng.of(None, "R", "H"),
        }
        make_interface_line = lambda: {
            "invoice_line_id": rng.next_id(),
            "po_number": rng.of(None, "MISSING", *(f"PO{n}" for n in range(10))),
            "reject_codes": rng.some(lambda: rng.of("INVALID SHIPMENT TYPE", "OTHER")),
            **random_coding(),
        }
        invoices.append(
            {
                "tier": rng.of("BOOKED", "BOOKED", "INTERFACE"),
                "invoice_num": rng.mostly(f"INV{n // 3}", None, "INV1"),
                "invoice_source": rng.mostly(
                    rng.of("PCARD_FINAL", "PCARD_CREDIT"), "PCARD", "pcard_final", None
                ),
                "import_status": rng.of("REJECTED", "REJECTED", "PROCESSED", None),
                "invoice_amount": rng.money(),
                "amount_paid": rng.of(None, Decimal(0), Decimal(5)),
                "exclusive_payment_flag": rng.flag(),
                "dists": rng.some(make_distribution, 5),
                "holds": rng.some(make_hold, 6),
                "interface_lines": rng.some(make_interface_line),
            }
        )
    make_action = lambda: {
        "action_reason": rng.of(
            f"Set to Unmatched {rng.randrange(25)}",
            "Set to Unmatched",
            "set to unmatched",
            None,
        )
    }
    transactions = [
        {
            "transaction_type": rng.of("CREDIT", "CREDIT", "DEBIT", None),
            "program_code": rng.mostly("PRG1", "PRG2", None),
            "stmt_period": rng.mostly("2025-02", "2025-01", None),
            "account_num": rng.mostly(
                rng.of("CARD-1", "CARD-3"), "CARD-2", "NONE", None
            ),
            "amount": rng.money(),
            "req_num": random_req_num(),
            "po_num": rng.of("PO1", "PO2", None),
            "invoice_num": rng.mostly(f"INV{rng.randrange(55)}", None),
            "txn_status": rng.of("MATCHED", None),
            "paid_status": rng.of("N", "N", "N", "Y", None),
            "dispute_flag": rng.flag(),
            "dispute_reason": rng.of("damaged", None),
            "dispute_txn_id": rng.of(1, None),
            "clear_disp_cr_flag": rng.flag(),
            "auto_match_date": rng.of(TIMESTAMPS[0], None),
            "recon_lines": rng.some(lambda: {"line_number": 1}),
            "actions": rng.some(make_action),
        }
        for _ in range(80)
    ]
    changes = [
        {
            "transaction_id": rng.of(1, *[rng.randrange(90)] * 4),
            "record_status": rng.of("I", "I", "E", "P", None),
            "error_code": rng.of("X", None),
            "error_message": rng.choice(MESSAGES),
            "creation_date": rng.choice(TIMESTAMPS),
        }
        for _ in range(160)
    ]
    return {
        "purchase_orders": orders,
        "invoices": invoices,
        "card_transactions": transactions,
        "card_changes": changes + changes[:20],
    }


def _generate_report_tables(rng):
    random_timestamp = lambda: rng.of(None, *TIMESTAMPS)
    random_document_number = lambda: rng.of(
        "HHSN2632015",
        "HHSN12345678Z",
        "HHSNX1",
        " HHSN2632015",
        "75N123456789012 ",
        "75NX1",
        "HHSN",
        "PO1",
        "",
        None,
    )
    journals = [
        {
            "batch_id": rng.randrange(12),
            "ledger_code": rng.of(1, 1, 1, 2, -1),
            "posted_date": random_timestamp(),
            "journal_lines": rng.some(
                lambda: {"line_number": 1, "ledger_code": rng.of(1, 1, 2, -1, None)}, 4
            ),
        }
        for _ in range(30)
    ]
    grants = [
        {
            "record_id": rng.randrange(40),
            "origin": rng.of(
                "HISTORY",
                "HISTORY",
                "INTERFACE",
                "LEGACY_STAGING",
                "LEGACY_ARCHIVE",
                "OTHER",
            ),
            "record_status": rng.of("P", "P", "E", None),
            "grant_number": rng.of("G1", "G2", None),
            "fy": rng.of("2025", "0", "4", "5", "9", " 5", "x", None),
            "can": rng.of(t.CAN, "C1", "C2", "C3", None),
            "amount": rng.money(),
            "tcode": rng.of("040", "050", "059", "181", None),
            "increase_or_decrease": rng.of("1", "2", None),
            "journal_id": rng.mostly(rng.randrange(35), None),
            "combination_id": rng.of(1, 900, 902, 903, None),
            "batch_number": rng.of("85", "85", "86", None),
            "parm_date": rng.of(None, *DAYS),
            **{
                name: rng.of("x", None)
                for name in (
                    "appl_number",
                    "txn_source",
                    "error_code",
                    "error_message",
                    "icd",
                )
            },
            **{
                name: random_timestamp()
                for name in (
                    "accounting_date",
                    "creation_date",
                    "sent_date",
                    "ledger_date",
                )
            },
        }
        for _ in range(200)
    ]
    make_address = lambda: {
        "addrtype": rng.of("114", "114", "123", None),
        "addresscode": rng.of("S1", "S2", None),
    }
    awards = [
        {
            "dockey": dockey,
            "verkey": 2 * version,
            "docnum": random_document_number(),
            "ordernum": rng.of(None, random_document_number()),
            "awardtype": rng.of("221", "222", "224", "225", "225", None),
            "doctype": rng.mostly("500", "501", None),
            "award_status": rng.mostly("1" if version == 3 else "5", "1", "5", None),
            "parent_key": rng.mostly(rng.of(None, 0, -1), 7),
            "reason": rng.mostly(rng.of("J", "V"), "X", None),
            "vendor_code": rng.mostly(rng.of("V1", "V2"), None),
            "addresses": rng.some(make_address, 4),
            **{
                f"{role}_key": rng.of(1, 2, 3, 4, 9, None)
                for role in ("officer", "buyer", "owner")
            },
        }
        for dockey in range(120)
        for version in range(4)
    ]
    items = [
        {
            "item_id": n // 2,
            "org_code": 477 + n % 2,
            "item_number": f"I{n}",
            "item_status": rng.of(
                "Active",
                "Active",
                "INACTIVE",
                "Inactive",
                "DISCONT'D",
                "OBSOLETE",
                None,
            ),
            "uom": rng.of("EA", "EA", "BX", None),
            "last_update_date": rng.choice(TIMESTAMPS),
            "list_lines": rng.some(
                lambda: {
                    "product_attribute": rng.mostly("PRICING_ATTRIBUTE1", None),
                    "line_updated": random_timestamp(),
                    "attribute_updated": random_timestamp(),
                }
            ),
            "prices": rng.some(
                lambda: {
                    "uom": rng.of("EA", "BX", None),
                    "sale_price": rng.of(Decimal(1), Decimal(2), None),
                }
            ),
        }
        for n in range(80)
    ]
    return {
        "journals": journals,
        "grant_transactions": grants + grants[:10],
        "award_versions": awards,
        "stock_items": items,
    }


def generate_adversarial_tables(seed):
    """Generate all tables, with roughly one value in eight replaced by an edge case."""
    rng = RandomValueGenerator(seed, oddness=0.12)
    documents = [f"SUSP{n}" for n in range(8)]
    return {
        **_generate_master_data(rng),
        **_generate_card_tables(rng),
        **_generate_report_tables(rng),
        "ledger_lines": _generate_ledger(rng, documents, batches=50, batch_lines=25),
        "inbound_records": _generate_inbound_records(
            rng, documents, files=60, file_lines=5
        ),
    }


def contested(seed):
    """Generate mostly valid lines and files that share a few documents, so failures depend on processing order.

    The lookups are overridden so that suspense entries are also balance-checked and reversals also affect obligations.
    """
    rng = RandomValueGenerator(seed, oddness=0.01)
    documents = ["SUSP0", "SUSP1", "DOC2"]
    tcode_overrides = {
        "241": t.make_lookup(
            "TCODE", "241", "Y", attribute5=rng.of("132", "241"), attribute6="241"
        ),
        "220": t.make_lookup("TCODE", "220", "N", attribute6="050"),
        "310": t.make_lookup("TCODE", "310", "Y", attribute5=rng.of("050", None)),
    }
    return {
        "lookups": [tcode_overrides.get(row["lookup_code"], row) for row in t.LOOKUPS],
        "ledger_lines": _generate_ledger(rng, documents, batches=40, batch_lines=30),
        "inbound_records": _generate_inbound_records(
            rng, documents, files=150, file_lines=5
        ),
    }
