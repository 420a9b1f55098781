"""Reference posting model: processes each batch, document and line sequentially, recomputing balances from scratch."""

from collections import defaultdict
from copy import copy
from datetime import date
from operator import attrgetter
from types import SimpleNamespace

import pyarrow as pa

from ledgerloom.queries.files_sql import BILLING, STAGED_LINES
from ledgerloom.queries.lines_sql import LINE_ERRORS
from ledgerloom.queries.posting_sql import BACKFILLED_CODING, LINE_CODING
from ledgerloom.queries.shared_sql import LEDGER_CTES, MASTER_DATA_CTES
from tests.support.tables import connect_duckdb

TODAY = date(2025, 3, 14)
ACTIVE_STATUSES = ("N", "V", "P")
PAYMENT_TCODES = ("181", "191")
RECEIVABLE_TCODES = ("132", "133", "139")


def _group_by(lines, *key_fields):
    groups = defaultdict(list)
    for line in lines:
        groups[tuple(getattr(line, field) for field in key_fields)].append(line)
    return groups


def _group_by_document(batch, *extra_key_fields):
    return [
        lines
        for key, lines in _group_by(batch, "doc_key", *extra_key_fields).items()
        if None not in key
    ]


def _signed(line):
    return (line.amount or 0) * (-1 if line.reverse_code == "2" else 1)


def _mark_failed(lines, code, replacing=False):
    for line in lines:
        skip_duplicate = code in ("EVENT", "TRANSFER", "TXN029") and code in line.codes
        line.record_status, line.codes = "E", (
            [code] if replacing else line.codes + [code] * (not skip_duplicate)
        )


def _has_status(lines, *statuses):
    return any(line.record_status in statuses for line in lines)


def _make_reversal(trigger, match):
    coding = {
        field: getattr(match, field)
        for field in ("tcode", "can_fy", "can", "task_number", "object_class")
    }
    overrides = {
        "line_id": None,
        "reverse_code": "2",
        "codes": [],
        "trigger": trigger,
        "match": match,
    }
    return SimpleNamespace(
        **{
            **vars(trigger),
            **coding,
            **overrides,
            **dict.fromkeys(("event_result", "transfer_error", "packets")),
        }
    )


def _format_error_codes(line):
    return ",".join(line.codes) if line.codes else None


class LedgerModel:
    def __init__(self, data_dir):
        self.db = connect_duckdb(data_dir)
        self.events = {}
        self.run_no = 1
        self.stored = self._query(
            f"WITH {LEDGER_CTES} SELECT *, record_status AS old_status FROM lines ORDER BY line_id"
        )
        self.setups = {
            row.lookup_code: row
            for row in self._query(f"WITH {MASTER_DATA_CTES} FROM tcode_setups")
        }
        self.periods = self._query(
            f"WITH {MASTER_DATA_CTES} FROM periods WHERE start_date IS NOT NULL"
        )
        settings = _group_by(
            self._query(
                f"WITH {MASTER_DATA_CTES} FROM active_lookups WHERE lookup_type = 'SETUP'"
            ),
            "lookup_code",
        )
        self.is_set_up = self._query(
            "FROM lookups WHERE lookup_type = 'TCODE_RULE'"
        ) and all(
            [row.meaning is not None for row in settings[(name,)]] == [True]
            for name in ("INITIAL_ACCOUNT", "JOURNAL_SOURCE", "JOURNAL_CATEGORY")
        )

    def _query(self, sql):
        return [
            SimpleNamespace(**row)
            for row in self.db.sql(sql).to_arrow_table().to_pylist()
        ]

    def _master_data_errors(self, lines_sql):
        """Return master data error codes by line ID, validating every line as if it were new."""
        candidates_sql = f"SELECT * REPLACE ('INTERFACE' AS tier, 'N' AS record_status) FROM {lines_sql}"
        self.db.sql(f"CREATE OR REPLACE TABLE candidates AS {candidates_sql}")
        validated_rows = self.db.sql(
            f"WITH ledger_lines AS (FROM main.candidates) FROM ({LINE_ERRORS})"
        ).fetchall()
        return {
            line_id: codes.split(",") if codes else []
            for line_id, _, codes in validated_rows
        }

    def _balance_errors(self, line, document_lines):
        """Yield an error code for each violated balance rule, evaluating each lazily against the active lines."""
        feeder = line.batch_number
        tcode = line.tcode
        amount = line.amount
        is_reversal = line.reverse_code == "2"
        obligation_feeder, payment_feeder = (
            ("Q1", "Q2") if feeder in ("Q1", "Q2") else (feeder, feeder)
        )

        def get_active_lines(
            tcodes, target_feeder, fiscal_years=(line.can_fy,), same_class=True
        ):
            return [
                other
                for other in document_lines
                if other.tcode in tcodes
                and other.batch_number == target_feeder
                and other.record_status in ACTIVE_STATUSES
                and other.can == line.can
                and other.can_fy in fiscal_years
                and other.object_class is not None
                and (other.object_class == line.object_class) == same_class
            ]

        def get_balance(tcodes, target_feeder, excluded_line=None, same_class=True):
            return sum(
                _signed(other)
                for other in get_active_lines(
                    tcodes, target_feeder, same_class=same_class
                )
                if other is not excluded_line
            )

        setup = self.setups[tcode]
        if setup.attribute1 == "Y" and tcode in PAYMENT_TCODES and not is_reversal:
            matching_periods = [
                p
                for p in self.periods
                if p.end_date
                and p.start_date <= line.expenditure_item_date <= p.end_date
            ]
            expenditure_year = max(
                (p.fiscal_year for p in matching_periods if p.fiscal_year is not None),
                default=line.can_fy,
            )
            if feeder != "QR" and not get_active_lines(
                ["050"], obligation_feeder, (line.can_fy, expenditure_year)
            ):
                yield "TXN014"
            if get_balance(["050"], obligation_feeder) < get_balance(
                PAYMENT_TCODES, payment_feeder
            ):
                yield "TXN015"
        if setup.attribute1 == "Y" and not (tcode in PAYMENT_TCODES and is_reversal):
            paired_tcodes = [setup.attribute5] if setup.attribute5 is not None else []
            if get_balance(paired_tcodes, obligation_feeder, line) < get_balance(
                [tcode], feeder
            ):
                yield "TXN032"
        if (
            feeder == "CD"
            and tcode == "241"
            and line.document_number[:4].lower() == "susp"
        ):
            if (amount or 0) <= 0 or get_balance(["241"], "CD") != 0:
                yield "TXN039"
        if not is_reversal or amount is None:
            return
        source_feeder = (
            obligation_feeder
            if tcode in ("050", "310")
            else payment_feeder if tcode in (*PAYMENT_TCODES, "221") else feeder
        )
        used_amount = {
            "310": get_balance(["221"], payment_feeder),
            "050": get_balance(PAYMENT_TCODES, payment_feeder, same_class=False),
        }.get(tcode, 0)
        if (
            feeder != "QR"
            and get_balance([tcode], source_feeder, line) - used_amount < amount
        ):
            yield "TXN036"
        if (
            tcode == "050"
            and get_balance(["050"], obligation_feeder, line)
            - get_balance(PAYMENT_TCODES, payment_feeder)
            < amount
        ):
            yield "TXN017"
        if tcode in RECEIVABLE_TCODES and get_balance([tcode], feeder, line) < amount:
            yield "TXN031"

    def _check_lines(self, batch, ledger_by_document, errors):
        for (doc_key,), batch_lines in _group_by(batch, "doc_key").items():
            batch_line_ids = {line.line_id for line in batch_lines}
            document_lines = batch_lines + [
                other
                for other in ledger_by_document[(doc_key,)]
                if other.line_id not in batch_line_ids
            ]
            for line in (line for line in batch_lines if line.record_status == "N"):
                line.codes = []
                for code in errors[line.line_id]:
                    _mark_failed([line], code)
                for code in (
                    () if line.codes else self._balance_errors(line, document_lines)
                ):
                    _mark_failed([line], code)
                    if code != "TXN032":
                        break
                if not line.codes and (
                    line.tcode in ("050", *RECEIVABLE_TCODES)
                    or line.batch_number == "3Z"
                ):
                    line.record_status = "V"

    def _passes_gate(self, batch):
        if not _has_status(batch, "N", "V"):
            return False
        month_start = max(
            (line.accounting_date for line in batch if line.accounting_date),
            default=TODAY,
        ).replace(day=1)
        open_periods = [
            p
            for p in self.periods
            if p.attribute3 == "N"
            and p.attribute2 == "O"
            and p.start_date >= month_start
        ]
        if not open_periods:
            _mark_failed(batch, "TXN030")
            return False
        earliest_period = min(open_periods, key=lambda p: (p.start_date, p.lookup_id))
        for line in batch:
            line.period = earliest_period.lookup_code, max(
                earliest_period.start_date, TODAY
            )
            if not self.is_set_up and line.record_status == "N":
                line.record_status = "U"
        return self.is_set_up

    @staticmethod
    def _propagate(batch):
        for lines in _group_by_document(batch, "can_fy"):
            if _has_status(lines, "E"):
                _mark_failed(
                    [line for line in lines if line.record_status in ACTIVE_STATUSES],
                    "TXN018",
                    replacing=True,
                )

    @staticmethod
    def _check_amounts(batch):
        for lines in _group_by_document(batch):
            distinct_totals = {
                sum(
                    _signed(line)
                    for line in tcode_lines
                    if line.reverse_code in ("1", "2")
                )
                for tcode_lines in _group_by(lines, "tcode").values()
            }
            min_tcode = min(
                (
                    line.tcode
                    for line in lines
                    if line.record_status in ("N", "V") and line.tcode is not None
                ),
                default=None,
            )
            if (
                _has_status(lines, "N")
                and len(distinct_totals) > 1
                and min_tcode not in (*RECEIVABLE_TCODES, "220", "224", "232", "241")
            ):
                _mark_failed(lines, "TXN016")

    @staticmethod
    def _check_funds(batch, funds_check_tcodes):
        for lines in _group_by_document(batch):
            new_lines = [line for line in lines if line.record_status == "N"]
            for line in new_lines:
                line.record_status, line.requested = (
                    "V",
                    line.reverse_code != "2" and line.tcode in funds_check_tcodes,
                )
            if any(
                line.requested and line.funds_verdict != "PASS" for line in new_lines
            ):
                _mark_failed(lines, "FUNDS", replacing=True)

    @staticmethod
    def _apply_replies(batch):
        valid_lines = [line for line in batch if line.record_status == "V"]
        for lines in _group_by_document(batch, "ledger_code"):
            if any(
                line.record_status == "V" and line.event_result not in (None, "SUCCESS")
                for line in lines
            ):
                _mark_failed(lines, "EVENT")
        if any(line.transfer_error is not None for line in valid_lines):
            _mark_failed(batch, "TRANSFER")
        for line in valid_lines:
            if line.record_status == "V":
                line.record_status = "P"
            if any(
                (packet["result_code"] or "").startswith("F")
                and packet["result_code"] != "F06"
                and packet["template_id"] is None
                and packet["actual_flag"] not in (None, "E")
                and packet["entered_dr"]
                for packet in line.packets or ()
            ):
                _mark_failed([line], "TXN029")

    def _raise_events(self, batch):
        for key, lines in _group_by(
            batch, "file_name", "batch_number", "ledger_code", "doc_key"
        ).items():
            valid_lines = [line for line in lines if line.record_status == "V"]
            if valid_lines and None not in key:
                self.events[key] = len(valid_lines), sum(map(_signed, valid_lines))
                for line in lines:
                    line.event = key, self.run_no

    def _batches(self, *statuses):
        batches = _group_by(
            (line for line in self.stored if line.tier == "INTERFACE"),
            "file_name",
            "batch_number",
        )
        return [
            [copy(line) for line in batch]
            for batch in batches.values()
            if _has_status(batch, *statuses)
        ]

    def _post(self, batches):
        ledger_by_document = _group_by(self.stored, "doc_key")
        errors = self._master_data_errors("ledger_lines")
        funds_check_tcodes = {
            row.lookup_code
            for row in self._query(
                "FROM lookups WHERE lookup_type = 'FUNDS_CHECK_TCODE'"
            )
        }
        ledger_by_schedule, self.posted, self.reversals = (
            _group_by(self.stored, "schedule_number"),
            batches,
            [],
        )
        for batch in filter(self._passes_gate, batches):
            self._check_lines(batch, ledger_by_document, errors)
            self._propagate(batch)
            self._check_amounts(batch)
            self._check_funds(batch, funds_check_tcodes)
            reversals = list(self._reversals(batch, ledger_by_schedule, "V"))
            self._propagate(batch + reversals)
            self._raise_events(batch)
            self._apply_replies(batch + reversals)
            self.reversals += reversals
        return [
            (
                line.line_id,
                line.file_name,
                line.old_status,
                line.record_status,
                _format_error_codes(line),
            )
            for batch in batches
            for line in batch
        ]

    def replayed_lines(self):
        ledger_by_document = _group_by(self.stored, "doc_key")
        errors = self._master_data_errors("ledger_lines")
        batches = self._batches("N")
        for batch in batches:
            self._check_lines(batch, ledger_by_document, errors)
        return [
            (line.line_id, line.record_status, _format_error_codes(line))
            for batch in batches
            for line in batch
            if line.old_status == "N"
        ]

    def posted_batches(self):
        return self._post(self._batches("N", "V"))

    def reprocessed_batches(self):
        batches = self._batches("E", "U")
        for line in (
            line
            for batch in batches
            for line in batch
            if line.record_status not in ("P", "R")
        ):
            line.record_status, line.codes = "N", []
        return [
            (*row, row[2] in ("E", "U") and row[3] == "P")
            for row in self._post(batches)
        ]

    def _reversals(self, batch, ledger_by_schedule, trigger_status):
        batch_lines_by_id = {line.line_id: line for line in batch}
        for trigger in batch:
            if (
                trigger.record_status != trigger_status
                or trigger.suspense_code != "C"
                or trigger.schedule_number is None
            ):
                continue
            target_tcode = (
                self.setups[trigger.tcode].attribute6
                if trigger.tcode in self.setups
                else None
            )
            for stored_line in (
                ledger_by_schedule[(trigger.schedule_number,)]
                if target_tcode is not None
                else ()
            ):
                match = batch_lines_by_id.get(stored_line.line_id, stored_line)
                if (
                    match is not trigger
                    and match.record_status in ACTIVE_STATUSES
                    and match.tcode == target_tcode
                ):
                    yield _make_reversal(trigger, match)
                    break

    def _posted_files(self, in_sequence):
        staged_sql = f"""(WITH {BILLING}
            SELECT s.*, 'INTERFACE' AS tier, if(s.error_code IS NULL, [], [s.error_code]) AS codes,
                codes AS error_codes,
                (SELECT coalesce(max(line_id), 0) FROM ledger_lines)
                    + row_number() OVER (ORDER BY arrived, file_name, line_number) AS line_id
            FROM ({STAGED_LINES}) s JOIN accepted USING (file_name))"""
        errors = self._master_data_errors(staged_sql)
        lines = self._query(
            f"SELECT *, nullif(concat(document_ref, document_number), '') AS doc_key FROM {staged_sql} ORDER BY line_id"
        )
        ledger_by_document = _group_by(self.stored, "doc_key")
        ledger_by_schedule = _group_by(self.stored, "schedule_number")
        self.file_reversals = []
        for batch in filter(self._passes_gate, _group_by(lines, "file_name").values()):
            self._check_lines(batch, ledger_by_document, errors)
            self._propagate(batch)
            self._check_amounts(batch)
            for line in batch:
                line.record_status = (
                    "P" if line.record_status in ACTIVE_STATUSES else line.record_status
                )
                ledger_by_schedule[(line.schedule_number,)].append(line)
            reversals = list(self._reversals(batch, ledger_by_schedule, "P"))
            self.file_reversals += reversals
            for line in batch + reversals if in_sequence else ():
                ledger_by_document[(line.doc_key,)].append(line)
            for line in () if in_sequence else batch:
                ledger_by_schedule[(line.schedule_number,)].pop()
        return lines

    def _codings(self, lines):
        """Return account coding by line ID, as of the load date for lines stored as posted and today for the rest."""
        string_fields = dict.fromkeys(
            ("can", "task_number", "object_class"), pa.string()
        )
        schema = pa.schema(
            {
                **string_fields,
                "line_id": pa.int64(),
                "expenditure_item_date": pa.date32(),
                "day": pa.date32(),
            }
        )
        self.db.register(
            "dated_lines",
            pa.Table.from_pylist(
                [{**vars(line), "day": TODAY} for line in lines], schema
            ),
        )
        return {
            row[0]: row[1:]
            for sql in (LINE_CODING, BACKFILLED_CODING)
            for row in self.db.sql(sql).fetchall()
        }

    def funds_requests(self):
        self.posted_batches()
        lines = [
            line
            for batch in self.posted
            for line in batch
            if getattr(line, "requested", False)
        ]
        codings = self._codings(lines)
        get_request_fields = attrgetter(
            "amount", "can_fy", "can", "object_class", "accounting_date"
        )
        for line in lines:
            project_id, _, org_code, task_id, expenditure_type = codings[line.line_id]
            yield (
                *(line.line_id, line.file_name, line.batch_number, line.doc_key),
                *(
                    1 if line.line_number is None else line.line_number,
                    *get_request_fields(line),
                    line.period[0],
                ),
                *(
                    project_id,
                    task_id,
                    org_code,
                    expenditure_type,
                    "Purchasing",
                    "Purchases",
                    "B204",
                ),
                *(line.funds_verdict, line.record_status, _format_error_codes(line)),
            )

    def audited_requests(self):
        """Yield an audit finding per funds request. Posting alone never causes unapproved or mismatched postings."""
        self.posted_batches()
        for line in (
            line
            for batch in self.posted
            for line in batch
            if getattr(line, "requested", False)
        ):
            approved_finding = "POSTED" if line.record_status == "P" else "UNUSED"
            finding = {None: "UNANSWERED", "PASS": approved_finding}.get(
                line.funds_verdict, "REFUSED"
            )
            yield (
                *(
                    line.line_id,
                    line.file_name,
                    line.batch_number,
                    line.doc_key,
                    line.period[0],
                ),
                *(
                    line.amount,
                    line.amount,
                    line.funds_verdict,
                    line.record_status,
                    finding,
                ),
            )

    def corrected_requests(self, correct_amount):
        """Answer funds requests, correct new lines' amounts, then post using only responses to unchanged requests."""
        answered_requests = {row[0]: row for row in self.funds_requests()}
        old_amounts = {line.line_id: line.amount for line in self.stored}
        for line in (
            line
            for line in self.stored
            if (line.tier, line.record_status) == ("INTERFACE", "N")
        ):
            line.amount = correct_amount(line.amount)
        states = dict.fromkeys(answered_requests, "WITHDRAWN")
        for row in self.funds_requests():
            states[row[0]] = (
                "ANSWERED"
                if row[:-3] == answered_requests.get(row[0], ())[:-3]
                else "OPEN"
            )
        for line in (
            line for line in self.stored if states.get(line.line_id) != "ANSWERED"
        ):
            line.funds_verdict = None
        self.posted_batches()
        for line in (
            line for batch in self.posted for line in batch if line.line_id in states
        ):
            amounts = old_amounts[line.line_id], line.amount
            yield line.line_id, *amounts, states[
                line.line_id
            ], line.funds_verdict, line.record_status, _format_error_codes(line)

    def posted_after_revocations(self, is_revoked):
        """Answer requests, check funds, revoke selected approvals, reset their valid lines to new, then post."""
        answered_ids = {row[0] for row in self.funds_requests()}
        funds_check_tcodes = {
            row.lookup_code
            for row in self._query(
                "FROM lookups WHERE lookup_type = 'FUNDS_CHECK_TCODE'"
            )
        }
        interface_lines = [line for line in self.stored if line.tier == "INTERFACE"]
        for batch in _group_by(interface_lines, "file_name", "batch_number").values():
            self._check_funds(batch, funds_check_tcodes)
        eligible_ids = {
            line.line_id
            for batch in filter(self._passes_gate, self._batches("N", "V"))
            for line in batch
        }
        revoked_ids = set()
        for line in interface_lines:
            line.old_status = line.record_status
            if (
                line.record_status == "V"
                and line.line_id in answered_ids
                and line.line_id in eligible_ids
                and is_revoked(line)
            ):
                line.record_status, line.funds_verdict = "N", "FAIL"
                revoked_ids.add(line.line_id)
        return [
            (*row[:3], row[0] in revoked_ids, *row[3:]) for row in self.posted_batches()
        ]

    def reconciled_events(self):
        """Post, archive posted lines and reprocess, then reconcile each remaining event with its posted lines."""
        events = {}
        for self.run_no, post in enumerate(
            (self.posted_batches, self.reprocessed_batches), 1
        ):
            posted_events, self.events = {
                getattr(line, "event", None)
                for line in self.stored
                if line.record_status == "P"
            }, {}
            post()
            events = {
                event: totals
                for event, totals in events.items()
                if event in posted_events or event[0] not in self.events
            }
            events |= {
                (key, self.run_no): totals for key, totals in self.events.items()
            }
            processed_by_id = {
                line.line_id: line for batch in self.posted for line in batch
            }
            for line in (
                line for line in processed_by_id.values() if line.record_status == "P"
            ):
                line.tier = "ARCHIVE"
            self.stored = [
                processed_by_id.get(line.line_id, line) for line in self.stored
            ]
        event_lines = (
            line
            for line in self.stored
            if line.record_status == "P" and "event" in vars(line)
        )
        posted_by_event = _group_by(event_lines, "event")
        for (key, run_no), (count, amount) in events.items():
            posted_totals = len(posted_by_event[(key, run_no),]), sum(
                map(_signed, posted_by_event[(key, run_no),])
            )
            is_partial = (
                posted_totals != (count, amount) or posted_by_event[(key, 3 - run_no),]
            )
            state = (
                "FAILED" if not posted_totals[0] else "PARTS" if is_partial else "WHOLE"
            )
            yield *key, run_no, count, amount, *posted_totals, amount - posted_totals[
                1
            ], state

    def rolled_up_events(self):
        events_by_document = defaultdict(list)
        for (
            *key,
            _,
            _,
            submitted_amount,
            posted_count,
            posted_amount,
            _,
            _,
        ) in self.reconciled_events():
            events_by_document[tuple(key)].append(
                (submitted_amount, posted_count, posted_amount)
            )
        for key, events in events_by_document.items():
            posted_events = [event for event in events if event[1]]
            submitted_amount, posted_count, posted_amount = (
                sum(event[i] for event in posted_events) for i in range(3)
            )
            failed_amount = sum(event[0] for event in events) - submitted_amount
            yield *key, len(events), len(
                posted_events
            ), submitted_amount, posted_count, posted_amount, submitted_amount - posted_amount, failed_amount

    def posted_reversals(self):
        self.posted_batches()
        staged_line_numbers = {
            line.line_id: line.line_number
            for line in self._posted_files(in_sequence=False)
        }
        get_document_fields = attrgetter(
            "batch_number",
            "document_ref",
            "document_number",
            "schedule_number",
            "amount",
        )
        get_coding_fields = attrgetter(
            "tcode",
            "can_fy",
            "can",
            "task_number",
            "object_class",
            "reverse_code",
            "record_status",
        )
        for source, reversals in (
            ("INTERFACE", self.reversals),
            ("FILE", self.file_reversals),
        ):
            for line in reversals:
                line_refs = (
                    staged_line_numbers.get(other.line_id, other.line_id)
                    for other in (line.trigger, line.match)
                )
                lineage = (
                    source,
                    line.file_name,
                    *line_refs,
                    line.match.line_id in staged_line_numbers,
                )
                yield *lineage, *get_document_fields(line), *get_coding_fields(
                    line
                ), _format_error_codes(line)

    def project_charges(self):
        self.posted_batches()
        processed_lines = [line for batch in self.posted for line in batch]
        lines_by_id = {
            line.line_id: line
            for line in self.stored
            + processed_lines
            + self._posted_files(in_sequence=False)
        }
        dimensions_by_id = {
            line_id: (*coding, *getattr(lines_by_id[line_id], "period", ()))[:7]
            for line_id, coding in self._codings(lines_by_id.values()).items()
        }
        enriched_lines = [
            (line, dimensions_by_id[line_id]) for line_id, line in lines_by_id.items()
        ]
        enriched_lines += [
            (line, (*dimensions_by_id[line.match.line_id][:5], *line.period))
            for line in self.reversals + self.file_reversals
        ]
        groups = defaultdict(list)
        for line, dimensions in (
            pair for pair in enriched_lines if pair[0].record_status == "P"
        ):
            groups[*dimensions[:3], dimensions[5], line.tcode].append(
                (*dimensions[3:5], _signed(line), dimensions[6])
            )
        for key, charges in groups.items():
            task_ids, expenditure_types, amounts, posting_dates = zip(*charges)
            distinct_counts = (
                len(set(values) - {None}) for values in (task_ids, expenditure_types)
            )
            yield *key, *distinct_counts, len(charges), sum(amounts), max(
                filter(None, posting_dates), default=None
            )

    def batch_rows(self):
        lines_by_file = _group_by(self._posted_files(in_sequence=False), "file_name")
        for file_name, feeder, trailer_date in self.db.sql(
            f"WITH {BILLING} SELECT file_name, trailer_batch, trailer_date FROM accepted"
        ).fetchall():
            lines = lines_by_file[(file_name,)]
            codes = sorted({code for line in lines for code in line.codes})
            stop_reason = (
                "CLOSED"
                if "TXN030" in codes
                else "NO_SETUP" if _has_status(lines, "U") else None
            )
            status_fields = (
                ("U", "UNPROCESSED")
                if stop_reason
                else ("E", "ERROR") if codes else ("P", None)
            )
            yield file_name, feeder, trailer_date, *status_fields, "; ".join(
                filter(None, [",".join(codes), stop_reason])
            ) or None

    def billed_lines(self, in_sequence=False):
        return [
            (
                line.file_name,
                line.line_number,
                line.doc_key,
                line.amount,
                line.record_status,
                _format_error_codes(line),
            )
            for line in self._posted_files(in_sequence)
        ]

    def billed_files(self):
        lines_by_file = _group_by(self._posted_files(in_sequence=False), "file_name")
        files = self._query(
            f"""WITH {BILLING} SELECT file_name, error_code, header_batch, description
            FROM verdicts LEFT JOIN first_lookups ON lookup_type = 'MESSAGE' AND lookup_code = error_code"""
        )
        summaries = []
        for file in files:
            lines = lines_by_file[(file.file_name,)]
            posted_lines, failed_lines = (
                [line for line in lines if line.record_status == status]
                for status in "PE"
            )
            message = file.description and file.description.replace(
                "&FILE_NAME", file.file_name
            )
            message = message and message.replace(
                "&BATCH_NUMBER", file.header_batch or ""
            )
            return_code = (
                0
                if lines and len(posted_lines) == len(lines)
                else 1 if posted_lines and failed_lines else 2
            )
            summaries.append(
                (
                    file.file_name,
                    file.error_code,
                    message,
                    len(lines),
                    len(posted_lines),
                    len(failed_lines),
                    sum(map(_signed, posted_lines)),
                    return_code,
                )
            )
        return summaries
