"""DuckDB SQL equivalents of the ``balances`` queries."""

from ledgerloom.queries.shared_sql import LEDGER_CTES, TODAY

_BALANCE_CTES = f"""{LEDGER_CTES},
totals AS (
    SELECT doc_key, can_fy, can, object_class, batch_number, tcode, sum(signed)::DECIMAL(28,2) AS balance,
        count(*) AS line_count
    FROM live WHERE doc_key || can_fy || can || object_class IS NOT NULL GROUP BY ALL),
subjects AS (
    SELECT l.*, reverse_code IS NOT DISTINCT FROM '2' AS reversal, attribute1 = 'Y' AS checked,
        attribute5 AS paired_tcode,
        CASE batch_number WHEN 'Q2' THEN 'Q1' ELSE batch_number END AS obligating,
        CASE batch_number WHEN 'Q1' THEN 'Q2' ELSE batch_number END AS paying
    FROM new_lines l LEFT JOIN tcode_setups ON lookup_code = tcode
    WHERE doc_key || can_fy || can || object_class IS NOT NULL)"""


def _balance(tcodes: str, feeder: str, object_class_op: str = "=") -> str:
    return f"""(SELECT coalesce(sum(balance), 0) FROM totals t
        WHERE t.doc_key = s.doc_key AND t.can_fy = s.can_fy AND t.can = s.can
            AND t.object_class {object_class_op} s.object_class AND t.tcode IN ({tcodes}) AND t.batch_number = {feeder}
        )::DECIMAL(28,2)"""


def _balance_excluding_line(tcode: str, feeder: str) -> str:
    line_amount = f"CASE WHEN s.tcode = {tcode} AND s.batch_number = {feeder} THEN signed ELSE 0 END"
    return f"({_balance(tcode, feeder)} - {line_amount})::DECIMAL(28,2)"


_OBLIGATED = _balance_excluding_line("'050'", "obligating")
_PAID = _balance("'181', '191'", "paying")
_PAID_IN_OTHER_CLASSES = _balance("'181', '191'", "paying", "<>")
_REVENUE = _balance("'221'", "paying")
_OWN_BALANCE = _balance("s.tcode", "s.batch_number")
_HOME_FEEDER = """CASE WHEN s.tcode IN ('050', '310') THEN obligating
    WHEN s.tcode IN ('181', '191', '221') THEN paying ELSE s.batch_number END"""

LEDGER_BALANCES = f"WITH {_BALANCE_CTES} SELECT * FROM totals"

OBLIGATIONS_FOUND = f"""WITH {_BALANCE_CTES},
dated AS (
    SELECT *, coalesce((SELECT max(fiscal_year) FROM periods
        WHERE expenditure_item_date BETWEEN start_date AND end_date), can_fy) AS new_fy
    FROM subjects WHERE checked AND NOT reversal AND tcode IN ('181', '191')),
found AS (
    SELECT *, EXISTS (FROM totals t WHERE t.tcode = '050' AND t.batch_number = obligating AND t.doc_key = s.doc_key
        AND t.can = s.can AND t.object_class = s.object_class AND t.can_fy IN (s.can_fy, new_fy)) AS has_obligation
    FROM dated s)
SELECT line_id, new_fy, has_obligation, CASE WHEN NOT has_obligation AND batch_number <> 'QR'
    THEN 'TXN014' END AS error_code
FROM found"""

OBLIGATION_BALANCES = f"""WITH {_BALANCE_CTES}
SELECT *, CASE WHEN obligated < paid THEN 'TXN015' END AS error_code FROM (
    SELECT line_id, {_OBLIGATED} AS obligated, {_PAID} AS paid
    FROM subjects s WHERE checked AND NOT reversal AND tcode IN ('181', '191'))"""

RECEIVABLE_BALANCES = f"""WITH {_BALANCE_CTES}
SELECT *, CASE WHEN provided < drawn THEN 'TXN032' END AS error_code FROM (
    SELECT line_id, paired_tcode, {_balance_excluding_line("paired_tcode", "obligating")} AS provided, {_OWN_BALANCE} AS drawn
    FROM subjects s WHERE checked AND NOT (reversal AND tcode IN ('181', '191')))"""

SUSPENSE_NETS = f"""WITH {_BALANCE_CTES}
SELECT line_id, net, CASE WHEN coalesce(amount, 0) <= 0 OR net <> 0 THEN 'TXN039' END AS error_code FROM (
    SELECT *, {_OWN_BALANCE} AS net FROM subjects s
    WHERE batch_number = 'CD' AND tcode = '241' AND regexp_matches(document_number, '^[Ss][Uu][Ss][Pp]'))"""

REVERSAL_AMOUNTS = f"""WITH {_BALANCE_CTES}
SELECT line_id, booked, used, CASE WHEN booked - used < amount THEN 'TXN036' END AS error_code FROM (
    SELECT *, {_balance_excluding_line("s.tcode", _HOME_FEEDER)} AS booked,
        CASE tcode WHEN '310' THEN {_REVENUE} WHEN '050' THEN {_PAID_IN_OTHER_CLASSES} ELSE 0 END AS used
    FROM subjects s WHERE reversal AND tcode IS NOT NULL AND batch_number <> 'QR')"""

DEOBLIGATIONS = f"""WITH {_BALANCE_CTES}
SELECT line_id, obligated, paid, CASE WHEN obligated - paid < amount THEN 'TXN017' END AS error_code FROM (
    SELECT *, {_OBLIGATED} AS obligated, {_PAID} AS paid FROM subjects s WHERE reversal AND tcode = '050')"""

RECEIVABLE_REVERSALS = f"""WITH {_BALANCE_CTES}
SELECT line_id, billed, CASE WHEN billed < amount THEN 'TXN031' END AS error_code FROM (
    SELECT *, {_balance_excluding_line("s.tcode", "s.batch_number")} AS billed
    FROM subjects s WHERE reversal AND tcode IN ('132', '133', '139'))"""

OPEN_OBLIGATIONS = f"""WITH {LEDGER_CTES}
SELECT doc_key, can_fy, can, object_class, CASE batch_number WHEN 'Q2' THEN 'Q1' ELSE batch_number END AS feeder,
    coalesce(sum(signed) FILTER (tcode = '050'), 0)::DECIMAL(28,2) AS obligated,
    coalesce(sum(signed) FILTER (tcode <> '050'), 0)::DECIMAL(28,2) AS paid,
    (obligated - paid)::DECIMAL(28,2) AS open_amount,
    max(accounting_date) AS last_activity, ({TODAY} - last_activity)::INT AS idle_days
FROM lines
WHERE record_status = 'P' AND doc_key || can_fy || can || object_class IS NOT NULL
    AND (tcode = '050' AND batch_number <> 'Q2' OR tcode IN ('181', '191') AND batch_number <> 'Q1')
GROUP BY 1, 2, 3, 4, 5 HAVING open_amount <> 0"""

UNCLEARED_SUSPENSE = f"""WITH {LEDGER_CTES}
SELECT schedule_number, count(*) FILTER (NOT clears) AS deposit_lines, count(*) FILTER (clears) AS clearing_lines,
    coalesce(sum(signed) FILTER (NOT clears), 0)::DECIMAL(28,2) AS deposited,
    coalesce(sum(signed) FILTER (clears), 0)::DECIMAL(28,2) AS cleared,
    min(accounting_date) FILTER (NOT clears) AS first_deposit,
    CASE WHEN deposit_lines = 0 THEN 'NO_DEPOSIT' WHEN deposited > cleared THEN 'OPEN'
        WHEN deposited < cleared THEN 'OVERCLEARED' ELSE 'CLEARED' END AS state
FROM (SELECT *, suspense_code IS NOT DISTINCT FROM 'C' AS clears FROM live)
WHERE schedule_number IS NOT NULL AND (clears OR tcode = '241') GROUP BY 1"""

ACCOUNT_BALANCES = f"""WITH {LEDGER_CTES}
SELECT can, can_fy, coalesce(sum(signed) FILTER (tcode = '050'), 0)::DECIMAL(28,2) AS obligated,
    coalesce(sum(signed) FILTER (tcode <> '050'), 0)::DECIMAL(28,2) AS paid,
        (obligated - paid)::DECIMAL(28,2) AS available,
    count(*) AS line_count, max(created_at) AS last_created_at
FROM live WHERE can IS NOT NULL AND can_fy IS NOT NULL AND tcode IN ('050', '181', '191') GROUP BY 1, 2"""

OPEN_RECEIVABLES = f"""WITH {LEDGER_CTES},
posted AS (
    SELECT * FROM lines WHERE record_status = 'P' AND doc_key IS NOT NULL AND can_fy IS NOT NULL AND can IS NOT NULL
        AND object_class IS NOT NULL),
collected AS (
    SELECT doc_key, can_fy, can, object_class, if(p.batch_number = 'Q2', 'Q1', p.batch_number) AS batch_number,
        attribute5 AS tcode, sum(signed) AS collected
    FROM posted p JOIN tcode_setups ON lookup_code = p.tcode GROUP BY 1, 2, 3, 4, 5, 6),
bills AS (
    SELECT *, coalesce(collected, 0) - sum(least(signed, 0)) OVER receivable AS credit,
        sum(greatest(signed, 0)) OVER (receivable ORDER BY accounting_date NULLS LAST, line_id) - signed AS ahead
    FROM posted LEFT JOIN collected USING (doc_key, can_fy, can, object_class, batch_number, tcode)
    WHERE tcode IN ('132', '133', '139')
    WINDOW receivable AS (PARTITION BY doc_key, can_fy, can, object_class, batch_number, tcode) QUALIFY signed > 0)
SELECT line_id, doc_key, can_fy, can, object_class, batch_number, tcode, primary_ein, accounting_date,
    signed::DECIMAL(18,2) AS billed, greatest(credit - ahead, 0)::DECIMAL(18,2) AS settled,
    (billed - settled)::DECIMAL(18,2) AS open_amount, ({TODAY} - accounting_date)::INT AS age_days
FROM bills WHERE credit < ahead + signed"""

TRIAL_BALANCE = f"""
WITH entries AS (
    SELECT posted_date::DATE AS day, unnest(journal_lines, recursive := true) FROM journals
    WHERE posted_date IS NOT NULL),
sums AS (
    SELECT ledger_code, gl_code, lookup_id AS period_id, lookup_code AS period_name,
        coalesce(sum(amount) FILTER (day < start_date), 0)::DECIMAL(28,2) AS opening,
        coalesce(sum(amount) FILTER (day BETWEEN start_date AND end_date AND amount > 0), 0)::DECIMAL(28,2) AS debits,
        coalesce(-sum(amount) FILTER (day BETWEEN start_date AND end_date AND amount < 0), 0)::DECIMAL(28,2) AS credits,
        count(*) FILTER (day BETWEEN start_date AND end_date) AS line_count
    FROM entries, lookups WHERE lookup_type = 'PERIOD' AND attribute3 = 'N' AND start_date <= end_date
    GROUP BY 1, 2, 3, 4, start_date, end_date HAVING greatest(start_date, min(day)) <= least(end_date, {TODAY}))
SELECT * EXCLUDE (line_count), (opening + debits - credits)::DECIMAL(28,2) AS closing, line_count FROM sums"""
