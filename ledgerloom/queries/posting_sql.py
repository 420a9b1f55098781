"""DuckDB SQL equivalents of the queries in ``posting``."""

from ledgerloom.queries.lines_sql import LINE_ACCOUNTS, MAPPED_CODES, POSTING_PERIODS
from ledgerloom.queries.shared_sql import LEDGER_CTES, join_codes_sql

_PARTITION_BY_BATCH = "PARTITION BY file_name, batch_number"

BATCH_OUTCOMES = f"""WITH {LEDGER_CTES},
settings AS (
    SELECT lookup_code FROM active_lookups
    WHERE lookup_type = 'SETUP' AND lookup_code IN ('INITIAL_ACCOUNT', 'JOURNAL_SOURCE', 'JOURNAL_CATEGORY')
    GROUP BY ALL HAVING count(*) = 1 AND count(meaning) = 1),
judged AS (
    SELECT *, CASE WHEN period_name IS NULL THEN 'CLOSED'
        WHEN (SELECT count(*) FROM settings) < 3 OR NOT EXISTS (FROM lookups WHERE lookup_type = 'TCODE_RULE')
        THEN 'NO_SETUP' ELSE 'READY' END AS outcome
    FROM waiting JOIN ({POSTING_PERIODS}) USING (file_name, batch_number))
SELECT file_name, batch_number, outcome, CASE outcome WHEN 'READY' THEN 'N' ELSE 'U' END AS batch_status,
    count(*) FILTER (outcome = 'CLOSED') AS failed_lines,
    count(*) FILTER (outcome = 'NO_SETUP' AND record_status = 'N') AS unprocessed_lines
FROM judged GROUP BY ALL HAVING bool_or(record_status IN ('N', 'V'))"""

SIBLING_FAILURES = f"""WITH {LEDGER_CTES}
SELECT line_id, w.record_status AS old_status, 'E' AS record_status, 'TXN018' AS error_codes,
    min(line_id) FILTER (w.record_status = 'E') OVER ({_PARTITION_BY_BATCH}, doc_key, can_fy) AS cause_line_id
FROM waiting w WHERE doc_key IS NOT NULL AND can_fy IS NOT NULL
QUALIFY cause_line_id IS NOT NULL AND old_status IN ('N', 'V', 'P')"""

DOCUMENT_AMOUNTS = f"""WITH {LEDGER_CTES},
summed AS (
    SELECT *, sum(CASE WHEN reverse_code IN ('1', '2') THEN signed ELSE 0 END)
        OVER ({_PARTITION_BY_BATCH}, doc_key, tcode)::DECIMAL(28,2) AS tcode_sum
    FROM waiting WHERE doc_key IS NOT NULL)
SELECT file_name, batch_number, doc_key, count(*) AS line_count, min(tcode_sum) AS lowest_sum,
    max(tcode_sum) AS highest_sum,
    CASE WHEN min(tcode) FILTER (record_status IN ('N', 'V')) IN ('132', '133', '139', '220', '224', '232', '241')
        THEN 'SKIPPED' WHEN lowest_sum = highest_sum THEN 'EQUAL' ELSE 'TXN016' END AS outcome
FROM summed GROUP BY 1, 2, 3 HAVING bool_or(record_status = 'N')"""

FUNDS_RESULTS = f"""WITH {LEDGER_CTES},
asked AS (
    SELECT *, (record_status = 'N' AND reverse_code IS DISTINCT FROM '2'
        AND tcode IN (SELECT lookup_code FROM lookups WHERE lookup_type = 'FUNDS_CHECK_TCODE')) IS TRUE AS requested
    FROM waiting WHERE doc_key IS NOT NULL),
answered AS (
    SELECT *, bool_or(requested AND funds_verdict IS DISTINCT FROM 'PASS') OVER ({_PARTITION_BY_BATCH}, doc_key) AS refused
    FROM asked QUALIFY bool_or(record_status = 'N') OVER ({_PARTITION_BY_BATCH}, doc_key))
SELECT line_id, requested,
    CASE WHEN refused THEN 'E' WHEN record_status = 'N' THEN 'V' ELSE record_status END AS record_status,
    CASE WHEN refused THEN 'FUNDS' ELSE {join_codes_sql("codes")} END AS error_codes
FROM answered"""

FUNDS_REQUESTS = f"""WITH {LEDGER_CTES}
SELECT line_id, file_name, batch_number, doc_key, amount, can_fy, can, object_class
FROM waiting WHERE line_id IN (SELECT line_id FROM ({FUNDS_RESULTS}) WHERE requested)"""

ACCOUNTING_EVENTS = f"""WITH {LEDGER_CTES},
event_types AS (
    SELECT lookup_code AS batch_number, attribute3 AS event_type FROM lookups
    WHERE lookup_type = 'BATCH' AND attribute2 = 'SERVICE' QUALIFY count(*) OVER (PARTITION BY lookup_code) = 1)
SELECT file_name, batch_number, ledger_code, doc_key,
    sha256(array_to_string([strlen(part) || ':' || part
        FOR part IN [file_name, batch_number, ledger_code::VARCHAR, doc_key, ids::VARCHAR]], '')) AS event_id,
    posting_date AS event_date, event_type, valid_lines, valid_amount, stamped_lines
FROM (
    SELECT file_name, batch_number, ledger_code, doc_key, count(*) FILTER (valid) AS valid_lines,
        (sum(signed) FILTER (valid))::DECIMAL(28,2) AS valid_amount, count(*) AS stamped_lines,
        bit_xor(id) + bit_xor(id) FILTER (valid) AS ids
    FROM (SELECT *, record_status = 'V' AS valid, ('0x' || md5(line_id::VARCHAR)[1:15])::BIGINT AS id FROM waiting)
    WHERE doc_key IS NOT NULL GROUP BY ALL HAVING valid_lines > 0)
JOIN ({POSTING_PERIODS}) USING (file_name, batch_number) LEFT JOIN event_types USING (batch_number)"""

SUSPENSE_REVERSALS = f"""WITH {LEDGER_CTES}
SELECT t.line_id AS trigger_line_id, m.line_id AS match_line_id, t.file_name, t.batch_number, t.document_ref,
    t.document_number, t.schedule_number, t.amount, m.tcode, m.can_fy, m.can, m.task_number, m.object_class,
    '2' AS reverse_code, 'V' AS record_status
FROM waiting t JOIN tcode_setups ON lookup_code = t.tcode
    JOIN live m ON m.schedule_number = t.schedule_number AND m.tcode = attribute6 AND m.line_id <> t.line_id
WHERE t.record_status = 'V' AND t.suspense_code = 'C'
QUALIFY m.line_id = min(m.line_id) OVER (PARTITION BY t.line_id)"""

POSTING_RESULTS = f"""WITH {LEDGER_CTES},
replied AS (
    SELECT line_id, record_status AS old_status, codes, [code FOR code IN [
        CASE WHEN doc_key IS NOT NULL AND bool_or(record_status = 'V' AND event_result <> 'SUCCESS')
            OVER ({_PARTITION_BY_BATCH}, ledger_code, doc_key) THEN 'EVENT' END,
        CASE WHEN bool_or(record_status = 'V' AND transfer_error IS NOT NULL) OVER ({_PARTITION_BY_BATCH}) THEN 'TRANSFER' END,
        CASE WHEN record_status = 'V' AND len([p FOR p IN packets IF p.result_code LIKE 'F%' AND p.result_code <> 'F06'
            AND p.template_id IS NULL AND p.actual_flag <> 'E' AND p.entered_dr <> 0]) > 0 THEN 'TXN029' END
        ] IF code IS NOT NULL] AS gained
    FROM waiting QUALIFY bool_or(record_status = 'V') OVER ({_PARTITION_BY_BATCH}))
SELECT line_id, old_status,
    CASE WHEN len(gained) > 0 THEN 'E' WHEN old_status = 'V' THEN 'P' ELSE old_status END AS record_status,
    {join_codes_sql("codes || [code FOR code IN gained IF NOT list_contains(codes, code)]")} AS error_codes
FROM replied"""

RESET_LINES = f"""WITH {LEDGER_CTES}
SELECT line_id, w.record_status AS old_status,
    CASE WHEN old_status IN ('P', 'R') THEN old_status ELSE 'N' END AS record_status,
    CASE WHEN old_status IN ('P', 'R') THEN {join_codes_sql("codes")} END AS error_codes,
        old_status NOT IN ('P', 'R') AS was_reset
FROM waiting w QUALIFY bool_or(w.record_status IN ('E', 'U')) OVER ({_PARTITION_BY_BATCH})"""

REJECTED_LINES = f"""WITH {LEDGER_CTES}
SELECT line_id, file_name, document_ref, document_number, w.record_status AS old_status, 'R' AS record_status,
    'REJECT' AS error_code
FROM waiting w
QUALIFY bool_or(w.record_status = 'E') OVER ({_PARTITION_BY_BATCH}, document_ref, document_number) AND old_status <> 'R'"""

ARCHIVE_MOVES = f"""WITH {LEDGER_CTES},
scoped AS (
    SELECT *, CASE WHEN bool_or(record_status IN ('N', 'V')) OVER ({_PARTITION_BY_BATCH}) THEN 'STATUS' ELSE 'FILE' END AS scope
    FROM waiting),
marked AS (SELECT *, record_status = 'P' OR scope = 'FILE' AND record_status <> 'U' AS moves FROM scoped)
SELECT file_name, batch_number, scope, count(*) FILTER (moves) AS moved_lines,
    count(*) FILTER (NOT moves) AS kept_lines,
    coalesce(sum(signed) FILTER (moves), 0)::DECIMAL(28,2) AS moved_amount,
    moved_lines > 0 AND kept_lines = count(*) FILTER (record_status = 'U') AS batch_archived
FROM marked GROUP BY 1, 2, 3"""

RUN_SUMMARIES = """
SELECT file_name, request_id, count(*) AS total_lines, count(*) FILTER (record_status = 'P') AS posted_lines,
    count(*) FILTER (record_status = 'E') AS failed_lines, count(*) FILTER (record_status = 'R') AS rejected_lines,
    CASE WHEN posted_lines = total_lines THEN 0 WHEN posted_lines > 0 AND failed_lines > 0 THEN 1
        ELSE 2 END AS return_code,
    CASE return_code WHEN 0 THEN 'P' ELSE 'E' END AS batch_status
FROM ledger_lines WHERE tier = 'ARCHIVE' GROUP BY 1, 2"""

ERROR_MESSAGES = f"""WITH {LEDGER_CTES},
errors AS (SELECT *, unnest(codes) AS code, generate_subscripts(codes, 1) AS place FROM lines WHERE record_status = 'E')
SELECT line_id, file_name, doc_key, count(*)::INT AS error_count,
    min(attribute1) FILTER (attribute1 IN ('File', 'Line')) AS error_level,
    string_agg(coalesce(description.replace('&FILE_NAME', file_name).replace('&BATCH_NUMBER', batch_number)
        .replace('&DOCUMENT', coalesce(doc_key, '')), code), '; ' ORDER BY place) AS message
FROM errors LEFT JOIN (SELECT * FROM first_lookups WHERE lookup_type = 'MESSAGE') ON lookup_code = code GROUP BY ALL"""

POLICY_RECOMMENDATIONS = f"""WITH {LEDGER_CTES},
failed AS (SELECT * FROM waiting WHERE record_status = 'E'),
winners AS (
    SELECT line_id, attribute3, attribute4, attribute5
    FROM (SELECT *, unnest(codes) AS code FROM failed) JOIN lookups ON lookup_code = code
    WHERE lookup_type = 'POLICY' AND enabled_flag = 'Y' AND (attribute1 = 'SCHEDULER' AND attribute2 = batch_number
        OR attribute1 IS NULL AND attribute2 IN (batch_number, 'DT'))
    QUALIFY row_number() OVER (
        PARTITION BY line_id, code ORDER BY attribute1 NULLS LAST, attribute2 <> batch_number, lookup_id) = 1)
SELECT DISTINCT line_id, (bool_or(attribute3 = 'Y') OVER ({_PARTITION_BY_BATCH})) IS TRUE AS reject_file,
    (bool_or(attribute4 = 'Y') OVER ({_PARTITION_BY_BATCH}, doc_key, can_fy)) IS TRUE AS hold_document,
    (bool_or(attribute5 = 'Y') OVER ({_PARTITION_BY_BATCH}, doc_key, can_fy)) IS TRUE AS reject_document
FROM failed LEFT JOIN winners USING (line_id)"""

FEEDER_ERROR_RANKS = f"""WITH {LEDGER_CTES},
monthly AS (
    SELECT *, date_trunc('month', created_at)::DATE AS load_month,
        count(*) OVER (PARTITION BY batch_number, date_trunc('month', created_at)) AS month_lines
    FROM lines),
causes AS (
    SELECT batch_number, load_month, error_code, count(*) AS line_count, sum(signed)::DECIMAL(28,2) AS amount,
        count(*) / max(month_lines) AS share
    FROM (SELECT *, unnest(list_distinct(codes)) AS error_code FROM monthly WHERE record_status IN ('E', 'R'))
    WHERE error_code <> 'TXN018' GROUP BY 1, 2, 3)
SELECT *, (rank() OVER (PARTITION BY batch_number, load_month ORDER BY line_count DESC))::INT AS cause_rank
    FROM causes"""

POLICY_MOVES = f"""WITH {LEDGER_CTES},
advised AS (SELECT * FROM waiting JOIN ({POLICY_RECOMMENDATIONS}) USING (line_id)),
scoped AS (
    SELECT *, CASE
        WHEN EXISTS (FROM advised a WHERE reject_file AND a.file_name = w.file_name AND a.request_id = w.request_id)
            THEN 'REQUEST'
        WHEN EXISTS (FROM advised a WHERE reject_document AND NOT hold_document AND a.file_name = w.file_name
            AND a.document_ref = w.document_ref AND a.document_number = w.document_number AND a.can_fy = w.can_fy)
            THEN 'DOCUMENT' END AS scope
    FROM waiting w)
SELECT line_id, file_name, batch_number, request_id, scope, s.record_status AS old_status,
    if(old_status = 'P', 'P', 'R') AS record_status,
    bool_and(scope IS NOT NULL OR s.record_status = 'U') OVER ({_PARTITION_BY_BATCH}) AS batch_archived
FROM scoped s QUALIFY scope IS NOT NULL"""

# Look up the project, task and expenditure type for each row of ``dated_lines`` as of its ``day``.
LINE_CODING = """
SELECT line_id, project_id, project_number, org_code, task_id, expenditure_type
FROM dated_lines
LEFT JOIN (
    SELECT line_id, project_id, project_number, org_code, task.task_id
    FROM dated_lines l JOIN (SELECT *, unnest(tasks) AS task FROM projects) p
        ON p.can = l.can AND task.task_number = l.task_number
    WHERE trim(l.task_number, ' ') <> '' AND project_status = 'APPROVED' AND template_flag = 'N'
        AND coalesce(enabled_flag, 'Y') = 'Y' AND day BETWEEN coalesce(p.start_date, day) AND coalesce(p.end_date, day)
        AND expenditure_item_date BETWEEN coalesce(task.start_date, day) AND coalesce(task.end_date, 'infinity')
    QUALIFY count(*) OVER (PARTITION BY line_id) = 1) USING (line_id)
LEFT JOIN (
    SELECT line_id, min(lookup_code) AS expenditure_type
    FROM dated_lines JOIN lookups ON lookup_code[1:5] = object_class
    WHERE lookup_type = 'EXPENDITURE_TYPE' AND trim(object_class, ' ') <> '' AND coalesce(enabled_flag, 'Y') = 'Y'
        AND day BETWEEN coalesce(start_date, day) AND coalesce(end_date, day)
    GROUP BY ALL HAVING count(DISTINCT lookup_code) = 1) USING (line_id)"""

BACKFILLED_CODING = f"""
WITH dated_lines AS (
    SELECT line_id, can, task_number, object_class, expenditure_item_date, created_at::DATE AS day,
        coalesce(max(accounting_date) OVER ({_PARTITION_BY_BATCH}, request_id), day) AS latest
    FROM ledger_lines QUALIFY record_status = 'P'),
placed AS (
    SELECT line_id, lookup_code AS period_name, greatest(start_date, day) AS posting_date
    FROM dated_lines JOIN lookups ON start_date >= date_trunc('month', latest)
    WHERE lookup_type = 'PERIOD' AND attribute3 = 'N'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY start_date, lookup_id) = 1)
SELECT *, task_id IS NOT NULL AND expenditure_type IS NOT NULL AND period_name IS NOT NULL AS resolved
FROM ({LINE_CODING}) LEFT JOIN placed USING (line_id)"""

LEDGER_JOURNALS = f"""WITH {LEDGER_CTES},
settings AS (
    SELECT lookup_code, meaning FROM active_lookups WHERE lookup_type = 'SETUP'
    QUALIFY lookup_id = min(lookup_id) OVER (PARTITION BY lookup_code)),
exported AS (
    SELECT ledger_code, batch_number, period_name, combination_id, new_tcode,
        greatest(signed, 0) AS debit, greatest(-signed, 0) AS credit,
        concat((SELECT meaning FROM settings WHERE lookup_code = 'JOURNAL_SOURCE'), '-',
            (SELECT meaning FROM settings WHERE lookup_code = 'JOURNAL_CATEGORY'), '-', batch_number) AS batch_name
    FROM lines JOIN ({BACKFILLED_CODING}) USING (line_id)
    JOIN ({LINE_ACCOUNTS}) USING (line_id) JOIN ({MAPPED_CODES}) USING (line_id))
SELECT ledger_code, batch_number, period_name, 'DETAIL' AS kind, combination_id, new_tcode, batch_name,
    count(*) AS line_count, sum(debit)::DECIMAL(28,2) AS debit, sum(credit)::DECIMAL(28,2) AS credit
FROM exported GROUP BY ALL
UNION ALL
SELECT ledger_code, batch_number, period_name, 'OFFSET', NULL, NULL, batch_name,
    0, sum(credit)::DECIMAL(28,2), sum(debit)::DECIMAL(28,2)
FROM exported GROUP BY ledger_code, batch_number, period_name, batch_name"""

PERIOD_POSTINGS = f"""WITH {LEDGER_CTES}
SELECT period_name, ledger_code, batch_number, tcode, count(*) AS line_count, sum(signed)::DECIMAL(28,2) AS amount,
    count(*) FILTER (NOT resolved) AS unresolved_lines
FROM lines JOIN ({BACKFILLED_CODING}) USING (line_id) WHERE tier <> 'INTERFACE' AND period_name IS NOT NULL
GROUP BY ALL"""

ARCHIVE_BALANCES = f"""WITH {LEDGER_CTES}
SELECT doc_key, can_fy, can, object_class, batch_number, tcode, sum(signed)::DECIMAL(28,2) AS balance,
    count(*) AS line_count
FROM live WHERE (tier <> 'INTERFACE' OR record_status = 'P') AND doc_key || can_fy || can || object_class IS NOT NULL
GROUP BY ALL"""
