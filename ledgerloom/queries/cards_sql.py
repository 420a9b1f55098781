"""DuckDB SQL equivalents of the ``cards`` queries."""

from ledgerloom.queries.shared_sql import TODAY

_REQUEST_CTES = """
requests AS (
    SELECT *, (record_status <> 'P') IS TRUE AS stuck,
        EXISTS (FROM lookups WHERE lookup_type = 'CARD_WAIVER' AND error_message LIKE lookup_code) AS waivable
    FROM card_changes),
label_patterns AS (
    SELECT lookup_code AS pattern, meaning AS pattern_label FROM lookups WHERE lookup_type = 'CARD_LABEL'),
cards AS (
    SELECT lookup_code AS account_num, meaning AS holder_name, attribute1 AS program FROM lookups
        WHERE lookup_type = 'CARD')"""

TRACKED_EXCEPTIONS = f"""WITH {_REQUEST_CTES}
SELECT DISTINCT CASE WHEN pattern IS NOT NULL THEN pattern_label
    ELSE coalesce(error_message, 'Error message is null, probably Amendment is in-process or never kicked-off')
        END AS label,
    transaction_id, creation_date, stmt_period, account_num, holder_name, req_num, po_num, error_message
FROM requests JOIN card_transactions USING (transaction_id) JOIN cards USING (account_num)
    LEFT JOIN label_patterns ON error_message LIKE pattern
WHERE stuck AND program = 'PRG1' AND (error_message IS NOT NULL OR creation_date < {TODAY})"""

WAIVED_TRANSACTIONS = f"""WITH {_REQUEST_CTES},
waived AS (
    SELECT transaction_id, count(*) FILTER (stuck AND waivable) AS waived_requests,
        count(*) - waived_requests AS remaining_requests
    FROM requests GROUP BY 1 HAVING waived_requests > 0)
SELECT w.*, coalesce(len(recon_lines), 0) AS recon_lines_deleted, (program_code = 'PRG1') IS TRUE AS was_reset,
    if(was_reset, 'NEW', txn_status) AS txn_status, if(was_reset, NULL, req_num) AS req_num,
    if(was_reset, NULL, po_num) AS po_num, if(was_reset, NULL, dispute_reason) AS dispute_reason,
    if(was_reset, NULL, dispute_txn_id) AS dispute_txn_id, if(was_reset, NULL, auto_match_date) AS auto_match_date,
    if(was_reset, 'N', dispute_flag) AS dispute_flag, if(was_reset, 'N', clear_disp_cr_flag) AS clear_disp_cr_flag,
    if(was_reset, 'N', partial_flag) AS partial_flag, if(was_reset, 'N', auto_match_flag) AS auto_match_flag
FROM waived w LEFT JOIN card_transactions USING (transaction_id)"""

REPLACEMENT_ORDERS = f"""WITH {_REQUEST_CTES},
chosen AS (
    SELECT transaction_id, req_num, po_num,
        transaction_id IN (SELECT transaction_id FROM requests WHERE error_message LIKE '%PO%is not yet approved%')
            AS awaiting_approval
    FROM card_transactions
    WHERE account_num IN (SELECT account_num FROM cards WHERE program = 'PRG1') AND transaction_id IN (
        SELECT transaction_id FROM requests WHERE stuck AND (error_message LIKE '%Purchase order not yet created%'
            OR error_message LIKE '%PO%is not yet created%' OR error_message LIKE '%PO%is not yet approved%')))
SELECT c.*, o.req_num AS new_req_num, po_number AS new_po_num, po_status,
    (po_status = 'APPROVED' AND o.req_num <> c.req_num) IS NOT TRUE AS unmatch
FROM chosen c LEFT JOIN (SELECT * FROM purchase_orders SEMI JOIN cards USING (account_num)) o
    ON starts_with(o.req_num, nullif(c.req_num, ''))
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY req_created DESC NULLS FIRST, po_header_id DESC) = 1"""

_RESOLUTION_CTES = f"""
replacements AS ({REPLACEMENT_ORDERS}),
relinked AS (
    SELECT t.transaction_id, paid_status, txn_status, c.transaction_id AS relinked_by,
        if(c.transaction_id IS NULL, t.req_num, new_req_num) AS req_num,
        if(c.transaction_id IS NULL, t.po_num, new_po_num) AS po_num
    FROM card_transactions t LEFT JOIN replacements c
        ON awaiting_approval AND program_code = 'PRG1' AND paid_status = 'N'
        AND t.po_num = c.po_num AND starts_with(t.req_num, nullif(c.req_num, ''))
    QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY c.transaction_id) = 1),
resets AS (
    SELECT t.transaction_id, min(c.transaction_id) AS unmatched_by
    FROM relinked t JOIN replacements c ON t.transaction_id = c.transaction_id
        OR t.req_num = nullif(coalesce(new_req_num, c.req_num), '')
    WHERE unmatch AND paid_status = 'N' GROUP BY 1)"""

RELINKED_TRANSACTIONS = f"""WITH {_RESOLUTION_CTES}
SELECT transaction_id, relinked_by, req_num, po_num FROM relinked WHERE relinked_by IS NOT NULL"""

UNMATCHED_TRANSACTIONS = f"""WITH {_RESOLUTION_CTES}
SELECT transaction_id, transaction_id IN (SELECT transaction_id FROM resets) AS was_reset,
    coalesce(len(recon_lines), 0) AS recon_lines_deleted
FROM card_transactions WHERE was_reset OR transaction_id IN (SELECT transaction_id FROM replacements WHERE unmatch)"""

SETTLED_REQUESTS = f"""WITH {_RESOLUTION_CTES},
kept AS (
    SELECT *, record_status = 'I' AND transaction_id IN (SELECT transaction_id FROM replacements) AS done
    FROM card_changes WHERE transaction_id NOT IN (SELECT transaction_id FROM replacements WHERE unmatch))
SELECT transaction_id, if(done, 'P', record_status) AS record_status, if(done, NULL, error_code) AS error_code,
    if(done, NULL, error_message) AS error_message, creation_date
FROM kept"""

RESOLVED_TRANSACTIONS = f"""WITH {_RESOLUTION_CTES}
SELECT transaction_id, relinked_by, unmatched_by, if(unmatched_by IS NULL, req_num, NULL) AS req_num,
    if(unmatched_by IS NULL, po_num, NULL) AS po_num, if(unmatched_by IS NULL, txn_status, 'NEW') AS txn_status
FROM relinked LEFT JOIN resets USING (transaction_id) WHERE relinked_by IS NOT NULL OR unmatched_by IS NOT NULL"""

CARD_BACKLOGS = f"""WITH {_REQUEST_CTES},
aged AS (
    SELECT transaction_id, {TODAY} - min(creation_date)::DATE AS age, bool_and(waivable) AS waivable
    FROM requests WHERE stuck GROUP BY 1)
SELECT account_num, count(*) AS stuck_transactions, count(*) FILTER (waivable) AS waivable_transactions,
    count(*) FILTER (age > 30) AS over_30_days, sum(coalesce(amount, 0))::DECIMAL(28,2) AS stuck_amount,
    max(age)::INT AS oldest_days
FROM card_transactions JOIN aged USING (transaction_id) WHERE program_code = 'PRG1' GROUP BY 1"""

DAILY_EXCEPTIONS = f"""WITH {_REQUEST_CTES},
labelled AS (
    SELECT DISTINCT r.*, coalesce(pattern_label, if(error_message IS NULL, 'No message', 'Other')) AS label
    FROM requests r LEFT JOIN label_patterns ON error_message LIKE pattern AND pattern_label IS NOT NULL WHERE stuck)
SELECT creation_date::DATE AS created_on, label, count(*) AS request_count,
    count(DISTINCT transaction_id) AS transaction_count
FROM labelled GROUP BY ALL"""

CARD_STATEMENTS = """
WITH charged AS (FROM card_transactions WHERE stmt_period = '2025-02' AND program_code = 'PRG1'),
billed AS (
    SELECT DISTINCT account_num, invoice_id,
        coalesce(invoice_amount, 0) <> coalesce(list_sum([dist.amount FOR dist IN dists]), 0) AS unbalanced
    FROM charged JOIN invoices USING (invoice_num)
    WHERE tier = 'BOOKED' AND invoice_source IN ('PCARD_PARTIAL', 'PCARD_FINAL', 'PCARD_CREDIT')),
stuck AS (SELECT account_num FROM charged JOIN card_changes USING (transaction_id) WHERE record_status <> 'P'),
cards AS (
    SELECT account_num, count(*) AS transaction_count, count(*) FILTER (txn_status = 'NEW') AS unmatched_count,
        coalesce(sum(amount), 0)::DECIMAL(28,2) AS statement_amount,
        coalesce(sum(list_sum([line.amount FOR line IN recon_lines])), 0)::DECIMAL(28,2) AS reconciled_amount
    FROM charged GROUP BY account_num),
counted AS (
    SELECT *, (SELECT count(*) FROM stuck s WHERE s.account_num IS NOT DISTINCT FROM c.account_num) AS stuck_requests,
        (SELECT count(*) FROM billed b WHERE b.account_num IS NOT DISTINCT FROM c.account_num) AS invoice_count,
        (SELECT count(*) FROM billed b WHERE b.account_num IS NOT DISTINCT FROM c.account_num AND unbalanced)
            AS unbalanced_invoices
    FROM cards c)
SELECT *, statement_amount = reconciled_amount AND unmatched_count = 0 AND stuck_requests = 0
    AND unbalanced_invoices = 0 AS can_close
FROM counted"""
