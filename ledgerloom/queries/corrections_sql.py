"""DuckDB SQL equivalents of the ``corrections`` queries."""

GUARDED_FIXES = """
WITH picked AS (
    SELECT DISTINCT logged.action_reason, transaction_id, dispute_txn_id AS old_dispute_txn_id,
        clear_disp_cr_flag AS old_clear_flag
    FROM (SELECT *, unnest(actions) AS logged FROM card_transactions)
    WHERE transaction_type = 'CREDIT' AND starts_with(logged.action_reason, 'Set to Unmatched')),
counted AS (SELECT *, count(*) OVER (PARTITION BY action_reason) AS selected FROM picked)
SELECT action_reason, transaction_id, selected, selected = 1 AS applied, old_dispute_txn_id, old_clear_flag,
    if(min(selected) OVER credit = 1, NULL, old_dispute_txn_id) AS dispute_txn_id,
    if(min(selected) OVER credit = 1, 'N', old_clear_flag) AS clear_disp_cr_flag
FROM counted WINDOW credit AS (PARTITION BY transaction_id)"""

REASSIGNED_JOURNALS = """
WITH flagged AS (
    SELECT *, bool_or(ledger_code = -1) OVER (PARTITION BY batch_id) AS header_selected,
        if(len([l FOR l IN journal_lines IF l.ledger_code = -1]) > 0, journal_lines, []) AS fixed
    FROM journals)
SELECT header_id, batch_id, header_selected, f.ledger_code AS old_ledger_code,
    if(header_selected, 1, f.ledger_code) AS ledger_code, len(fixed) AS lines_updated,
    len([l FOR l IN fixed IF l.ledger_code IS DISTINCT FROM 1]) AS lines_changed
FROM flagged f WHERE header_selected OR len(fixed) > 0"""
