"""DuckDB SQL equivalents of the queries in ``lines``."""

from ledgerloom.queries.shared_sql import LEDGER_CTES, TODAY


def _is_blank(column: str) -> str:
    return f"coalesce(trim({column}::VARCHAR, ' '), '') = ''"


def _error_if_blank(column: str, error_code: str) -> str:
    return f"CASE WHEN {_is_blank(column)} THEN '{error_code}' END"


_FUNDED_CTE = """
funded AS (
    SELECT l.*, string_split(p.account_string, '.') AS parts, CASE
        WHEN can_fy IS NULL THEN NULL WHEN regexp_full_match(parts[1][11:11], '[2-9]') THEN parts[1]
        ELSE parts[1][1:6] || can_fy || parts[1][11:] END AS fund
    FROM lines l LEFT JOIN first_projects p USING (can))"""

FUND_TYPES = "SELECT lookup_code AS fund, attribute2 AS fund_type FROM lookups WHERE lookup_type = 'FUND'"

LINE_SETUPS = f"""WITH {LEDGER_CTES},
feeders AS (
    SELECT * FROM active_lookups WHERE lookup_type = 'BATCH' AND attribute2 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY lookup_code) = 1)
SELECT line_id, t.lookup_id IS NOT NULL AS tcode_found, t.attribute1 AS balance_flag, t.attribute5 AS paired_tcode,
    t.attribute6 AS suspense_tcode, f.lookup_id IS NOT NULL AS feeder_found, f.meaning AS feeder_name,
    f.attribute2 AS journal_category
FROM lines LEFT JOIN tcode_setups t ON t.lookup_code = tcode LEFT JOIN feeders f ON f.lookup_code = batch_number"""

POSTING_PERIODS = f"""WITH {LEDGER_CTES},
batches AS (
    SELECT file_name, batch_number, coalesce(max(accounting_date), {TODAY}) AS latest_date FROM waiting GROUP BY ALL)
SELECT b.*, lookup_code AS period_name,
    CASE WHEN start_date > {TODAY} THEN start_date WHEN start_date IS NOT NULL THEN {TODAY} END AS posting_date
FROM batches b LEFT JOIN (SELECT * FROM periods WHERE attribute3 = 'N' AND attribute2 = 'O')
    ON start_date >= date_trunc('month', latest_date)
QUALIFY row_number() OVER (PARTITION BY file_name, batch_number ORDER BY start_date, lookup_id) = 1"""

MAPPED_CODES = f"""WITH {LEDGER_CTES}, {_FUNDED_CTE},
typed AS (
    SELECT l.*, f.attribute2 AS fund_type
    FROM funded l LEFT JOIN (SELECT * FROM first_lookups WHERE lookup_type = 'FUND') f ON f.lookup_code = fund),
fits AS (
    SELECT line_id, lookup_id, attribute1 AS new_tcode,
        list_position(['WIF', 'PIF', 'WF', 'PF', 'WI', 'PI', 'IF', 'W', 'P', 'F', 'I', ''], concat(
            CASE WHEN attribute4 = object_class THEN 'W' WHEN attribute4 IS NOT NULL THEN 'P' END,
            CASE WHEN attribute5 IS NOT NULL THEN 'I' END, CASE WHEN attribute6 IS NOT NULL THEN 'F' END)) AS rule_rank
    FROM typed JOIN active_lookups ON lookup_type = 'TCODE_RULE' AND attribute2 = tcode AND attribute3 = fund_type
    WHERE attribute1 IS NOT NULL AND (attribute4 IS NULL OR attribute4 IN (object_class, object_class[1:2]))
        AND (attribute5 IS NULL OR attribute5 = ier) AND (attribute6 IS NULL OR attribute6 = batch_number)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY rule_rank, lookup_id) = 1)
SELECT line_id, fund_type, new_tcode, rule_rank FROM typed LEFT JOIN fits USING (line_id)"""

LINE_ACCOUNTS = f"""WITH {LEDGER_CTES}, {_FUNDED_CTE},
accounts AS (
    SELECT line_id, CASE WHEN len(parts) = 14 THEN fund || '.' || can_fy || '.' || array_to_string(parts[3:9], '.')
        || '.' || object_class || '.' || gl_code || '.' || array_to_string(parts[12:14], '.') END AS account_string
    FROM funded)
SELECT line_id, account_string, coalesce(lookup_id, 0) AS combination_id, lookup_id IS NULL AS failed
FROM accounts LEFT JOIN (SELECT * FROM first_lookups WHERE lookup_type = 'COMBINATION')
    ON lookup_code = account_string"""

BUDGET_ACCOUNTS = f"""WITH {LEDGER_CTES},
split AS (SELECT *, string_split(account_string, '.') AS parts FROM ({LINE_ACCOUNTS}) WHERE account_string IS NOT NULL),
pairs AS (
    SELECT l.lookup_code AS gl, s.lookup_code AS fund, string_split(s.attribute2, '.') AS spread, s.attribute3 AS types
    FROM active_lookups l JOIN lookups s USING (attribute1)
    WHERE l.lookup_type = 'BUDGET_LEVEL' AND s.lookup_type = 'BUDGET_SPREAD'),
found AS (
    SELECT line_id, parts, count(fund) AS match_count, first(spread) AS spread, first(types) AS types
    FROM split LEFT JOIN pairs ON gl = parts[11] AND fund = parts[1] GROUP BY ALL)
SELECT line_id, match_count, array_to_string([
    CASE WHEN match_count = 1 AND n NOT IN (1, 11) AND n <= 14 AND types[n:n] = 'N' THEN coalesce(spread[n], '')
    ELSE parts[n] END FOR n IN range(1, len(parts) + 1)], '.') AS budget_account
FROM found"""

MISSING_FIELDS = f"""WITH {LEDGER_CTES}
SELECT line_id, nullif(concat_ws(',', {_error_if_blank("expenditure_item_date", "TXN035")},
    {_error_if_blank("document_number", "TXN001")}, {_error_if_blank("can_fy", "TXN002")}, {_error_if_blank("object_class", "TXN006")},
    {_error_if_blank("can", "TXN008")}, {_error_if_blank("task_number", "TXN033")}, {_error_if_blank("tcode", "TXN010")},
    {_error_if_blank("reverse_code", "TXN012")}), '') AS error_codes,
    coalesce(len(string_split(error_codes, ',')), 0)::INT AS error_count
FROM (SELECT * EXCLUDE (error_codes) FROM new_lines)"""

LINE_CODE_ERRORS = f"""WITH {LEDGER_CTES}
SELECT line_id,
    CASE WHEN NOT {_is_blank("tcode")} AND tcode NOT IN (SELECT lookup_code FROM tcode_setups)
        THEN 'TXN011' END AS tcode_error,
    CASE WHEN NOT {_is_blank("reverse_code")} AND reverse_code NOT IN ('1', '2') THEN 'TXN013' END AS reverse_error
FROM new_lines"""

EXPENDITURE_TYPES = f"""WITH {LEDGER_CTES}
SELECT line_id, count(DISTINCT lookup_code) AS type_count,
    CASE WHEN type_count = 1 THEN max(lookup_code) END AS expenditure_type,
    CASE WHEN type_count <> 1 THEN 'TXN007' END AS error_code
FROM new_lines LEFT JOIN (SELECT * FROM active_lookups WHERE lookup_type = 'EXPENDITURE_TYPE')
    ON lookup_code[1:5] = object_class
WHERE NOT {_is_blank("object_class")} GROUP BY line_id"""

LINE_PROJECTS = f"""WITH {LEDGER_CTES}
SELECT line_id, count(p.project_id) AS project_count,
    CASE WHEN project_count = 1 THEN max(p.project_id) END AS project_id,
    CASE WHEN project_count <> 1 THEN 'TXN009' END AS error_code
FROM new_lines LEFT JOIN chargeable_projects p USING (can) WHERE NOT {_is_blank("can")} GROUP BY line_id"""

LINE_TASKS = f"""WITH {LEDGER_CTES},
candidates AS (
    SELECT line_id, project_id, project_number, org_code, task.task_id,
        expenditure_item_date BETWEEN coalesce(task.start_date, {TODAY})
            AND coalesce(task.end_date, 'infinity') AS covers
    FROM new_lines l JOIN (SELECT *, unnest(tasks) AS task FROM chargeable_projects) p
        ON p.can = l.can AND task.task_number = l.task_number),
winners AS (SELECT * FROM candidates WHERE covers QUALIFY count(*) OVER (PARTITION BY line_id) = 1)
SELECT line_id, project_id, project_number, org_code, task_id, CASE WHEN task_id IS NOT NULL THEN NULL
    WHEN (SELECT count(*) FROM candidates c WHERE c.line_id = l.line_id) = 1 THEN 'TXN037'
        ELSE 'TXN034' END AS error_code
FROM new_lines l LEFT JOIN winners USING (line_id) WHERE NOT {_is_blank("task_number")}"""

FUND_YEARS = f"""WITH {LEDGER_CTES},
this_period AS (
    SELECT fiscal_year FROM periods
    WHERE attribute3 = 'N' AND attribute2 IN ('O', 'F', 'C') AND {TODAY} BETWEEN start_date AND end_date
    ORDER BY lookup_id LIMIT 1),
keyed AS (
    SELECT line_id, can_fy, CASE WHEN account_string[11:11] IN ('0', '1')
        THEN account_string[1:6] || can_fy || account_string[11:13] ELSE account_string[1:13] END AS fund_key
    FROM new_lines LEFT JOIN first_projects USING (can) WHERE can_fy IS NOT NULL),
dated AS (
    SELECT *, (SELECT first(end_date ORDER BY lookup_id) FROM lookups
        WHERE lookup_type = 'FUND' AND lookup_code[1:13] = fund_key) AS cancelled_on
    FROM keyed)
SELECT line_id, fund_key, cancelled_on, CASE WHEN NOT EXISTS (FROM this_period) THEN 'TXN005'
    WHEN cancelled_on < DATE '2025-09-30' THEN 'TXN003' WHEN can_fy > (FROM this_period) THEN 'TXN004' END AS error_code
FROM dated"""

MATCHING_FUND_COUNTS = f"""WITH {LEDGER_CTES},
fitting AS (
    SELECT can, lookup_code AS fund FROM projects JOIN lookups
        ON lookup_code[1:6] = account_string[1:6] AND lookup_code[12:13] = account_string[12:13]
    WHERE lookup_type = 'FUND' AND length(lookup_code) >= 13 AND length(account_string) >= 13
        AND (lookup_code[11:11] = account_string[11:11] OR starts_with(account_string, '080566')))
SELECT line_id, count(DISTINCT fund) AS fund_count, CASE WHEN fund_count = 0 THEN 'TXN038' END AS error_code
FROM new_lines l LEFT JOIN fitting f ON f.can = l.can AND fund[7:10] = task_number[1:4]
WHERE NOT {_is_blank("l.can")} GROUP BY line_id"""

LINE_ERRORS = f"""WITH {LEDGER_CTES},
errors(line_id, code) AS (
    SELECT line_id, unnest(string_split(error_codes, ',')) FROM ({MISSING_FIELDS})
    UNION ALL SELECT line_id, unnest([tcode_error, reverse_error]) FROM ({LINE_CODE_ERRORS})
    UNION ALL SELECT line_id, error_code FROM ({EXPENDITURE_TYPES})
    UNION ALL SELECT line_id, error_code FROM ({LINE_PROJECTS})
    UNION ALL SELECT line_id, error_code FROM ({LINE_TASKS})
    UNION ALL SELECT line_id, error_code FROM ({FUND_YEARS})
    UNION ALL SELECT line_id, error_code FROM ({MATCHING_FUND_COUNTS})
    UNION ALL SELECT line_id, 'NO_PERIOD' FROM new_lines WHERE expenditure_item_date IS NOT NULL AND NOT EXISTS (
        FROM periods WHERE attribute3 = 'N' AND expenditure_item_date BETWEEN start_date AND end_date))
SELECT line_id, CASE WHEN count(code) > 0 THEN 'E' ELSE 'N' END AS record_status,
    string_agg(code, ',' ORDER BY list_position([
        'TXN035', 'NO_PERIOD', 'TXN001', 'TXN002', 'TXN003', 'TXN004', 'TXN005', 'TXN006', 'TXN007', 'TXN008', 'TXN009',
        'TXN038', 'TXN033', 'TXN037', 'TXN034', 'TXN010', 'TXN011', 'TXN012', 'TXN013'], code)) AS error_codes
FROM new_lines LEFT JOIN errors USING (line_id) GROUP BY line_id"""
