"""CTEs and SQL helpers shared by the DuckDB query modules."""

TODAY = "DATE '2025-03-14'"

IS_ACTIVE = f"""(enabled_flag IS NULL OR enabled_flag = 'Y')
    AND (start_date IS NULL OR start_date <= {TODAY}) AND (end_date IS NULL OR end_date >= {TODAY})"""

MASTER_DATA_CTES = f"""
active_lookups AS (SELECT * FROM lookups WHERE {IS_ACTIVE}),
first_lookups AS (
    SELECT * FROM lookups QUALIFY lookup_id = min(lookup_id) OVER (PARTITION BY lookup_type, lookup_code)),
first_projects AS (SELECT * FROM projects QUALIFY project_id = min(project_id) OVER (PARTITION BY can)),
current_projects AS (SELECT * FROM projects WHERE template_flag = 'N' AND {IS_ACTIVE}),
chargeable_projects AS (SELECT * FROM current_projects WHERE project_status = 'APPROVED'),
tcode_setups AS (
    SELECT * FROM active_lookups WHERE lookup_type = 'TCODE' QUALIFY count(*) OVER (PARTITION BY lookup_code) = 1),
periods AS (
    SELECT *, CASE WHEN regexp_full_match(attribute1, '[0-9]{{4}}') THEN attribute1::INT END AS fiscal_year
    FROM lookups WHERE lookup_type = 'PERIOD')"""

LINE_CTES = """
lines AS (
    SELECT *, nullif(trim(concat(document_ref, document_number), ' '), '') AS doc_key,
        CASE WHEN reverse_code = '2' THEN -coalesce(amount, 0) ELSE coalesce(amount, 0) END AS signed,
        coalesce(error_codes, []) AS codes
    FROM ledger_lines),
waiting AS (SELECT * FROM lines WHERE tier = 'INTERFACE'),
new_lines AS (SELECT * FROM waiting WHERE record_status = 'N'),
live AS (SELECT * FROM lines WHERE record_status IN ('N', 'V', 'P'))"""

LEDGER_CTES = f"{MASTER_DATA_CTES}, {LINE_CTES}"


def fiscal_year(date_expr: str) -> str:
    return f"year({date_expr} + INTERVAL 3 MONTH)::INT"


def join_codes_sql(codes_expr: str) -> str:
    return (
        f"CASE WHEN len({codes_expr}) > 0 THEN array_to_string({codes_expr}, ',') END"
    )
