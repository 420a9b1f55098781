"""DuckDB SQL equivalents of the ``files`` queries."""

from ledgerloom.queries.shared_sql import MASTER_DATA_CTES


def text_at(start: int, end: int) -> str:
    return f"nullif(trim(record_text[{start}:{end}], ' '), '')"


def amount_at(start: int, end: int) -> str:
    text = text_at(start, end)
    is_valid_amount = f"regexp_full_match({text}, '-?[0-9]+([.][0-9][0-9]?)?')"
    return f"CASE WHEN {is_valid_amount} THEN TRY_CAST({text} AS DECIMAL(28,2)) END"


def count_at(start: int, end: int) -> str:
    text = text_at(start, end)
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def date_at(start: int, end: int) -> str:
    text = text_at(start, end)
    with_century = f"({text})[1:4] || '20' || ({text})[5:6]"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{6}}') THEN try_strptime({with_century}, '%m%d%Y')::DATE END"


RECORDS_CTE = """
records AS (
    SELECT *, record_text[1:1] AS kind, row_number() OVER (PARTITION BY feed,
        file_name ORDER BY record_id) AS record_no,
        max(received_at) OVER (PARTITION BY feed, file_name) AS arrived
    FROM inbound_records)"""

BILLING = f"""{MASTER_DATA_CTES}, {RECORDS_CTE},
details AS (
    SELECT record_id, file_name, record_no, arrived,
        {date_at(2, 9)} AS accounting_date, {text_at(10, 12)} AS tcode, {text_at(13, 13)} AS reverse_code,
        {text_at(15, 17)} AS document_ref, {text_at(18, 37)} AS document_number, {text_at(66, 72)} AS can,
        {text_at(75, 79)} AS object_class, ({amount_at(80, 94)})::DECIMAL(18,2) AS amount,
        {text_at(119, 124)} AS schedule_number, {text_at(162, 171)} AS task_number,
        {date_at(172, 179)} AS expenditure_item_date, {text_at(180, 180)} AS suspense_code,
        {text_at(181, 181)} AS orig_fy, nullif(concat(document_ref, document_number), '') AS doc_key,
        {text_at(2, 9)} IS NOT NULL AND accounting_date IS NULL OR {text_at(80, 94)} IS NOT NULL AND amount IS NULL
            OR {text_at(172, 179)} IS NOT NULL AND expenditure_item_date IS NULL AS bad_value
    FROM records WHERE feed = 'BILLING' AND kind = '2'),
file_facts AS (
    SELECT file_name, arrived, count(*) FILTER (kind = '1') AS headers, count(*) FILTER (kind = '4') AS trailers,
        count(*) FILTER (kind = '2') AS detail_count,
        coalesce(sum({amount_at(80, 94)}) FILTER (kind = '2'), 0)::DECIMAL(28,2) AS detail_sum,
        first({text_at(15, 16)} ORDER BY record_id) FILTER (kind = '1') AS header_batch,
        first(expected_batch ORDER BY record_id) FILTER (kind = '1') AS announced,
        max({text_at(15, 16)}) FILTER (kind = '4') AS trailer_batch,
        max({date_at(7, 14)}) FILTER (kind = '4') AS trailer_date,
        coalesce(max({count_at(17, 24)}) FILTER (kind = '4'), 0) AS stated_count,
        coalesce(max({amount_at(54, 70)}) FILTER (kind = '4'), 0) AS stated_amount,
        bool_or({text_at(172, 179)} = '01001900') FILTER (kind = '2') AS placeholder
    FROM records WHERE feed = 'BILLING' GROUP BY ALL),
verdicts AS (
    SELECT *, CASE
        WHEN headers = 0 THEN 'BAT005' WHEN headers + trailers > 2 THEN 'BAT009'
        WHEN headers + trailers = 1 THEN 'BAT006' WHEN header_batch <> announced THEN 'BAT003'
        WHEN detail_count = 0 THEN 'BAT010' WHEN trailers = 0 THEN 'BAT001' WHEN stated_count = 0 THEN 'BAT011'
        WHEN stated_count <> detail_count THEN 'BAT001' WHEN detail_sum <= 0 THEN 'BAT012'
        WHEN stated_amount <= 0 THEN 'BAT013' WHEN stated_amount <> detail_sum THEN 'BAT002'
        WHEN (header_batch = trailer_batch) IS NOT TRUE THEN 'BAT004' WHEN placeholder THEN 'BAT015' END AS error_code
    FROM file_facts),
accepted AS (SELECT * FROM verdicts WHERE error_code IS NULL),
accepted_details AS (SELECT * FROM details SEMI JOIN accepted USING (file_name)),
royalty_tasks AS (
    SELECT can, task.task_number FROM (SELECT *, unnest(tasks) AS task FROM current_projects)
    WHERE project_status NOT IN ('REJECTED', 'CLOSED')
    QUALIFY count(*) OVER (PARTITION BY can, task.task_number) = 1
        AND regexp_full_match(account_string[7:11], '[0-9]{{4}}[2-9]') AND account_string[7:10] <= '2019'),
charged AS (
    SELECT d.*, r.can IS NOT NULL AS is_royalty, CASE
        WHEN r.can IS NOT NULL AND reverse_code = '2'
            THEN CASE WHEN regexp_full_match(orig_fy, '[0-9]') THEN 2010 + TRY_CAST(orig_fy AS INT) END
        WHEN regexp_matches(d.task_number, '^[0-9]{{4}}') THEN TRY_CAST(d.task_number[1:4] AS INT) END AS can_fy
    FROM details d LEFT JOIN royalty_tasks r ON r.can = d.can AND r.task_number = d.task_number)"""

FILE_VERDICTS = f"""WITH {BILLING}
SELECT file_name, detail_count, detail_sum, error_code, error_code IS NULL AS accepted FROM verdicts"""

ORPHAN_DETAILS = f"""WITH {BILLING}
SELECT file_name, record_no, document_number, can, amount, 'E' AS record_status, 'BAT014' AS error_code
FROM details WHERE file_name IN (SELECT file_name FROM file_facts WHERE headers = 0 AND trailers = 0)"""

STAGED_LINES = f"""WITH {BILLING}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY record_id) AS line_number,
    trailer_batch AS batch_number, accounting_date, tcode, reverse_code, document_ref, document_number, can,
    task_number, can_fy, object_class, amount, expenditure_item_date, schedule_number, suspense_code,
    CASE WHEN bad_value THEN 'E' ELSE 'N' END AS record_status, CASE WHEN bad_value THEN 'BAD_VALUE' END AS error_code
FROM charged JOIN accepted USING (file_name)"""

STAGED_BATCHES = f"""WITH {BILLING}
SELECT file_name, trailer_batch AS batch_number, {text_at(42, 42)} AS agency_code,
    {text_at(43, 44)} AS accounting_point, stated_count AS lines_total, stated_amount AS lines_total_amount,
    trailer_date AS accounting_date, 'N' AS batch_status
FROM accepted JOIN records USING (file_name) WHERE feed = 'BILLING' AND kind = '1'"""

DETAIL_YEARS = f"""WITH {BILLING}
SELECT record_id, is_royalty, can_fy, coalesce(
    (SELECT max(fiscal_year) FROM periods WHERE expenditure_item_date BETWEEN start_date AND end_date),
        can_fy) AS new_fy
FROM charged"""

PAYROLL_SECTIONS = f"""WITH {RECORDS_CTE},
sectioned AS (
    SELECT *, count(*) FILTER (kind = '1') OVER (PARTITION BY file_name ORDER BY record_id) AS section_no
    FROM records WHERE feed = 'PAYROLL' AND kind IN ('1', '2', '4')),
sections AS (
    SELECT file_name, section_no, max({text_at(15, 16)}) FILTER (kind = '1') AS batch_number,
        count(*) FILTER (kind = '2') AS detail_count,
        coalesce(sum({amount_at(80, 94)}) FILTER (kind = '2'), 0)::DECIMAL(28,2) AS detail_sum,
        last(coalesce({count_at(17, 24)}, 0) ORDER BY record_id) FILTER (kind = '4') AS trailer_count,
        last(coalesce({amount_at(54, 70)}, 0) ORDER BY record_id) FILTER (kind = '4') AS trailer_amount,
        count(*) FILTER (kind = '4') AS trailers
    FROM sectioned GROUP BY ALL)
SELECT * EXCLUDE (trailers), CASE
    WHEN section_no = 0 THEN 'NO_HEADER' WHEN trailers = 0 THEN 'NO_TRAILER' WHEN trailers > 1 THEN 'EXTRA_TRAILER'
    WHEN detail_count <> trailer_count THEN 'COUNT' WHEN detail_sum <> trailer_amount THEN 'AMOUNT'
        ELSE 'OK' END AS verdict
FROM sections"""

PAYROLL_CHARGES = f"""WITH {MASTER_DATA_CTES}, {RECORDS_CTE},
charges AS (
    SELECT {text_at(66, 72)} AS can, {text_at(62, 65)} AS can_fy, {text_at(75, 79)} AS object_class,
        count(*) AS line_count, count(DISTINCT file_name) AS file_count,
        sum(coalesce({amount_at(80, 94)}, 0) * CASE WHEN record_text[13:13] = '2' THEN -1 ELSE 1 END)::DECIMAL(28,2)
            AS net_amount
    FROM records WHERE feed = 'PAYROLL' AND kind = '2' GROUP BY ALL)
SELECT *,
    CASE WHEN can IS NULL THEN 'TXN008'
        WHEN (SELECT count(*) FROM chargeable_projects p WHERE p.can = c.can) <> 1 THEN 'TXN009' END AS can_error,
    CASE WHEN object_class IS NULL THEN 'TXN006'
        WHEN (SELECT count(DISTINCT lookup_code) FROM active_lookups
            WHERE lookup_type = 'EXPENDITURE_TYPE' AND lookup_code[1:5] = object_class) <> 1
                THEN 'TXN007' END AS class_error
FROM charges c"""

RESENT_FILES = """
WITH contents AS (
    SELECT feed, file_name, max(received_at) AS arrived, list(record_text ORDER BY record_id) AS content
    FROM inbound_records GROUP BY ALL)
SELECT feed, file_name, first(file_name) OVER (PARTITION BY feed, content ORDER BY arrived, file_name) AS original_file,
    len(content) AS record_count
FROM contents QUALIFY original_file <> file_name"""

PURGED_FILES = f"""WITH {BILLING},
contents AS (
    SELECT file_name, list(record_text ORDER BY record_id) AS content FROM records WHERE feed = 'BILLING' GROUP BY ALL),
reasons AS (
    SELECT *, coalesce(error_code, CASE WHEN row_number() OVER (
        PARTITION BY content, error_code ORDER BY arrived, file_name) > 1 THEN 'RESENT' END) AS reason
    FROM verdicts JOIN contents USING (file_name))
SELECT file_name, reason, reason IS NOT NULL AS purged, if(purged, headers + trailers, 0) AS controls_removed,
    if(purged, detail_count, 0) AS details_removed, if(purged, 0, headers + trailers + detail_count) AS records_kept
FROM reasons"""

FILE_OVERLAPS = f"""WITH {BILLING}
SELECT doc_key, count(DISTINCT file_name) AS file_count, count(*) AS line_count,
    first(file_name ORDER BY arrived, file_name) AS first_file, last(file_name ORDER BY arrived, file_name) AS last_file
FROM accepted_details WHERE doc_key IS NOT NULL GROUP BY ALL HAVING file_count >= 2"""

FILE_WAVES = f"""WITH RECURSIVE {BILLING},
holdings AS (SELECT DISTINCT file_name, arrived, doc_key FROM accepted_details WHERE doc_key IS NOT NULL),
dependencies AS (
    SELECT DISTINCT l.file_name, e.file_name AS earlier, e.arrived
    FROM holdings l JOIN holdings e ON l.doc_key = e.doc_key AND (e.arrived, e.file_name) < (l.arrived, l.file_name)),
chains(file_name, wave) AS (
    SELECT file_name, 1::BIGINT FROM accepted
    UNION SELECT d.file_name, wave + 1 FROM chains c JOIN dependencies d ON d.earlier = c.file_name)
SELECT file_name, (SELECT max(wave) FROM chains c WHERE c.file_name = a.file_name) AS wave,
    (SELECT last(earlier ORDER BY d.arrived, earlier) FROM dependencies d WHERE d.file_name = a.file_name) AS waits_for,
    (SELECT count(*) FROM holdings h WHERE h.file_name = a.file_name) AS document_count
FROM accepted a"""

FILE_GROUPS = f"""WITH RECURSIVE {BILLING},
holdings AS (SELECT DISTINCT file_name, doc_key FROM accepted_details),
clearings AS (
    SELECT DISTINCT c.file_name AS one, d.file_name AS other
    FROM accepted_details c JOIN accepted_details d USING (schedule_number)
        WHERE c.suspense_code = 'C' AND d.tcode = '241'),
links AS (
    SELECT a.file_name AS one, b.file_name AS other FROM holdings a JOIN holdings b USING (doc_key)
    UNION SELECT one, other FROM clearings UNION SELECT other, one FROM clearings),
reach(file_name, member) AS (
    SELECT file_name, file_name FROM accepted UNION SELECT file_name, other FROM reach JOIN links ON one = member)
SELECT r.file_name, min(member) AS group_file, count(*) AS group_files, sum(detail_count)::BIGINT AS group_lines
FROM reach r JOIN accepted a ON a.file_name = member GROUP BY ALL"""
