"""DuckDB SQL equivalents of the queries in ``reports``."""

from ledgerloom.queries.shared_sql import MASTER_DATA_CTES, fiscal_year

_LEGACY_CTE = f"""
legacy AS (
    SELECT *, ([y FOR y IN range({fiscal_year("parm_date")} - 5, {fiscal_year("parm_date")} + 5)
        IF (y % 10)::VARCHAR = fy])[1]::INT AS fiscal_year
    FROM grant_transactions WHERE origin IN ('LEGACY_STAGING', 'LEGACY_ARCHIVE'))"""

EXPANDED_FISCAL_YEARS = f"WITH {_LEGACY_CTE} SELECT origin, record_id, fy, parm_date, fiscal_year FROM legacy"

GRANT_LEDGER = f"""WITH {MASTER_DATA_CTES}, {_LEGACY_CTE},
modern AS (
    SELECT * EXCLUDE (icd), date_trunc('day', accounting_date)::TIMESTAMP AS received_date,
        date_trunc('day', creation_date)::TIMESTAMP AS input_date,
        CASE WHEN tcode IN ('050', '059') THEN 'Obligation' WHEN tcode = '040' THEN 'Commitment' END AS doc_type
    FROM grant_transactions)
SELECT record_id, grant_number, fy AS fiscal_year, can, o.description AS icd, object_class, amount, tcode,
    increase_or_decrease, if(amount <> 0, posted_date::DATE, NULL) AS post_date, document_number, revision, ein,
    received_date, input_date, doc_type, if(post_date IS NULL, 'Unposted', 'Posted') AS doc_status, appl_number,
    sent_date, txn_source, NULL AS error_code, NULL AS error_message
FROM modern LEFT JOIN journals ON header_id = journal_id LEFT JOIN first_projects USING (can)
    LEFT JOIN (SELECT * FROM first_lookups WHERE lookup_type = 'ORG') o
    ON lookup_code = nullif(string_split(account_string, '.')[4], '')
WHERE origin = 'HISTORY' AND record_status = 'P' AND amount IS NOT NULL
UNION ALL
SELECT record_id, grant_number, fy, can, nullif(string_split(lookup_code, '.')[4], ''), object_class, amount, tcode,
    increase_or_decrease, NULL, document_number, revision, ein, received_date, input_date, doc_type, 'Error',
    appl_number, NULL, txn_source, error_code, error_message
FROM modern LEFT JOIN (SELECT * FROM lookups WHERE lookup_type = 'COMBINATION') ON lookup_id = combination_id
WHERE origin = 'INTERFACE' AND record_status = 'E'
UNION ALL
SELECT record_id, grant_number, fiscal_year::VARCHAR, can, icd, object_class, amount, tcode, increase_or_decrease,
    ledger_date::DATE, document_number, revision, ein, creation_date, creation_date, 'Obligation',
    if(ledger_date IS NULL, 'Unposted', 'Posted'), NULL, NULL, 'Legacy', NULL, NULL
FROM legacy WHERE batch_number = '85'"""

GRANT_TOTALS = f"""
SELECT fiscal_year, icd, doc_type, count(*) AS row_count, count(DISTINCT grant_number) AS grant_count,
    coalesce(sum(net) FILTER (doc_status = 'Posted'), 0)::DECIMAL(28,2) AS posted_amount,
    coalesce(sum(net) FILTER (doc_status = 'Unposted'), 0)::DECIMAL(28,2) AS unposted_amount,
    coalesce(sum(net) FILTER (doc_status = 'Error'), 0)::DECIMAL(28,2) AS error_amount
FROM (SELECT *, if(increase_or_decrease = '2', -amount, amount) AS net FROM ({GRANT_LEDGER})) GROUP BY ALL"""

AWARD_ORDERS = """
WITH keyed AS (
    SELECT dockey, verkey, trim(docnum, ' ') AS d, trim(ordernum, ' ') AS o, nullif(CASE
        WHEN awardtype = '225' AND parent_key IS NOT NULL THEN CASE
            WHEN docnum LIKE 'HHSN%' AND ordernum LIKE 'HHSN%' THEN d[5:11] || d[13:] || o[5:]
            WHEN docnum LIKE '75%' AND ordernum LIKE '75%' THEN d[4:9] || d[12:] || o[4:]
            WHEN docnum LIKE 'HHSN%' AND ordernum LIKE '75%' THEN d[5:7] || d[10:11] || d[14:] || o[4:] END
        WHEN awardtype IN ('222', '225') AND parent_key IS NULL THEN if(ordernum LIKE 'HHSN%', o[5:], o)
        WHEN awardtype NOT IN ('221', '223', '226', '227', '245', '248') THEN if(docnum LIKE 'HHSN%', d[5:], d)
        ELSE d END, '') AS po_key
    FROM award_versions)
SELECT dockey, verkey, po_key, po_header_id FROM keyed LEFT JOIN purchase_orders ON po_number = po_key"""

VENDOR_CHANGES = f"""WITH {MASTER_DATA_CTES},
ranked AS (
    SELECT *, verkey = max(verkey) OVER (PARTITION BY dockey) AS is_current,
        verkey = max(verkey) FILTER (award_status = '5') OVER (PARTITION BY dockey, docnum, ordernum) AS last_released
    FROM award_versions),
sited AS (
    SELECT *, address.addresscode AS site FROM (SELECT *, unnest(addresses) AS address FROM ranked)
    WHERE doctype = '500' AND (parent_key IS NULL OR parent_key < 1) AND vendor_code IS NOT NULL
        AND address.addrtype = CASE awardtype WHEN '224' THEN '123' ELSE '114' END),
people AS (
    SELECT a.lookup_id, a.attribute1 AS letters, coalesce(l.meaning, a.meaning) AS name, l.attribute1 AS email,
        l.attribute2 AS employee
    FROM lookups a LEFT JOIN (SELECT * FROM first_lookups WHERE lookup_type = 'LOCAL_USER') l USING (lookup_code)
    WHERE a.lookup_type = 'AWARD_USER')
SELECT c.dockey, c.verkey, c.docnum, c.ordernum, c.versionnum, c.site_code, c.reason, c.awardtype,
    if(c.awardtype IN ('222', '225'), 'External ' || t.meaning, t.meaning) AS award_type_name,
    po_header_id, if(po_header_id IS NULL, NULL, po_key) AS po_number,
    c.vendor_code AS to_vendor, c.site AS to_site, e.vendor_code AS from_vendor, e.site AS from_site,
    f.name AS officer_name, f.email AS officer_email, f.employee AS officer_employee,
    b.name AS buyer_name, b.email AS buyer_email, b.employee AS buyer_employee,
    w.name AS owner_name, w.email AS owner_email, w.employee AS owner_employee
FROM sited c JOIN sited e ON e.dockey = c.dockey
    JOIN ({AWARD_ORDERS}) m ON m.dockey = c.dockey AND m.verkey = c.verkey
    JOIN first_lookups t ON t.lookup_type = 'AWARD_TYPE' AND t.lookup_code = c.awardtype
    LEFT JOIN people f ON f.lookup_id = c.officer_key LEFT JOIN people b ON b.lookup_id = c.buyer_key
    LEFT JOIN people w ON w.lookup_id = c.owner_key
WHERE c.is_current AND c.award_status = '1' AND c.reason IN ('J', 'V') AND e.last_released AND e.docnum IS NOT NULL
    AND t.meaning IS NOT NULL AND concat(f.letters, b.letters) LIKE '%A%'"""

ITEM_PRICES = """
WITH sellable AS (
    SELECT *, ([p FOR p IN prices IF p.uom = stock_items.uom])[1] AS price FROM stock_items
    WHERE org_code = 477 AND item_status NOT IN ('OBSOLETE', 'Inactive', 'DISCONT''D'))
SELECT item_id, org_code, item_number, description, item_status, unit_of_issue, uom, price.sale_price,
    price.final_sale_price,
    list_max([greatest(l.line_updated, l.attribute_updated, last_update_date) FOR l IN list_lines
        IF l.product_attribute = 'PRICING_ATTRIBUTE1' AND l.line_updated IS NOT NULL
            AND l.attribute_updated IS NOT NULL])
        AS last_change
FROM sellable"""
