"""DuckDB SQL equivalents of the queries in ``invoices``."""

from ledgerloom.queries.shared_sql import TODAY

_INVOICE_CTES = """
card_invoices AS (SELECT * FROM invoices WHERE invoice_source IN ('PCARD_PARTIAL', 'PCARD_FINAL', 'PCARD_CREDIT')),
booked AS (SELECT * FROM card_invoices WHERE tier = 'BOOKED'),
in_period AS (
    SELECT invoice_id FROM booked WHERE invoice_num IN (
        SELECT invoice_num FROM card_transactions WHERE stmt_period = '2025-02' AND program_code = 'PRG1')),
all_dists AS (SELECT invoice_id, unnest(dists, max_depth := 2) FROM invoices),
all_holds AS (SELECT invoice_id, unnest(holds, max_depth := 2) FROM booked),
all_shipments AS (SELECT po_header_id, unnest(shipments, max_depth := 2) FROM purchase_orders),
order_dists AS (SELECT po_number, unnest(distributions, max_depth := 2) FROM purchase_orders),
variance_held AS (SELECT invoice_id FROM all_holds WHERE hold_code = 'DIST VARIANCE' AND release_code IS NULL)"""

CLEARED_FLAGS = """
SELECT invoice_id, tier, invoice_source, 'N' AS exclusive_payment_flag FROM invoices i
WHERE starts_with(invoice_source, 'PCARD') AND i.exclusive_payment_flag = 'Y' AND CASE tier
    WHEN 'BOOKED' THEN amount_paid IS NULL OR amount_paid = 0 WHEN 'INTERFACE' THEN import_status <> 'PROCESSED' END"""

REPAIRED_LINES = f"""WITH {_INVOICE_CTES},
refused AS (
    SELECT * FROM (
        SELECT invoice_id, unnest(interface_lines, max_depth := 2),
            if(exclusive_payment_flag = 'Y' AND import_status IS NOT NULL, 'N', exclusive_payment_flag) AS flag
        FROM card_invoices WHERE tier = 'INTERFACE' AND import_status IS DISTINCT FROM 'PROCESSED')
    QUALIFY bool_or(list_contains(reject_codes, 'INVALID SHIPMENT TYPE')) OVER (PARTITION BY invoice_id)),
codings AS (SELECT DISTINCT * EXCLUDE (po_distribution_id, line_location_id) FROM order_dists),
judged AS (
    SELECT *, CASE WHEN po_number IS NULL THEN 'UNMATCHED' ELSE
        CASE (SELECT count(*) FROM codings c WHERE c.po_number = r.po_number)
        WHEN 0 THEN 'NO_ORDER' WHEN 1 THEN 'RECODED' ELSE 'CONFLICT' END END AS outcome
    FROM refused r)
SELECT invoice_id, invoice_line_id, outcome, po_number, project_number, task_number, expenditure_type,
    expenditure_item_date, expenditure_org, flag AS exclusive_payment_flag
FROM judged WHERE outcome IN ('UNMATCHED', 'CONFLICT')
UNION ALL
SELECT invoice_id, invoice_line_id, outcome, if(c.project_number IS NULL, po_number, NULL), c.project_number,
    c.task_number, c.expenditure_type, c.expenditure_item_date, c.expenditure_org, flag
FROM judged LEFT JOIN codings c USING (po_number) WHERE outcome IN ('NO_ORDER', 'RECODED')"""

REBOOKED_DISTS = f"""WITH {_INVOICE_CTES},
held AS (
    SELECT * FROM all_dists d SEMI JOIN in_period USING (invoice_id)
    WHERE (reversal_flag IS NULL OR reversal_flag = 'N')
        AND NOT EXISTS (FROM all_dists r WHERE r.invoice_id = d.invoice_id AND r.parent_reversal_id = d.dist_id)
        AND EXISTS (
            FROM order_dists o JOIN all_shipments USING (line_location_id) JOIN all_holds h USING (line_location_id)
            WHERE o.po_distribution_id = d.po_distribution_id AND h.invoice_id = d.invoice_id
                AND closed_code = 'FINALLY CLOSED' AND hold_code = 'FINAL MATCHING' AND release_code IS NULL)),
added AS (
    SELECT invoice_id, dist_id AS source_dist_id, 'REVERSAL' AS kind, -amount AS amount,
        -quantity_invoiced AS quantity_invoiced, -pa_quantity AS pa_quantity, -quantity_variance AS quantity_variance,
        -base_quantity_variance AS base_quantity_variance, unit_price, po_distribution_id, 'Y' AS reversal_flag,
        dist_id AS parent_reversal_id
    FROM held
    UNION ALL BY NAME
    SELECT invoice_id, dist_id AS source_dist_id, 'REBOOKING' AS kind, amount, pa_quantity FROM held WHERE amount > 0)
SELECT invoice_id, source_dist_id, kind,
    ((SELECT coalesce(max(line_number), 0) FROM all_dists d WHERE d.invoice_id = a.invoice_id)
        + row_number() OVER (PARTITION BY invoice_id ORDER BY kind DESC, source_dist_id))::INT AS line_number,
    * EXCLUDE (invoice_id, source_dist_id, kind), 'N' AS posted_flag, {TODAY} AS accounting_date
FROM added a"""

BALANCING_DISTS = f"""WITH {_INVOICE_CTES},
largest AS (
    SELECT d.*, (invoice_amount - sum(amount) OVER (PARTITION BY invoice_id))::DECIMAL(28,2) AS gap
    FROM all_dists d JOIN booked USING (invoice_id) SEMI JOIN variance_held USING (invoice_id)
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY amount DESC NULLS LAST, dist_id DESC) = 1)
SELECT invoice_id, dist_id AS source_dist_id, 99 AS line_number, gap AS amount,
    if(gap > 0, 'P-Card Upward Adjustment', 'P-Card Downward Adjustment') AS description, reversal_flag,
        quantity_variance,
    NULL::BIGINT AS po_distribution_id, NULL::DECIMAL(18,5) AS quantity_invoiced, NULL::DECIMAL(18,5) AS pa_quantity,
    NULL::DECIMAL(18,5) AS unit_price, 'N' AS posted_flag, {TODAY} AS accounting_date
FROM largest WHERE gap <> 0"""

CAPPED_SHIPMENTS = f"""WITH {_INVOICE_CTES}
SELECT po_header_id, line_location_id, quantity, s.quantity_billed AS old_quantity_billed,
    if(s.quantity_billed > quantity, quantity, s.quantity_billed) AS quantity_billed,
    (s.quantity_billed > quantity) IS TRUE AS capped
FROM all_shipments s WHERE line_location_id IN (
    SELECT line_location_id FROM all_holds JOIN in_period USING (invoice_id)
    WHERE hold_code = 'QTY ORD' AND status_flag IS DISTINCT FROM 'R')"""

ADJUSTED_INVOICES = f"""WITH {_INVOICE_CTES},
standing AS (
    SELECT invoice_id, 'STORED' AS kind, amount FROM all_dists UNION ALL SELECT invoice_id, kind, amount
        FROM ({REBOOKED_DISTS})),
counted AS (
    SELECT invoice_id, invoice_amount, exclusive_payment_flag AS flag, count(*) FILTER (kind = 'REVERSAL') AS reversals,
        count(*) FILTER (kind = 'REBOOKING') AS rebookings, count(kind) AS dist_lines, sum(amount) AS dist_sum
    FROM invoices LEFT JOIN standing USING (invoice_id) WHERE tier = 'BOOKED' GROUP BY ALL),
adjusted AS (
    SELECT *, invoice_id IN (SELECT invoice_id FROM ({CLEARED_FLAGS})) AS cleared,
        if(invoice_id IN (FROM variance_held), nullif(invoice_amount - dist_sum, 0), NULL)::DECIMAL(28,2) AS adjustment
    FROM counted)
SELECT invoice_id, reversals, rebookings, adjustment, dist_lines + (adjustment IS NOT NULL)::INT AS dist_count,
    if(adjustment IS NULL, dist_sum, invoice_amount)::DECIMAL(28,2) AS dist_total,
        if(cleared, 'N', flag) AS exclusive_payment_flag
FROM adjusted WHERE reversals > 0 OR adjustment IS NOT NULL OR cleared"""

PURCHASE_STATES = f"""WITH {_INVOICE_CTES},
entries AS (
    SELECT invoice_num, 'CARD' AS side, amount, 0 AS open FROM card_transactions
    UNION ALL SELECT invoice_num, if(tier = 'BOOKED', 'BOOKED', 'WAITING'), invoice_amount,
        len([h FOR h IN holds IF h.release_code IS NULL]) FROM card_invoices)
SELECT invoice_num, count(*) FILTER (side = 'CARD') AS transaction_count,
    coalesce(sum(amount) FILTER (side = 'CARD'), 0)::DECIMAL(28,2) AS card_amount,
    count(*) FILTER (side = 'BOOKED') AS booked_count,
    coalesce(sum(amount) FILTER (side = 'BOOKED'), 0)::DECIMAL(28,2) AS booked_amount,
    coalesce(sum(open) FILTER (side = 'BOOKED'), 0)::BIGINT AS open_holds,
    CASE WHEN transaction_count = 0 THEN 'NO_TRANSACTION' WHEN transaction_count = count(*) THEN 'NO_INVOICE'
        WHEN booked_count = 0 THEN 'IN_INTERFACE' WHEN open_holds > 0 THEN 'ON_HOLD'
        WHEN card_amount <> booked_amount THEN 'DIFFERS' ELSE 'AGREES' END AS state
FROM entries WHERE invoice_num IS NOT NULL GROUP BY 1"""

SHIPMENT_BILLING = """
WITH shipped AS (SELECT po_header_id, po_number, unnest(shipments, recursive := true) FROM purchase_orders),
ordered AS (SELECT po_header_id, unnest(distributions, recursive := true) FROM purchase_orders),
charged AS (SELECT invoice_id, unnest(dists, recursive := true) FROM invoices WHERE tier = 'BOOKED'),
held AS (SELECT unnest(holds, recursive := true) FROM invoices WHERE tier = 'BOOKED'),
summed AS (
    SELECT po_header_id, line_location_id, po_number, closed_code, quantity, quantity_billed,
        count(DISTINCT invoice_id) AS invoice_count,
        coalesce(sum(c.quantity_invoiced), 0)::DECIMAL(28,5) AS quantity_invoiced,
        coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount_invoiced
    FROM shipped LEFT JOIN ordered USING (po_header_id, line_location_id) LEFT JOIN charged c USING (po_distribution_id)
    GROUP BY ALL)
SELECT *,
    (SELECT count(*) FROM held h WHERE h.line_location_id = s.line_location_id AND release_code IS NULL) AS open_holds,
    CASE WHEN quantity_invoiced > quantity THEN 'OVER_INVOICED'
        WHEN quantity_invoiced = coalesce(quantity_billed, 0) THEN 'AGREES'
        WHEN invoice_count = 0 THEN 'NO_INVOICE' ELSE 'DIFFERS' END AS state
FROM summed s"""
