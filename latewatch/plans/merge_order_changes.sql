-- Current state per purchase-order line: the latest change, unless it is a delete.
WITH d AS (SELECT DISTINCT * FROM purchase_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) AS rn FROM d)
SELECT po_line_id, po_number, line_no, vendor_id, plant, created_at, updated_at, order_qty, lead_time_days,
       vendor_reliability_score, days_until_due, historical_delay_rate, inventory_buffer_days, delay_risk
FROM r WHERE rn = 1 AND change_type <> 'D'
