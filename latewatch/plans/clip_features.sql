-- Current lines with three features moved onto their training bounds (null and NaN kept).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY po_line_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM purchase_orders))
  WHERE rn = 1 AND change_type <> 'D')
SELECT po_line_id,
       CASE WHEN isnan(lead_time_days) THEN lead_time_days WHEN lead_time_days < 1 THEN 1.0 WHEN lead_time_days > 60 THEN 60.0 ELSE lead_time_days END AS lead_time_days,
       CASE WHEN isnan(days_until_due) THEN days_until_due WHEN days_until_due < 0.5 THEN 0.5 WHEN days_until_due > 45 THEN 45.0 ELSE days_until_due END AS days_until_due,
       CASE WHEN isnan(inventory_buffer_days) THEN inventory_buffer_days WHEN inventory_buffer_days < 0 THEN 0.0 WHEN inventory_buffer_days > 30 THEN 30.0 ELSE inventory_buffer_days END AS inventory_buffer_days
FROM cur
