-- Each line at a routed warehouse with its date and both percentages.
SELECT receipt_id, line_no, created_date AS business_date, warehouse_code, item_code,
       coalesce(quantity, 0)::DECIMAL(19, 6) AS received_qty, item_pct,
       coalesce(group_pct, 0)::DECIMAL(19, 6) AS group_pct
FROM receipt_lines JOIN receipts USING (receipt_id) JOIN item_master USING (item_code) JOIN item_groups USING (group_id)
WHERE warehouse_code IN (SELECT from_warehouse FROM routes)
