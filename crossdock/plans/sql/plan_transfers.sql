-- One pack-rounded transfer row per receipt line and route.
-- uses: plan_rows
SELECT business_date, from_warehouse, to_warehouse, receipt_id, line_no, item_code, quantity,
       (trunc(received_qty * 100) * 0.01)::DECIMAL(19, 2) AS received_qty, pct_used
FROM plan_rows
