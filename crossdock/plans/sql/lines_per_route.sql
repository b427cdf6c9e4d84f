-- Each transferred line once per route, in the six fields of a transfer.
-- uses: plan_transfers
SELECT item_code, quantity, from_warehouse, to_warehouse, received_qty, pct_used, receipt_id, line_no
FROM plan_transfers
