-- Each line's exact allocation before pack rounding.
-- uses: exact_allocations
SELECT receipt_id, line_no, business_date, warehouse_code, item_code, received_qty, pct_used, allocated_qty
FROM exact_allocations
