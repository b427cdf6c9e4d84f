-- Each line's allocation. Decimal division gives a float here, so the arithmetic is in integer millionths.
-- uses: item_percentages
SELECT receipt_id, line_no, created_date AS business_date, loaded_at, warehouse_code, item_code, group_id,
       coalesce(quantity, 0)::DECIMAL(19, 6) AS received_qty, pct_used,
       (received_qty * 1000000)::HUGEINT * (pct_used * 1000000)::HUGEINT AS product,
       product // 100000000 AS millionths,
       (millionths::DECIMAL(30, 0) * 0.000001)::DECIMAL(19, 6) AS allocated_qty
FROM receipt_lines JOIN receipts USING (receipt_id) JOIN item_percentages USING (item_code)
WHERE pct_used > 0
