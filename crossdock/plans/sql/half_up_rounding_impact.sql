-- The rows whose quantity differs when allocations and pack sizes round half up.
-- uses: packed_lines, items_with_sizes, distinct_routes
WITH half_up AS (
    SELECT *, (product + 50000000) // 100000000 AS share,
           greatest(round(coalesce(inner_size, 0)), 1)::HUGEINT AS inner_up,
           greatest(round(coalesce(outer_size, 0)), 1)::HUGEINT AS outer_up,
           CASE WHEN inner_up = 1 AND (share + 999999) // 1000000 * 10 > 7 * outer_up THEN outer_up
                ELSE inner_up END AS size,
           ((greatest(share, 0) + size * 1000000 - 1) // (size * 1000000) * size)::DECIMAL(19, 2) AS half_up_qty
    FROM packed_lines JOIN items_with_sizes USING (item_code)
)
SELECT business_date, from_warehouse, to_warehouse, receipt_id, line_no, item_code, quantity AS truncated_qty,
       half_up_qty
FROM half_up JOIN distinct_routes ON from_warehouse = warehouse_code
WHERE quantity <> half_up_qty
