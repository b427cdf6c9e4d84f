-- The first rule that drops each line.
-- uses: distinct_routes, item_percentages, exact_allocations
WITH sources AS (SELECT from_warehouse, count(*) AS routes FROM distinct_routes GROUP BY ALL)
SELECT l.receipt_id, l.line_no, created_date AS business_date,
       CASE WHEN created_date IS NULL THEN 'no_header'
            WHEN routes IS NULL THEN 'no_route'
            WHEN pct_source IS NULL THEN 'no_item'
            WHEN pct_source = 'no_group' THEN 'no_group'
            WHEN pct_source = 'none' THEN 'no_percentage'
            WHEN (quantity > 0) IS NOT TRUE THEN 'no_quantity'
            WHEN millionths = 0 THEN 'too_small'
            ELSE 'planned' END AS disposition,
       if(disposition = 'planned', routes, 0)::INT AS route_count
FROM receipt_lines l
LEFT JOIN receipts r ON r.receipt_id = l.receipt_id
LEFT JOIN sources ON from_warehouse = l.warehouse_code
LEFT JOIN item_percentages i ON i.item_code = l.item_code
LEFT JOIN exact_allocations a ON a.receipt_id = l.receipt_id AND a.line_no = l.line_no
