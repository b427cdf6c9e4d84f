-- The size of every request.
-- uses: plan_rows
SELECT business_date, from_warehouse, to_warehouse, count(*) AS line_count, sum(quantity) AS total_quantity
FROM plan_rows GROUP BY ALL
