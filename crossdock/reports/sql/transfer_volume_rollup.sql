-- Planned volume with subtotals.
-- uses: plan_rows
SELECT (4 - bit_count(grouping(month_start, from_warehouse, to_warehouse, group_id)))::INT AS depth,
       month_start, from_warehouse, to_warehouse, group_id, count(*) AS line_count, sum(quantity) AS total_quantity,
       count(DISTINCT (business_date, from_warehouse, to_warehouse)) AS request_count
FROM (SELECT *, date_trunc('month', business_date)::DATE AS month_start FROM plan_rows)
GROUP BY ROLLUP (month_start, from_warehouse, to_warehouse, group_id)
HAVING count(*) > 0
