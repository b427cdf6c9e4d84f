-- Per route, the plan with and without the items whose own percentage is exactly 0.
-- uses: plan_rows
SELECT from_warehouse, to_warehouse, count(*) AS line_count, sum(quantity) AS total_quantity,
       count(*) FILTER (item_pct IS DISTINCT FROM 0) AS strict_line_count,
       coalesce(sum(quantity) FILTER (item_pct IS DISTINCT FROM 0), 0) AS strict_quantity,
       count(DISTINCT item_code) FILTER (item_pct = 0) AS excluded_items
FROM plan_rows JOIN item_master USING (item_code) GROUP BY ALL
