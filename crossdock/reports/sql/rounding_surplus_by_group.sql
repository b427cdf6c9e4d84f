-- The quantity planned beyond the allocation.
-- uses: plan_rows
SELECT date_trunc('month', business_date)::DATE AS month_start, group_id,
       CASE WHEN inner_pack > 1 THEN 'inner' WHEN pack > 1 THEN 'outer' ELSE 'piece' END AS rounding_rule,
       count(*) AS line_count, sum(p.quantity) AS total_quantity, sum(p.allocated_qty) AS allocated_qty,
       sum(p.quantity - p.allocated_qty) AS surplus_qty
FROM plan_rows p GROUP BY ALL
