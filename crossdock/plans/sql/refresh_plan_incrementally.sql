-- The size of every request, and the monthly loads that it draws on.
-- uses: plan_rows
SELECT business_date, from_warehouse, to_warehouse, count(*) AS line_count, sum(quantity) AS total_quantity,
       count(DISTINCT load_month)::INT AS load_count, max(load_month) AS last_load
FROM (SELECT *, date_trunc('month', timezone('UTC', loaded_at))::DATE AS load_month FROM plan_rows)
GROUP BY ALL
