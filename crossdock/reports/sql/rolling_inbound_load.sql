-- Each destination's intake per calendar day and over two weeks back.
-- uses: plan_rows
WITH planned AS (
    SELECT to_warehouse, business_date, sum(quantity) AS quantity FROM plan_rows GROUP BY ALL
), calendar AS (
    SELECT to_warehouse,
           unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS business_date
    FROM planned GROUP BY to_warehouse
)
SELECT to_warehouse, c.business_date,
       coalesce(sum(quantity) FILTER (c.business_date = p.business_date), 0) AS day_quantity,
       coalesce(sum(quantity) FILTER (c.business_date - p.business_date BETWEEN 0 AND 6), 0) AS week_quantity,
       coalesce(sum(quantity) FILTER (c.business_date - p.business_date BETWEEN 7 AND 13), 0) AS previous_week_quantity
FROM calendar c JOIN planned p USING (to_warehouse) GROUP BY ALL
