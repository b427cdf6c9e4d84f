-- Each destination's ten largest items per month.
-- uses: plan_rows
WITH items AS (
    SELECT to_warehouse, date_trunc('month', business_date)::DATE AS month_start, item_code,
           sum(quantity) AS total_quantity
    FROM plan_rows GROUP BY ALL
)
SELECT to_warehouse, month_start,
       (row_number() OVER (same_month ORDER BY total_quantity DESC, item_code))::INT AS item_rank,
       item_code, total_quantity,
       total_quantity::DOUBLE / (sum(total_quantity) OVER same_month)::DOUBLE AS quantity_share
FROM items
WINDOW same_month AS (PARTITION BY to_warehouse, month_start)
QUALIFY item_rank <= 10
