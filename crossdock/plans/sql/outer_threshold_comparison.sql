-- What each source ships under each outer pack threshold.
-- uses: plan_rows
WITH trials AS (
    SELECT *, unnest([0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS threshold FROM plan_rows
), packed AS (
    SELECT *, inner_pack = 1 AND outer_pack > 1 AND ceil(allocated_qty) > threshold * outer_pack AS promoted,
           CASE WHEN promoted THEN outer_pack ELSE inner_pack END AS size
    FROM trials
)
SELECT threshold, from_warehouse, count(*) AS line_count,
       sum((ceil(allocated_qty)::HUGEINT + size - 1) // size * size)::DECIMAL(38, 2) AS total_quantity,
       count(*) FILTER (promoted) AS promoted_lines
FROM packed GROUP BY ALL
