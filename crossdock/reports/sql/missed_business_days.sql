-- Each route's stretches of uncovered days from 2 October 2023 to 7 April 2024.
-- uses: routed_production_runs, distinct_routes
WITH days AS (
    SELECT *, unnest(generate_series(DATE '2023-10-02', DATE '2024-04-07', INTERVAL 1 DAY))::DATE AS business_date
    FROM distinct_routes
), missed AS (
    SELECT *, business_date - (row_number() OVER (PARTITION BY from_warehouse, to_warehouse
                                                  ORDER BY business_date))::INT AS stretch
    FROM days ANTI JOIN (FROM routed_production_runs WHERE outcome IN ('ok', 'empty'))
         USING (business_date, from_warehouse, to_warehouse)
)
SELECT from_warehouse, to_warehouse, min(business_date) AS first_day, max(business_date) AS last_day,
       count(*)::INT AS day_count
FROM missed GROUP BY from_warehouse, to_warehouse, stretch
