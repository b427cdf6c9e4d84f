-- The requests that no run covers, with the runs that failed on each.
-- uses: request_totals, routed_production_runs
SELECT business_date, from_warehouse, to_warehouse, line_count, total_quantity,
       count(*) FILTER (outcome = 'failed') AS failed_runs
FROM request_totals LEFT JOIN routed_production_runs USING (business_date, from_warehouse, to_warehouse)
GROUP BY ALL
HAVING count(*) FILTER (outcome IN ('ok', 'empty')) = 0
