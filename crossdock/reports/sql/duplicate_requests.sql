-- The dates and routes that several runs posted.
-- uses: routed_production_runs, process_run_queue
SELECT business_date, from_warehouse, to_warehouse, count(*) AS run_count,
       first(run_id ORDER BY requested_at, run_id) AS first_run_id, sum(total_quantity) AS posted_quantity,
       sum(total_quantity) - max(total_quantity) AS excess_quantity
FROM routed_production_runs JOIN process_run_queue USING (run_id, business_date)
WHERE outcome = 'ok' GROUP BY ALL HAVING count(*) > 1
