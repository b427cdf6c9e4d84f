-- The runs that reported a request without lines to move, or nothing to move despite lines.
-- uses: routed_production_runs, process_run_queue
SELECT run_id, job, business_date, from_warehouse, to_warehouse, requested_at, outcome, line_count, total_quantity
FROM routed_production_runs JOIN process_run_queue USING (run_id, business_date)
WHERE (outcome = 'ok' AND line_count = 0) OR (outcome = 'empty' AND line_count > 0)
