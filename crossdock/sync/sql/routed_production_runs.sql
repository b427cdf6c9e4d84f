-- The production runs of configured jobs, with their business date and route.
-- uses: resolve_business_dates
SELECT run_id, business_date, from_warehouse, to_warehouse, requested_at, finished_at, outcome
FROM sync_runs JOIN resolve_business_dates USING (run_id, job) JOIN routes USING (job)
WHERE prod_flag
