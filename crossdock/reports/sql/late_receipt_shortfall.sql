-- The plan rows that arrived after their last covering run.
-- uses: routed_production_runs, plan_rows
WITH last_runs AS (
    SELECT business_date, from_warehouse, to_warehouse, max(requested_at) AS last_run_at
    FROM routed_production_runs WHERE outcome IN ('ok', 'empty') GROUP BY ALL
)
SELECT business_date, from_warehouse, to_warehouse, last_run_at, count(DISTINCT receipt_id) AS missed_receipts,
       count(*) AS missed_lines, sum(quantity) AS missed_quantity
FROM last_runs JOIN plan_rows USING (business_date, from_warehouse, to_warehouse)
WHERE loaded_at > last_run_at GROUP BY ALL
