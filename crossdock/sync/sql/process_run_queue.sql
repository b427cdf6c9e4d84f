-- What each run sees and does.
-- uses: resolve_business_dates, plan_rows
WITH seen AS (
    SELECT run_id, job, mode, d.business_date, r.from_warehouse IS NOT NULL AS is_known,
           count(p.quantity) AS line_count, coalesce(sum(p.quantity), 0) AS total_quantity
    FROM sync_runs JOIN resolve_business_dates d USING (run_id, job) LEFT JOIN routes r USING (job)
    LEFT JOIN plan_rows p
           ON p.business_date = d.business_date AND p.from_warehouse = r.from_warehouse
          AND p.to_warehouse = r.to_warehouse AND p.loaded_at <= requested_at
    GROUP BY ALL
)
SELECT run_id, job, mode, business_date, line_count, total_quantity,
       CASE WHEN NOT is_known THEN 'unknown_job' WHEN line_count = 0 THEN 'empty'
            WHEN mode = 'test' THEN 'previewed' ELSE 'created' END AS action,
       mode = 'prod' AND action IN ('empty', 'created') AS marker_advanced
FROM seen
