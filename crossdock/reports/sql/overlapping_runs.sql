-- Each run paired with the earlier runs of its route that had not finished.
-- uses: routed_production_runs
SELECT later.run_id, from_warehouse, to_warehouse, later.requested_at, count(*) AS overlap_count,
       max(earlier.finished_at) AS busy_until
FROM routed_production_runs later JOIN routed_production_runs earlier USING (from_warehouse, to_warehouse)
WHERE (earlier.requested_at, earlier.run_id) < (later.requested_at, later.run_id)
  AND earlier.finished_at > later.requested_at
GROUP BY ALL
