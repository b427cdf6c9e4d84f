-- One row per run in the log.
-- uses: log_events
SELECT run_id, first(e.job ORDER BY ts, seq) AS job, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
       count(*) FILTER (level = 'WARNING') AS warning_count,
       count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS error_count,
       first(message ORDER BY ts, seq) FILTER (level IN ('ERROR', 'CRITICAL')) AS first_error,
       bool_or(message = 'run closed') AS closed, any_value(outcome) AS outcome
FROM log_events e LEFT JOIN sync_runs USING (run_id)
GROUP BY run_id
