-- The events of level INFO and above in the monitor's fields.
-- uses: log_events
SELECT seq, job AS integration_name, lower(level) AS level, message, run_id,
       floor(epoch_us(ts) * 0.001)::BIGINT AS "timestamp"
FROM log_events WHERE log_events.level IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL')
