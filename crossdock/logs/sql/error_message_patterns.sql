-- Warnings and errors by day, level and first line with numbers masked.
-- uses: log_events
SELECT wall_time::DATE AS log_date, level,
       regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS message_pattern,
       count(*) AS event_count, count(DISTINCT run_id) AS run_count, count(DISTINCT job) AS job_count,
       first(seq ORDER BY ts, seq) AS example_seq
FROM log_events WHERE level IN ('WARNING', 'ERROR', 'CRITICAL') GROUP BY ALL
