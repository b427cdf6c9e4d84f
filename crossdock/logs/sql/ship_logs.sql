-- The events in batches of up to 50 per run and two-second window.
-- uses: log_events
WITH windowed AS (
    SELECT *, timezone('UTC', time_bucket(INTERVAL 2 SECOND, timezone('UTC', ts))) AS window_start
    FROM log_events WHERE level IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, window_start ORDER BY ts, seq) - 1 AS n FROM windowed
)
SELECT run_id, window_start, (n // 50)::INT AS batch_no, count(*)::INT AS event_count, arg_min(seq, n) AS first_seq,
       arg_max(seq, n) AS last_seq, sum(length(message))::BIGINT AS message_chars
FROM numbered GROUP BY ALL
