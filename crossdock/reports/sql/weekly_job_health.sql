-- Outcomes and durations of each job's production runs per week.
WITH timed AS (
    SELECT *, CASE WHEN finished_at >= requested_at THEN (epoch_us(finished_at) - epoch_us(requested_at)) // 1000 END
                  AS ms
    FROM sync_runs WHERE prod_flag
)
SELECT job, date_trunc('week', timezone('Europe/Oslo', requested_at))::DATE AS week_start, count(*) AS run_count,
       count(*) FILTER (outcome = 'ok') AS ok_runs, count(*) FILTER (outcome = 'empty') AS empty_runs,
       count(*) FILTER (outcome = 'failed') AS failed_runs,
       count(*) FILTER (outcome IN ('ok', 'empty', 'failed') IS NOT TRUE) AS unfinished_runs,
       list(ms ORDER BY ms NULLS LAST)[(count(ms) + 1) // 2] AS median_ms, max(ms) AS max_ms
FROM timed GROUP BY ALL
