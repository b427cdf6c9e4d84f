-- The formatted events of each job's newest 15 days.
-- uses: log_events
SELECT seq, job, wall_time::DATE AS log_date,
       strftime(wall_time, '%Y-%m-%d %H:%M:%S') || ' ' || level || ' [' || job || '] ' || message AS line
FROM log_events
QUALIFY dense_rank() OVER (PARTITION BY job ORDER BY log_date DESC) <= 15
