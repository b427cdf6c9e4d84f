-- Each job's streaks of bad production runs.
WITH classed AS (
    SELECT *, outcome IN ('ok', 'empty') IS TRUE AS good, row_number() OVER in_order AS turn,
           lead(requested_at) OVER in_order AS next_start
    FROM sync_runs WHERE prod_flag WINDOW in_order AS (PARTITION BY job ORDER BY requested_at, run_id)
), bad AS (
    SELECT *, turn - row_number() OVER (PARTITION BY job ORDER BY turn) AS streak FROM classed WHERE NOT good
)
SELECT job, arg_min(run_id, turn) AS first_run_id, min(requested_at) AS started_at, count(*) AS run_count,
       last(next_start ORDER BY turn) AS recovered_at
FROM bad GROUP BY job, streak
