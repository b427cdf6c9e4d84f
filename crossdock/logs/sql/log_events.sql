-- Each log event once, with its local wall time.
SELECT DISTINCT *, timezone('Europe/Oslo', ts) AS wall_time FROM run_logs
