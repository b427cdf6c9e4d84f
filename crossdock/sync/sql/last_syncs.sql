-- Each job's last production run that went well, and its finish as marker text.
SELECT job, run_id, left(strftime(timezone('Europe/Oslo', finished_at), '%Y-%m-%dT%H:%M:%S.%f'), 23) AS last_sync
FROM sync_runs
WHERE prod_flag AND outcome IN ('ok', 'empty') AND finished_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job ORDER BY finished_at DESC, run_id DESC) = 1
