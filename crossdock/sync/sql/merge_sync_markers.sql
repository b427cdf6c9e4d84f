-- Each job's latest marker copy merged with its last sync.
-- uses: read_sync_markers, last_syncs
WITH stored AS (
    FROM read_sync_markers QUALIFY row_number() OVER (PARTITION BY job ORDER BY copied_at DESC) = 1
), merged AS (
    SELECT job, s.last_sync AS old_time, u.last_sync::TIMESTAMP AS new_time,
           CASE WHEN s.copied_at IS NULL THEN 'inserted'
                WHEN new_time IS NOT NULL AND (old_time IS NULL OR old_time < new_time) THEN 'updated'
                ELSE 'kept' END AS action
    FROM stored s FULL JOIN last_syncs u USING (job)
)
SELECT job, CASE WHEN action = 'kept' THEN old_time ELSE new_time END AS last_sync, action FROM merged
