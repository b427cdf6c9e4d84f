-- The state of each configured job's marker at 10:00 UTC on 8 April 2024.
-- uses: read_sync_markers, marker_texts
WITH latest AS (
    SELECT *, (DATE '2024-04-08' - last_sync::DATE)::INT AS days_behind
    FROM read_sync_markers JOIN marker_texts USING (job, copied_at)
    WHERE copied_at <= TIMESTAMPTZ '2024-04-08 10:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY job ORDER BY copied_at DESC) = 1
)
SELECT job,
       CASE WHEN body IS NULL THEN 'missing' WHEN last_sync IS NULL THEN 'unreadable'
            WHEN days_behind > 1 THEN 'stale' ELSE 'fresh' END AS status,
       last_sync, days_behind
FROM routes LEFT JOIN latest USING (job)
