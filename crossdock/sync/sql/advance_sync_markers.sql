-- Each job's marker text.
-- uses: last_syncs
SELECT job, last_sync FROM last_syncs
