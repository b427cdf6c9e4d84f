-- Each distinct marker copy with the string that its last `last_sync` key holds, if it is a JSON object.
WITH copies AS (
    SELECT DISTINCT job, copied_at, body, regexp_replace(body, '^\x{FEFF}', '') AS text FROM sync_markers
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
    FROM copies
)
SELECT job, copied_at, body,
       (SELECT last(CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END ORDER BY e.id)
        FROM json_each(object) e WHERE e.key = 'last_sync') AS text
FROM objects
