-- The wall time in each marker copy.
-- uses: marker_texts, iso_forms
WITH parts AS (
    SELECT job, copied_at, (SELECT pattern FROM iso_forms) AS pattern, text FROM marker_texts
), fields AS (
    SELECT job, copied_at, replace(regexp_extract(text, pattern, 1), '-', '') AS day,
           rpad(replace(regexp_extract(text, pattern, 2), ':', '') || regexp_extract(text, pattern, 3), 6, '0') AS time,
           rpad(regexp_extract(text, pattern, 4), 6, '0') AS micros
    FROM parts
)
SELECT job, copied_at,
       CASE WHEN day NOT LIKE '0000%' THEN try_strptime(day || ' ' || time || '.' || micros, '%Y%m%d %H%M%S.%f') END
           AS last_sync
FROM fields
