-- Every unknown code compared with every known one. DuckDB's levenshtein() counts bytes, so each character is
-- first replaced by a one-byte stand-in, which works for up to 127 different characters.
WITH unknown AS (
    SELECT item_code, count(*) AS line_count FROM receipt_lines ANTI JOIN item_master USING (item_code)
    WHERE item_code IS NOT NULL GROUP BY ALL
), codes AS (
    SELECT item_code, upper(replace(trim(item_code, ' '), 'ß', 'SS')) AS plain
    FROM (SELECT item_code FROM unknown UNION ALL SELECT item_code FROM item_master)
), alphabet AS (
    SELECT coalesce(string_agg(letter, '' ORDER BY n), '') AS letters,
           coalesce(string_agg(chr(n::INT), '' ORDER BY n), '') AS stand_ins
    FROM (SELECT letter, row_number() OVER () AS n
          FROM (SELECT DISTINCT unnest(string_split(plain, '')) AS letter FROM codes WHERE plain <> ''))
), narrow AS MATERIALIZED (
    SELECT item_code, translate(plain, (SELECT letters FROM alphabet), (SELECT stand_ins FROM alphabet)) AS text,
           item_code IN (SELECT item_code FROM item_master) AS is_known
    FROM codes
), nearest AS (
    SELECT typed.item_code, known.item_code AS code, levenshtein(typed.text, known.text) AS distance
    FROM (FROM narrow WHERE NOT is_known) typed
    JOIN (FROM narrow WHERE is_known) known ON levenshtein(typed.text, known.text) <= 1
    QUALIFY rank() OVER (PARTITION BY typed.item_code ORDER BY distance) = 1
)
SELECT item_code, line_count, min(code) AS suggested_code, min(distance)::INT AS edit_distance,
       count(code) AS candidate_count
FROM unknown LEFT JOIN nearest USING (item_code) GROUP BY ALL
