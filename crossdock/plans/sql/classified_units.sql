-- Every assigned unit with its pack classes.
SELECT unit_id, unit_code, (unit_code LIKE '%I%') IS TRUE AS is_inner, (unit_code LIKE '%Y%') IS TRUE AS is_outer,
       count(*) AS assignment_count
FROM units JOIN item_units USING (unit_id) GROUP BY ALL
