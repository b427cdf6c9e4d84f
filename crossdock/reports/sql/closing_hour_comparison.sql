-- Each source's planned lines that were loaded at or after each closing hour.
-- uses: packed_lines
WITH trials AS (
    SELECT *, unnest([0, 2, 4, 8, 24, 72]) AS closing_hour
    FROM packed_lines WHERE quantity > 0 AND warehouse_code IN (SELECT from_warehouse FROM routes)
), timed AS (
    SELECT *, timezone('Europe/Oslo', loaded_at) >= business_date + to_hours(24 + closing_hour) AS is_late FROM trials
)
SELECT warehouse_code AS from_warehouse, count(*) AS line_count, closing_hour, count(*) FILTER (is_late) AS late_lines,
       coalesce(sum(quantity) FILTER (is_late), 0) AS late_quantity
FROM timed GROUP BY ALL
