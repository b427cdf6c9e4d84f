-- The lines on the default route for 15 January 2024, twice, and for the day after.
-- uses: packed_lines
SELECT run_no, business_date, '999' AS from_warehouse, '221' AS to_warehouse,
       (row_number() OVER (PARTITION BY run_no
                           ORDER BY upper(replace(item_code, 'ß', 'SS')), receipt_id, line_no) - 1)::INT AS line_num,
       item_code, quantity::DOUBLE AS quantity
FROM (VALUES (1, DATE '2024-01-15'), (2, DATE '2024-01-15'), (3, DATE '2024-01-16')) runs (run_no, business_date)
JOIN packed_lines USING (business_date)
WHERE warehouse_code = '999' AND quantity > 0
