-- Each plan row's place in its request. DuckDB's upper() does not expand the sharp s, so that is done first.
-- uses: plan_rows
SELECT business_date, from_warehouse, to_warehouse,
       (row_number() OVER (PARTITION BY business_date, from_warehouse, to_warehouse
                           ORDER BY upper(replace(item_code, 'ß', 'SS')), receipt_id, line_no) - 1)::INT AS line_num,
       receipt_id, line_no, item_code, quantity
FROM plan_rows
