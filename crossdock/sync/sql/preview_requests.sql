-- The number of lines in every request.
-- uses: request_totals
SELECT business_date, from_warehouse, to_warehouse, line_count FROM request_totals
