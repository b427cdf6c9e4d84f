-- The transfer rows with everything that went into them.
-- uses: packed_lines, distinct_routes
SELECT * FROM packed_lines JOIN distinct_routes ON from_warehouse = warehouse_code WHERE quantity > 0
