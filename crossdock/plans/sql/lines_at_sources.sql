-- The lines at a warehouse that some route leaves.
SELECT * FROM receipt_lines WHERE warehouse_code IN (SELECT from_warehouse FROM routes)
