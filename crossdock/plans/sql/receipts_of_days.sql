-- The headers of one business date.
SELECT * FROM receipts WHERE created_date = DATE '2024-01-15'
