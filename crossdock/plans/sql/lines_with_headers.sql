-- The lines that have a header.
SELECT receipt_lines.*, created_date AS business_date FROM receipt_lines JOIN receipts USING (receipt_id)
