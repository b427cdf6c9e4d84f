-- The receipts whose sorted lines equal those of an earlier receipt of the same day.
WITH contents AS (
    SELECT receipt_id, created_date, count(*) AS line_count,
           list_sort(list(json_array(item_code, quantity::VARCHAR, warehouse_code)::VARCHAR)) AS content
    FROM receipt_lines JOIN receipts USING (receipt_id) GROUP BY ALL HAVING count(*) >= 2
)
SELECT receipt_id, min(receipt_id) OVER (PARTITION BY created_date, content) AS original_id, created_date, line_count
FROM contents QUALIFY receipt_id <> original_id
