-- The lines of more than 20 times their item's lower median.
WITH usual AS (
    SELECT item_code, list(quantity ORDER BY quantity)[(count(*) + 1) // 2] AS usual_qty
    FROM receipt_lines WHERE quantity > 0 GROUP BY ALL HAVING count(*) >= 10
)
SELECT receipt_id, line_no, item_code, quantity, usual_qty
FROM receipt_lines JOIN usual USING (item_code) WHERE quantity > 20 * usual_qty
