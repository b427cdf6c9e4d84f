-- The days on which more of an item is planned than was received.
-- uses: plan_rows
WITH planned AS (
    SELECT business_date, from_warehouse, item_code, sum(quantity) AS planned_qty FROM plan_rows GROUP BY ALL
), received AS (
    SELECT created_date AS business_date, warehouse_code AS from_warehouse, item_code, sum(quantity) AS received_qty
    FROM receipt_lines JOIN receipts USING (receipt_id) GROUP BY ALL
)
SELECT *, planned_qty::DECIMAL(38, 6) - received_qty AS excess_qty
FROM planned JOIN received USING (business_date, from_warehouse, item_code)
WHERE excess_qty > 0
