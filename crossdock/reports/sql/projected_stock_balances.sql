-- Each warehouse's daily movements and running balance of each item.
-- uses: lines_with_headers, plan_transfers
WITH movements AS (
    SELECT warehouse_code, item_code, business_date, coalesce(quantity, 0) AS received, 0 AS inbound, 0 AS outbound
    FROM lines_with_headers JOIN item_master USING (item_code) WHERE warehouse_code IS NOT NULL
    UNION ALL SELECT to_warehouse, item_code, business_date, 0, quantity, 0 FROM plan_transfers
    UNION ALL SELECT from_warehouse, item_code, business_date, 0, 0, quantity FROM plan_transfers
), daily AS (
    SELECT warehouse_code, item_code, business_date, sum(received)::DECIMAL(38, 6) AS received_qty,
           sum(inbound)::DECIMAL(38, 2) AS inbound_qty, sum(outbound)::DECIMAL(38, 2) AS outbound_qty
    FROM movements GROUP BY ALL
)
SELECT *, sum(received_qty + (inbound_qty - outbound_qty)::DECIMAL(38, 6))
              OVER (PARTITION BY warehouse_code, item_code ORDER BY business_date) AS closing_qty
FROM daily
