-- The plan under the consumers' field names, numbered in receipt order.
-- uses: plan_transfers
SELECT business_date, from_warehouse AS FromWarehouseCode, to_warehouse AS WarehouseCode,
       (row_number() OVER (PARTITION BY business_date, from_warehouse, to_warehouse
                           ORDER BY receipt_id, line_no) - 1)::INT AS row_no,
       item_code AS ItemCode, quantity::DOUBLE AS Quantity, received_qty::DOUBLE AS ReceivedQty,
       pct_used::DOUBLE AS FactorUsed
FROM plan_transfers
