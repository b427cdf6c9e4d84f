-- Each plan row under the consumers' field names.
-- uses: plan_transfers
SELECT receipt_id, line_no, item_code AS ItemCode, quantity::DOUBLE AS Quantity, from_warehouse AS FromWarehouseCode,
       to_warehouse AS WarehouseCode, received_qty::DOUBLE AS ReceivedQty, pct_used::DOUBLE AS FactorUsed
FROM plan_transfers
