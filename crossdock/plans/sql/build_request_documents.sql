-- One nested request per business date and route.
-- uses: numbered_lines
SELECT business_date, 'replenishment_sync' AS Comments, from_warehouse AS FromWarehouse, to_warehouse AS ToWarehouse,
       list({'LineNum': line_num, 'ItemCode': item_code, 'Quantity': quantity::DOUBLE,
             'FromWarehouseCode': from_warehouse, 'WarehouseCode': to_warehouse}
            ORDER BY line_num) AS StockTransferLines
FROM numbered_lines GROUP BY business_date, from_warehouse, to_warehouse
