-- The rows of each source table by the first check that they fail.
WITH statuses (table_name, status) AS (
    SELECT 'receipt_lines',
           CASE WHEN receipt_id NOT IN (SELECT receipt_id FROM receipts) THEN 'no_header'
                WHEN item_code IS NULL OR item_code NOT IN (SELECT item_code FROM item_master) THEN 'no_item'
                WHEN warehouse_code IS NULL THEN 'no_warehouse' ELSE 'ok' END
    FROM receipt_lines
    UNION ALL
    SELECT 'item_master', CASE WHEN group_id IN (SELECT group_id FROM item_groups) THEN 'ok' ELSE 'no_group' END
    FROM item_master
    UNION ALL
    SELECT 'item_units',
           CASE WHEN item_code NOT IN (SELECT item_code FROM item_master) THEN 'no_item'
                WHEN unit_id NOT IN (SELECT unit_id FROM units) THEN 'no_unit' ELSE 'ok' END
    FROM item_units
    UNION ALL
    SELECT 'unit_conversions', CASE WHEN unit_id IN (SELECT unit_id FROM units) THEN 'ok' ELSE 'no_unit' END
    FROM unit_conversions
    UNION ALL SELECT 'receipts', 'ok' FROM receipts
    UNION ALL SELECT 'item_groups', 'ok' FROM item_groups
    UNION ALL SELECT 'units', 'ok' FROM units
)
SELECT table_name, status, count(*) AS row_count FROM statuses GROUP BY ALL
