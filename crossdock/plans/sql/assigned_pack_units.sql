-- Each item's purchasing units that are packs.
-- uses: purchasing_units, classified_units
SELECT item_code, unit_id, unit_code, is_inner, is_outer
FROM purchasing_units JOIN classified_units USING (unit_id)
WHERE is_inner OR is_outer
