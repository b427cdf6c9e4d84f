-- Every size that competes to be an item's pack.
-- uses: assigned_pack_units
SELECT DISTINCT item_code, unit_id, is_inner, is_outer, base_qty
FROM assigned_pack_units JOIN unit_conversions USING (unit_id)
