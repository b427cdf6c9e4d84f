-- The items whose group is known.
SELECT item_code, group_id, item_pct, group_pct FROM item_master JOIN item_groups USING (group_id)
