-- Each item's own percentage if it is positive, otherwise its group's.
-- uses: items_with_groups
SELECT *, CASE WHEN item_pct > 0 THEN item_pct ELSE group_pct END AS pct_used FROM items_with_groups
