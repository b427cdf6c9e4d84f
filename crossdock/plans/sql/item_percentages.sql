-- The percentage that applies to every item, and where it comes from.
SELECT item_code, i.group_id,
       CASE WHEN g.group_id IS NULL THEN 'no_group'
            WHEN item_pct > 0 THEN 'item'
            WHEN group_pct > 0 THEN 'group'
            ELSE 'none' END AS pct_source,
       CASE pct_source WHEN 'item' THEN item_pct WHEN 'group' THEN group_pct END AS pct_used
FROM item_master i LEFT JOIN item_groups g ON g.group_id = i.group_id
