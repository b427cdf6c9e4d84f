-- Each line's measures, with a missing quantity or group percentage as 0.
-- uses: items_with_groups
SELECT receipt_id, line_no, coalesce(quantity, 0)::DECIMAL(19, 6) AS quantity, item_pct,
       coalesce(group_pct, 0)::DECIMAL(19, 6) AS group_pct
FROM receipt_lines JOIN items_with_groups USING (item_code)
