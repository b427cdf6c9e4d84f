-- The lines whose item is known.
SELECT receipt_id, line_no, item_code, group_id, item_pct FROM receipt_lines JOIN item_master USING (item_code)
