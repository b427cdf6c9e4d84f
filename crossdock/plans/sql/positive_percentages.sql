-- The items of which something is passed on.
-- uses: resolved_percentages
SELECT item_code, pct_used FROM resolved_percentages WHERE pct_used > 0
