-- Each item's largest inner size, with a missing size as 0.
-- uses: pack_size_candidates
SELECT item_code, max(coalesce(base_qty, 0)) AS inner_size FROM pack_size_candidates WHERE is_inner GROUP BY ALL
