-- Each item's largest outer size, with a missing size as 0.
-- uses: pack_size_candidates
SELECT item_code, max(coalesce(base_qty, 0)) AS outer_size FROM pack_size_candidates WHERE is_outer GROUP BY ALL
