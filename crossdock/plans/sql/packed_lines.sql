-- Each allocation rounded up to the pack that applies to it; 0 where it is not positive.
-- uses: exact_allocations, item_pack_sizes
SELECT *,
       CASE WHEN inner_pack = 1 AND ceil(allocated_qty) > 0.7 * outer_pack THEN outer_pack
            ELSE inner_pack END::HUGEINT AS pack,
       ((greatest(millionths, 0) + pack * 1000000 - 1) // (pack * 1000000) * pack)::DECIMAL(19, 2) AS quantity
FROM exact_allocations JOIN item_pack_sizes USING (item_code)
