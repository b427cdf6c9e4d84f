-- Each allocation rounded up to inner packs.
-- uses: packed_lines
SELECT receipt_id, line_no, allocated_qty, inner_pack, outer_pack,
       ((greatest(ceil(allocated_qty)::HUGEINT, 0) + inner_pack - 1) // inner_pack * inner_pack)::BIGINT AS quantity
FROM packed_lines
