-- Each allocation rounded up to the pack that applies.
-- uses: packed_lines
SELECT receipt_id, line_no, allocated_qty, inner_pack, outer_pack, quantity::BIGINT AS quantity FROM packed_lines
