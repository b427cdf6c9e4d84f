-- Every item's whole inner and outer pack size, 1 where it has none.
-- uses: defaulted_pack_sizes
SELECT item_code, inner_pack, outer_pack FROM defaulted_pack_sizes
