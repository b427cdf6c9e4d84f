-- Every item's sizes, and the whole pack sizes of at least 1 that they give.
-- uses: items_with_sizes
SELECT *, greatest(trunc(coalesce(inner_size, 0)), 1)::INT AS inner_pack,
       greatest(trunc(coalesce(outer_size, 0)), 1)::INT AS outer_pack
FROM items_with_sizes
