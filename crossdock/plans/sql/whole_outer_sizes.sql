-- Each item's largest outer size as a whole number.
-- uses: largest_outer_sizes
SELECT item_code, trunc(outer_size)::INTEGER AS outer_size FROM largest_outer_sizes
