-- Each item's largest inner size as a whole number.
-- uses: largest_inner_sizes
SELECT item_code, trunc(inner_size)::INTEGER AS inner_size FROM largest_inner_sizes
