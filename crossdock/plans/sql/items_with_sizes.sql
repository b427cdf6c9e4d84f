-- Every item with its largest sizes.
-- uses: largest_inner_sizes, largest_outer_sizes
SELECT item_code, inner_size, outer_size
FROM item_master LEFT JOIN largest_inner_sizes USING (item_code) LEFT JOIN largest_outer_sizes USING (item_code)
