-- Every request's size and its first and last item.
-- uses: numbered_lines
SELECT business_date, from_warehouse, to_warehouse, count(*) AS line_count, sum(quantity) AS total_quantity,
       arg_min(item_code, line_num) AS first_item, arg_max(item_code, line_num) AS last_item
FROM numbered_lines GROUP BY ALL
