-- One line per request and item, with the summed allocation rounded once.
-- uses: plan_rows
WITH items AS (
    SELECT business_date, from_warehouse, to_warehouse, item_code, inner_pack, outer_pack, count(*) AS line_count,
           sum(allocated_qty) AS allocated_qty, sum(quantity) AS separate_qty
    FROM plan_rows GROUP BY ALL
), packed AS (
    SELECT *, CASE WHEN inner_pack = 1 AND ceil(allocated_qty) * 10 > 7 * outer_pack::BIGINT THEN outer_pack
                   ELSE inner_pack END AS pack
    FROM items
)
SELECT business_date, from_warehouse, to_warehouse, item_code, line_count, allocated_qty, separate_qty,
       ((ceil(allocated_qty)::HUGEINT + pack - 1) // pack * pack)::DECIMAL(38, 2) AS consolidated_qty,
       separate_qty - consolidated_qty AS saved_qty
FROM packed
