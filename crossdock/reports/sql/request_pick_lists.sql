-- Each request's items in outer packs, inner packs and loose units.
-- uses: plan_rows
WITH items AS (
    SELECT business_date, from_warehouse, to_warehouse, item_code, inner_pack, outer_pack,
           sum(quantity) AS total_quantity, total_quantity::BIGINT AS units
    FROM plan_rows GROUP BY business_date, from_warehouse, to_warehouse, item_code, inner_pack, outer_pack
)
SELECT business_date, from_warehouse, to_warehouse, item_code, total_quantity,
       if(outer_pack > 1, units // outer_pack, 0) AS outer_packs,
       if(inner_pack > 1, (units - outer_packs * outer_pack) // inner_pack, 0) AS inner_packs,
       units - outer_packs * outer_pack - inner_packs * inner_pack AS loose_units
FROM items
