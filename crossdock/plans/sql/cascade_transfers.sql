-- The volume per hop when every single row is planned onward to the warehouses that it has not visited.
-- uses: plan_rows, distinct_routes
WITH RECURSIVE moves AS (
    SELECT business_date, 1 AS hop, from_warehouse, to_warehouse, [from_warehouse, to_warehouse] AS visited,
           pct_used, inner_pack, outer_pack, quantity::HUGEINT AS units
    FROM plan_rows
    UNION ALL
    SELECT business_date, hop + 1, from_warehouse, to_warehouse, list_append(visited, to_warehouse),
           pct_used, inner_pack, outer_pack, (share + size * 1000000 - 1) // (size * 1000000) * size
    FROM (
        SELECT m.* EXCLUDE (from_warehouse, to_warehouse), r.*,
               units * (pct_used * 1000000)::HUGEINT // 100 AS share,
               CASE WHEN inner_pack = 1 AND (share + 999999) // 1000000 * 10 > 7 * outer_pack::HUGEINT
                    THEN outer_pack ELSE inner_pack END::HUGEINT AS size
        FROM moves m JOIN distinct_routes r ON r.from_warehouse = m.to_warehouse
        WHERE NOT list_contains(visited, r.to_warehouse)
    )
    WHERE share > 0
)
SELECT business_date, hop, from_warehouse, to_warehouse, count(*) AS line_count,
       sum(units)::DECIMAL(38, 2) AS total_quantity
FROM moves GROUP BY ALL
