-- The shortest walk between every two warehouses. None is longer than the number of routes.
-- uses: distinct_routes
WITH RECURSIVE walks AS (
    SELECT from_warehouse, to_warehouse, 1 AS hops FROM distinct_routes
    UNION
    SELECT w.from_warehouse, r.to_warehouse, hops + 1
    FROM walks w JOIN distinct_routes r ON r.from_warehouse = w.to_warehouse
    WHERE hops < (SELECT count(*) FROM distinct_routes)
), shortest AS (
    SELECT from_warehouse, to_warehouse, min(hops) AS hops FROM walks GROUP BY ALL
)
SELECT *, EXISTS (FROM shortest back
                  WHERE back.from_warehouse = s.to_warehouse AND back.to_warehouse = s.from_warehouse) AS on_cycle
FROM shortest s
