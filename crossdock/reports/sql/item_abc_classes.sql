-- All items ranked and classed by planned volume.
-- uses: plan_rows
WITH items AS (
    SELECT item_code, sum(quantity) AS total_quantity FROM plan_rows GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS item_rank, sum(total_quantity::HUGEINT) OVER ranking AS so_far,
           sum(total_quantity::HUGEINT) OVER () AS overall
    FROM items WINDOW ranking AS (ORDER BY total_quantity DESC, item_code)
)
SELECT item_code, total_quantity, item_rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - total_quantity::HUGEINT) * 100 < 80 * overall THEN 'A'
            WHEN (so_far - total_quantity::HUGEINT) * 100 < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
