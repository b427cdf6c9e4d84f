-- The plan with rounding excess credited, walked row by row: the credit after a row is folded from the first.
-- uses: plan_rows
WITH RECURSIVE queue AS (
    SELECT *, dense_rank() OVER (ORDER BY from_warehouse, to_warehouse, item_code) AS account,
           row_number() OVER (PARTITION BY from_warehouse, to_warehouse, item_code
                              ORDER BY business_date, receipt_id, line_no) AS turn
    FROM plan_rows
), walk AS (
    SELECT DISTINCT account, 0::BIGINT AS turn, 0::HUGEINT AS units, 0::HUGEINT AS credit FROM queue
    UNION ALL
    SELECT account, turn, sent, sent * 1000000 - need
    FROM (
        SELECT q.account, q.turn, q.millionths - w.credit AS need,
               CASE WHEN inner_pack = 1 AND (need + 999999) // 1000000 * 10 > 7 * outer_pack::HUGEINT
                    THEN outer_pack ELSE inner_pack END::HUGEINT AS size,
               (greatest(need, 0) + size * 1000000 - 1) // (size * 1000000) * size AS sent
        FROM walk w JOIN queue q ON q.account = w.account AND q.turn = w.turn + 1
    )
)
SELECT business_date, from_warehouse, to_warehouse, receipt_id, line_no, item_code,
       units::DECIMAL(19, 2) AS quantity, (credit::DECIMAL(30, 0) * 0.000001)::DECIMAL(19, 6) AS credit_after
FROM queue JOIN walk USING (account, turn)
