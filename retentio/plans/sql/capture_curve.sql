-- Share of churners among the first 1% to 100% of holdout customers by score, then id.
WITH o AS (
    SELECT y_true, row_number() OVER (ORDER BY predicted_probability DESC, id ASC) AS pos_in_order,
           count(*) OVER () AS n, sum(y_true) OVER () AS churners
    FROM holdout_scores
), depths AS (
    SELECT CAST(range AS INTEGER) AS pct FROM range(1, 101)
), taken AS (
    SELECT d.pct, (max(o.n) * d.pct + 99) // 100 AS rows_taken
    FROM depths d, (SELECT max(n) AS n FROM o) o GROUP BY d.pct
)
SELECT t.pct, CAST(t.rows_taken AS BIGINT) AS rows_taken,
       CAST(coalesce(sum(o.y_true), 0) AS BIGINT) AS captured,
       CASE WHEN max(o.churners) IS NULL OR max(o.churners) = 0 THEN 0
            ELSE coalesce(sum(o.y_true), 0) / max(o.churners) END AS capture_rate
FROM taken t LEFT JOIN o ON o.pos_in_order <= t.rows_taken
GROUP BY t.pct, t.rows_taken
