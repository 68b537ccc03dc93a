-- Tie-aware expected churners, precision, recall and lift in the top 10% of each model's scores.
WITH g AS (
    SELECT model, oof_proba, count(*) AS m, sum(y_true) AS p
    FROM oof_scores GROUP BY model, oof_proba
), r AS (
    SELECT *, sum(m) OVER w AS c, sum(p) OVER w AS tp,
           sum(m) OVER (PARTITION BY model) AS n, sum(p) OVER (PARTITION BY model) AS pos
    FROM g
    WINDOW w AS (PARTITION BY model ORDER BY oof_proba DESC ROWS UNBOUNDED PRECEDING)
), k AS (
    SELECT *, least(n, greatest(1, CAST(ceil(n * 10 / 100.0) AS BIGINT))) AS k FROM r
), hit AS (
    SELECT model, k, n, pos, (tp - p) + (k - (c - m)) * p / m AS expected_churners
    FROM k WHERE c - m < k AND k <= c
)
SELECT model, CAST(k AS BIGINT) AS k, CAST(expected_churners AS DOUBLE) AS expected_churners,
       CASE WHEN k = 0 THEN 0 ELSE expected_churners / k END AS precision,
       CASE WHEN pos = 0 THEN 0 ELSE expected_churners / pos END AS recall,
       CASE WHEN pos = 0 OR k = 0 THEN 0 ELSE (expected_churners / k) / (pos / n) END AS lift
FROM hit
