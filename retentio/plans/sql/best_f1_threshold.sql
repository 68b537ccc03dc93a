-- Per model, the out-of-fold score threshold with the highest F1 = 2tp/(c+P); ties go to the lowest threshold.
WITH g AS (
    SELECT model, oof_proba, count(*) AS m, sum(y_true) AS p
    FROM oof_scores GROUP BY model, oof_proba
), r AS (
    SELECT *, sum(m) OVER w AS c, sum(p) OVER w AS tp, sum(p) OVER (PARTITION BY model) AS pos
    FROM g
    WINDOW w AS (PARTITION BY model ORDER BY oof_proba DESC ROWS UNBOUNDED PRECEDING)
), curve AS (
    SELECT model, oof_proba AS threshold,
           CASE WHEN c = 0 THEN 0 ELSE tp / c END AS precision,
           CASE WHEN pos = 0 THEN 0 ELSE tp / pos END AS recall,
           CASE WHEN c + pos = 0 THEN 0 ELSE 2 * tp / (c + pos) END AS f1
    FROM r
)
SELECT model, threshold, precision, recall, f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) AS rn FROM curve
) WHERE rn = 1
