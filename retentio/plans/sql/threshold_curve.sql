-- Precision, recall and F1 at every distinct out-of-fold score of every model.
WITH g AS (
    SELECT model, oof_proba, count(*) AS m, sum(y_true) AS p
    FROM oof_scores GROUP BY model, oof_proba
), r AS (
    SELECT *, sum(m) OVER w AS c, sum(p) OVER w AS tp, sum(p) OVER (PARTITION BY model) AS pos
    FROM g
    WINDOW w AS (PARTITION BY model ORDER BY oof_proba DESC ROWS UNBOUNDED PRECEDING)
)
SELECT model, oof_proba AS threshold, CAST(c AS BIGINT) AS flagged,
       CAST(tp AS BIGINT) AS true_positives,
       CASE WHEN c = 0 THEN 0 ELSE tp / c END AS precision,
       CASE WHEN pos = 0 THEN 0 ELSE tp / pos END AS recall,
       CASE WHEN c + pos = 0 THEN 0 ELSE 2 * tp / (c + pos) END AS f1
FROM r
