-- Step-wise average precision and tie-aware ROC-AUC of each model's pooled out-of-fold scores.
WITH g AS (
    SELECT model, oof_proba, count(*) AS m, sum(y_true) AS p
    FROM oof_scores GROUP BY model, oof_proba
), r AS (
    SELECT *, sum(m) OVER w AS c, sum(p) OVER w AS tp,
           sum(m) OVER (PARTITION BY model) AS n, sum(p) OVER (PARTITION BY model) AS pos
    FROM g
    WINDOW w AS (PARTITION BY model ORDER BY oof_proba DESC ROWS UNBOUNDED PRECEDING)
)
SELECT model, CAST(max(n) AS BIGINT) AS rows, CAST(max(pos) AS BIGINT) AS positives,
       CASE WHEN max(pos) = 0 THEN NULL ELSE sum((p / pos) * (tp / c)) END AS average_precision,
       CASE WHEN max(pos) = 0 OR max(pos) = max(n) THEN NULL
            ELSE sum((m - p) * (tp - p / 2.0)) / (max(pos) * (max(n) - max(pos))) END AS roc_auc
FROM r GROUP BY model
