-- Per model: stored score rows, churners, mean, minimum and maximum score.
SELECT model, count(*) AS rows, sum(y_true) AS positives, avg(oof_proba) AS mean_score,
       min(oof_proba) AS min_score, max(oof_proba) AS max_score
FROM oof_scores
GROUP BY model
