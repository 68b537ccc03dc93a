-- Multiset differences of (id, y_true) between every model and the first model present.
WITH ranked AS (
    SELECT model, CASE model WHEN 'dummy' THEN 1 WHEN 'logistic_regression' THEN 2
                             WHEN 'random_forest' THEN 3 WHEN 'xgboost' THEN 4
                             WHEN 'lightgbm' THEN 5 ELSE 6 END AS pos
    FROM (SELECT DISTINCT model FROM oof_scores)
), base AS (
    SELECT model FROM ranked ORDER BY pos, model LIMIT 1
), base_rows AS (
    SELECT id, y_true, count(*) AS n FROM oof_scores WHERE model = (SELECT model FROM base)
    GROUP BY id, y_true
), model_rows AS (
    SELECT model, id, y_true, count(*) AS n FROM oof_scores GROUP BY model, id, y_true
), diffs AS (
    SELECT r.model,
           (SELECT coalesce(sum(greatest(b.n - coalesce(m.n, 0), 0)), 0)
              FROM base_rows b LEFT JOIN model_rows m
                ON m.model = r.model AND m.id = b.id AND m.y_true = b.y_true) AS missing_rows,
           (SELECT coalesce(sum(greatest(m.n - coalesce(b.n, 0), 0)), 0)
              FROM model_rows m LEFT JOIN base_rows b
                ON m.id = b.id AND m.y_true = b.y_true
             WHERE m.model = r.model) AS extra_rows
    FROM ranked r
)
SELECT model, CAST(missing_rows AS BIGINT) AS missing_rows, CAST(extra_rows AS BIGINT) AS extra_rows,
       missing_rows = 0 AND extra_rows = 0 AS same
FROM diffs
