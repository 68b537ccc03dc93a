-- Per model: stored rows, repeated ids, scores outside [0, 1] and presence of both classes.
SELECT model,
       count(*) AS rows,
       count(*) - count(DISTINCT id) AS duplicate_ids,
       count(*) FILTER (WHERE oof_proba IS NULL OR isnan(oof_proba)
                        OR oof_proba < 0 OR oof_proba > 1) AS out_of_range,
       (count(*) FILTER (WHERE y_true = 0) > 0 AND count(*) FILTER (WHERE y_true = 1) > 0)
           AS both_classes,
       (count(*) - count(DISTINCT id) = 0
        AND count(*) FILTER (WHERE oof_proba IS NULL OR isnan(oof_proba)
                             OR oof_proba < 0 OR oof_proba > 1) = 0
        AND count(*) FILTER (WHERE y_true = 0) > 0 AND count(*) FILTER (WHERE y_true = 1) > 0)
           AS valid
FROM oof_scores
GROUP BY model
