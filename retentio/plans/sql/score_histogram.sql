-- Score density per model and class in 35 equal-width bins over each class's own score range.
WITH b AS (
    SELECT model, y_true, min(oof_proba) AS lo, max(oof_proba) AS hi,
           (max(oof_proba) - min(oof_proba)) / 35 AS width, count(*) AS class_rows
    FROM oof_scores GROUP BY model, y_true
), binned AS (
    SELECT s.model, s.y_true, b.lo, b.width, b.class_rows,
           CASE WHEN b.width = 0 THEN 1
                ELSE least(35, CAST(floor((s.oof_proba - b.lo) / b.width) AS INTEGER) + 1) END AS bin
    FROM oof_scores s JOIN b ON s.model = b.model AND s.y_true = b.y_true
)
SELECT model, y_true, bin, lo + (bin - 1) * width AS bin_lower, count(*) AS count,
       CASE WHEN width = 0 THEN NULL ELSE count(*) / (class_rows * width) END AS density
FROM binned GROUP BY model, y_true, bin, lo, width, class_rows
