-- Mean score against observed churn in ten equal-sized score groups of the holdout customers.
WITH o AS (
    SELECT predicted_probability AS s, y_true,
           row_number() OVER (ORDER BY predicted_probability ASC, id ASC) AS r, count(*) OVER () AS n
    FROM holdout_scores
), d AS (
    SELECT CAST((10 * r + n - 1) // n AS INTEGER) AS decile, s, y_true FROM o
)
SELECT decile, count(*) AS customers, avg(s) AS mean_score, min(s) AS min_score, max(s) AS max_score,
       avg(y_true) AS observed_rate, avg(s) - avg(y_true) AS gap
FROM d GROUP BY decile
