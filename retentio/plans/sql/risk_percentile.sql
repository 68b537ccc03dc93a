-- Each holdout customer's score placed in the holdout score population: share at or below, top percent.
WITH ref AS (
    SELECT predicted_probability AS s, count(*) OVER (ORDER BY predicted_probability
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
           count(*) OVER () AS n
    FROM holdout_scores
), share AS (
    SELECT DISTINCT s, at_or_below / n AS percentile FROM ref
)
SELECT h.id, h.predicted_probability AS score, share.percentile,
       greatest(0.1, 100 * (1 - share.percentile)) AS top_percent
FROM holdout_scores h JOIN share ON h.predicted_probability = share.s
