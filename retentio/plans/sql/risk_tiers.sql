-- from: select_champion
-- Risk group and campaign action tier, with contact lead time, of every holdout customer.
WITH t AS (
    SELECT f1_threshold AS threshold FROM select_champion WHERE selection_rank = 1
), cut AS (
    SELECT quantile_cont(predicted_probability, 0.9) AS cutoff FROM holdout_scores
), ref AS (
    SELECT predicted_probability AS s, count(*) OVER (ORDER BY predicted_probability
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
           count(*) OVER () AS n
    FROM holdout_scores
), share AS (
    SELECT DISTINCT s, greatest(0.1, 100 * (1 - at_or_below / n)) AS top_percent FROM ref
), grouped AS (
    SELECT h.id, h.predicted_probability AS score, share.top_percent,
           CASE WHEN h.predicted_probability >= cut.cutoff THEN 'priority'
                WHEN h.predicted_probability >= t.threshold THEN 'watch'
                ELSE 'normal' END AS risk_group
    FROM holdout_scores h JOIN share ON h.predicted_probability = share.s, t, cut
), tiered AS (
    SELECT *, CASE WHEN top_percent <= 5 OR risk_group = 'priority' THEN 'top 5%'
                   WHEN top_percent <= 10 OR risk_group = 'watch' THEN 'top 5-10%'
                   WHEN top_percent <= 20 THEN 'top 10-20%'
                   ELSE 'general' END AS action_tier
    FROM grouped
)
SELECT id, score, top_percent, risk_group, action_tier,
       CAST(CASE action_tier WHEN 'top 5%' THEN 90 WHEN 'top 5-10%' THEN 60
                             WHEN 'top 10-20%' THEN 30 END AS INTEGER) AS contact_days_before_end
FROM tiered
