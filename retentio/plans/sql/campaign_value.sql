-- from: campaign_capacity
-- Expected net value of a retention campaign at each targeting depth and its gain over random
-- targeting; value per saved customer 500, save rate 0.2, contact cost 20, no fixed cost.
WITH totals AS (
    SELECT count(*) AS n, sum(y_true) AS pos FROM holdout_scores
), v AS (
    SELECT c.target_pct, c.customer_count, c.expected_churn,
           c.expected_churn * 0.2 * 500 - c.customer_count * 20 - 0 AS net_value,
           c.customer_count * t.pos / t.n AS random_expected
    FROM campaign_capacity c, totals t
)
SELECT target_pct, customer_count, expected_churn, net_value, random_expected,
       (expected_churn - random_expected) * 0.2 * 500 AS gain_over_random,
       row_number() OVER (ORDER BY net_value DESC, target_pct ASC) = 1 AS best_depth
FROM v
