-- uses: ingest
-- Per id with history before the reference date: recent change rates and last observed off-peak prices.
WITH h AS (
    SELECT *, price_date >= DATE '2015-10-01' AS recent
    FROM clean_prices WHERE price_date < DATE '2016-01-01'
), m AS (
    SELECT id,
           avg(price_off_peak_var) FILTER (WHERE recent) AS rv, avg(price_off_peak_var) FILTER (WHERE NOT recent) AS pv,
           avg(price_off_peak_fix) FILTER (WHERE recent) AS rf, avg(price_off_peak_fix) FILTER (WHERE NOT recent) AS pf,
           arg_max(price_off_peak_var, price_date) FILTER (WHERE price_off_peak_var IS NOT NULL) AS last_off_peak_var,
           arg_max(price_off_peak_fix, price_date) FILTER (WHERE price_off_peak_fix IS NOT NULL) AS last_off_peak_fix
    FROM h GROUP BY id
)
SELECT id,
       CASE WHEN pv IS NULL OR rv IS NULL OR pv = 0 THEN NULL ELSE (rv - pv) / abs(pv) END
           AS off_peak_energy_recent_change_rate,
       CASE WHEN pf IS NULL OR rf IS NULL OR pf = 0 THEN NULL ELSE (rf - pf) / abs(pf) END
           AS off_peak_power_recent_change_rate,
       last_off_peak_var, last_off_peak_fix
FROM m
