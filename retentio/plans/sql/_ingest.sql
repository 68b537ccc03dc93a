-- Ingested customers and prices: strictly typed, exact repeats once, keys with differing
-- versions left out, undated prices left out.
WITH typed_clients AS (
    SELECT
        CAST(id AS VARCHAR) AS id,
        CAST(channel_sales AS VARCHAR) AS channel_sales,
        CASE WHEN isnan(CAST(cons_12m AS DOUBLE)) OR isinf(CAST(cons_12m AS DOUBLE)) THEN NULL
             ELSE CAST(cons_12m AS DOUBLE) END AS cons_12m,
        CASE WHEN isnan(CAST(cons_gas_12m AS DOUBLE)) OR isinf(CAST(cons_gas_12m AS DOUBLE)) THEN NULL
             ELSE CAST(cons_gas_12m AS DOUBLE) END AS cons_gas_12m,
        CASE WHEN isnan(CAST(cons_last_month AS DOUBLE)) OR isinf(CAST(cons_last_month AS DOUBLE)) THEN NULL
             ELSE CAST(cons_last_month AS DOUBLE) END AS cons_last_month,
        CASE WHEN regexp_full_match(date_activ, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(date_activ, '%Y-%m-%d') AS DATE) END AS date_activ,
        CASE WHEN regexp_full_match(date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(date_end, '%Y-%m-%d') AS DATE) END AS date_end,
        CASE WHEN regexp_full_match(date_modif_prod, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(date_modif_prod, '%Y-%m-%d') AS DATE) END AS date_modif_prod,
        CASE WHEN regexp_full_match(date_renewal, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(date_renewal, '%Y-%m-%d') AS DATE) END AS date_renewal,
        CASE WHEN isnan(CAST(forecast_cons_12m AS DOUBLE)) OR isinf(CAST(forecast_cons_12m AS DOUBLE)) THEN NULL
             ELSE CAST(forecast_cons_12m AS DOUBLE) END AS forecast_cons_12m,
        CASE WHEN isnan(CAST(forecast_cons_year AS DOUBLE)) OR isinf(CAST(forecast_cons_year AS DOUBLE)) THEN NULL
             ELSE CAST(forecast_cons_year AS DOUBLE) END AS forecast_cons_year,
        CASE WHEN isnan(CAST(forecast_discount_energy AS DOUBLE)) OR isinf(CAST(forecast_discount_energy AS DOUBLE)) THEN NULL
             ELSE CAST(forecast_discount_energy AS DOUBLE) END AS forecast_discount_energy,
        CASE WHEN isnan(CAST(forecast_meter_rent_12m AS DOUBLE)) OR isinf(CAST(forecast_meter_rent_12m AS DOUBLE)) THEN NULL
             ELSE CAST(forecast_meter_rent_12m AS DOUBLE) END AS forecast_meter_rent_12m,
        CASE WHEN isnan(CAST(forecast_price_energy_off_peak AS DOUBLE)) OR isinf(CAST(forecast_price_energy_off_peak AS DOUBLE)) THEN NULL
             ELSE CAST(forecast_price_energy_off_peak AS DOUBLE) END AS forecast_price_energy_off_peak,
        CASE WHEN isnan(CAST(forecast_price_energy_peak AS DOUBLE)) OR isinf(CAST(forecast_price_energy_peak AS DOUBLE)) THEN NULL
             ELSE CAST(forecast_price_energy_peak AS DOUBLE) END AS forecast_price_energy_peak,
        CASE WHEN isnan(CAST(forecast_price_pow_off_peak AS DOUBLE)) OR isinf(CAST(forecast_price_pow_off_peak AS DOUBLE)) THEN NULL
             ELSE CAST(forecast_price_pow_off_peak AS DOUBLE) END AS forecast_price_pow_off_peak,
        CAST(has_gas AS VARCHAR) AS has_gas,
        CASE WHEN isnan(CAST(imp_cons AS DOUBLE)) OR isinf(CAST(imp_cons AS DOUBLE)) THEN NULL
             ELSE CAST(imp_cons AS DOUBLE) END AS imp_cons,
        CASE WHEN isnan(CAST(margin_gross_pow_ele AS DOUBLE)) OR isinf(CAST(margin_gross_pow_ele AS DOUBLE)) THEN NULL
             ELSE CAST(margin_gross_pow_ele AS DOUBLE) END AS margin_gross_pow_ele,
        CASE WHEN isnan(CAST(margin_net_pow_ele AS DOUBLE)) OR isinf(CAST(margin_net_pow_ele AS DOUBLE)) THEN NULL
             ELSE CAST(margin_net_pow_ele AS DOUBLE) END AS margin_net_pow_ele,
        CAST(nb_prod_act AS INTEGER) AS nb_prod_act,
        CASE WHEN isnan(CAST(net_margin AS DOUBLE)) OR isinf(CAST(net_margin AS DOUBLE)) THEN NULL
             ELSE CAST(net_margin AS DOUBLE) END AS net_margin,
        CAST(num_years_antig AS INTEGER) AS num_years_antig,
        CAST(origin_up AS VARCHAR) AS origin_up,
        CASE WHEN isnan(CAST(pow_max AS DOUBLE)) OR isinf(CAST(pow_max AS DOUBLE)) THEN NULL
             ELSE CAST(pow_max AS DOUBLE) END AS pow_max,
        CAST(churn AS INTEGER) AS churn
    FROM client_data
), client_versions AS (
    SELECT DISTINCT * FROM typed_clients
), clean_clients AS (
    SELECT * FROM client_versions
    WHERE id IN (SELECT id FROM client_versions GROUP BY id HAVING count(*) = 1)
), typed_prices AS (
    SELECT
        CAST(id AS VARCHAR) AS id,
        CASE WHEN regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(price_date, '%Y-%m-%d') AS DATE) END AS price_date,
        CASE WHEN isnan(CAST(price_off_peak_var AS DOUBLE)) OR isinf(CAST(price_off_peak_var AS DOUBLE)) THEN NULL
             ELSE CAST(price_off_peak_var AS DOUBLE) END AS price_off_peak_var,
        CASE WHEN isnan(CAST(price_peak_var AS DOUBLE)) OR isinf(CAST(price_peak_var AS DOUBLE)) THEN NULL
             ELSE CAST(price_peak_var AS DOUBLE) END AS price_peak_var,
        CASE WHEN isnan(CAST(price_mid_peak_var AS DOUBLE)) OR isinf(CAST(price_mid_peak_var AS DOUBLE)) THEN NULL
             ELSE CAST(price_mid_peak_var AS DOUBLE) END AS price_mid_peak_var,
        CASE WHEN isnan(CAST(price_off_peak_fix AS DOUBLE)) OR isinf(CAST(price_off_peak_fix AS DOUBLE)) THEN NULL
             ELSE CAST(price_off_peak_fix AS DOUBLE) END AS price_off_peak_fix,
        CASE WHEN isnan(CAST(price_peak_fix AS DOUBLE)) OR isinf(CAST(price_peak_fix AS DOUBLE)) THEN NULL
             ELSE CAST(price_peak_fix AS DOUBLE) END AS price_peak_fix,
        CASE WHEN isnan(CAST(price_mid_peak_fix AS DOUBLE)) OR isinf(CAST(price_mid_peak_fix AS DOUBLE)) THEN NULL
             ELSE CAST(price_mid_peak_fix AS DOUBLE) END AS price_mid_peak_fix
    FROM price_data
), price_versions AS (
    SELECT DISTINCT * FROM typed_prices WHERE price_date IS NOT NULL
), clean_prices AS (
    SELECT v.* FROM price_versions v
    JOIN (SELECT id, price_date FROM price_versions GROUP BY id, price_date HAVING count(*) = 1) k
      ON v.id = k.id AND v.price_date = k.price_date
),
