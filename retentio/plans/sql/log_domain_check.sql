-- uses: ingest
-- Minimum, negative and null counts of the consumption columns that feed a logarithm.
SELECT 'cons_12m' AS column_name, min(cons_12m) AS min_value,
       count(*) FILTER (WHERE cons_12m < 0) AS negative_count,
       count(*) FILTER (WHERE cons_12m IS NULL) AS null_count,
       count(*) FILTER (WHERE cons_12m < 0) = 0 AS passed
FROM clean_clients
UNION ALL
SELECT 'cons_last_month', min(cons_last_month),
       count(*) FILTER (WHERE cons_last_month < 0),
       count(*) FILTER (WHERE cons_last_month IS NULL),
       count(*) FILTER (WHERE cons_last_month < 0) = 0
FROM clean_clients
