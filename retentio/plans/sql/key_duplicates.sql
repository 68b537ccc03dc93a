-- Surplus whole rows and surplus key rows of the raw customer and price tables.
WITH c AS (
    SELECT (SELECT count(*) FROM client_data) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM client_data)) AS distinct_rows,
           (SELECT count(*) FROM (SELECT DISTINCT id FROM client_data)) AS distinct_keys
), p AS (
    SELECT (SELECT count(*) FROM price_data) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM price_data)) AS distinct_rows,
           (SELECT count(*) FROM (SELECT DISTINCT id, price_date FROM price_data)) AS distinct_keys
)
SELECT 'client_data' AS table_name, 'id' AS key_columns, total_rows,
       total_rows - distinct_rows AS surplus_full_rows, total_rows - distinct_keys AS surplus_key_rows
FROM c
UNION ALL
SELECT 'price_data', 'id,price_date', total_rows,
       total_rows - distinct_rows, total_rows - distinct_keys
FROM p
