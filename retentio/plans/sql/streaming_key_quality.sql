-- Rows, surplus whole rows, surplus (id, price_date) rows and distinct ids of the raw price table.
SELECT (SELECT count(*) FROM price_data) AS total_rows,
       (SELECT count(*) FROM price_data)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_data)) AS surplus_full_rows,
       (SELECT count(*) FROM price_data)
         - (SELECT count(*) FROM (SELECT DISTINCT id, price_date FROM price_data)) AS surplus_key_rows,
       (SELECT count(DISTINCT id) FROM price_data) AS distinct_ids
