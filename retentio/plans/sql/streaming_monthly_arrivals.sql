-- Per raw price_date text, null included: rows, distinct ids and rows with a null off-peak energy price.
SELECT price_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE price_off_peak_var IS NULL) AS null_off_peak_var
FROM price_data
GROUP BY price_date
