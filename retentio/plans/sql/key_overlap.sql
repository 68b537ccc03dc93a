-- Distinct customer ids in each raw table, in one only and in both.
WITH c AS (SELECT DISTINCT id FROM client_data),
     p AS (SELECT DISTINCT id FROM price_data)
SELECT 'client_ids' AS measure, (SELECT count(*) FROM c) AS customer_count
UNION ALL SELECT 'price_ids', (SELECT count(*) FROM p)
UNION ALL SELECT 'client_only', (SELECT count(*) FROM c WHERE id NOT IN (SELECT id FROM p))
UNION ALL SELECT 'price_only', (SELECT count(*) FROM p WHERE id NOT IN (SELECT id FROM c))
UNION ALL SELECT 'both', (SELECT count(*) FROM c WHERE id IN (SELECT id FROM p))
