-- uses: ingest
-- Typed price rows, one per (id, price_date) that is a single version.
SELECT * FROM clean_prices
