-- uses: ingest
-- Typed customers, one row per id whose rows are a single version.
SELECT * FROM clean_clients
