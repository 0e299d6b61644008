-- The distinct records that bancos lacks, dated by their earliest fetch.
WITH incoming AS (SELECT * EXCLUDE (fetched_at), min(fetched_at) AS data FROM {{ bank_records }} GROUP BY ALL),
staging AS (SELECT * FROM bancos)
SELECT * FROM {{ unseen_records }}
