-- The distinct records that cooperativas_credito lacks, dated by their earliest fetch.
WITH incoming AS (SELECT * EXCLUDE (fetched_at), min(fetched_at) AS data FROM {{ credit_union_records }} GROUP BY ALL),
staging AS (SELECT * FROM cooperativas_credito)
SELECT * FROM {{ unseen_records }}
