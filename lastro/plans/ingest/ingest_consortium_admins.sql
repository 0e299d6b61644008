-- The distinct records that administradoras_consorcio lacks, dated by their earliest fetch.
WITH incoming AS (SELECT * EXCLUDE (fetched_at),
    min(fetched_at) AS data FROM {{ consortium_admin_records }} GROUP BY ALL),
staging AS (SELECT * FROM administradoras_consorcio)
SELECT * FROM {{ unseen_records }}
