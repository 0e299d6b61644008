-- The distinct records that sociedades lacks, dated by their earliest fetch.
WITH incoming AS (SELECT * EXCLUDE (fetched_at),
    min(fetched_at) AS data FROM {{ finance_company_records }} GROUP BY ALL),
staging AS (SELECT * FROM sociedades)
SELECT * FROM {{ unseen_records }}
