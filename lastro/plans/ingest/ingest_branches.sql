-- The distinct records that agencias lacks, with the snapshot day of their earliest fetch.
WITH incoming AS (
    SELECT * EXCLUDE (fetched_at, data), first(data ORDER BY fetched_at, data NULLS LAST) AS data
    FROM {{ branch_records }}
    GROUP BY ALL
), staging AS (SELECT * FROM agencias)
SELECT * FROM {{ unseen_records }}
