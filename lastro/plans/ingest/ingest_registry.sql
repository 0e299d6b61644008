-- The distinct records of same-day snapshots that the registry lacks, dated as in their earliest fetch.
WITH incoming AS (
    SELECT first(data ORDER BY fetched_at, data NULLS LAST) AS data, * EXCLUDE (fetched_at, as_of_date, data)
    FROM {{ registry_records }}
    WHERE as_of_date = fetched_at::DATE
    GROUP BY ALL
), staging AS (SELECT * FROM info_cadastral_entidades)
SELECT * FROM {{ unseen_records }}
