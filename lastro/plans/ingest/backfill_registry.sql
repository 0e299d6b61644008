-- Each distinct registry record with the first snapshot that holds it.
SELECT first(data ORDER BY as_of_date, data NULLS LAST) AS data, * EXCLUDE (fetched_at, as_of_date, data),
    min(as_of_date) AS first_snapshot
FROM {{ registry_records }}
WHERE as_of_date BETWEEN DATE '2017-01-01' AND DATE '2024-05-08'
GROUP BY ALL
