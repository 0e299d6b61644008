-- Changes of legal status with the days spent before each.
WITH spells AS (
    SELECT cnpj, legal_status, registration_date
    FROM {{ company_dimension }}
    WHERE legal_status IS NOT NULL
    QUALIFY legal_status IS DISTINCT FROM lag(legal_status) OVER (PARTITION BY cnpj ORDER BY registration_date)
), steps AS (
    SELECT cnpj, lag(legal_status) OVER history AS from_status, legal_status AS to_status,
        registration_date - lag(registration_date) OVER history AS days
    FROM spells
    WINDOW history AS (PARTITION BY cnpj ORDER BY registration_date)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT cnpj) AS companies,
    avg(days::DOUBLE) AS mean_days, median(days::DOUBLE) AS median_days
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
