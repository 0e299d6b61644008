-- Moves between cities per year and route.
WITH places AS (
    SELECT cnpj, registration_date, trim(state, ' ') AS to_state, trim(city, ' ') AS to_city
    FROM {{ address_dimension }}
    WHERE to_state != '' AND to_city != ''
), steps AS (
    SELECT *, lag(to_state) OVER history AS from_state, lag(to_city) OVER history AS from_city
    FROM places
    WINDOW history AS (PARTITION BY cnpj ORDER BY registration_date)
)
SELECT year(registration_date)::INT AS year, from_state, from_city, to_state, to_city, count(*) AS moves,
    count(DISTINCT cnpj) AS institutions
FROM steps
WHERE from_state != to_state OR from_city != to_city
GROUP BY ALL
