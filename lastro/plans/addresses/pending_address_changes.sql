-- Per institution, the version that was open at the mark and what the later rows do to it.
WITH open_at_mark AS (
    SELECT cnpj, registration_date AS open_since, date_end AS closes_on
    FROM {{ address_dimension }}
    WHERE {{ head_office_mark }} BETWEEN registration_date AND coalesce(date_end, 'infinity')
), incoming AS (
    SELECT cnpj, count(*) AS arrivals, min(data)::DATE AS first_incoming
    FROM {{ head_office_rows }}
    WHERE trim(cnpj, ' ') != '' AND data::DATE > coalesce({{ head_office_mark }}, '-infinity')
    GROUP BY ALL
)
SELECT cnpj, open_since, coalesce(arrivals, 0) AS incoming_rows, first_incoming, closes_on,
    CASE
        WHEN open_since IS NULL THEN 'new'
        WHEN arrivals IS NULL THEN 'silent'
        WHEN closes_on IS NOT NULL THEN 'moved'
        ELSE 'confirmed'
    END AS outcome
FROM open_at_mark FULL JOIN incoming USING (cnpj)
