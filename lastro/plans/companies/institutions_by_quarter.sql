-- The company versions valid at each quarter's end.
WITH quarters AS (
    SELECT start::DATE AS quarter_start, last_day(start + INTERVAL 2 MONTH) AS quarter_end
    FROM generate_series(DATE '2017-01-01', DATE '2024-01-01', INTERVAL 3 MONTH) AS starts (start)
), versions AS (SELECT *, min(registration_date) OVER (PARTITION BY cnpj) AS entered FROM {{ company_dimension }})
SELECT quarter_end, entity_type, control_type, legal_status, count(*) AS institutions,
    count(*) FILTER (entered >= quarter_start) AS newcomers
FROM quarters JOIN versions ON quarter_end BETWEEN registration_date AND coalesce(date_end, 'infinity')
GROUP BY ALL
