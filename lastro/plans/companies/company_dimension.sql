-- The history of every company, numbered by tax ID and day.
WITH registry AS (SELECT *, 0 AS precedence FROM info_cadastral_entidades)
SELECT row_number() OVER (ORDER BY cnpj, registration_date) AS id, * FROM {{ company_versions }}
