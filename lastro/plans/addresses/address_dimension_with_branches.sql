-- The address history of branches and head offices, numbered by key and day.
WITH branch_versions AS (
    WITH staged AS (
        SELECT * REPLACE (sequencial_cnpj AS branch_code), 'AGENCIA' AS address_type, day AS seen_at
        FROM {{ dated_branches }}
    ), observed AS (
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(numero, ' *\d{1,9} *') THEN numero::INT ELSE number END AS number
        )
        FROM {{ standardized_addresses }}
    )
    SELECT * FROM {{ address_versions }}
)
SELECT row_number() OVER (ORDER BY cnpj, address_type, branch_code, registration_date) AS id, *
FROM (SELECT * FROM branch_versions UNION ALL SELECT * EXCLUDE (id) FROM {{ address_dimension }})
