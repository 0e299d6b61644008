-- The address versions of the rows in `head_offices`.
WITH staged AS (
    SELECT *, 'SEDE' AS address_type, NULL::VARCHAR AS branch_code, data AS seen_at
    FROM head_offices
    WHERE trim(cnpj, ' ') != '' AND data IS NOT NULL
), observed AS {{ standardized_addresses }}
SELECT * FROM {{ address_versions }}
