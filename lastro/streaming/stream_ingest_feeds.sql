-- The distinct new records of each staging table, counted per institution.
WITH added (target, cnpj) AS (
    SELECT 'bancos', cnpj FROM (
        SELECT * EXCLUDE (fetched_at) FROM {{ bank_records }}
        EXCEPT SELECT * EXCLUDE (data) FROM bancos
    )
    UNION ALL
    SELECT 'cooperativas_credito', cnpj FROM (
        SELECT * EXCLUDE (fetched_at) FROM {{ credit_union_records }}
        EXCEPT SELECT * EXCLUDE (data) FROM cooperativas_credito
    )
    UNION ALL
    SELECT 'sociedades', cnpj FROM (
        SELECT * EXCLUDE (fetched_at) FROM {{ finance_company_records }}
        EXCEPT SELECT * EXCLUDE (data) FROM sociedades
    )
    UNION ALL
    SELECT 'administradoras_consorcio', cnpj FROM (
        SELECT * EXCLUDE (fetched_at) FROM {{ consortium_admin_records }}
        EXCEPT SELECT * EXCLUDE (data) FROM administradoras_consorcio
    )
    UNION ALL
    SELECT 'agencias', cnpj FROM (
        SELECT * EXCLUDE (fetched_at, data) FROM {{ branch_records }}
        EXCEPT SELECT * EXCLUDE (data) FROM agencias
    )
    UNION ALL
    SELECT 'info_cadastral_entidades', cnpj_raiz FROM (
        SELECT * EXCLUDE (fetched_at, as_of_date, data) FROM {{ registry_records }}
        EXCEPT SELECT * EXCLUDE (data) FROM info_cadastral_entidades
    )
), stored AS (
    SELECT *, true AS is_new FROM added
    UNION ALL SELECT source, cnpj, false FROM {{ address_rows }}
    UNION ALL SELECT 'info_cadastral_entidades', cnpj_raiz, false FROM info_cadastral_entidades
)
SELECT target, cnpj, count(*) FILTER (is_new) AS added_rows, count(*) AS stored_rows
FROM stored
GROUP BY ALL
HAVING added_rows > 0
