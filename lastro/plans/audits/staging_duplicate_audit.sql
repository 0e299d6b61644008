-- Records that a staging table holds more than once, per institution.
WITH staged (source, cnpj, record, data) AS (
    SELECT 'bancos', cnpj, [*COLUMNS(* EXCLUDE (data))], data::VARCHAR
    FROM bancos
    UNION ALL
    SELECT 'cooperativas_credito', cnpj, [*COLUMNS(* EXCLUDE (data))], data::VARCHAR
    FROM cooperativas_credito
    UNION ALL
    SELECT 'sociedades', cnpj, [*COLUMNS(* EXCLUDE (data))], data::VARCHAR
    FROM sociedades
    UNION ALL
    SELECT 'administradoras_consorcio', cnpj, [*COLUMNS(* EXCLUDE (data))], data::VARCHAR
    FROM administradoras_consorcio
    UNION ALL
    SELECT 'agencias', cnpj, [*COLUMNS(* EXCLUDE (data))], data::VARCHAR
    FROM agencias
    UNION ALL
    SELECT 'info_cadastral_entidades', cnpj_raiz, [*COLUMNS(* EXCLUDE (data))], data::VARCHAR
    FROM info_cadastral_entidades
), repeated AS (
    SELECT source, cnpj, count(*) AS copies, count(DISTINCT [data]) AS dates
    FROM staged
    GROUP BY source, cnpj, record
    HAVING copies > 1
)
SELECT source, cnpj, count(*) AS duplicate_groups, sum(copies - 1)::BIGINT AS surplus_rows,
    max(copies) AS largest_group, sum(copies - dates)::BIGINT AS exact_copies
FROM repeated
GROUP BY ALL
