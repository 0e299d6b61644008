-- The company versions that the rows of `registry` give; on one day the higher `precedence` wins.
WITH numbered AS (
    SELECT root || '0001' AS base, day, precedence, nome_tipo_entidade AS entity_type,
        CASE WHEN trim(empresa_publica, ' ') = '1' THEN 'EMPRESA PUBLICA' ELSE 'EMPRESA PRIVADA' END AS control_type,
        descricao_situacao AS legal_status, nome_entidade AS registration_name, nome_fantasia AS company_name,
        descricao_natureza_juridica AS company_type
    FROM {{ with_root_and_day }}
    WHERE root IS NOT NULL AND day IS NOT NULL
), normalized AS (
    SELECT tax_id AS cnpj, day, precedence,
        nullif(
            upper(translate(strip_accents(trim(COLUMNS(* EXCLUDE (tax_id, day, precedence)), ' ')), 'ºª', 'OA')), ''
        )
    FROM {{ with_tax_id }}
), daily AS (
    SELECT *, row(entity_type, control_type, legal_status, registration_name, company_name, company_type) AS company
    FROM normalized
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cnpj, day
        ORDER BY precedence DESC, entity_type DESC, control_type DESC, legal_status DESC, registration_name DESC,
            company_name DESC, company_type DESC
    )
), starts AS (SELECT * FROM daily QUALIFY company IS DISTINCT FROM lag(company) OVER (PARTITION BY cnpj ORDER BY day))
SELECT cnpj, entity_type, control_type, legal_status, day AS registration_date, registration_name, company_name,
    company_type, lead(day) OVER (PARTITION BY cnpj ORDER BY day) - 1 AS date_end
FROM starts
