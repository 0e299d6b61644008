-- The 50 earliest company records.
WITH earliest AS (
    SELECT day, cnpj, cnpj_raiz, nome_tipo_entidade, descricao_natureza_juridica, descricao_situacao, empresa_publica,
        codigo_sisbacen, nome_entidade, nome_fantasia
    FROM {{ registry_rows }}
    WHERE cnpj_raiz IS NOT NULL AND day IS NOT NULL
    ORDER BY ALL NULLS FIRST
    LIMIT 50
)
SELECT (row_number() OVER ())::INT AS position, * FROM earliest
