-- Each entity's latest record, with the span and number of its rows.
SELECT codigo_cadastro_bacen, min(day) OVER entity AS first_seen, day AS last_seen, cnpj_raiz, nome_entidade,
    nome_tipo_entidade, descricao_situacao, count(*) OVER entity AS observations
FROM {{ registry_rows }}
WHERE trim(codigo_cadastro_bacen, ' ') != '' AND day IS NOT NULL
WINDOW entity AS (PARTITION BY codigo_cadastro_bacen)
QUALIFY 1 = row_number() OVER (
    entity ORDER BY day DESC, cnpj_raiz DESC, nome_entidade DESC, nome_tipo_entidade DESC, descricao_situacao DESC
)
