-- Each distinct company record with its latest day.
SELECT cnpj, cnpj_raiz, nome_tipo_entidade, descricao_natureza_juridica, descricao_situacao, empresa_publica,
    codigo_sisbacen, nome_entidade, nome_fantasia, max(day) AS last_seen
FROM {{ registry_rows }}
WHERE cnpj_raiz IS NOT NULL
GROUP BY ALL
