-- Each entity's daily record compared with the one before. The hash is that of its values, each after its length.
WITH daily AS (
    SELECT codigo_cadastro_bacen, day,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (data, codigo_cadastro_bacen, root, day)))) AS record
    FROM {{ registry_rows }}
    WHERE trim(codigo_cadastro_bacen, ' ') != '' AND day IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY codigo_cadastro_bacen, day
        ORDER BY codigo_sisbacen DESC, codigo_pais_sede DESC, nome_pais_sede DESC, nome_uf_sede DESC,
            codigo_municipio_sede DESC, nome_municipio_sede DESC, nome_entidade DESC, nome_entidade_nao_formatado DESC,
            cnpj DESC, cnpj_raiz DESC, codigo_situacao DESC, descricao_situacao DESC,
            codigo_tipo_entidade_segmento DESC, nome_tipo_entidade DESC, codigo_natureza_juridica DESC,
            descricao_natureza_juridica DESC, codigo_esfera_publica DESC, nome_reduzido DESC, sigla_entidade DESC,
            nome_fantasia DESC, empresa_publica DESC
    )
), paired AS (SELECT *, lag(record) OVER (PARTITION BY codigo_cadastro_bacen ORDER BY day) AS previous FROM daily)
SELECT codigo_cadastro_bacen, day,
    CASE WHEN previous IS NULL THEN 'new' WHEN previous = record THEN 'unchanged' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN array_to_string(
        [name FOR name IN json_keys(record) IF (record ->> name) IS DISTINCT FROM (previous ->> name)], ','
    ) END AS changed_columns,
    sha256(array_to_string(
        [coalesce(strlen(record ->> name) || ':' || (record ->> name), '-1') FOR name IN json_keys(record)], ':'
    )) AS record_hash
FROM paired
