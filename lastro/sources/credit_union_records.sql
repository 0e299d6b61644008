-- The records of SedesCooperativas replies, under the columns of cooperativas_credito.
SELECT
    fetched_at,
    record ->> 'CNPJ' AS cnpj,
    record ->> 'NOME_INSTITUICAO' AS nome,
    record ->> 'ENDERECO' AS endereco,
    record ->> 'COMPLEMENTO' AS complemento,
    record ->> 'BAIRRO' AS bairro,
    record ->> 'CEP' AS cep,
    record ->> 'MUNICIPIO' AS municipio,
    record ->> 'UF' AS uf,
    record ->> 'DDD' AS ddd,
    record ->> 'TELEFONE' AS telefone,
    record ->> 'CLASSE' AS classe,
    record ->> 'ASSOCIACAO' AS criterio_associacao,
    record ->> 'CATEGCOOPSING' AS categoria_cooperativa_singular,
    record ->> 'FILIACAO' AS filiacao,
    record ->> 'E_MAIL' AS email,
    record ->> 'SITIO_NA_INTERNET' AS sitio_internet,
    record ->> 'MUNICIPIO_IBGE' AS municipio_ibge
FROM {{ reply_records }}
WHERE entity_set = 'SedesCooperativas'
