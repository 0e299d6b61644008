-- The records of SedesBancoComMultCE replies, under the columns of bancos.
SELECT
    fetched_at,
    record ->> 'CNPJ' AS cnpj,
    record ->> 'NOME_INSTITUICAO' AS nome_instituicao,
    record ->> 'SEGMENTO' AS segmento,
    record ->> 'ENDERECO' AS endereco,
    record ->> 'COMPLEMENTO' AS complemento,
    record ->> 'BAIRRO' AS bairro,
    record ->> 'CEP' AS cep,
    record ->> 'MUNICIPIO' AS municipio,
    record ->> 'UF' AS uf,
    record ->> 'DDD' AS ddd,
    record ->> 'TELEFONE' AS telefone,
    record ->> 'CARTEIRA_COMERCIAL' AS carteira_comercial,
    record ->> 'E_MAIL' AS email,
    record ->> 'SITIO_NA_INTERNET' AS sitio_internet,
    record ->> 'MUNICIPIO_IBGE' AS municipio_ibge
FROM {{ reply_records }}
WHERE entity_set = 'SedesBancoComMultCE'
