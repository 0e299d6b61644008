-- The records of Agencias replies, under the columns of agencias.
SELECT
    fetched_at,
    record ->> 'CnpjBase' AS cnpj,
    record ->> 'CnpjSequencial' AS sequencial_cnpj,
    record ->> 'CnpjDv' AS digitos_verificadores_cnpj,
    record ->> 'NomeIf' AS nome_da_instituicao,
    record ->> 'Segmento' AS segmento,
    record ->> 'CodigoCompe' AS cod_comp,
    record ->> 'NomeAgencia' AS nome_agencia,
    record ->> 'Endereco' AS endereco,
    record ->> 'Numero' AS numero,
    record ->> 'Complemento' AS complemento,
    record ->> 'Bairro' AS bairro,
    record ->> 'Cep' AS cep,
    record ->> 'MunicipioIbge' AS cod_ibge_municipio,
    record ->> 'Municipio' AS municipio,
    record ->> 'UF' AS uf,
    record ->> 'DataInicio' AS data_inicio,
    record ->> 'DDD' AS ddd,
    record ->> 'Telefone' AS fone,
    record ->> 'Posicao' AS data
FROM {{ reply_records }}
WHERE entity_set = 'Agencias'
