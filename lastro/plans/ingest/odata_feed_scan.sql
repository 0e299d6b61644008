-- The tax root and name of each record of the usable replies, up to their caps.
WITH keys (entity_set, root_key, name_key) AS (
    VALUES
        ('SedesBancoComMultCE', 'CNPJ', 'NOME_INSTITUICAO'),
        ('SedesCooperativas', 'CNPJ', 'NOME_INSTITUICAO'),
        ('SedesSociedades', 'CNPJ', 'NOME_INSTITUICAO'),
        ('SedesConsorcios', 'CNPJ', 'NOME_INSTITUICAO'),
        ('Agencias', 'CnpjBase', 'NomeIf'),
        ('EntidadesSupervisionadas', 'codigoCNPJ8', 'nomeEntidadeInteresse')
)
SELECT response_id, position, entity_set, as_of_date, record ->> root_key AS cnpj, record ->> name_key AS name
FROM {{ reply_records }} JOIN keys USING (entity_set)
WHERE position <= row_cap
