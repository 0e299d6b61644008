-- The records of EntidadesSupervisionadas replies, under the columns of info_cadastral_entidades.
SELECT
    fetched_at,
    as_of_date,
    coalesce(record ->> 'database', record ->> 'dataBase') AS data,
    record ->> 'codigoIdentificadorBacen' AS codigo_cadastro_bacen,
    record ->> 'codigoSisbacen' AS codigo_sisbacen,
    record ->> 'siglaISO3digitos' AS codigo_pais_sede,
    record ->> 'nomeDoPais' AS nome_pais_sede,
    record ->> 'nomeDaUnidadeFederativa' AS nome_uf_sede,
    record ->> 'codigoDoMunicipioNoIBGE' AS codigo_municipio_sede,
    record ->> 'nomeDoMunicipio' AS nome_municipio_sede,
    record ->> 'nomeEntidadeInteresse' AS nome_entidade,
    record ->> 'nomeEntidadeInteresseNaoFormatado' AS nome_entidade_nao_formatado,
    record ->> 'codigoCNPJ14' AS cnpj,
    record ->> 'codigoCNPJ8' AS cnpj_raiz,
    record ->> 'codigoTipoSituacaoPessoaJuridica' AS codigo_situacao,
    record ->> 'descricaoTipoSituacaoPessoaJuridica' AS descricao_situacao,
    record ->> 'codigoTipoEntidadeSupervisionada' AS codigo_tipo_entidade_segmento,
    record ->> 'descricaoTipoEntidadeSupervisionada' AS nome_tipo_entidade,
    record ->> 'codigoNaturezaJuridica' AS codigo_natureza_juridica,
    record ->> 'descricaoNaturezaJuridica' AS descricao_natureza_juridica,
    record ->> 'codigoEsferaPublica' AS codigo_esfera_publica,
    record ->> 'nomeReduzido' AS nome_reduzido,
    record ->> 'siglaDaPessoaJuridica' AS sigla_entidade,
    record ->> 'nomeFantasia' AS nome_fantasia,
    record ->> 'indicadorEsferaPublica' AS empresa_publica
FROM {{ reply_records }}
WHERE entity_set = 'EntidadesSupervisionadas'
