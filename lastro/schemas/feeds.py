"""API entity sets, field mappings and staging tables for the six registry feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from lastro.schemas.spec import TableSpec, string_columns

# The date column of every staging table; "data" is Portuguese for date.
DATE_COLUMN = "data"


@dataclass(frozen=True, eq=False)
class Feed:
    """Mapping from an API service's entity set to its staging table.

    `fields` maps each column to its API field name, and `fallback_fields` to an alternate spelling of that name.
    Feeds whose records have no date field use the fetch timestamp instead. Feeds with
    `dated_requests` are requested as a snapshot for a given date.
    """

    name: str
    entity_set: str
    fields: Mapping[str, str]
    fallback_fields: Mapping[str, str] = field(default_factory=dict)
    service: str = "Instituicoes_em_funcionamento/versao/v1"
    root_column: str = "cnpj"
    name_column: str = "nome_instituicao"
    dated_requests: bool = False

    @property
    def self_dated(self) -> bool:
        return DATE_COLUMN in self.fields

    @property
    def business_columns(self) -> list[str]:
        """The columns that define a record's content: all except the date column."""
        return [column for column in self.fields if column != DATE_COLUMN]

    @property
    def table(self) -> TableSpec:
        load_time_schema = {} if self.self_dated else {DATE_COLUMN: "timestamp_ntz"}
        return TableSpec(self.name, string_columns(self.fields) | load_time_schema)


# Service, entity set and field names come from the central bank's open-data API; columns are in table order.
BANKS = Feed(
    name="bancos",
    entity_set="SedesBancoComMultCE",
    fields={
        "cnpj": "CNPJ",
        "nome_instituicao": "NOME_INSTITUICAO",
        "segmento": "SEGMENTO",
        "endereco": "ENDERECO",
        "complemento": "COMPLEMENTO",
        "bairro": "BAIRRO",
        "cep": "CEP",
        "municipio": "MUNICIPIO",
        "uf": "UF",
        "ddd": "DDD",
        "telefone": "TELEFONE",
        "carteira_comercial": "CARTEIRA_COMERCIAL",
        "email": "E_MAIL",
        "sitio_internet": "SITIO_NA_INTERNET",
        "municipio_ibge": "MUNICIPIO_IBGE",
    },
)

CREDIT_UNIONS = Feed(
    name="cooperativas_credito",
    entity_set="SedesCooperativas",
    name_column="nome",
    fields={
        "cnpj": "CNPJ",
        "nome": "NOME_INSTITUICAO",
        "endereco": "ENDERECO",
        "complemento": "COMPLEMENTO",
        "bairro": "BAIRRO",
        "cep": "CEP",
        "municipio": "MUNICIPIO",
        "uf": "UF",
        "ddd": "DDD",
        "telefone": "TELEFONE",
        "classe": "CLASSE",
        "criterio_associacao": "ASSOCIACAO",
        "categoria_cooperativa_singular": "CATEGCOOPSING",
        "filiacao": "FILIACAO",
        "email": "E_MAIL",
        "sitio_internet": "SITIO_NA_INTERNET",
        "municipio_ibge": "MUNICIPIO_IBGE",
    },
)

FINANCE_COMPANIES = Feed(
    name="sociedades",
    entity_set="SedesSociedades",
    fields={
        "cnpj": "CNPJ",
        "nome_instituicao": "NOME_INSTITUICAO",
        "segmento": "SEGMENTO",
        "endereco": "ENDERECO",
        "complemento": "COMPLEMENTO",
        "bairro": "BAIRRO",
        "cep": "CEP",
        "municipio": "MUNICIPIO",
        "uf": "UF",
        "ddd": "DDD",
        "telefone": "TELEFONE",
        "email": "E_MAIL",
        "sitio_internet": "SITIO_NA_INTERNET",
        "municipio_ibge": "MUNICIPIO_IBGE",
    },
)

CONSORTIUM_ADMINS = Feed(
    name="administradoras_consorcio",
    entity_set="SedesConsorcios",
    fields={
        "cnpj": "CNPJ",
        "nome_instituicao": "NOME_INSTITUICAO",
        "endereco": "ENDERECO",
        "complemento": "COMPLEMENTO",
        "bairro": "BAIRRO",
        "cep": "CEP",
        "municipio": "MUNICIPIO",
        "uf": "UF",
        "ddd": "DDD",
        "telefone": "TELEFONE",
        "email": "E_MAIL",
        "sitio_internet": "SITIO_NA_INTERNET",
        "municipio_ibge": "MUNICIPIO_IBGE",
    },
)

BRANCHES = Feed(
    name="agencias",
    entity_set="Agencias",
    service="Informes_Agencias/versao/v1",
    name_column="nome_da_instituicao",
    fields={
        "cnpj": "CnpjBase",
        "sequencial_cnpj": "CnpjSequencial",
        "digitos_verificadores_cnpj": "CnpjDv",
        "nome_da_instituicao": "NomeIf",
        "segmento": "Segmento",
        "cod_comp": "CodigoCompe",
        "nome_agencia": "NomeAgencia",
        "endereco": "Endereco",
        "numero": "Numero",
        "complemento": "Complemento",
        "bairro": "Bairro",
        "cep": "Cep",
        "cod_ibge_municipio": "MunicipioIbge",
        "municipio": "Municipio",
        "uf": "UF",
        "data_inicio": "DataInicio",
        "ddd": "DDD",
        "fone": "Telefone",
        "data": "Posicao",
    },
)

REGISTRY = Feed(
    name="info_cadastral_entidades",
    entity_set="EntidadesSupervisionadas",
    service="BcBase/versao/v2",
    root_column="cnpj_raiz",
    name_column="nome_entidade",
    dated_requests=True,
    fallback_fields={"data": "dataBase"},
    fields={
        "data": "database",
        "codigo_cadastro_bacen": "codigoIdentificadorBacen",
        "codigo_sisbacen": "codigoSisbacen",
        "codigo_pais_sede": "siglaISO3digitos",
        "nome_pais_sede": "nomeDoPais",
        "nome_uf_sede": "nomeDaUnidadeFederativa",
        "codigo_municipio_sede": "codigoDoMunicipioNoIBGE",
        "nome_municipio_sede": "nomeDoMunicipio",
        "nome_entidade": "nomeEntidadeInteresse",
        "nome_entidade_nao_formatado": "nomeEntidadeInteresseNaoFormatado",
        "cnpj": "codigoCNPJ14",
        "cnpj_raiz": "codigoCNPJ8",
        "codigo_situacao": "codigoTipoSituacaoPessoaJuridica",
        "descricao_situacao": "descricaoTipoSituacaoPessoaJuridica",
        "codigo_tipo_entidade_segmento": "codigoTipoEntidadeSupervisionada",
        "nome_tipo_entidade": "descricaoTipoEntidadeSupervisionada",
        "codigo_natureza_juridica": "codigoNaturezaJuridica",
        "descricao_natureza_juridica": "descricaoNaturezaJuridica",
        "codigo_esfera_publica": "codigoEsferaPublica",
        "nome_reduzido": "nomeReduzido",
        "sigla_entidade": "siglaDaPessoaJuridica",
        "nome_fantasia": "nomeFantasia",
        "empresa_publica": "indicadorEsferaPublica",
    },
)

HEAD_OFFICE_FEEDS = (BANKS, CREDIT_UNIONS, FINANCE_COMPANIES, CONSORTIUM_ADMINS)
ADDRESS_FEEDS = (*HEAD_OFFICE_FEEDS, BRANCHES)
FEEDS = (*ADDRESS_FEEDS, REGISTRY)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Columns common to all four head-office feeds, plus the segment. The finance company feed has exactly these.
HEAD_OFFICE_COLUMNS = FINANCE_COMPANIES.business_columns

# One row per API request, with the raw response body.
RESPONSES = TableSpec(
    "feed_responses",
    {
        "response_id": "bigint",
        "entity_set": "string",
        "as_of_date": "date",
        "row_cap": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

# Registry records that predate daily ingestion, each with the first snapshot it appeared in.
REGISTRY_BACKFILL = TableSpec(
    "registry_backfill",
    {**REGISTRY.table.types, "first_snapshot": "date", "record_hash": "string"},
    key=("record_hash",),
)
