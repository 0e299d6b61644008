"""The star schema: three dimensions, the revenue and profit fact table, and the load log."""

from __future__ import annotations

from dataclasses import dataclass, replace

from lastro.schemas.spec import TableSpec, string_columns
from lastro.schemas.statements import AMOUNT_TYPE


@dataclass(frozen=True, eq=False)
class HistorySpec:
    """An SCD Type 2 dimension: its table, keyed by the business key, and its tracked attributes.

    The dimension is built from observations, each with the key, a `day`, a `precedence` and the attributes.
    For each key and day the highest precedence wins; ties go to the greatest attribute values, in declared order.
    """

    table: TableSpec
    attributes: tuple[str, ...]
    precedence_type: str

    @property
    def key(self) -> tuple[str, ...]:
        return self.table.key

    @property
    def observations(self) -> TableSpec:
        types = {
            column: self.table.types[column] for column in (*self.key, *self.attributes)
        }
        return TableSpec(
            f"{self.table.name}_observations",
            types | {"day": "date", "precedence": self.precedence_type},
        )

    @property
    def stored_observations(self) -> TableSpec:
        """The observations spec, partitioned by year and sorted by day so a merge skips data older than its batch."""
        spec = self.observations
        return replace(
            spec,
            types={**spec.types, "year": "int"},
            partition_by=("year",),
            sort_by=("day",),
        )


ADDRESS_HISTORY = HistorySpec(
    TableSpec(
        "dim_endereco",
        {
            "id": "bigint",
            "cnpj": "string",
            "address_type": "string",
            "registration_date": "date",
            "date_end": "date",
            "street": "string",
            "complement": "string",
            "number": "int",
            "neighborhood": "string",
            "city": "string",
            "state": "string",
            "postalcode": "string",
            "branch_code": "string",
        },
        key=("cnpj", "address_type", "branch_code"),
    ),
    attributes=(
        "street",
        "complement",
        "number",
        "neighborhood",
        "city",
        "state",
        "postalcode",
    ),
    precedence_type="timestamp_ntz",
)

COMPANY_HISTORY = HistorySpec(
    TableSpec(
        "dim_empresa",
        {
            "id": "bigint",
            "cnpj": "string",
            "entity_type": "string",
            "control_type": "string",
            "legal_status": "string",
            "registration_date": "date",
            "registration_name": "string",
            "company_name": "string",
            "company_type": "string",
            "date_end": "date",
        },
        key=("cnpj",),
    ),
    attributes=(
        "entity_type",
        "control_type",
        "legal_status",
        "registration_name",
        "company_name",
        "company_type",
    ),
    precedence_type="int",
)

CONGLOMERATES = TableSpec(
    "dim_conglomerado",
    {"id": "bigint"}
    | string_columns(
        ("institution_cnpj", "institution_name", "conglomerate_cnpj", "name")
    ),
)

# Maps each fact measure to its source line item in the income statement.
FACT_LINES = {
    "credit_operations_revenue": "a1",
    "leasing_operations_revenue": "a2",
    "tvm_operations_revenue": "a3",
    "derivatives_operations_revenue": "a4",
    "foreign_exchange_operations_revenue": "a5",
    "compulsory_applications_revenue": "a6",
    "service_provision_revenue": "d1",
    "bank_fee_revenue": "d2",
    "other_operating_revenues": "d7",
    "net_income": "j",
}

FACTS = TableSpec(
    "fato_receita_lucro",
    {
        "id": "bigint",
        "cnpj": "string",
        "date": "date",
        "address_id": "bigint",
        "company_id": "bigint",
        "conglomerate_id": "bigint",
        "address_from": "date",
        "company_from": "date",
        "conglomerate_name": "string",
    }
    | dict.fromkeys(FACT_LINES, AMOUNT_TYPE),
    key=("date",),
    partition_by=("date",),
)

FOREIGN_KEYS = {
    "address_id": ADDRESS_HISTORY.table,
    "company_id": COMPANY_HISTORY.table,
    "conglomerate_id": CONGLOMERATES,
}

STAR_TABLES = (*FOREIGN_KEYS.values(), FACTS)

# Auxiliary table outside the star schema: each company's latest reporting details and conglomerate leader flag.
COMPANY_GROUPS = TableSpec(
    "company_groups",
    {"cnpj": "string", "last_period": "date"}
    | string_columns(("consolidation_type", "conglomerate", "conglomerate_cnpj"))
    | {"is_conglomerate_leader": "boolean"},
)

LOAD_LOG = TableSpec(
    "dw_load_control",
    {"load_date": "date", "table_name": "string", "data_type": "string"},
)
