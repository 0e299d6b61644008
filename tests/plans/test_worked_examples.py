"""Check reports and audits against hand-computed results on small inputs with ties, nulls and blanks."""

from datetime import date
from decimal import Decimal

import pytest

from lastro.queries import discover_queries
from lastro.schemas.feeds import BANKS, BRANCHES, CREDIT_UNIONS, REGISTRY
from lastro.schemas.star import LOAD_LOG
from lastro.schemas.statements import STATEMENT_FILES, STATEMENTS
from lastro.schemas.tolls import PAYMENT_FILE, PLAZA_FILE, TOLL_FILES, VEHICLE_FILE
from tests.support.builders import (
    download,
    make_entity,
    make_office,
    make_payment_line,
    report_line,
    make_report_text,
    statement,
    make_toll_file,
    write_tables,
)
from tests.support.compare import collect_sorted

QUERIES = discover_queries()
TABLES = {
    "banks": BANKS.table,
    "unions": CREDIT_UNIONS.table,
    "branches": BRANCHES.table,
    "registry": REGISTRY.table,
    "statements": STATEMENTS,
    "downloads": STATEMENT_FILES,
    "tolls": TOLL_FILES,
    "log": LOAD_LOG,
}
FIRST_ID = "00000001000136"
SECOND_ID = "00000002000180"
MARCH = date(2024, 3, 1)


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query and collects sorted rows, optionally by column. Omitted tables are empty."""

    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        folder = write_tables(
            tmp_path / query_name,
            {TABLES[name].name: rows for name, rows in tables.items()},
        )
        return collect_sorted(QUERIES[query_name](spark, str(folder)), *columns)

    return run_query


def test_reconciliation(answer):
    registry = [
        *(
            make_entity("1", "2024-03-01", "Z"),
            make_entity("01", "2024-03-09", "A"),
            make_entity(" 1", "2024-03-09", "B"),
        ),
        *(
            make_entity("2", "2024-03-01", "ONLY"),
            make_entity("3", "2024-03-01", " "),
            make_entity("5", "2024-03-01", "E"),
        ),
        *(make_entity("x", "2024-03-01"), make_entity("6", "2024-02-30")),
    ]
    statements = [
        statement("1", "03/2024", instituicao="A", conglomerado="Z"),
        statement("001", "03/2024", instituicao="A", tc="1"),
        *(
            statement("3", "03/2024"),
            statement("4", "03/2024"),
            statement("5", "03/2024", instituicao=""),
        ),
        statement("2", "13/2024"),
    ]
    assert answer(
        "reconcile_registry", registry=registry * 2, statements=statements
    ) == [
        ("00000001", 2024, 3, "B", "A", "1", None, "both"),
        ("00000002", 2024, 3, "ONLY", None, None, None, "registry_only"),
        ("00000003", 2024, 3, " ", "BANCO 3", None, None, "unclassified"),
        ("00000004", 2024, 3, None, "BANCO 4", None, None, "statement_only"),
        ("00000005", 2024, 3, "E", "", None, None, "unclassified"),
    ]
    assert answer("reconcile_counts", registry=registry, statements=statements) == [
        (1, 1, 1, 2, 5)
    ]


def test_pending_address_changes(answer):
    banks = [
        *(make_office(root, "2024-01-05 23:59") for root in ("back", "same", "silent")),
        *(
            make_office("back", "2024-01-08", "RUA B, 2"),
            make_office("back", "2024-01-09"),
        ),
        *(
            make_office("same", "2024-01-06 08:00", "RUA B, 2"),
            make_office("same", "2024-01-06 09:00", "R. A, 1"),
        ),
        *(
            make_office("new", "2024-01-07"),
            make_office("new", "2024-01-07"),
            make_office(" ", "2024-01-07"),
            make_office("new", None),
        ),
    ]
    load_log = [
        {
            "load_date": january(day),
            "table_name": "dim_endereco",
            "data_type": data_type,
        }
        for day, data_type in [(5, "sede"), (9, "SEDE")]
    ]
    assert answer("pending_address_changes", banks=banks, log=load_log) == [
        ("back", january(5), 2, january(8), january(7), "moved"),
        ("new", None, 2, january(7), None, "new"),
        ("same", january(5), 2, january(6), None, "confirmed"),
        ("silent", january(5), 0, None, None, "silent"),
    ]


def test_registry_change_feed(answer):
    registry = [
        *(
            make_entity("1", "2024-01-01", "B"),
            make_entity("1", "2024-01-02", "B"),
            make_entity("1", "2024-01-02", None),
        ),
        *(
            make_entity("1", "2024-01-03", "C", nome_fantasia=""),
            make_entity("1", "2024-01-04", "B"),
            make_entity("1", "04/01/2024"),
        ),
        make_entity("2", "2024-01-01", codigo_cadastro_bacen=" "),
    ]
    rows = answer("registry_change_feed", registry=registry)
    assert [row[:4] for row in rows] == [
        ("Z1", january(1), "new", None),
        ("Z1", january(2), "unchanged", None),
        ("Z1", january(3), "changed", "nome_entidade,nome_fantasia"),
        ("Z1", january(4), "changed", "nome_entidade,nome_fantasia"),
    ]
    assert rows[0][4] == rows[1][4] == rows[3][4] != rows[2][4]


def test_sql_insert_addresses(answer):
    banks = [
        make_office("1", "2024-01-09"),
        make_office("1", "2024-01-05", "AV B"),
        make_office("1", None),
        make_office(None, None),
    ]
    credit_unions = [make_office("1", "2024-01-02 10:00", "R. Á, 1")]
    columns = "cnpj", "registration_date", "date_end", "street", "number"
    assert answer(
        "sql_insert_addresses", *columns, banks=banks, unions=credit_unions
    ) == [
        (None, None, None, "RUA A", 1),
        ("1", january(2), None, "RUA A", 1),
        ("1", january(5), None, "AVENIDA B", None),
    ]


def test_statement_restatements(answer):
    old_report = make_report_text(*map(report_line, "1234"))
    new_report = make_report_text(
        report_line("01"),
        report_line("2", net_income="NI"),
        report_line("2"),
        report_line("4", "?"),
        report_line("5"),
    )
    downloads = [
        *(
            download("2024-06-03", new_report),
            download("2024-06-01", old_report),
            download("2024-06-02", ""),
        ),
        download("2024-06-01", old_report, folder="once"),
    ]
    assert [
        row[2:] for row in answer("statement_restatements", downloads=downloads)
    ] == [
        ("00000002", "restated", 1, 1, None),
        ("00000003", "dropped", None, 1, None),
        ("00000005", "added", None, None, 1),
    ]


def test_conglomerate_leaders_and_company_profiles(answer):
    statements = [
        statement("1", "03/2024", conglomerado="Grupo ", a1=5, tcb=" b1"),
        statement("2", "03/2024", conglomerado="GRUPO", d1=5, tcb=" "),
        statement("2", "12/2023", conglomerado="GRUPO", a1=99, tcb="n1"),
        statement("3", "03/2024", conglomerado="GRUPO", a1=50),
        statement("4", None, conglomerado="UNDATED"),
    ]
    tables = {
        "statements": statements,
        "registry": [make_entity("1", "2024-01-01"), make_entity("2", "2024-01-01")],
    }
    columns = "institution_name", "conglomerate_cnpj", "is_conglomerate_leader"
    assert answer("conglomerate_leaders", *columns, **tables) == [
        ("BANCO 1", FIRST_ID, True),
        ("BANCO 2", FIRST_ID, False),
        ("BANCO 3", FIRST_ID, False),
        ("BANCO 4", None, False),
    ]
    banks = [
        make_office("00000001", "2024-01-01", uf="SP"),
        make_office("00000001", "2024-01-02", uf="rj"),
        make_office("2", "2024-01-01", uf="SP"),
    ]
    columns = (
        "cnpj",
        "state",
        "last_period",
        "consolidation_type",
        "conglomerate",
        "is_conglomerate_leader",
    )
    assert answer("company_profiles", *columns, banks=banks, **tables) == [
        (FIRST_ID, "RJ", MARCH, "b1", "GRUPO", True),
        (SECOND_ID, None, MARCH, None, "GRUPO", False),
    ]


def test_toll_reports(answer):
    vehicles = [
        "Rowid,Timestamp,Anonymized Vehicle number,Vehicle type",
        *(" 1,2024-01-01 10:00:00,7,car", "", "2,2024-01-01 23:59:59,7, CAR "),
        *("3,2024-01-02 00:00:00,, ", "4,2024-02-30 10:00:00,8,van"),
    ]
    plazas = [
        "Tollplaza id\tRowid\tNumber of axles",
        "40\t1\t2",
        "40\t02\t3",
        "40\t3",
        "40\t4\t2",
    ]
    tolls = [
        make_toll_file(1, VEHICLE_FILE, "\r\n".join(vehicles)),
        make_toll_file(1, PLAZA_FILE, "\n".join(plazas)),
        make_toll_file(
            1, PAYMENT_FILE, f"{make_payment_line(1)}\n{make_payment_line(2)}\n"
        ),
        *(
            make_toll_file(2, PLAZA_FILE, plazas[0]),
            make_toll_file(3, "leiame.txt", "1"),
        ),
    ]
    assert answer("toll_alignment_audit", tolls=tolls) == [
        (1, 4, 4, 2, 3, 2),
        (2, None, 0, None, 0, None),
        (3, None, None, None, 0, None),
    ]
    assert answer("toll_plaza_traffic", tolls=tolls) == [
        (40, january(1), "TAG", 2, 1, 5, 1),
        (40, january(2), None, 1, 0, 0, 0),
    ]


def test_institutions_by_quarter(answer):
    registry = [
        *(
            make_entity("1", "2023-09-30"),
            make_entity("1", "2024-03-31", descricao_situacao="ativa"),
        ),
        *(
            make_entity("2", "2023-10-01", descricao_situacao="brief"),
            make_entity("2", "2023-10-02", descricao_situacao=" "),
        ),
        make_entity("3", "2024-04-01"),
    ]
    columns = "quarter_end", "legal_status", "institutions", "newcomers"
    assert answer("institutions_by_quarter", *columns, registry=registry) == [
        (date(2023, 9, 30), None, 1, 1),
        (date(2023, 12, 31), None, 2, 1),
        (date(2024, 3, 31), None, 1, 0),
        (date(2024, 3, 31), "ATIVA", 1, 0),
    ]


def test_status_transitions(answer):
    statuses = {
        "1": {1: "a", 2: None, 3: " Á", 5: "B", 6: "A", 7: "B"},
        "2": {1: "A", 11: "B", 15: "A"},
    }
    registry = [
        make_entity(root, str(january(day)), descricao_situacao=status)
        for root, status_by_day in statuses.items()
        for day, status in status_by_day.items()
    ]
    assert answer("status_transitions", registry=registry) == [
        ("A", "B", 3, 2, 5.0, 4.0),
        ("B", "A", 2, 2, 2.5, 2.5),
    ]


def test_conglomerate_ranking(answer):
    statements = [
        *(
            statement("1", "03/2024", conglomerado="a ", a1=1, j=2),
            statement("2", "03/2024", conglomerado="A", d7=1, d8=9),
        ),
        *(
            statement("3", "03/2024", conglomerado="B", a1=2),
            statement("3", "03/2024", conglomerado="B", a2=50),
        ),
        *(
            statement("4", "03/2024", conglomerado="C", j=-1),
            statement("5", "03/2024", conglomerado=" ", a6=4),
        ),
        statement("1", "12/2023", conglomerado="A"),
    ]
    assert answer("conglomerate_ranking", statements=statements) == [
        (date(2023, 12, 1), "A", 1, 0, 0, 1, None),
        (MARCH, "A", 2, 2, 2, 1, 0.25),
        (MARCH, "B", 1, 2, 0, 1, 0.25),
        (MARCH, "C", 1, 0, -1, 3, 0.0),
    ]


def test_credit_market_concentration(answer):
    statements = [
        statement(
            "1", "03/2024", uf=" sp", a1=1, codigo_conglomerado_financeiro="00000003"
        ),
        statement(
            "2", "03/2024", uf="SP", a1=2, codigo_conglomerado_financeiro="00000003 "
        ),
        *(
            statement(
                code, "03/2024", uf="SP", a1=1, codigo_conglomerado_financeiro=" "
            )
            for code in "34567"
        ),
        *(
            statement("8", "03/2024", uf="", a1=4),
            statement("9", "03/2024", a1=4),
            statement("10", "03/2024", a1=0),
        ),
    ]
    assert answer("credit_market_concentration", statements=statements) == [
        (MARCH, None, 2, 8, 0.5, 1.0),
        (MARCH, "SP", 6, 8, 14 / 64, 7 / 8),
    ]


def test_net_income_year_over_year(answer):
    incomes = {
        "03/2023": -4,
        "06/2023": 0,
        "09/2023": -1,
        "03/2024": -2,
        "06/2024": -3,
        "09/2024": None,
        "12/2024": -1,
    }
    rows = answer(
        "net_income_year_over_year",
        statements=[
            statement("1", period, j=income) for period, income in incomes.items()
        ],
    )
    assert [row[2:] for row in rows] == [
        (-4, None, None, 1),
        (0, None, None, 0),
        (-1, None, None, 1),
        (-2, -4, 0.5, 1),
        (-3, 0, None, 2),
        (None, -1, None, 0),
        (-1, None, None, 1),
    ]


def test_star_reports(answer):
    tables = {
        "statements": [
            statement("1", "03/2024", a1=3, d2=1, j=-1),
            statement("2", "03/2024", j=5),
            statement("3", "03/2024"),
        ],
        "banks": [
            make_office("00000001", "2024-03-01 18:00", uf="sp"),
            make_office("00000002", "2024-03-02", uf="SP"),
            make_office("3", "2024-01-01", uf="SP"),
        ],
        "registry": [
            make_entity("1", "2024-03-01", empresa_publica=" 1"),
            make_entity("1", "2024-03-02"),
        ],
    }
    assert answer("revenue_by_state", **tables) == [
        (MARCH, None, 2, 0, 0, 5),
        (MARCH, "SP", 1, 1, 4, -1),
    ]
    assert answer("revenue_by_company_type", **tables) == [
        (MARCH, None, None, 2, 0, 0, 0, 5, None),
        (MARCH, None, "EMPRESA PUBLICA", 1, 4, 3, 1, -1, -0.25),
    ]


def test_staging_audits(answer):
    banks = [
        *(
            make_office("1", loaded_at)
            for loaded_at in ("2024-01-01", "2024-01-01", "2024-01-02", None, None)
        ),
        *(
            make_office("1", "2024-01-01", uf=""),
            make_office("1", "2024-01-02", uf=""),
            make_office("1", None, uf="SP"),
        ),
    ]
    assert answer(
        "staging_duplicate_audit", banks=banks, registry=[make_entity(None, "?")] * 2
    ) == [
        (BANKS.name, "1", 2, 5, 5, 2),
        (REGISTRY.name, None, 1, 1, 2, 1),
    ]
    rates = {row[:2]: row[2:] for row in answer("staging_fill_rates", banks=banks)}
    assert (len(rates), rates[BANKS.name, "uf"], rates[BRANCHES.name, "uf"]) == (
        99,
        (8, 5, 2, 1, 12.5),
        (0, 0, 0, 0, None),
    )


def test_statement_subtotal_audit(answer):
    statements = [
        statement("x", "03/2024", g=5, h=-1, i=0, j=income)
        for income in (4, 5, 5, 2.99, None)
    ] + [statement("1", "?")]
    assert [
        row
        for row in answer("statement_subtotal_audit", statements=statements)
        if row[1] == "j"
    ] == [
        (None, "j", 0, 1, 0, 0, None),
        (MARCH, "j", 4, 1, 1, 2, Decimal("1.01")),
    ]


def test_calendar_coverage(answer):
    registry = [
        make_entity(None, day)
        for day in ("2017-01-03", "2017-01-03", "2017-1-4", "2017-01-05", "2030-01-01")
    ]
    rows = answer(
        "calendar_coverage",
        registry=registry,
        statements=[statement(None, "12/2023"), statement("1", "3/2024")],
    )
    assert [row[2:] for row in (*rows[:4], *rows[-3:])] == [
        ("01-01-2017", 0, 2),
        ("01-02-2017", 0, 2),
        ("01-03-2017", 2, 0),
        ("01-04-2017", 0, 1),
        ("09/2023", 0, 95),
        ("12/2023", 1, 0),
        ("03/2024", 0, 1),
    ]


def test_tax_id_audits(answer):
    declared_tax_ids = [
        ("2024-01-01", FIRST_ID),
        ("2024-01-02", ""),
        ("2024-01-09", ""),
        ("?", ""),
        ("?", "1000136"),
        ("?", None),
    ]
    registry = [
        *(make_entity("1", day, cnpj=cnpj) for day, cnpj in declared_tax_ids),
        make_entity("2", None, cnpj=SECOND_ID),
        make_entity("x", None, cnpj="1"),
    ]
    assert answer("tax_id_mismatches", registry=registry) == [
        (FIRST_ID, "", 3, january(2), january(9)),
        (FIRST_ID, "1000136", 1, None, None),
    ]
    assert answer("roots_with_several_tax_ids", registry=registry) == [
        ("00000001", 3, "", "1000136")
    ]

    tax_id_parts = [
        ("1", "2", "17"),
        ("1", " 02", "17 "),
        ("01", "2", "17 "),
        ("1", "1", None),
        ("1", "12345", "0"),
        ("7", None, "0"),
    ]
    branches = [
        dict(
            zip(
                ("cnpj", "sequencial_cnpj", "digitos_verificadores_cnpj"),
                row,
                strict=True,
            )
        )
        for row in tax_id_parts
    ]
    assert answer("branch_check_digit_audit", branches=branches) == [
        ("00000001", "0001", None, "36", 1),
        ("00000001", "0002", "17 ", "17", 2),
    ]
    statements = [statement(code, None) for code in ("002", "7", " 07", "7.", None)]
    assert answer(
        "orphan_roots", registry=registry, branches=branches, statements=statements
    ) == [
        (BRANCHES.name, "00000007", 1),
        (STATEMENTS.name, "00000007", 2),
    ]


def test_head_office_city_conflicts(answer):
    registry = [
        make_entity("1", f"2024-01-0{day}", codigo_municipio_sede=city)
        for day, city in [(2, "10"), (2, " 9"), (3, " "), (5, "7")]
    ]
    banks = [
        make_office("01", f"2024-01-0{day}", municipio_ibge=city)
        for day, city in [(1, "7"), (2, "9 "), (2, "10"), (4, "7"), (4, ""), (5, "7")]
    ]
    assert answer("head_office_city_conflicts", registry=registry, banks=banks * 2) == [
        ("00000001", january(2), "10", january(2), "9"),
        ("00000001", january(4), "7", january(2), "9"),
    ]


def test_address_audits(answer):
    banks = [
        *(
            make_office("1", None, "RUA A, 1 - sala", cep="01.000-000"),
            make_office("1", None, "RUA B, 2º sala", cep="01.000000"),
        ),
        *(
            make_office(None, None, "RUA A, 3, Sala", cep=" 1"),
            make_office("2", None, None, cep="1-2"),
        ),
    ]
    branches = [
        {"endereco": street, "numero": "5", "cep": ""}
        for street in ("RUA C, 4/B", "RODOVIA BR 1", "", "RUA D")
    ]
    tables = {"banks": banks, "branches": branches}
    assert answer("malformed_postal_codes", **tables) == [
        (BANKS.name, None, " 1", 1),
        (BANKS.name, "1", "01.000000", 2),
    ]
    assert answer("address_tail_frequencies", **tables) == [
        ("B", 1, 2),
        ("Sala", 1, 2),
        ("sala", 2, 1),
    ]
    rates = {
        source: metrics
        for source, *metrics in answer("house_number_fill_rate", **tables)
    }
    assert [rates[source] for source in (BRANCHES.name, "all", CREDIT_UNIONS.name)] == [
        [4, 1, 3, 25.0, 75.0],
        [8, 4, 4, 50.0, 50.0],
        [0, 0, 0, None, None],
    ]


def test_head_office_relocations(answer):
    cities = ["Belém", " BELEM", None, "Natal", "Belem", "natal"]
    banks = [
        make_office("1", f"2024-01-0{day}", municipio=city, uf="XX")
        for day, city in enumerate(cities, 1)
    ]
    assert answer("head_office_relocations", banks=banks) == [
        (2024, "XX", "BELEM", "XX", "NATAL", 2, 1),
        (2024, "XX", "NATAL", "XX", "BELEM", 1, 1),
    ]


def test_branch_network_by_city(answer):
    observations = [
        ("2", "1", 1, "5"),
        ("02", "01", 2, "10"),
        ("2", "1", 2, " 9"),
        ("2", "1", 3, " "),
        ("3", "1", 1, "9"),
        ("3", "x", 1, "9"),
    ]
    branches = [
        {
            "cnpj": root,
            "sequencial_cnpj": code,
            "data": str(january(day)),
            "cod_ibge_municipio": city,
        }
        for root, code, day, city in observations
    ]
    assert answer("branch_network_by_city", branches=branches) == [
        ("9", 2, 2, "00000002", 1)
    ]


def test_company_address_timeline(answer):
    registry = [
        make_entity("1", "2024-01-03", "A"),
        make_entity("1", "2024-01-07", "B"),
        make_entity("2", "2024-01-01"),
    ]
    banks = [
        make_office("00000001", f"2024-01-0{day}", f"RUA A, {day}") for day in (1, 4, 7)
    ] + [make_office("2", "2024-01-01")]
    columns = "cnpj", "valid_from", "valid_to", "registration_name", "number"
    assert answer(
        "company_address_timeline", *columns, registry=registry, banks=banks
    ) == [
        (FIRST_ID, january(3), january(3), "A", 1),
        (FIRST_ID, january(4), january(6), "A", 4),
        (FIRST_ID, january(7), None, "B", 7),
    ]
