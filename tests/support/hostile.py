"""Fuzz input tables generated from edge-case values.

All data is synthetic and deliberately corrupted. The value pools are small so that duplicates, same-day ties
and reverted changes are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from lastro.schemas.feeds import (
    BRANCHES,
    FEEDS,
    HEAD_OFFICE_FEEDS,
    REGISTRY,
    RESPONSES,
    Feed,
)
from lastro.schemas.spec import TableSpec
from lastro.schemas.star import LOAD_LOG
from lastro.schemas.statements import MEASURES, STATEMENT_FILES, STATEMENTS
from lastro.schemas.tolls import (
    PAYMENT_FILE,
    PLAZA_FILE,
    PLAZA_HEADERS,
    TOLL_ARCHIVES,
    TOLL_FILES,
    VEHICLE_FILE,
    VEHICLE_HEADERS,
)
from lastro.sinks.load_log import BRANCH_LOAD, COMPANY_LOAD, HEAD_OFFICE_LOAD
from lastro.sources.reports import EXPORT_NAME, REPORT_FOOTER
from tests.support.builders import (
    download,
    make_payment_line,
    make_reply,
    tar_archive,
    make_toll_file,
    zip_archive,
)

BLANKS = [None, "", "  "]
BAD_CODES = [*BLANKS, "123456789", "12A", "1.234", "12\n", "١٢"]
NAMES = [
    *BLANKS,
    "Banco São João S.A.",
    "BANCO SAO JOAO S/A",
    " banco sa\N{COMBINING TILDE}o joão s.a. ",
    "1ª Cooperativa Nº 2",
    "COOPERATIVA\N{NO-BREAK SPACE}DO VALE – SUL",
    'CASA "X"; Y, Z',
    "ABC",
    "\N{COMBINING ACUTE ACCENT}",
]
STREETS = [
    *BLANKS,
    "R. DAS FLORES, 120",
    "R DAS FLORES, 120",
    "AV PAULISTA, 1.374 - 16º ANDAR",
    "TV. SÃO JOÃO, 45.5 FUNDOS ",
    "PC DA SÉ 10",
    "PC. MAUÁ, 1.2345",
    " av. brasil,, 500ª",
    "RODOVIA BR 101, KM 5",
    "R 7 DE SETEMBRO, 300",
    "RUA DIREITA, 10-20",
    "SCS QUADRA 2 BLOCO C",
    "LOTE 9 QUADRA 13",
    "QUADRA 13 LOTE A LOTE 3.500",
    "KM 3 RUA AUGUSTA N 55 - ÁREA 2",
    "RUA WASHINGTON LUIS, 80",
    "CASA 2 Nº55 S/Nº",
    "RUA LONGA, 99999999999 B",
    "RUA\nQUEBRADA 7\nFUNDOS\n",
    "12",
    "R",
    "...",
]
DAYS = [
    "2016-11-05",
    "2020-02-29",
    "2023-03-01",
    "2023-03-31",
    "2023-04-01",
    "2023-06-30",
    "2023-07-01",
    "2024-06-02",
]
DATE_STRINGS = [
    *DAYS * 4,
    *BLANKS,
    "2023-02-30",
    "0000-01-01",
    "2023-7-1",
    "01/07/2023",
    "2023-07-01 ",
    "2023-07-01\n",
]
TIMESTAMPS = [
    datetime.fromisoformat(f"{day} {time}")
    for day in DAYS
    for time in ("00:00", "23:59:59.999999")
]
INVALID_TIMESTAMPS = ["2024-02-30 10:00:00", "2024-01-01 24:00:00"]
PERIODS = [
    "03/2022",
    "06/2022",
    "09/2022",
    "12/2022",
    "01/2023",
    "03/2023",
    "06/2023",
    "09/2023",
]
PERIOD_STRINGS = [*PERIODS * 4, *BLANKS, "13/2023", "3/2023", "2023-03", "03/0000"]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "0", "0.01", "1", "-1", "-250.75", "1000", "123456789012345678.91"],
    ),
]
AMOUNT_STRINGS = [
    "",
    "NI",
    "0",
    "-1.234,5",
    "1234,56",
    "12.34",
    "1,234",
    " 7",
    "9" * 19,
    "1.000.000",
    '"5,5"',
    "8.5",
]
BAD_BODIES = [
    None,
    "",
    "<html></html>",
    "null",
    '{"value": null}',
    '{"value": {}}',
    '{"value": [1]}',
    '{"value": [{"CNPJ": "5"}, null]}',
    '{"value": [{"CNPJ": "5"}]',
    '{"value": [{"CNPJ": "5"}]} trailing',
    '{"value":[{}]},{"_end":"x"}] junk',
    '{"value": [{"CNPJ": 01.5}]}',
    '[{"value": []}]',
    "{'value': []}",
]

VALUE_POOLS = {
    **dict.fromkeys(
        ("nome", "nome_instituicao", "nome_entidade", "instituicao", "complemento"),
        NAMES,
    ),
    **dict.fromkeys(
        ("municipio", "descricao_situacao", "conglomerado"),
        [*BLANKS, "Belém", " BELÉM", "Natal", "Rio"],
    ),
    "endereco": STREETS,
    "cep": [*BLANKS, "01000-000", "01000000", "01.000-000", "01000–000", "1"],
    "sequencial_cnpj": [*BLANKS, "0001", "1", "0002", "0002", "12345"],
    "digitos_verificadores_cnpj": [None, "91", "36", "00"],
    "numero": [*BLANKS, " 12 ", "S/N", "12A", "1234567890"],
    **dict.fromkeys(MEASURES, AMOUNTS),
}
DEFAULT_VALUE_POOL = [None, "", " 1", "1", "1", "11", "é"]


def generate_fuzz_tables(seed: int, families: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, covering `families` independent groups of a few institutions each."""
    rng = Random(seed)
    watermarks = [
        ("2023-06-30", HEAD_OFFICE_LOAD),
        ("2020-01-01", HEAD_OFFICE_LOAD),
        ("2023-03-31", BRANCH_LOAD),
    ]
    log_rows = [
        {"load_date": date.fromisoformat(day), **target._asdict()}
        for day, target in watermarks
    ]
    datasets = [_generate_family(rng, family) for family in range(families)]
    tables = {
        name: [row for dataset in datasets for row in dataset[name]]
        for name in datasets[0]
    }
    return tables | {LOAD_LOG.name: [*log_rows, COMPANY_LOAD._asdict()]}


def _generate_family(rng: Random, family: int) -> dict[str, list[dict]]:
    pools = VALUE_POOLS | _join_key_pools(family)
    size = 40 // (family % 4 + 1)
    tables = {
        feed.name: _rows(rng, feed.table, size, pools, [*TIMESTAMPS, None])
        for feed in HEAD_OFFICE_FEEDS
    }
    tables |= {
        feed.name: _rows(rng, feed.table, size * 4, pools, DATE_STRINGS)
        for feed in (BRANCHES, REGISTRY)
    }
    deliveries = {family * 100 + index: _generate_delivery(rng) for index in range(14)}
    return tables | {
        STATEMENTS.name: _rows(rng, STATEMENTS, size * 4, pools, PERIOD_STRINGS),
        RESPONSES.name: [
            _generate_reply(rng, feed, tables[feed.name], day)
            for feed in FEEDS
            for day in [1, 1, 2, 2, 3, 3, 4]
        ],
        STATEMENT_FILES.name: [_generate_download(rng, family) for _ in range(30)],
        TOLL_FILES.name: [
            make_toll_file(delivery_id, *file)
            for delivery_id, files in deliveries.items()
            for file in files
        ],
        TOLL_ARCHIVES.name: [
            _generate_archive(rng, delivery_id, files)
            for delivery_id, files in deliveries.items()
        ],
    }


def _join_key_pools(family: int) -> dict[str, list]:
    """Return value pools for the join keys that link the rows of one institution family."""
    root1, root2, root3, root4, root5, unregistered_root, missing_root = range(
        family * 100, family * 100 + 7
    )
    roots = [
        *(f"{root:08}" for root in (root1, root2, root3, root5, 99000417 + family)),
        f"{root2}",
        f" {root3} ",
        f"{root4}",
    ]
    codes = [*roots * 3, *BAD_CODES]
    return {
        **dict.fromkeys(
            ("cnpj", "codigo"),
            [*codes, f"{unregistered_root}", f"{unregistered_root:08}"],
        ),
        "cnpj_raiz": codes,
        "codigo_cadastro_bacen": [*BLANKS, *roots],
        "filiacao": [*codes, f"{missing_root}"],
        "email": [*BLANKS * 30, f"a{family}@mail.example", f" A{family}@MAIL.EXAMPLE"],
        "telefone": [*BLANKS * 10, f"{family}1", f"1{family}1"],
        "codigo_conglomerado_financeiro": [
            *BLANKS * 20,
            f"{root2}",
            f" {root2}",
            f"{root3:08}",
        ],
        "codigo_conglomerado_prudencial": [*BLANKS * 30, f"{root2}"],
    }


def _rows(
    rng: Random, spec: TableSpec, size: int, pools: dict[str, list], dates: list
) -> list[dict]:
    pools = pools | {"data": dates}
    rows = [
        {
            column: rng.choice(pools.get(column, DEFAULT_VALUE_POOL))
            for column in spec.columns
        }
        for _ in range(size)
    ]
    redated_rows = [
        row | {"data": rng.choice(dates)} for row in rng.choices(rows, k=size)
    ]
    mutated_rows = [
        row | {column: rng.choice(pools.get(column, DEFAULT_VALUE_POOL))}
        for row, column in zip(
            rng.choices(rows, k=size // 2),
            rng.choices(spec.columns, k=size),
            strict=False,
        )
    ]
    return [*rows, *redated_rows, *mutated_rows, *rng.choices(rows, k=size // 5)]


def _generate_reply(rng: Random, feed: Feed, staged_rows: list[dict], day: int) -> dict:
    records = []
    for row in rng.choices(staged_rows[:8], k=rng.randrange(5)):
        fields = {
            column: row[column]
            for column in feed.fields
            if row[column] is not None or rng.random() < 0.5
        }
        mutations = [
            {},
            {},
            {"unexpected": [1]},
            {"ddd": 11},
            {"endereco": "RUA NOVA, 1"},
            {"nome_entidade": "NOVO"},
        ]
        records.append(
            fields
            | rng.choice([*mutations, {"data": None, "dataBase": rng.choice(DAYS)}])
        )
    as_of = (
        rng.choice([f"2024-06-0{day}"] * 4 + DAYS[:3]) if feed.dated_requests else None
    )
    faults = [{"http_status": 500}, {"body": rng.choice(BAD_BODIES)}, {"row_cap": 2}]
    response = make_reply(
        feed, f"2024-06-0{day} 0{rng.randrange(2)}:00", records, as_of
    )
    response["body"] = json.dumps(
        json.loads(response["body"]),
        indent=rng.choice([None, 1]),
        ensure_ascii=day == 1,
    )
    return response | rng.choice([{}] * 6 + faults)


def _generate_download(rng: Random, family: int) -> dict:
    name = rng.choice(
        [
            "dados_03-2023.csv",
            "dados_06-2023.csv",
            "dados_a b%.csv",
            "dados_.csv.tmp",
            EXPORT_NAME,
        ]
    )
    separator = "," if name == EXPORT_NAME else ";"
    lines = ["\N{BYTE ORDER MARK}title", "", "header"]
    for _ in range(rng.randrange(8)):
        institution = rng.choice(
            ["BANCO A", " BANCO B ", '"X; ""Y"", Z"', 'SO"LTA', '""', ""]
        )
        fields = [
            institution,
            rng.choice(["1", "01", "2", "3", "x"]),
            *[""] * 8,
            rng.choice([*PERIODS[:2], "?"]),
        ]
        fields += rng.choices(AMOUNT_STRINGS, k=rng.choice([0, 30, 30, 33]))
        lines.append(
            rng.choice(
                [separator.join(fields)] * 10 + ["", "   ", f"{REPORT_FOOTER};;"]
            )
        )
    content = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
    folder = rng.choice([f"lote{family}", f"_lote é+{family}", ""])
    return download(
        f"2024-06-0{rng.randrange(1, 4)}",
        rng.choice([content] * 6 + [""]),
        name,
        folder,
    )


def _generate_delivery(rng: Random) -> list[tuple[str, str]]:
    pools = {
        "Timestamp": ["2024-01-01 10:00:00"] * 3
        + ["2024-01-02 00:00:00", *INVALID_TIMESTAMPS],
        "Anonymized Vehicle number": ["1", "002", "", "x", "9" * 19],
        "Vehicle type": ["carro", " Carro ", "ônibus", '"carreta, ""dupla"""', "", " "],
        "Number of axles": ["2", "3", " 2", ""],
        "Tollplaza id": ["4001", "4001", "4002", "1234567890"],
        "Tollplaza code": ["P,1", '"P2"', "a\\b", "", "a\rb"],
    }

    def generate_delimited_lines(separator: str, columns: list[str]) -> list[str]:
        header = rng.sample(columns, len(columns) - rng.choice([0, 0, 0, 1]))
        rows = [
            [
                rng.choice(pools.get(column, [str(rowid)] * 5 + [f" {rowid}", ""]))
                for column in header
            ]
            for rowid in range(1, rng.randrange(1, 7))
        ]
        return [
            separator.join(row[: rng.choice([9, 9, 9, 2])] if row != header else row)
            for row in [header, *rows]
        ]

    payments = [
        make_payment_line(n, rng.choice(["TAG", "d", ""]))[
            : rng.choice([65, 65, 59, 4])
        ]
        for n in range(1, 6)
    ]
    lines_by_file = {
        VEHICLE_FILE: generate_delimited_lines(
            ",", [*VEHICLE_HEADERS.values(), "Number of axles"]
        ),
        PLAZA_FILE: generate_delimited_lines(
            "\t", [*VEHICLE_HEADERS.values(), *PLAZA_HEADERS.values()]
        ),
        PAYMENT_FILE: payments[: rng.randrange(6)],
        "leiame.txt": ["ignored"],
    }
    for lines in lines_by_file.values():
        lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", "  "]))
    line_ending = rng.choice(["\n", "\r\n"])
    return [
        (name, line_ending.join(lines))
        for name, lines in lines_by_file.items()
        if rng.random() < 0.85
    ]


def _generate_archive(
    rng: Random, archive_id: int, files: list[tuple[str, str]]
) -> dict:
    members = [
        (rng.choice(["", "dados/"]) + name, text.encode()) for name, text in files
    ]
    extra_members = [
        [],
        [(f"z/{PAYMENT_FILE}", b"shadowed")],
        [("notes", b"first"), ("notes", b"bad \xff byte\n\n")],
    ]
    archive = rng.choice([zip_archive, tar_archive])(
        members + rng.choice(extra_members)
    )
    content = rng.choice([archive] * 8 + [archive[:-10], b"", b"<html>"])
    received_at = datetime(2024, 1, 1) + timedelta(days=archive_id)
    return {
        "archive_id": archive_id,
        "file_name": "tolldata.tgz",
        "received_at": received_at,
        "content": content,
    }
