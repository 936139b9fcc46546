"""Small edge-case tables. All content, including the corrupted text, is synthetic test data.

Values are sampled from small pools to produce key collisions, timestamp ties and combinations of
data quality errors. The seed is fixed.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

from tests.support import write_table
from tillhouse import tables
from tillhouse.sources.exports import DAILY_LAYOUT, DELIVERY_SCHEMA, HISTORY_LAYOUT

SCHEMAS = {
    "raw_diario": DELIVERY_SCHEMA,
    "raw_historico_a": HISTORY_LAYOUT.table_schema,
    "raw_historico_b": HISTORY_LAYOUT.table_schema,
    **{
        table.name: table.schema
        for table in (
            *tables.WAREHOUSE_TABLES,
            tables.STAGED_LINES,
            tables.DROPPED_FILES,
            tables.CATALOG_FEED,
            tables.KEYWORDS,
        )
    },
}

LOADED_AT = datetime(2024, 1, 1, 0, 9)

# One pair per export field: (valid values, invalid or edge-case values). 02:30 on 10 March 2024
# falls in a DST gap in the test session's time zone.
EXPORT_VALUE_POOLS = (
    (["1", "2", "3", "C4", "5", "6"], [None, "", " 1", "9" * 51, "a|b"]),
    (
        ["P1", " p1\t", "\xa0P2", "P3", "p4", "N1", "Ñ5"],
        [None, "", "\u2003", "X" * 21, "X" * 20],
    ),
    (
        ["TAZA", "taza", " TAZA ", "TASA", "VELA AÑIL", "VELA ANIL", None],
        [
            "",
            " \xa0",
            'PLATO, 12"',
            "DOS\nLÍNEAS",
            "A\r\nB\rC",
            "C:\\",
            '\\"',
            "杯 🍵",
            "Z" * 3000,
        ],
    ),
    (
        ["1", "2", " 2 ", "+3", "-1", "-2", "0"],
        [
            None,
            "",
            "1.5",
            "dos",
            "1e3",
            "٣",
            "2147483647",
            "-2147483648",
            "2147483648",
            "\xa07",
        ],
    ),
    (
        [
            "3/10/2024 2:30",
            "2024-03-10 02:30:00",
            " 12/31/2023 23:59 ",
            "02/29/2024 09:05",
        ],
        [
            None,
            "2/30/2024 10:15",
            "7/4/2024 24:10",
            "2024-03-10",
            "0000-00-00 00:00:00",
            "3/1/24 1:00",
        ],
    ),
    (
        ["2.5", "2.50", "0.335", "0.33505", "10", ".5", "0"],
        [
            None,
            "",
            "2,55",
            "-1",
            "-0.00004",
            "7.",
            ".",
            "1e2",
            "NaN",
            "9" * 14,
            "9" * 15,
            "£4",
        ],
    ),
    (
        ["7", "7.0", "007", "8.9", " 9 ", "12", None],
        ["", " ", "N/D", "-7", "1" * 18, "1" * 19, "UNKNOWN", "0"],
    ),
    (
        ["Valdurnia", "Côte Brumelle", "valdurnia "],
        [None, "", "K" * 101, "K" * 100, "😀", "\uffee"],
    ),
)


def _random_export_row(rng: random.Random, edge_case_rate: float) -> tuple:
    return tuple(
        rng.choice(edge_cases if rng.random() < edge_case_rate else valid)
        for valid, edge_cases in EXPORT_VALUE_POOLS
    )


def line(
    invoice: str = "1",
    code: str = "P1",
    customer: str = "7",
    time: datetime = datetime(2024, 3, 10, 2, 30),
    quantity: int = 1,
    price: str = "2.5",
    source: str = "historico",
    **overrides,
) -> dict:
    """Build a consistent invoice line with the columns of both the staging and fact tables."""
    net_revenue = (quantity * Decimal(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    key_parts = (
        source,
        invoice,
        code,
        customer,
        f"{time}+00:00",
        quantity,
        f"{Decimal(price):.4f}",
    )
    return {
        "natural_key": "|".join(map(str, key_parts)),
        "invoice_no": invoice,
        "stock_code": code,
        "customer_id": customer,
        "producto_id": PRODUCT_IDS.get(code),
        "cliente_id": CUSTOMER_IDS.get(customer),
        "fecha_utc": time,
        "fecha_dia": time.date(),
        "pais": "Valdurnia",
        "cantidad": quantity,
        "precio_unitario": Decimal(price),
        "revenue_bruto": net_revenue if quantity > 0 else Decimal(0),
        "revenue_devolucion": -net_revenue if quantity < 0 else Decimal(0),
        "revenue_neto": net_revenue,
        "tipo_linea": (
            "VENTA" if quantity > 0 else "DEVOLUCION" if quantity else "AJUSTE"
        ),
        "fuente": source,
        "fecha_carga": LOADED_AT,
        **overrides,
    }


PRODUCTS = [
    (3, "P1", "Taza solar", "Hogar", True),
    (5, "P2", None, "SIN_CATEGORIA", False),
    (8, "P3", "SIN_DESCRIPCION", "Ropa", True),
    (9, "P4", "MOCHILA, escolar (sol)", "Papeleria", True),
    (10, "Ñ5", "lámpara LINO", "hogar", True),
    (11, "p6", "", "Deportes", True),
    (12, "P7", "ESCOLAR MOCHILA", "Deportes", False),
    (2**33, "UNSOLD", "sin_descripcion", "Electronica", True),
]
CUSTOMERS = [
    (1, "UNKNOWN", None, True),
    (4, "7", "Prasquia", False),
    (6, "8", None, False),
    (7, "9", "Valdurnia", False),
    (9, "10", "Valdurnia", False),
    (2**34, "11", "Norvessa", False),
]
PRODUCT_IDS = {code: surrogate_key for surrogate_key, code, *_ in PRODUCTS}
CUSTOMER_IDS = {code: surrogate_key for surrogate_key, code, *_ in CUSTOMERS}

DAILY_HEADER = DAILY_LAYOUT.header
HISTORY_HEADER = HISTORY_LAYOUT.header
LONG_FIELD = 'x,""\n' * 20_000
LANDING_FILES = {
    "plain.csv": f"{DAILY_HEADER}\n1,p1, TAZA ,2,3/1/2025 9:05,2.50,7.0,Côte\n",
    "again.csv": f"{DAILY_HEADER}\n1,p1, TAZA ,2,3/1/2025 9:05,2.50,7.0,Côte",
    "crlf.csv": f'\r\n\n{HISTORY_HEADER}\r\n\r\n2,P2,"A\r\n\r\nB, 12""",dos,,"2,55","",""""\r\n',
    "widths.csv": f'{DAILY_HEADER}\n1,2,3\n1,2,3,4,5,6,7,8,9\n \n""\n,,,,,,,\n{DAILY_HEADER}\n',
    "long.csv": f'{DAILY_HEADER}\n3,P3,"{LONG_FIELD}",1,,1,,C:\\\n4,P4,\x85,1,,1,,Z\n',
    "header only.csv": f"{HISTORY_HEADER}\n",
    "empty.csv": "",
    "blank.csv": "\n\r\n",
    "_foreign 100%+.csv": 'DOC,"Stock, CODE",Price Date,CUSTOMER COUNTRY\n1,2,3,4\n5\n',
    "lower.csv": f"{DAILY_HEADER.lower()}\n1,P1,TAZA,2,3/1/2025 9:05,2.50,7,V\n",
}

PAYLOADS = [
    '{"country": "A\\u00f1il", "quantity": " 3 ", "fecha_utc": "2024-03-10 02:30:00+00:00"}',
    '{"quantity":"nan","customer_id":"UNKNOWN","fecha_utc":"NaT","country":"Añil"}',
    '{"country": 5, "quantity": 3, "fecha_utc": "2024-03-10 02:30:00"}',
    '{"country": {"country": "X"}, "quantity": "-2", "fecha_utc": "2019-01-01 00:00:00+00:00"}',
    '{"country": null, "quantity": "2147483647", "fecha_utc": "2030-01-01 00:00:00+00:00"}',
    '{"Country": "X", "inner": {"country": "X"}, "fecha_utc": "2024-02-30 00:00:00+00:00"}',
    '{"country": "", "quantity": "7", "fecha_utc": "2023-12-31 23:59:00+00:00"}',
    '[{"country": "X"}]',
    json.dumps("country"),
    "null",
    "{}",
]

KEYWORDS = [
    ("sol", "Deportes", 3),
    ("Solar ", "Electronica", None),
    ("taza", "Hogar", None),
    (" mochila--ESCOLAR", "Papeleria", 0),
    ("mochila", "Deportes", 0),
    ("lino", "Ropa", 1),
    ("LINO", "Ropa", 1),
    ("Lámpara", "Ropa", 1),
    ("lampara", "Hogar", 0),
    ("sin", "Hogar", 1),
    ("escolar", None, -1),
    (" ", "Hogar", 0),
    (None, "Hogar", 0),
]


def _random_fact_line(rng: random.Random) -> dict:
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(2023, 12, 31, 23, 59)]
    timestamps += [
        datetime(2024, 3, 31, 12) - timedelta(days=15 * rng.randrange(30))
    ] * 3
    return line(
        invoice=str(rng.choice([1, 2, 3, rng.randrange(40), rng.randrange(40)])),
        code=rng.choice([*list(PRODUCT_IDS)[:-1], "P1", "P1"]),
        customer=rng.choice([*list(CUSTOMER_IDS)[:-1], "7"]),
        time=rng.choice(timestamps),
        quantity=rng.choice([1, 1, 2, 2, 3, 3, -1, -2, -9, 0]),
        price=rng.choice(["2.5", "2.5", "2.5", "0.335", "0.5", "12.5", "10", "0"]),
        source=rng.choice(["historico", "historico", "transacciones_diarias"]),
        pais=rng.choice(["Valdurnia", "Valdurnia", "valdurnia ", "😀", "\uffee"]),
    )


def generate_edge_case_tables(edge_case_rate: float = 0.08) -> dict[str, list]:
    """Return rows by table name. ``edge_case_rate`` is the probability per raw export field."""
    rng = random.Random(7)
    lines = [_random_fact_line(rng) for _ in range(900)]
    lines += [
        line("40", quantity=2**31 - 1),
        line("41", quantity=-(2**31)),
        line(source=""),
    ]
    facts = list({row["natural_key"]: row for row in lines}.values())
    fact_overrides = [{}] * 8 + [{"tipo_linea": "AJUSTE"}, {"revenue_neto": Decimal(1)}]
    transaction_ids = rng.sample(range(2**40, 2**40 + 5000), len(facts))

    corruptions = [{column: None} for column in tables.STAGED_LINES.columns[1:-2]]
    corruptions += [
        {column: "x" * (limit + 1)} for column, limit in tables.MAX_LENGTHS.items()
    ]
    corruptions += [
        {"stock_code": ""},
        {"stock_code": "p1"},
        {"customer_id": "7 "},
        {"pais": "Otro"},
    ]
    corruptions += [
        {"tipo_linea": "venta"},
        {"precio_unitario": Decimal(-1)},
        {"cantidad": 77},
    ]
    corruptions += [
        {"fecha_utc": datetime(2020, 5, 5)},
        {"natural_key": ""},
        {"natural_key": "😀"},
    ]
    batch = facts[:120] + [_random_fact_line(rng) for _ in range(120)]
    batch = [
        row | rng.choice(corruptions + [{}] * len(corruptions))
        for row in batch + batch[::9]
    ]
    batch += [line("50", time=datetime(2025, 6, 1)), line("51", natural_key="\uffee")]

    def make_audit_row(audit_id: int) -> tuple:
        started_at = datetime(2024, 3, 1, 23, 59) + timedelta(days=rng.randrange(20))
        counts = [rng.choice([0, 0, 1, 31, 2**31 - 1]) for _ in range(5)]
        status = rng.choice(["OK", "ERROR", "INICIADO"])
        return (
            audit_id,
            rng.choice(["carga", "Carga"]),
            None,
            *counts,
            started_at,
            None,
            status,
            None,
        )

    def make_reject_row(reject_id: int) -> tuple:
        source = rng.choice(["historico", "mostrador", "a/b=c %"])
        reason = rng.choice(["precio_unitario_no_positivo_en_venta"] * 3 + ["otro"])
        code = rng.choice(["P1", "P1", "P2", "p1", "UNSOLD", None])
        return reject_id, source, "1", code, reason, rng.choice(PAYLOADS), LOADED_AT

    def make_catalog_row() -> tuple:
        return (
            rng.choice(["P1", " p2\xa0", "P3", "P4", "ñ5", "p6", "NEW", "", None]),
            rng.choice(
                ["Hogar", " ROPA", "deportes", "Electrónica", "SIN_CATEGORIA", None]
            ),
            rng.choice([True, False, None]),
            rng.choice([datetime(2024, 1, 1), datetime(2024, 1, 2), None]),
        )

    file_dates = [
        date(2024, 1, 1),
        date(2024, 3, 2),
        date(2024, 3, 11),
        date(2024, 3, 17),
    ]
    file_dates += [date(2024, 3, 18), date(2024, 6, 30)]
    return {
        "raw_diario": [
            (*_random_export_row(rng, edge_case_rate), rng.choice(file_dates))
            for _ in range(1500)
        ],
        "raw_historico_a": [
            _random_export_row(rng, edge_case_rate) for _ in range(500)
        ],
        "raw_historico_b": [
            _random_export_row(rng, edge_case_rate) for _ in range(500)
        ],
        "raw_archivos": [
            (name, LOADED_AT + timedelta(days=i), text.encode("latin-1"))
            for i, (name, text) in enumerate(LANDING_FILES.items())
        ],
        "stg_transacciones": batch,
        "dim_producto": [(*product, LOADED_AT, LOADED_AT) for product in PRODUCTS],
        "dim_cliente": [(*customer, LOADED_AT, LOADED_AT) for customer in CUSTOMERS],
        "fact_transacciones": [
            fact | rng.choice(fact_overrides) | {"transaccion_id": transaction_id}
            for transaction_id, fact in zip(transaction_ids, facts)
        ],
        "log_rechazos": [make_reject_row(3 * i + 1) for i in range(150)],
        "etl_auditoria": [make_audit_row(2 * i + 1) for i in range(40)],
        "catalogo_productos": [make_catalog_row() for _ in range(150)],
        "categoria_palabras": KEYWORDS,
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(output_dir)
