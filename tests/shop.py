"""Builders for small test input tables. All rows, including the corrupted text, are synthetic."""

import itertools
import random
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = date(2024, 1, 1)
NOON = "2024-01-01T12:00:00Z"
ORDER_HEADER = "order_id,customer_id,order_date,status,ingested_at"
ITEM_HEADER = "item_id,order_id,product_id,quantity,unit_price,ingested_at"


def _string_fields(names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names.split(",")]


SCHEMAS = {
    "raw_orders": [
        ("line_id", "int64"),
        *_string_fields(f"{ORDER_HEADER},note"),
        ("run_date", "date32"),
    ],
    "raw_order_items": [*_string_fields(f"{ITEM_HEADER},note"), ("run_date", "date32")],
    "landed_files": [("file_id", "int64"), *_string_fields("file_name,header_text")],
    "landed_records": [
        ("record_id", "int64"),
        ("file_id", "int64"),
        *_string_fields("record_text"),
    ],
    "run_requests": [("request_id", "int64"), *_string_fields("run_date,output_dir")],
}

_line_ids = itertools.count(1)


def order(order_id: str | None, **changes) -> dict:
    """Build a valid, completed order version with a higher ``line_id`` than all earlier ones."""
    return {
        "line_id": next(_line_ids),
        "order_id": order_id,
        "customer_id": "C1",
        "order_date": str(DAY),
        "status": "completed",
        "ingested_at": NOON,
        "run_date": DAY,
    } | changes


def item(order_id: str | None, **changes) -> dict:
    """Build a valid order item with a default amount of 10."""
    return {
        "item_id": "I1",
        "order_id": order_id,
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "10",
        "ingested_at": NOON,
        "run_date": DAY,
    } | changes


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one part file to each input table in ``data_dir`` and return the directory path."""
    for name, fields in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), pa.schema(fields)
        )
        pq.write_table(arrow_table, table_dir / f"part-{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def landed(files: dict[str, Sequence[str | None]]) -> dict[str, list[dict]]:
    """Build both landing tables from files, each given as a header followed by records."""
    tables = {"landed_files": [], "landed_records": []}
    for name, (header, *records) in files.items():
        file_id = next(_line_ids)
        tables["landed_files"] += [
            {"file_id": file_id, "file_name": name, "header_text": header}
        ]
        tables["landed_records"] += [
            {"record_id": next(_line_ids), "file_id": file_id, "record_text": text}
            for text in records
        ]
    return tables


MISSING_VALUES = [None, "", "  ", "\t", "\u00a0", "NA", " NA ", "null", "#N/A N/A"]
PADDING = [" ", "  ", "\t", "\u00a0", "\u3000", "\x1f", "\n", "\u200b"]
NOTES = [
    'say "hi", then',
    "two\nlines",
    "a\r\nb",
    "back\\slash\\",
    "配達 📦",
    '"',
    "#1",
    "x" * 5000,
]
EDGE_CASE_NUMBERS = [
    *["0", "-1", "-0.0", "+2", "2.", ".5", "4E-3", "0.125", "0.0000005"],
    *["1e12", "99999999.995", "1e-999", "1,5", "NaN", "1d", "２"],
]
EDGE_CASE_TIMESTAMPS = [
    "2024",
    "2024-02-30",
    "2024-11-03T24:00:00Z",
    "2024-11-03 junk",
    "03/11/2024",
]
STATUSES = [
    *["completed"] * 6,
    *["COMPLETED", "pending", "Pending", "cancelled", "ANNULÉ", "ｃompleted"],
]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all five tables with ties, duplicates, late-arriving rows and key skew.

    About a third of the rows share one hot key. The dates span the end of daylight saving
    time and three calendar months.
    """
    rng = random.Random(seed)
    days = [
        date(2024, 10, 28) + timedelta(offset)
        for offset in (0, 1, 5, 6, 7, 14, 28, 35, 48)
    ]
    order_ids = [
        f"{prefix}{number}"
        for prefix in ("A", "a", "0", "", "Ü", "𝐀")
        for number in range(18)
    ]

    def maybe_corrupt(text: str, edge_cases: Sequence[str] = ()) -> str | None:
        draw = rng.random()
        if draw < 0.04:
            return rng.choice(MISSING_VALUES)
        if draw < 0.10:
            return rng.choice(PADDING) + text + rng.choice(PADDING)
        return rng.choice(edge_cases) if edge_cases and draw < 0.18 else text

    def generate_skewed_key(hot_key: str, other_keys: Sequence[str]) -> str | None:
        return maybe_corrupt(
            hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)
        )

    def generate_timestamp() -> str | None:
        timestamp = datetime(2024, 11, 1, 9) + timedelta(hours=12 * rng.randrange(14))
        variants = [
            f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            f"{timestamp + timedelta(hours=5.5):%Y-%m-%dT%H:%M:%S}+05:30",
            f"{timestamp - timedelta(hours=1):%Y-%m-%dT%H:%M:%S}.000",
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.000001Z",
            f"{timestamp:%Y-%m-%d}",
        ]
        return maybe_corrupt(rng.choice(variants), EDGE_CASE_TIMESTAMPS)

    def generate_order() -> dict:
        return order(
            generate_skewed_key("HOT", order_ids),
            customer_id=generate_skewed_key(
                "WALK-IN", [f"C{number}" for number in range(150)]
            ),
            order_date=maybe_corrupt(
                f"{rng.choice(days)}{rng.choice(['', 'T23:40:00-08:00'])}",
                EDGE_CASE_TIMESTAMPS,
            ),
            status=maybe_corrupt(rng.choice(STATUSES)),
            ingested_at=generate_timestamp(),
            note=rng.choice([None, maybe_corrupt(rng.choice(NOTES))]),
            run_date=rng.choice(days[:-1]),
        )

    def generate_item() -> dict:
        return item(
            generate_skewed_key("HOT", [*order_ids, "unknown", "00A1"]),
            item_id=generate_skewed_key("I0", [f"I{number}" for number in range(12)]),
            product_id=generate_skewed_key(
                "P0", [f"{letter}{n}" for letter in "Ppｐ𝐏" for n in range(3)]
            ),
            quantity=maybe_corrupt(str(rng.randrange(1, 4)), EDGE_CASE_NUMBERS),
            unit_price=maybe_corrupt(
                f"{rng.randrange(900, 1100) / 200}", EDGE_CASE_NUMBERS
            ),
            ingested_at=generate_timestamp(),
            note=rng.choice([None, maybe_corrupt(rng.choice(NOTES))]),
            run_date=rng.choice(days[1:]),
        )

    def generate_csv_records(header: str, row_factory, count: int) -> list[str]:
        def format_field(text: str | None) -> str:
            text = text or ""
            needs_quotes = set(text) & set(',"\r\n') or rng.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        columns = [name.strip('\ufeff" ').lower() for name in header.split(",")]
        rows = [row_factory() for _ in range(count)]
        return [
            header,
            *(
                ",".join(format_field(row.get(name)) for name in columns)
                for row in rows
            ),
        ]

    items = [generate_item() for _ in range(1200)]
    latest_hot_order = order(
        "HOT", order_date=str(days[2]), ingested_at="2024-11-09", run_date=days[4]
    )
    files = {
        "orders_2025-04-01.csv": [
            *generate_csv_records(ORDER_HEADER, generate_order, 60),
            "",
            " \t",
            "A1,C1",
        ],
        "order_items_2025-04-01.csv": generate_csv_records(
            f"{ITEM_HEADER},note,status", generate_item, 150
        ),
        "orders_2025-04-02.csv": generate_csv_records(
            '\ufeff"Status", NOTE ,ingested_at,Order_Id,customer_id,order_date,status,note,',
            generate_order,
            60,
        ),
        "order_items_2025-04-02.csv": generate_csv_records(
            "unit_price,quantity,order_id,ingested_at", generate_item, 90
        ),
        "orders_2025-04-03.csv": [ORDER_HEADER],
        "order_items_2025-04-03.csv": [ITEM_HEADER],
        "orders_2025-04-04.csv": [
            ORDER_HEADER,
            "1,2,3,4,5,",
            '"open,2',
            '"a"b,2',
            'a"b," ",""',
        ],
        "orders_2025-04-05.csv": [ORDER_HEADER],
        "order_items_2025-04-05.csv": [None, "1"],
        "order_items_2025-04-06.csv": ['"order_id"x,quantity', "1,2"],
        "orders_2025-04-07.csv": [ORDER_HEADER],
        "orders_2025-04-31.csv": generate_csv_records(ORDER_HEADER, generate_order, 3),
        "Orders_2025-04-06.csv": [ORDER_HEADER],
        "orders_2025-04-06.csv\n": ["", "only"],
    }
    run_requests = [
        ("2025-04-04", None),
        ("2025-04-01", None),
        ("2025-04-02", "output"),
        ("2025-04-01", "../Up"),
        ("2025-04-05", "../Up"),
        ("2025-04-01", ""),
        ("2025-04-03", ""),
        ("2025-4-1", "output"),
        ("2025-04-01 ", "other"),
        ("2025-04-01T00:00:00", "other"),
        ("2025-04-31", "other"),
        ("2025-05-01", "Output"),
        (None, None),
    ]
    return {
        "raw_orders": [*(generate_order() for _ in range(600)), latest_hot_order],
        "raw_order_items": items + rng.sample(items, 40) * 2,
        "run_requests": [
            {"request_id": 3 * index, "run_date": run_date, "output_dir": output_dir}
            for index, (run_date, output_dir) in enumerate(run_requests)
        ],
        **landed(files),
    }
