"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.comparing import to_multiset
from tests.jobs import JOBS
from tests.shop import ITEM_HEADER, ORDER_HEADER, item, landed, order, write_tables

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
EXAMPLES = {}


def day(day_of_year: int) -> date:
    """Return the date for the given day of 2024. Day 1 is a Monday."""
    return JAN + timedelta(day_of_year - 1)


def ingested_at_hour(hour: int) -> dict:
    return {"ingested_at": f"2024-01-01T{hour:02}:00:00Z"}


def datetime_at_hour(hour: int) -> datetime:
    return datetime(2024, 1, 1, hour)


def make_raw_tables(orders=(), items=()) -> dict:
    return {"raw_orders": orders, "raw_order_items": items}


def make_sales_tables(*rows: tuple) -> dict:
    """Build raw tables with a completed single-item order per (date, price, customer, product)."""
    orders = [
        order(str(i), order_date=str(r[0]), customer_id=r[2])
        for i, r in enumerate(rows)
    ]
    return make_raw_tables(
        orders,
        [item(str(i), unit_price=r[1], product_id=r[3]) for i, r in enumerate(rows)],
    )


def example(build):
    """Register a function returning input tables and expected rows for the job of the same name."""
    EXAMPLES[build.__name__] = build
    return build


@example
def arrival_lag():
    orders = [
        order("1", run_date=day(3)),
        order("1", order_date=str(day(4)), **ingested_at_hour(13)),
    ]
    orders += [order("2", run_date=day(2)), order("bad", status=None)]
    items = [
        *[item("1", run_date=day(6))] * 3,
        item("2"),
        item("2", quantity="x"),
        item("bad"),
    ]
    return make_raw_tables(orders, items), [
        ("orders", -3, 1, 0.5),
        ("orders", 1, 1, 1.0),
        ("order_items", 0, 1, 0.25),
        ("order_items", 2, 3, 1.0),
    ]


@example
def check_duplicate_keys():
    keys = ["7", " 7 ", "07", "\t7", "NA", "NA", None, None, " ", ""]
    return make_raw_tables([*map(order, keys), order("7", run_date=FEB)]), [
        ("7", 3, 2),
        ("NA", 2, 1),
    ]


@example
def check_landed_files():
    names = [
        "orders_2024-01-01.csv",
        "order_items_2024-01-01.csv",
        "orders_2024-02-30.csv",
    ]
    contents = [[' Status,"ORDER_ID"', "a", " \t", "a,b,c", '"a'], [None], ["x", "1"]]
    tables = landed(dict(zip(names, contents)))
    file_ids = [file["file_id"] for file in tables["landed_files"]]
    missing_item_columns = ("ingested_at", "order_id", "quantity", "unit_price")
    return tables, [
        (
            file_ids[0],
            names[0],
            "orders",
            JAN,
            ("customer_id", "ingested_at", "order_date"),
            3,
            2,
        ),
        (file_ids[1], names[1], "order_items", JAN, missing_item_columns, 0, 0),
        (file_ids[2], names[2], None, None, None, 1, 0),
    ]


@example
def column_profile():
    values = ["2", " 2.0", "two📦", "N/A", " ", None]
    null_columns = [
        "item_id",
        "order_id",
        "product_id",
        "unit_price",
        "ingested_at",
        "note",
    ]
    return make_raw_tables(
        items=[{"quantity": value, "run_date": JAN} for value in values]
    ), [
        ("order_items", JAN, "quantity", 6, 3, 1, 1, 1, 4),
        *[("order_items", JAN, column, 6, 6, 0, 0, 0, None) for column in null_columns],
    ]


@example
def csv_string_scan():
    tables = landed(
        {"f": ["\ufeffOrder_Id,tag,order_id", '" a,""b""","NA",x', "", "1,2,3,4"]}
    )
    first_id, _, last_id = (record["record_id"] for record in tables["landed_records"])
    return tables, [
        (first_id, "f", False, ' a,"b"', *[None] * 8, (("tag", None),)),
        (last_id, "f", True, *[None] * 10),
    ]


@example
def customer_cohorts():
    rows = [(day(31), "1", "a", "P"), (JAN, "2", "b", "P"), (MAR, "4", "a", "P")]
    return make_sales_tables(*rows, (MAR, "8", "A", "P")), [
        (JAN, 0, 2, 2, 1.0, 3.0),
        (JAN, 2, 2, 1, 0.5, 4.0),
        (MAR, 0, 1, 1, 1.0, 8.0),
    ]


@example
def customer_revenue():
    rows = [(day(n), "1.5", "a", "P") for n in (1, 3, 3, 8)] + [
        (day(10), "2", "b", "P")
    ] * 2
    return make_sales_tables(*rows), [
        ("a", JAN, day(8), 2, 4, 6.0, 5),
        ("b", day(10), day(10), 0, 2, 4, None),
    ]


@example
def dated_batch_scan():
    files = {
        "orders_2024-01-01.csv": [ORDER_HEADER, "1,2,3,4,5,6"],
        "order_items_2024-01-02.csv": ["wrong", "1"],
        "orders_2024-01-03.csv": [ORDER_HEADER, "short", ""],
        "order_items_2024-01-03.csv": [ITEM_HEADER],
    }
    return landed(files), [
        (day(1), "malformed_record", "orders_2024-01-01.csv", 1, None),
        (day(2), "missing_file", "orders_2024-01-02.csv", None, 1),
        (day(3), "ready", None, 1, 0),
    ]


@example
def hidden_valid_versions():
    orders = [order("1", line_id=1), order("1", line_id=2, status="pending")]
    orders += [
        order("1", line_id=3, customer_id=None, **ingested_at_hour(13)),
        order("2", line_id=4, status=""),
    ]
    items = [item("1"), item("1"), item("1", unit_price="0")]
    return make_raw_tables(orders, items), [
        ("1", 3, "null_customer_id", 1, JAN, "completed", 2, 20.0)
    ]


@example
def order_version_history():
    versions = [("a", 1), ("lost", 1), ("A", 2), (None, 3), ("a", 4)]
    return make_raw_tables(
        [
            order("1", status=status, **ingested_at_hour(hour))
            for status, hour in versions
        ]
    ), [
        ("1", 1, "C1", JAN, "a", datetime_at_hour(1), datetime_at_hour(3)),
        ("1", 2, "C1", JAN, None, datetime_at_hour(3), datetime_at_hour(4)),
        ("1", 3, "C1", JAN, "a", datetime_at_hour(4), None),
    ]


@example
def orphan_causes():
    orders = [
        order("0a"),
        order("A"),
        order("0A", status=None),
        order("b", status=None),
    ]
    return make_raw_tables(
        orders, [item(key) for key in (None, "NA", "0A", "a", "B", "A")]
    ), [
        (None, "null_key", None, None, 2, 20.0),
        ("0A", "rejected_order", "null_status", None, 1, 10.0),
        ("a", "near_match", None, "0a", 1, 10.0),
        ("B", "unknown_order", None, None, 1, 10.0),
    ]


@example
def pending_backlog():
    orders = [
        order("1", status="pending"),
        order("1", run_date=day(10), **ingested_at_hour(13)),
    ]
    items = [item("1", run_date=day(8)), item("1", run_date=day(9))]
    expected = [
        (JAN, 1, 0, 0),
        (day(8), 1, 0, 10),
        (day(9), 1, 1, 20),
        (day(10), 0, 0, 0),
    ]
    return make_raw_tables(orders, items), expected


@example
def price_outliers():
    items = [
        item("1", unit_price=price) for price in ("1.5", "2", "9", "11", "50", "50.5")
    ]
    items += [
        item("1", product_id="few", unit_price=price) for price in ("1", "1", "1", "99")
    ]
    return make_raw_tables(items=items), [
        (JAN, "I1", "1", "P1", p, 10, p / 10) for p in (1.5, 50.5)
    ]


@example
def product_revenue_shares():
    rows = [(JAN, "2", "c", product) for product in (None, "😀", "ｚ")]
    return make_sales_tables(*rows, (JAN, "5", "c", "top"), (JAN, "5", "d", "top")), [
        (1, "top", 10, 2, 0.625, 0.625),
        (2, "ｚ", 2, 1, 0.125, 0.75),
        (3, "😀", 2, 1, 0.125, 0.875),
        (4, None, 2, 1, 0.125, 1.0),
    ]


@example
def reconcile_batch_and_mart():
    orders = [
        order("same"),
        order("cents"),
        order("tiny"),
        order("blank", customer_id=" "),
    ]
    items = [
        item("same"),
        item("cents", unit_price="0.125"),
        item("tiny", unit_price="0.004"),
    ]
    return make_raw_tables(orders, [*items, item("blank")]), [
        ("cents", "total_differs", JAN, JAN, 0.125, 0.13, -0.005),
        ("tiny", "batch_only", JAN, None, 0.004, None, 0.004),
        ("blank", "mart_only", None, JAN, None, 10, -10),
    ]


@example
def repeated_items():
    items = [
        item("1"),
        item("1", quantity="1.0", run_date=FEB),
        item("1", quantity="3"),
    ]
    items += [item("1", item_id=None)] * 2 + [item("2")]
    return make_raw_tables([order("1"), order("2")], items), [
        ("1", "I1", JAN, 3, 2, 2, 50, 10, 30)
    ]


@example
def revenue_lineage():
    orders = [
        order("1"),
        order("1", run_date=FEB, **ingested_at_hour(13)),
        order("1", run_date=MAR, **ingested_at_hour(1)),
    ]
    items = [item("1"), item("1"), item("1", run_date=MAR)]
    return make_raw_tables(orders, items), [
        (JAN, FEB, JAN, 2, 1, 20),
        (JAN, FEB, MAR, 1, 1, 10),
    ]


@example
def revenue_rollup():
    rows = [
        (day(n), "0.125", customer, "P")
        for n, customer in ((6, "a"), (7, "a"), (8, "A"))
    ]
    return make_sales_tables(*rows), [
        *[("day", day(n), 0.12, 1, 1, 0.125) for n in (6, 7, 8)],
        ("week", JAN, 0.25, 2, 1, 0.125),
        ("week", day(8), 0.12, 1, 1, 0.125),
        ("month", JAN, 0.38, 3, 2, 0.125),
        ("total", None, 0.38, 3, 2, 0.125),
    ]


@example
def revenue_trend():
    rows = [
        (day(n), price, "a", "P") for n, price in ((31, "14"), (38, "7"), (39, "21"))
    ]
    return make_sales_tables(*rows), [
        (day(31), 14, 1, None, 14, None),
        *[(day(n), 0, 0, None, 0, None) for n in range(32, 37)],
        (day(37), 0, 0, 2, 0, None),
        (day(38), 7, 1, 1, 7, 0.5),
        (day(39), 21, 1, 4, 28, None),
    ]


@example
def revenue_waterfall():
    items = [item("1"), item("2"), item("3"), item("3", unit_price="0")]
    return make_raw_tables([order("1"), order("2", status="On_Hold")], items), [
        (JAN, "recognized", "completed", 1, 0.25, 10),
        (JAN, "not_completed", "on_hold", 1, 0.25, 10),
        (JAN, "orphan_item", None, 1, 0.25, 10),
        (JAN, "invalid_unit_price", None, 1, 0.25, None),
    ]


@example
def rule_failure_overlap():
    orders = [
        order("1", customer_id=None, status=None),
        order("1", order_date=None, **ingested_at_hour(1)),
    ]
    return make_raw_tables(orders, [item("1", quantity=None, unit_price="0")] * 2), [
        ("orders", "null_customer_id+null_status", "null_customer_id", 1),
        (
            "order_items",
            "null_quantity+invalid_unit_price+orphan_item",
            "null_quantity",
            2,
        ),
    ]


@example
def status_transitions():
    versions = [("a", 1), ("A", 2), ("b", 3), ("lost", 3), ("a", 4), ("b", 5)]
    orders = [
        order("1", status=status, **ingested_at_hour(hour)) for status, hour in versions
    ]
    return make_raw_tables(orders), [
        ("a", "b", 2, 1, 5400, 5400),
        ("b", "a", 1, 1, 3600, 3600),
    ]


@example
def strict_cast_errors():
    values = [" 99999999.994 ", "99999999.995", "\t1", None]
    orders = [order("1", order_date=""), order("1", order_date="", run_date=FEB)]
    return make_raw_tables(orders, [item("1", quantity=value) for value in values]), [
        ("orders", "order_date", "", 2, JAN, FEB),
        *[("order_items", "quantity", value, 1, JAN, JAN) for value in values[1:3]],
    ]


@example
def tied_version_conflicts():
    orders = [
        order("1", line_id=-1, status=None),
        order("1"),
        order("1", status="old", **ingested_at_hour(1)),
    ]
    orders += [order("1", ingested_at="2024-01-01T13:00:00+01:00")]
    orders += [order("2"), order("2", status=" COMPLETED", note="differs")]
    return make_raw_tables(orders), [("1", datetime_at_hour(12), 3, 2, -1, None, True)]


@example
def top_products_daily():
    rows = [
        (JAN, "2", "c", product) for product in ("😀", "ｚ", "a", "B", "A", "z", "z")
    ]
    return make_sales_tables(*rows, (JAN, "99", "c", None)), [
        (JAN, 1, "z", 4, 2, 2),
        *[
            (JAN, rank, product, 2, 1, 1)
            for rank, product in enumerate("ABaｚ", start=2)
        ],
    ]


@example
def volume_trend():
    counts = [1] * 7 + [3] * 7 + [5] * 7 + [9] * 7 + [1, 2, 6, 7]
    orders = [
        order("1", run_date=day(n))
        for n, count in enumerate(counts, 1)
        for _ in range(count)
    ]
    return make_raw_tables(orders), [
        *[
            ("orders", day(n), counts[n - 1], None, None, "normal")
            for n in range(1, 29)
        ],
        ("orders", day(29), 1, 4, 0.25, "low"),
        ("orders", day(30), 2, 4, 0.5, "normal"),
        ("orders", day(31), 6, 4, 1.5, "normal"),
        ("orders", day(32), 7, 4, 1.75, "high"),
        *[
            ("order_items", day(n), 0, 0 if n > 28 else None, None, "missing")
            for n in range(1, 33)
        ],
    ]


@example
def repair_rejected_rows():
    orders = [
        order("1", order_date=" 02/01/2024"),
        order("2", order_date="30/02/2024"),
        order("3"),
    ]
    items = [
        item("1"),
        item("2", quantity="1,5"),
        item("3", unit_price="1,25"),
        item("3"),
    ]
    return make_raw_tables(orders, [*items, item("3", quantity="1,000,5")]), [
        ("orders", JAN, "1", None, "null_order_date", None, None),
        ("orders", JAN, "2", None, "null_order_date", "null_order_date", None),
        ("order_items", JAN, "1", "I1", "orphan_item", None, 10),
        ("order_items", JAN, "2", "I1", "null_quantity", "orphan_item", None),
        ("order_items", JAN, "3", "I1", "invalid_unit_price", None, 1.25),
        ("order_items", JAN, "3", "I1", "null_quantity", "null_quantity", None),
    ]


@example
def publish_gated_revenue():
    """February's batch has no items, so it fails the quality gate and is excluded before dedup."""
    orders = [
        order("1"),
        order("1", order_date=str(FEB), run_date=FEB, **ingested_at_hour(13)),
    ]
    return make_raw_tables(orders, [item("1")]), [
        (JAN, 10, 1, None, None),
        (FEB, None, None, 10, 1),
    ]


@example
def consolidate_quarantines():
    files = {
        "orders_2024-01-01.csv": [
            f"Note,{ORDER_HEADER},item_id",
            '" a\nb ",1,,2024-01-01,Open,,x',
        ],
        "order_items_2024-01-01.csv": [ITEM_HEADER],
        "orders_2024-02-01.csv": [ORDER_HEADER],
        "order_items_2024-02-01.csv": [
            "unit_price,quantity,order_id,ingested_at",
            "2.5,1,9",
        ],
    }
    return landed(files), [
        (
            JAN,
            "orders",
            "1",
            None,
            JAN,
            "open",
            *[None] * 5,
            "a\nb",
            "null_customer_id",
        ),
        (FEB, "order_items", "9", *[None] * 5, 1, 2.5, None, None, "orphan_item"),
    ]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        tables, expected = EXAMPLES[name]()
        return (
            to_multiset(JOBS[name](spark, write_tables(root / name, **tables))),
            expected,
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert dict(actual) == dict.fromkeys(expected, 1)
