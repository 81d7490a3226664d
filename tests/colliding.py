"""Random low-cardinality test tables with frequent key collisions and nulls."""

import json
import random
from datetime import date, datetime, timedelta

from storemart.schemas import RAW_SCHEMAS
from storemart.sources.batch_files import DATASETS

_DAYS = [date(2019, 12, 31), date(2024, 3, 1), date(2025, 3, 31), date(2026, 4, 2)]
_DAYS += [date(2025, 12, 25) + timedelta(days) for days in (0, 6, 7, 14, 40, 90, 91)]
_VALUES = {
    "order_id": range(60),
    "order_item_id": range(200),
    "customer_id": range(-2, 25),
    "product_id": range(9),
    "order_date": _DAYS,
    "signup_date": _DAYS[:4],
    "status": [
        "completed",
        "completed",
        " Completed",
        "refunded",
        "pending",
        "TEST",
        "",
        "x\t",
    ],
    "region": ["Valdorena", " Valdorena", "Brezoña", "Ávila", "", " "],
    "currency": ["EUR", " eur", "USD"],
    "quantity": [-1, 0, 1, 1, 2],
    "unit_price_cents": [0, 1, 100, 100, 1500, 20000],
    "customer_name": ["Ana", " Ana", ""],
    "email": [f"{case}{n}@x.example" for case in "aA" for n in range(40)] + [" "],
    "country": ["ES", "es ", "XX"],
    "preferred_language": ["es", " EN"],
    "product_name": ["Vela", 'Atlas, "A"'],
    "category": ["Home", " Home", "Books", "home", ""],
    "subcategory": ["Luz", "Mapas"],
}


def generate_colliding_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table. Only the leading ids and timestamps are never null."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def random_array(factory, max_size=4):
        return maybe_null(
            [maybe_null(factory()) for _ in range(rng.randint(0, max_size))]
        )

    def random_value(column):
        return maybe_null(rng.choice(_VALUES[column]))

    def make_record(table):
        return {column: random_value(column) for column in RAW_SCHEMAS[table].names}

    def make_row(table):
        key_column, *value_columns = RAW_SCHEMAS[table].names
        return rng.choice(_VALUES[key_column]), *map(random_value, value_columns)

    def random_timestamp(day_offsets):
        return datetime(2025, 12, 20) + timedelta(
            rng.choice(day_offsets), 150 * rng.randrange(9)
        )

    def make_feed_rows(table, count, timestamp_fn):
        rows = {
            (key, timestamp_fn()): values
            for key, *values in (make_row(table) for _ in range(count))
        }
        distinct_rows = [
            (*version_key, *values) for version_key, values in rows.items()
        ]
        return distinct_rows + rng.sample(distinct_rows, 20)

    def make_csv_line(table):
        fields = (
            "" if v is None else str(v).replace('"', '""')
            for v in make_record(table).values()
        )
        return ",".join(f'"{field}"' for field in fields)

    def make_user():
        return {
            "id": random_value("customer_id"),
            "firstName": random_value("customer_name"),
        }

    def make_cart_entry():
        return {
            "id": random_value("product_id"),
            "price": maybe_null(0.125),
            "quantity": random_value("quantity"),
        }

    def make_cart():
        return {
            "userId": random_value("customer_id"),
            "products": random_array(make_cart_entry),
        }

    def make_batch_json():
        arrays = {
            name: random_array(lambda: make_record(table), 9)
            for name, table in DATASETS.items()
        }
        header = {
            "batch_timestamp": maybe_null(random_timestamp([0, 20]).isoformat()),
            "order_count": maybe_null(2),
        }
        return json.dumps(header | arrays, default=str)

    def make_check_result():
        status = rng.choice(["pass", "fail", "warn"])
        return {
            "unique_id": maybe_null(rng.choice("abc")),
            "status": maybe_null(status),
        }

    extract_times = [
        datetime(2024, 7, 1),
        datetime(2025, 1, 1, 2),
        *(random_timestamp([n]) for n in (5, 12, 60)),
    ]
    row_counts = {
        "raw_orders": 90,
        "raw_order_items": 500,
        "raw_customers": 25,
        "raw_products": 12,
    }
    return {
        table: [make_row(table) for _ in range(count)]
        for table, count in row_counts.items()
    } | {
        "order_feed": make_feed_rows(
            "raw_orders", 300, lambda: random_timestamp([0, 12, 30, 43, 80, 102])
        ),
        "customer_extracts": make_feed_rows(
            "raw_customers", 150, lambda: rng.choice(extract_times)
        ),
        "csv_lines": [
            (n, table, f"{table}.csv", n + 1, make_csv_line(table))
            for n, table in enumerate(
                rng.choices(list(row_counts), list(row_counts.values()), k=400)
            )
        ],
        "api_fetches": [
            (
                n,
                random_timestamp([0, 1]),
                random_array(make_user),
                random_array(make_cart),
            )
            for n in range(30)
        ],
        "batch_files": [
            (n, "batch.json", random_timestamp([21]), make_batch_json())
            for n in range(60)
        ],
        "check_runs": [
            (n, random_timestamp([0]), random_array(make_check_result, 6))
            for n in range(20)
        ],
        "order_item_feed": make_feed_rows(
            "raw_order_items", 600, lambda: random_timestamp([0, 0, 12, 43, 71, 100])
        ),
    }
