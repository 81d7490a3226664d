"""Edge-case test rows. All data is synthetic, including the names and malformed files."""

import json
from datetime import date, datetime, timedelta

from storemart.defaults import AS_OF

INT_MAX = 2**31 - 1
# 02:30 does not exist on this day in zones that switch to DST, but it is valid in UTC.
DST_TRANSITION = datetime(2026, 3, 29, 2, 30)
EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "back\\slash\\",
    "\ttab\t",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "Ávila 🙂",
]

_IDLE_DAYS = (-3, 0, 90, 91, 365, 366, 455, 456, 730, 731)
_SPENT_CENTS = (-500, 0, 9999, 10000, 49999, 50000, 199999, 200000, 1, 2)
_ID = 900_000

raw_products = [
    *(
        (_ID + n, " Vela ", "Home ", " Luz", cents)
        for n, cents in enumerate((1499, 1500, 14999, 15000, None))
    ),
    (_ID + 5, None, None, None, -1),
    (_ID + 6, "", " ", "", 0),
    (_ID + 7, "Twice", "Sports", "Agua", 100),
    (_ID + 7, "Twice", "Books", "Agua", 200),
    *(
        (_ID + 10 + n, text, text, text, INT_MAX)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
]

raw_customers = [
    *((_ID + n, " Ana ", f"ÑU{n}@X.EXAMPLE ", "es", AS_OF, " EN") for n in range(12)),
    (_ID + 11, None, None, None, None, None),
    (_ID + 12, "", "", "", date(2030, 1, 1), ""),
    (_ID + 13, "", " ", "", None, ""),
]

raw_orders = [
    *(
        (_ID + n, _ID + n, AS_OF - timedelta(days), " Completed ", "Edge", "eur")
        for n, days in enumerate(_IDLE_DAYS)
    ),
    (_ID + 10, _ID + 10, None, "completed", "Edge", "EUR"),
    (_ID + 11, None, date(2020, 1, 1), "completed", None, None),
    (_ID + 12, _ID + 99, date(2019, 12, 31), "", " ", ""),
    (_ID + 13, _ID, date(2025, 1, 31), "completed", "Valdorena", "EUR"),
    (_ID + 13, _ID + 1, date(2025, 2, 1), "completed", "Brezoña", "EUR"),
    (_ID + 13, _ID, date(2023, 2, 1), "refunded", "Valdorena", "EUR"),
    (_ID + 14, _ID + 99, date(2024, 1, 1), "pending", "Edge", "EUR"),
    (_ID + 14, _ID + 99, date(2024, 1, 1), "PENDING ", " Edge", "eur"),
    (_ID + 15, _ID + 99, date(2025, 6, 1), "completed", "Edge", "EUR"),
    (_ID + 16, _ID + 11, AS_OF, " TEST ", "Only tests", "EUR"),
    (_ID + 17, _ID + 11, None, None, "No dates", "EUR"),
    *(
        (_ID + 20 + n, _ID + 99, date(1500, 3, 1), t, t, t)
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ),
]

raw_order_items = [
    *(
        (_ID + n, _ID + n, _ID + n % 7, 1, cents)
        for n, cents in enumerate(_SPENT_CENTS)
    ),
    (_ID + 10, _ID + 10, _ID, None, 100),
    (_ID + 11, _ID + 11, _ID + 5, 0, None),
    (_ID + 12, _ID + 13, _ID + 7, 2, 500),
    (_ID + 12, _ID + 13, _ID, 1, 1000),
    (_ID + 13, _ID + 15, _ID, 1, 700),
    (_ID + 14, _ID + 15, _ID + 99, 1, 1),
    (_ID + 15, None, None, -2, 5),
    *[(_ID + 16, _ID + 14, _ID + 1, INT_MAX, INT_MAX)] * 3,
    *(
        (_ID + 20 + n, _ID + 20 + n, _ID + 10 + n, -3, INT_MAX)
        for n in range(len(EDGE_CASE_TEXTS))
    ),
]

order_feed = [
    (
        _ID,
        datetime.max.replace(year=2025),
        1,
        date(2025, 12, 30),
        "pending",
        "Edge",
        "EUR",
    ),
    (_ID, datetime(2026, 1, 1), 1, date(2025, 12, 30), "completed", "Edge", "EUR"),
    (_ID + 1, datetime(2025, 12, 1), None, None, "pending", None, None),
    (_ID + 1, datetime(2025, 12, 2), None, None, None, None, None),
    (_ID + 1, datetime(2025, 12, 3), None, None, " PENDING", None, None),
    (_ID + 1, DST_TRANSITION, None, None, "completed", None, None),
    (_ID + 2, datetime(2025, 12, 1), 2, date(2025, 12, 1), "completed", "Edge", "EUR"),
    (_ID + 2, datetime(2026, 2, 1), 2, date(2025, 12, 1), "Sample", "Edge", "EUR"),
    (_ID + 3, datetime(2025, 11, 1), 2, date(2025, 11, 1), "pending", "Edge", "EUR"),
    *[(_ID + 3, datetime(2026, 1, 20), 2, date(2026, 1, 20), "pending", "Edge", "EUR")]
    * 2,
    (_ID + 4, datetime(2026, 4, 1), 2, date(2026, 3, 31), "pending", "Edge", "EUR"),
]

order_item_feed = [
    (_ID, datetime(2025, 11, 1), _ID, _ID + 7, 1, 100),
    (_ID, datetime(2026, 3, 1), _ID + 1, _ID + 7, 1, 100),
    *[(_ID + 1, datetime(2025, 12, 1), _ID + 3, _ID, 2, 100)] * 2,
    (_ID + 1, datetime(2026, 3, 2), _ID + 3, _ID, None, 100),
    (_ID + 1, datetime(2026, 3, 3), _ID + 3, _ID, 2, 100),
    (_ID + 2, datetime(2025, 12, 1), _ID + 2, _ID, INT_MAX, INT_MAX),
    (_ID + 3, datetime(2025, 12, 1), _ID + 4, _ID, 1, 5),
    (_ID + 4, datetime(2025, 12, 1), _ID + 3, _ID, 1, 5),
    (_ID + 4, DST_TRANSITION, None, None, None, None),
]

_RUNS = [datetime(2023 + n // 2, 1 + 6 * (n % 2), 1, 2) for n in range(7)]
_SIGNUPS = [
    date(2022, 5, 1),
    date(2022, 1, 1),
    date(2022, 3, 1),
    None,
    date(2022, 6, 1),
]
customer_extracts = [
    *(
        (_ID, run, "Ana", "a@x.example", "ES", day, "es")
        for run, day in zip(_RUNS, _SIGNUPS)
    ),
    *(
        (_ID + 1, run, "Bo", None, None, day, None)
        for run, day in zip(_RUNS, _SIGNUPS[3:])
    ),
    *((_ID + 2, _RUNS[n], None, None, None, None, None) for n in (0, 2, 3, 6)),
    *(
        (_ID + 3, run, "Cy", "c@x.example", country, None, "es")
        for run, country in zip(_RUNS, ("ES", "fr", "ES"))
    ),
    *(
        (
            _ID + 100 + n,
            _RUNS[step],
            "Link",
            f"chain{n + step}@x.example",
            "ES",
            None,
            "es",
        )
        for n in range(12)
        for step in (0, 1)
    ),
]

_ORDER_LINES = [
    "order_id,customer_id,order_date,status,region,currency",
    ",,,completed,,",
    '"","","2025-01-01","completed","",""',
    '7,7,2025-01-01, Done ,"a ""b"", c\\",EUR',
    "-9223372036854775808,007,2024-02-29,completed,x,y",
    "9223372036854775808,1,2025-01-01,completed,x,y",
    "+7,1,2025-01-01,completed,x,y",
    "7 ,1,2025-01-01,completed,x,y",
    "7.0,1,2025-01-01,completed,x,y",
    "٧,1,2025-01-01,completed,x,y",
    "7,1,2025-02-29,completed,x,y",
    "7,1,2025-1-01,completed,x,y",
    "7,1,2025-01-01T00:00:00,completed,x,y",
    "#7,1,2025-01-01,completed,x,y",
    "7,1,2025-01-01,completed,x,y,",
    "x,1,2025-01-01,completed,x",
    " ",
    '""',
    "",
]
_ITEM_LINES = ["header", ",7,,2147483647,-2147483648", "1,,1,1,1", "1,7,1,2147483648,1"]
csv_lines = [
    *(
        (_ID + n, "raw_orders", "a.csv", n + 1, text)
        for n, text in enumerate(_ORDER_LINES)
    ),
    *(
        (_ID + 50 + n, "raw_order_items", "b.csv", n + 1, t)
        for n, t in enumerate(_ITEM_LINES)
    ),
    (_ID + 90, "raw_products", "c.csv", 2, ",,,,"),
    (_ID + 91, "raw_returns", "d.csv", 2, "1,2,3"),
]


def _cart_entry(product_id, price=None, **fields):
    return {"id": product_id, "price": price, **fields}


_BIRTHDAYS = (
    "1990-2-3",
    "1990-02-30",
    " 1990-02-03",
    "90-2-3",
    "1990-02-03\n",
    "",
    None,
)
api_fetches = [
    (_ID, DST_TRANSITION, None, None),
    (
        _ID + 1,
        DST_TRANSITION + timedelta(hours=3),
        [],
        [None, {"userId": None, "products": []}],
    ),
    (
        _ID + 2,
        DST_TRANSITION + timedelta(microseconds=999_999),
        [
            None,
            *({"id": 1, "lastName": " Ruiz", "birthDate": d} for d in _BIRTHDAYS),
            {"id": 2},
        ],
        [
            {
                "userId": 1,
                "products": [None, _cart_entry(_ID, 0.125), _cart_entry(None, 1.0)],
            },
            {"userId": 1, "products": None},
            {
                "userId": 2,
                "products": [_cart_entry(_ID, 0.135, title="Later", quantity=-1)],
            },
            {
                "products": [
                    _cart_entry(_ID + n % 60, 1.005, title="", quantity=0)
                    for n in range(120)
                ]
            },
        ],
    ),
]


def batch(timestamp: str | None, **fields) -> str:
    """Build the JSON content of a batch file."""
    return json.dumps(
        {"batch_timestamp": timestamp, **fields}, indent=2, ensure_ascii=False
    )


_ORDER = {
    "order_id": 2**62,
    "customer_id": 1,
    "order_date": "2026-02-30",
    "status": "Completed",
}
_BODIES = [
    batch("2026-03-29T02:30:00"),
    batch(
        "2026-03-29T02:34:59",
        order_count=2,
        orders=[None, _ORDER],
        customers=None,
        note=[1],
    ),
    batch(
        "2026-03-29T02:34:59",
        orders=[_ORDER | {"region": "First"}, _ORDER | {"region": " Ávila"}],
        order_items=[
            {"order_item_id": 1, "order_id": 2**62, "product_id": 1, "quantity": 0},
            None,
        ],
        customers=[{"customer_id": 1}, {"customer_id": 1, "email": "A@X.EXAMPLE"}, {}],
        products=[{"product_id": 1}],
    ),
    batch("2026-03-29T02:40:00", order_count=0, customers=[{"customer_id": 1}]),
    batch("2026-03-29T03:00:00", orders=[_ORDER]) + " trailing",
    batch("2026-03-29T03:00:00", orders=[_ORDER]) * 2,
    batch("2026-03-29T03:00:00", orders=[_ORDER])[:-2],
    "[" + batch("2026-03-29T03:00:00", orders=[_ORDER]) + "]",
    batch("2026-02-30T03:00:00", orders=[_ORDER]),
    batch("2026-03-29", orders=[_ORDER]),
    batch(None, orders=[_ORDER]),
    "null",
    " ",
]
batch_files = [
    (_ID + n, "batch_02:30.json", DST_TRANSITION, body)
    for n, body in enumerate(_BODIES)
]

_OUTCOMES = [
    *((check, "fail") for check in ("b", "Á", "b", None)),
    ("c", "PASS"),
    ("b", "pass"),
]
check_runs = [
    (_ID, datetime(2026, 4, 1), None),
    (_ID + 1, datetime(2026, 4, 1), []),
    (
        _ID + 2,
        datetime(2026, 4, 1),
        [None, *({"unique_id": i, "status": s} for i, s in _OUTCOMES)],
    ),
]
