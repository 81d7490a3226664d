"""Tests for ingesting CSV files, API polls and JSON batches. Malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime

import pytest

from storemart.ingest import batches, queries, seeds
from storemart.ingest.outbox import DAY, HOUR, Outbox
from storemart.ingest.polls import COUNTRY_WEIGHTS, LANGUAGE_WEIGHTS
from storemart.schemas import SALES_REGIONS, STATUS_SHARES
from storemart.sources import csv_files
from storemart.sources.batch_files import parse_batches, read_batch_folder
from storemart.sources.csv_files import parse_csv_lines, read_csv_lines
from tests import awkward
from tests.awkward import batch
from tests.support import (
    assert_same_rows,
    assert_distribution,
    create_df,
    collect_sorted_rows,
    settings,
    query_sql_definition,
    write_data_folder,
)

LANDED_AT = datetime(2026, 2, 1)


def parse_landed_files(spark, *files):
    rows = [(file_id, f"{file_id}.json", LANDED_AT, body) for file_id, body in files]
    return parse_batches(create_df(spark, "batch_files", rows))


def test_csv_load_quarantines_invalid_rows_with_line_numbers(
    spark, warehouse, tmp_path
):
    lines = ["order_item_id,order_id,product_id,quantity,unit_price_cents"]
    lines += [f"{n},1,1,{'many' if n % 400 == 0 else 1},5" for n in range(2, 1001)]
    (tmp_path / "seeds").mkdir()
    (tmp_path / "seeds" / "raw_order_items_01.csv").write_text(
        "\r\n".join([*lines, "", "1,2"])
    )
    (tmp_path / "seeds" / "raw_products.csv").write_text(
        'h\n4,"Lámpara 10.1""",Home,,7\n', "utf-8"
    )
    (tmp_path / "seeds" / "notes.csv").write_text("a,b\n1,2\n")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        for _ in range(2):
            seeds.load_seeds(warehouse, read_csv_lines(spark, str(tmp_path / "seeds")))

    raw = seeds.seeded_tables(warehouse).frames
    assert raw["raw_order_items"].count() == 997
    assert collect_sorted_rows(raw["raw_products"]) == [
        (4, 'Lámpara 10.1"', "Home", None, 7)
    ]
    quarantine = warehouse.table(seeds.REJECTED_LINES).read()
    rejected = collect_sorted_rows(quarantine, "line_no", "outcome", "file_name")
    expected_rejections = [
        (400, "bad_value"),
        (800, "bad_value"),
        (1002, "field_count"),
    ]
    assert [row[:2] for row in rejected] == expected_rejections
    assert all(name.endswith("raw_order_items_01.csv") for *_, name in rejected)
    assert (
        queries.seed_load(spark, str(tmp_path)).select("line_id").distinct().count()
        == 1001
    )


def test_seed_export_round_trips_except_for_empty_strings(spark, tmp_path):
    texts = awkward.EDGE_CASE_TEXTS
    data_dir = write_data_folder(
        tmp_path / "data",
        raw_orders=[
            (2**62, None, date(1500, 3, 1), text, " x ", None) for text in texts
        ]
        * 2,
        raw_order_items=awkward.raw_order_items,
        raw_products=[(1, "", "Home", "Luz", 5), (1, None, "Home", "Luz", 5)],
    )
    item_count = len(awkward.raw_order_items)
    assert collect_sorted_rows(
        queries.seed_export(spark, data_dir, str(tmp_path / "seeds"))
    ) == [
        ("raw_customers", 0, 0, 0, 0),
        ("raw_order_items", item_count, item_count, 0, 0),
        ("raw_orders", 2 * len(texts), 2 * len(texts), 0, 0),
        ("raw_products", 2, 2, 1, 0),
    ]


def test_csv_quoting_round_trips_special_characters(spark):
    rng, expected, lines = random.Random(4), [], []
    for n in range(2000):
        texts = [
            "".join(rng.choices("a \",\\\t#é\0'", k=rng.randrange(5))) for _ in range(3)
        ]
        texts[0] += '"long",' * 5000 * (n == 0)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow([n, *texts, 1])
        expected.append((n, *(text or None for text in texts), "loaded"))
        lines.append(
            (n, "raw_products", "p.csv", n + 2, buffer.getvalue().removesuffix("\r\n"))
        )
    parsed = parse_csv_lines(create_df(spark, "csv_lines", lines), "raw_products")
    columns = ("product_id", "product_name", "category", "subcategory", "outcome")
    assert_same_rows(parsed.select(*columns), expected)


def test_multiline_csv_fields_parse_across_partition_boundaries(spark, tmp_path):
    rng = random.Random(8)
    buffer = io.StringIO()
    expected = []
    buffer.write("header\n")
    for n in range(600):
        texts = [
            "".join(rng.choices('a",\n\n\r', k=rng.randrange(6))) for _ in range(3)
        ]
        texts[1] += "no quote here\n" * 200 * (n == 300)
        expected.append(
            (buffer.getvalue().count("\n") + 1, n, *(text or None for text in texts))
        )
        line_end = rng.choice(["\n", "\r\n", "\n\n"])
        csv.writer(buffer, lineterminator=line_end).writerow([n, *texts, 1])
    (tmp_path / "raw_products.csv").write_bytes(buffer.getvalue().encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        parsed = parse_csv_lines(read_csv_lines(spark, str(tmp_path)), "raw_products")
    columns = ("line_no", "product_id", "product_name", "category", "subcategory")
    assert collect_sorted_rows(parsed, *columns, "outcome") == [
        (*row, "loaded") for row in expected
    ]


def test_csv_reader_sorts_only_lines_that_can_change_quote_state(
    spark, tmp_path, monkeypatch
):
    records = ["h", "1,a", '2,"b\nc\n\nd"', "3,e"]
    (tmp_path / "raw_products.csv").write_text("\n".join(records))
    (tmp_path / "raw_orders.csv").write_text('h\n1,"a"\n')
    original_with_outcomes = csv_files._with_outcomes
    captured_lines = []

    def spy_with_outcomes(df):
        captured_lines.extend(collect_sorted_rows(df, "csv_text"))
        return original_with_outcomes(df)

    monkeypatch.setattr(csv_files, "_with_outcomes", spy_with_outcomes)
    assert collect_sorted_rows(
        read_csv_lines(spark, str(tmp_path)), "dataset", "line_no", "csv_text"
    ) == [
        ("raw_orders", 1, "h"),
        ("raw_orders", 2, '1,"a"'),
        *(
            ("raw_products", *numbered_record)
            for numbered_record in zip((1, 2, 3, 7), records)
        ),
    ]
    assert captured_lines == [('2,"b',), ('d"',)]


def test_csv_load_isolates_malformed_records_and_reports_skipped_files(
    spark, warehouse, tmp_path
):
    records = [
        "h",
        "," * 21_000,
        '1,Tablet 10" wide,,,1',
        '2,"two\nlines",,,,1',
        '3,"a\nb",,,x',
    ]
    records += ['4,a"' + "," * 21_000 + 'b",,,1', '5,"never closed,,,1', "6,Vela,,,1"]
    (tmp_path / "raw_products.csv").write_text("\n".join(records))
    for unmatched_file in ("raw_products_backup.csv", "products.csv"):
        (tmp_path / unmatched_file).write_text("header\n9,Old,,,1\n")

    seeds.load_seeds(warehouse, read_csv_lines(spark, str(tmp_path)))

    assert collect_sorted_rows(
        seeds.get_load_outcomes(warehouse), "line_no", "outcome", "product_name"
    ) == [
        (2, "field_count", None),
        (3, "loaded", 'Tablet 10" wide'),
        (4, "field_count", None),
        (6, "bad_value", None),
        (8, "field_count", None),
        (9, "bad_value", None),
        (10, "loaded", "Vela"),
    ]
    rejected = warehouse.table(seeds.REJECTED_LINES).read()
    assert collect_sorted_rows(rejected.filter("line_no = 4"), "csv_text") == [
        (records[3],)
    ]
    skipped = collect_sorted_rows(
        warehouse.table(seeds.SKIPPED_FILES).read(), "file_name"
    )
    file_names = [name.rpartition("/")[2] for (name,) in skipped]
    assert file_names == ["products.csv", "raw_products_backup.csv"]


def test_ingest_maps_carts_to_orders_with_sampled_status_and_region(spark, samples):
    data_dir = samples / "sf0.1"
    orders = queries.ingest_orders(spark, str(data_dir))
    expected_sql = """SELECT fetch_id, cart_pos, order_id, cart.userId, fetched_at::DATE, 'EUR'
        FROM polled_carts"""
    assert_same_rows(
        orders.drop("status", "region"),
        query_sql_definition(data_dir, "polled_carts", expected_sql),
    )
    rows = orders.collect()
    assert_distribution([order.status for order in rows], STATUS_SHARES)
    assert_distribution(
        [order.region for order in rows], dict.fromkeys(SALES_REGIONS, 1)
    )


def test_ingest_maps_users_to_customers_with_sampled_country_and_language(
    spark, samples, tmp_path
):
    rows = queries.ingest_customers(spark, str(samples / "sf0.1")).collect()
    assert_distribution([customer.country for customer in rows], COUNTRY_WEIGHTS)
    assert_distribution(
        [customer.preferred_language for customer in rows], LANGUAGE_WEIGHTS
    )

    data_dir = write_data_folder(tmp_path, api_fetches=awkward.api_fetches)
    customers = queries.ingest_customers(spark, data_dir)
    assert collect_sorted_rows(
        customers, "user_pos", "customer_id", "customer_name", "signup_date"
    ) == [
        (1, 1, " Ruiz", date(1990, 2, 3)),
        *((user_pos, 1, " Ruiz", None) for user_pos in range(2, 7)),
        (7, 1, " Ruiz", date(2023, 1, 1)),
        (8, 2, "", date(2023, 1, 1)),
    ]


def test_ingest_rerun_adds_only_missing_batches(spark, tmp_path):
    def read_output_files(subdir):
        return {
            path: path.read_text("utf-8")
            for path in tmp_path.glob(f"{subdir}/*/*.json")
        }

    Outbox(spark, str(tmp_path)).ingest(
        create_df(spark, "api_fetches", awkward.api_fetches[1:])
    )
    initial_files = read_output_files("batches")
    for unit in (HOUR, DAY):
        Outbox(spark, str(tmp_path)).ingest(
            create_df(spark, "api_fetches", awkward.api_fetches), unit
        )

    assert initial_files.items() <= read_output_files("batches").items()
    documents = [
        json.loads(line)
        for line in "".join(read_output_files("batches").values()).splitlines()
    ]
    assert sorted(document["order_count"] for document in documents) == [0, 2, 4]
    (rejected,) = map(
        json.loads, "".join(read_output_files("rejected").values()).splitlines()
    )
    assert [user["user_pos"] for user in rejected["users"]] == [0]
    assert [entry["entry_pos"] for entry in rejected["entries"]] == [0, 2]


def test_file_per_batch_output_is_readable_as_landing_folder(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path), file_per_batch=True)
    outbox.ingest(create_df(spark, "api_fetches", awkward.api_fetches))
    parsed = parse_batches(read_batch_folder(spark, str(tmp_path / "batches")))
    assert collect_sorted_rows(parsed, "problem", "order_count") == [
        (None, 0),
        (None, 2),
        (None, 4),
    ]
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("batches/*/*.json")
    )
    assert partition_dirs == [
        f"made_at=2026-03-29T{time}" for time in ("023000", "023000", "053000")
    ]


@pytest.mark.parametrize(
    "fields",
    [
        {"orders": {"order_id": 1}},
        {"orders": [1]},
        {"orders": [{"order_id": "1"}]},
        {"order_items": [{"quantity": 2**31}]},
        {"orders": [{"status": {"a": [1]}}]},
        {"products": [None, {"product_name": "Vela"}, {"category": []}]},
    ],
)
def test_schema_mismatch_rejects_entire_batch(spark, fields):
    body = batch("2026-02-01T00:00:00", customers=[{"customer_id": 1}], **fields)
    assert collect_sorted_rows(
        parse_landed_files(spark, (1, body)), "problem", "customers"
    ) == [("unreadable_json", [])]


def test_batch_parser_rejects_trailing_content_but_allows_json_in_strings(spark):
    valid_body = batch(
        "2026-02-01T00:00:00", orders=[{"status": '{"a":[1]}', "extra": {}}], status=[]
    )
    suffixes = [
        '],"x":[1',
        '],"ended":true} junk',
        "]} junk",
        ",{}",
        ",",
        ',{"x":[1',
        " \n",
    ]
    parsed = parse_landed_files(
        spark, *enumerate(valid_body + suffix for suffix in suffixes)
    )
    assert collect_sorted_rows(parsed, "file_id", "problem", "orders.status") == [
        *((n, "unreadable_json", []) for n in range(6)),
        (6, None, ['{"a":[1]}']),
    ]


def test_batch_folder_load_is_idempotent(spark, warehouse, tmp_path):
    batch_dir = tmp_path / "batches"
    batch_dir.mkdir()
    body = batch(
        "2026-02-01T10:05:00", orders=[{"order_id": 2**60, "region": "Málaga"}]
    )
    (batch_dir / "batch_2026-02-01T10:05:00.json").write_text(body, "utf-8")
    (batch_dir / "cut_off.json").write_text(body[:-5], "utf-8")
    (batch_dir / "latin.json").write_text(body, "latin-1")
    for _ in range(2):
        batches.load_records(
            warehouse, parse_batches(read_batch_folder(spark, str(batch_dir)))
        )

    orders = warehouse.table(batches.RECORD_TABLES["orders"]).read()
    assert collect_sorted_rows(orders, "order_id", "region") == [(2**60, "Málaga")]
    rejected = collect_sorted_rows(
        warehouse.table(batches.REJECTED_FILES).read(), "file_name"
    )
    assert [name.rpartition("/")[2] for (name,) in rejected] == [
        "cut_off.json",
        "latin.json",
    ]
    assert collect_sorted_rows(
        queries.batch_file_upsert(spark, str(tmp_path)), "record_id"
    ) == [(2**60,)]


def test_late_and_replayed_files_do_not_overwrite_newer_records(spark, open_warehouse):
    def upsert_batch(file_id, timestamp, *orders):
        body = batch(
            timestamp, orders=[{"order_id": i, "status": s} for i, s in orders]
        )
        batches.upsert_records(
            open_warehouse(), parse_landed_files(spark, (file_id, body))
        )

    table = open_warehouse().table(batches.RAW_TABLES["orders"])
    upsert_batch(
        1, "2026-02-01T00:00:00", (1, "pending"), (1, "completed"), (None, "lost")
    )
    upsert_batch(2, "2026-01-01T00:00:00", (1, "late"), (2, "pending"))
    paths_before = table.locations()
    upsert_batch(
        1, "2026-02-01T00:00:00", (1, "pending"), (1, "completed"), (None, "lost")
    )
    assert table.locations() == paths_before
    upsert_batch(3, "2026-03-01T00:00:00", (2, None))

    assert collect_sorted_rows(table.read(), "order_id", "status") == [
        (1, "completed"),
        (2, None),
    ]
    null_id_records = open_warehouse().table(batches.RECORDS_WITHOUT_ID).read()
    assert collect_sorted_rows(null_id_records, "file_id", "record") == [
        (1, '{"status":"lost"}')
    ]
