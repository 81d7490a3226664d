"""Test that every stream matches its SQL definition despite out-of-order input and restarts.

The input is shuffled and split into three files. The stream processes the first, crashes between
two table writes for the second, and is then restarted to replay that file and process the third.
"""

import random
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storemart.catalogue import discover_queries
from storemart.models.staging import stg_order_items, stg_products
from storemart.session import run_concurrently
from storemart.sources.batch_files import stream_batch_folder
from storemart.sources.tables import stream_table
from storemart.streaming import batches, orders
from storemart.streaming.runner import AVAILABLE_NOW, Schedule, run_stream
from storemart.warehouse.files import Folder
from storemart.warehouse.layers import Warehouse
from tests.awkward import batch
from tests.support import (
    assert_matches_definition,
    create_df,
    collect_sorted_rows,
    stop_at,
    write_table,
)

STREAMS = [
    ("stream_api_ingest", "api_fetches", 1),
    ("stream_batch_load", "batch_files", 3),
    ("stream_batch_validation", "batch_files", 1),
    ("stream_customer_history", "batch_files", 2),
    ("stream_fct_orders", "order_feed", 2),
    ("stream_daily_revenue", "order_feed", 2),
    ("stream_order_intake", "order_feed", 2),
    ("stream_status_changes", "order_feed", 2),
]


@pytest.mark.parametrize(("name", "source", "stop_at_write"), STREAMS)
def test_stream_matches_definition_after_out_of_order_input_and_restart(
    spark,
    colliding_rows,
    colliding_dir,
    open_warehouse,
    tmp_path,
    name,
    source,
    stop_at_write,
):
    for table in ("raw_order_items", "raw_products"):
        write_table(tmp_path / f"{table}.parquet", table, colliding_rows[table])
    rows = random.Random(5).sample(colliding_rows[source], len(colliding_rows[source]))

    def write_input_file(part):
        write_table(
            tmp_path / f"{source}.parquet" / f"{part}.parquet", source, rows[part::3]
        )

    def run_query():
        return discover_queries()[name](spark, str(tmp_path), open_warehouse())

    write_input_file(0)
    run_query()
    write_input_file(1)
    with stop_at(Folder, "create_text", stop_at_write), pytest.raises(
        StreamingQueryException
    ):
        run_query()
    write_input_file(2)
    assert_matches_definition(run_query(), name, colliding_dir)


def make_stream_input_row(source, sequence_no, key, status):
    """Build an input row for one order and customer, `sequence_no` hours after a fixed start."""
    timestamp = datetime(2026, 3, 1) + timedelta(hours=sequence_no)
    body = batch(
        timestamp.isoformat(),
        orders=[{"order_id": key, "order_date": "2026-03-01", "status": status}],
        order_items=[{"order_item_id": key, "order_id": key}],
        customers=[{"customer_id": key, "customer_name": status}],
    )
    return {
        "order_feed": (
            key,
            timestamp,
            key,
            date(2026, 3, 1 + key % 30),
            status,
            "North",
            "EUR",
        ),
        "batch_files": (sequence_no, "batch.json", timestamp, body),
        "api_fetches": (
            sequence_no,
            timestamp,
            [{"id": key}],
            [{"userId": key, "products": [{"id": 1}]}],
        ),
    }[source]


@pytest.mark.parametrize(("name", "source"), [stream[:2] for stream in STREAMS])
def test_rows_written_per_batch_do_not_grow_with_state_size(
    spark, tmp_path, name, source
):
    def count_rows_written(state_size):
        folder = tmp_path / str(state_size)
        warehouse = Warehouse(
            spark, str(folder / "warehouse"), default_schema=f"{name}_{state_size}"
        )
        items = [(key, key, 1, 1, 100) for key in range(state_size)]
        write_table(folder / "raw_order_items.parquet", "raw_order_items", items)
        write_table(
            folder / "raw_products.parquet",
            "raw_products",
            [(1, "Vela", "Home", "", 1)],
        )

        def ingest_batch(part, rows):
            write_table(folder / f"{source}.parquet" / f"{part}.parquet", source, rows)
            discover_queries()[name](spark, str(folder), warehouse)
            return set((folder / "warehouse").rglob("*.parquet"))

        files_before = ingest_batch(
            0,
            [
                make_stream_input_row(source, key, key, "pending")
                for key in range(state_size)
            ],
        )
        files_after = ingest_batch(
            1, [make_stream_input_row(source, 99, 0, "completed")]
        )
        return sum(
            pq.read_metadata(path).num_rows for path in files_after - files_before
        )

    small_state_writes, large_state_writes = run_concurrently(
        [partial(count_rows_written, size) for size in (3, 30)]
    )
    assert 0 < small_state_writes == large_state_writes < 10


def test_reassigned_order_item_recomputes_both_orders(spark, open_warehouse, tmp_path):
    def ingest_batch(filename, timestamp, order_id, **fields):
        item = {
            "order_item_id": 1,
            "order_id": order_id,
            "quantity": 2,
            "unit_price_cents": 50,
        }
        (tmp_path / "landing" / filename).write_text(
            batch(timestamp, order_items=[item], **fields)
        )
        files = stream_batch_folder(spark, str(tmp_path / "landing"))
        batches.load_batch_files(open_warehouse(), files, AVAILABLE_NOW)
        fact_df = open_warehouse().table(batches.LANDED_ORDERS).read()
        return collect_sorted_rows(fact_df, "order_id", "item_count")

    (tmp_path / "landing").mkdir()
    order_headers = [{"order_id": order_id, "status": "pending"} for order_id in (1, 2)]
    assert ingest_batch(
        "batch_10:05.json", "2026-02-01T10:05:00", 1, orders=order_headers
    ) == [(1, 2), (2, 0)]
    assert ingest_batch("batch_10:10.json", "2026-02-01T10:10:00", 2) == [
        (1, 0),
        (2, 2),
    ]
    assert ingest_batch("batch_10:00.json", "2026-02-01T10:00:00", 1) == [
        (1, 0),
        (2, 2),
    ]


def test_correction_rewrites_only_affected_date_partitions(
    spark, open_warehouse, tmp_path
):
    items = stg_order_items(
        create_df(spark, "raw_order_items", [(n, n, 1, 1, 100) for n in (1, 2)])
    )
    products = stg_products(
        create_df(spark, "raw_products", [(1, "Vela", "Home", "Luz", 100)])
    )
    warehouse = open_warehouse(grain="day")
    report = warehouse.table(orders.LIVE_DAILY_REVENUE)

    def ingest_batch(hour, *order_days):
        rows = [
            (
                order_id,
                datetime(2026, 3, 9, hour),
                1,
                date(2026, 3, day),
                "completed",
                "North",
                "EUR",
            )
            for order_id, day in order_days
        ]
        write_table(
            tmp_path / "order_feed.parquet" / f"{hour}.parquet", "order_feed", rows
        )
        feed = stream_table(spark, str(tmp_path), "order_feed")
        orders.maintain_daily_revenue(warehouse, feed, items, products, AVAILABLE_NOW)

    ingest_batch(1, (1, 1), (2, 2))
    (unaffected_partition,) = [
        path for path in report.locations() if path.endswith("2026-03-01")
    ]
    ingest_batch(2, (2, 3))
    assert collect_sorted_rows(report.read(), "report_date") == [
        (date(2026, 3, 1),),
        (date(2026, 3, 3),),
    ]
    assert unaffected_partition in report.locations()


@pytest.mark.parametrize("interval_seconds", [None, 1])
def test_stream_stops_after_max_batches_and_resumes(
    spark, warehouse, tmp_path, interval_seconds
):
    for n in range(3):
        spark.range(n, n + 1, 1, 1).write.mode("append").parquet(
            str(tmp_path / "numbers")
        )
    reader = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1)
    stream_df = reader.parquet(str(tmp_path / "numbers"))
    processed_rows = []

    def collect_batch(batch_df):
        processed_rows.extend(collect_sorted_rows(batch_df))

    run_stream(
        warehouse,
        "numbers",
        stream_df,
        collect_batch,
        Schedule(interval_seconds, max_batches=2),
    )
    assert len(processed_rows) == 2
    run_stream(warehouse, "numbers", stream_df, collect_batch, AVAILABLE_NOW)
    assert sorted(processed_rows) == [(0,), (1,), (2,)]
