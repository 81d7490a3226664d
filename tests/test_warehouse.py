"""Tests for warehouse tables, their catalog entries, and schema name resolution."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from storemart.warehouse import logged
from storemart.warehouse.catalog import CatalogEntry
from storemart.warehouse.files import Folder
from storemart.warehouse.layers import resolve_schema_name
from storemart.warehouse.table import UNDATED, TableSpec
from tests.support import SimulatedCrash, create_df, collect_sorted_rows, stop_at

DATE_PARTITIONED_SPEC = TableSpec("marts", "events", dated_by="day", sorted_by="id")
CHANGE_LOGGED_SPEC = replace(DATE_PARTITIONED_SPEC, logged_by=["id"])
UNPARTITIONED_SPEC = TableSpec("marts", "things")
JAN, FEB, MAR = (date(2026, month, 5) for month in (1, 2, 3))


def events(spark, *rows):
    return create_df(spark, "id bigint, day date", rows)


def published(spark, table):
    return collect_sorted_rows(spark.table(table.relation), "id", "day")


@pytest.mark.parametrize(
    ("target", "layer", "schema"),
    [
        ("dev", "marts", "shop_marts"),
        ("staging", " marts ", "shop_marts"),
        ("prod", "marts", "marts"),
        ("prod", None, "shop"),
    ],
)
def test_resolve_schema_name(target, layer, schema):
    assert resolve_schema_name(target, "shop", layer) == schema


@pytest.mark.parametrize("grain", ["day", "month"])
def test_restate_replaces_or_clears_only_specified_dates(spark, open_warehouse, grain):
    table = open_warehouse(grain=grain).table(DATE_PARTITIONED_SPEC)
    next_day = JAN.replace(day=6)
    table.overwrite(events(spark, (1, JAN), (2, next_day), (3, FEB), (4, None)))

    dates_df = create_df(spark, "day date", [(JAN,), (FEB,), (None,)])
    table.restate(events(spark, (5, JAN), (6, None)), dates_df)

    assert (
        collect_sorted_rows(table.read())
        == published(spark, table)
        == [(2, next_day), (5, JAN), (6, None)]
    )


def test_restate_replaces_daily_partition_without_reading_it(
    spark, open_warehouse, tmp_path
):
    table = open_warehouse(grain="day").table(DATE_PARTITIONED_SPEC)
    table.overwrite(events(spark, (1, JAN)))
    (parquet_file,) = tmp_path.rglob("part-*.parquet")
    parquet_file.write_bytes(
        b"unreadable"
    )  # Corrupt the file so that any attempt to read it fails.

    table.restate(events(spark, (2, JAN)), create_df(spark, "day date", [(JAN,)]))

    assert collect_sorted_rows(table.read()) == [(2, JAN)]


def test_merge_moves_rows_and_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(DATE_PARTITIONED_SPEC)
    table.overwrite(events(spark, (1, JAN), (2, FEB), (3, None), (4, None)))
    pre_merge_df, (jan_path,) = table.read(), [
        path for path in table.locations() if "2026-01" in path
    ]

    table.merge(
        events(spark, (2, MAR), (5, None)),
        create_df(spark, "id bigint", [(2,), (3,), (5,)]),
    )

    assert collect_sorted_rows(table.read()) == [
        (1, JAN),
        (2, MAR),
        (4, None),
        (5, None),
    ]
    assert published(spark, table) == collect_sorted_rows(table.read())
    assert table.periods() == ["2026-01", "2026-03", UNDATED]
    assert jan_path in table.locations()
    assert collect_sorted_rows(pre_merge_df) == [
        (1, JAN),
        (2, FEB),
        (3, None),
        (4, None),
    ]


def test_upsert_keeps_unchanged_partitions_and_tracks_superseded_ones(
    spark, open_warehouse
):
    table = open_warehouse().table(DATE_PARTITIONED_SPEC)
    table.overwrite(events(spark, (1, JAN), (2, FEB)))
    jan_path, feb_path = table.locations()
    table.upsert(events(spark, (1, JAN), (2, FEB), (2, FEB)), ["id"])

    (reopened_table,) = open_warehouse().stored_tables()
    assert collect_sorted_rows(reopened_table.read()) == [(1, JAN), (2, FEB), (2, FEB)]
    assert jan_path in reopened_table.locations() and reopened_table.superseded() == [
        feb_path
    ]


def test_fetch_and_upsert_prune_partitions_between_old_and_new_ids(spark, warehouse):
    table = warehouse.table(DATE_PARTITIONED_SPEC)
    three_years_df = spark.range(36_000).selectExpr(
        "id", "add_months('2023-01-01', id div 1000) day"
    )
    table.overwrite(three_years_df)
    today = date(2025, 12, 9)
    updates_df = events(spark, (3, date(2023, 1, 9)), (35_990, today), (36_005, today))
    scanned_partitions = {
        path.split("/")[-2]
        for path in table.fetch(updates_df.select("id")).inputFiles()
    }
    assert scanned_partitions == {"period=2023-01", "period=2025-12"}

    original_paths = table.locations()
    table.upsert(updates_df, ["id"])
    assert len(set(original_paths) - set(table.locations())) == 2
    assert collect_sorted_rows(
        table.fetch(updates_df.select("id"))
    ) == collect_sorted_rows(updates_df)


def test_logged_changes_are_visible_immediately_and_survive_failed_compaction(
    spark, open_warehouse, monkeypatch
):
    def assert_table_rows(*expected_rows):
        (table,) = open_warehouse().stored_tables()
        assert (
            collect_sorted_rows(table.read())
            == published(spark, table)
            == list(expected_rows)
        )
        feb_df = table.fetch(create_df(spark, "day date", [(FEB,)]))
        assert collect_sorted_rows(feb_df) == [
            row for row in expected_rows if row[1] == FEB
        ]

    monkeypatch.setattr(logged, "FOLD_AFTER", 3)
    table = open_warehouse().table(CHANGE_LOGGED_SPEC)
    table.upsert(events(spark, (None, JAN), (1, JAN), (2, FEB), (3, FEB)), ["id"])
    base_paths = table.settled.locations()
    table.merge(
        events(spark, (1, FEB), (1, MAR)),
        create_df(spark, "id bigint", [(1,), (2,), (None,)]),
    )
    assert_table_rows((1, FEB), (1, MAR), (3, FEB))
    table.upsert(events(spark, (1, MAR), (2, None)), ["id"])
    assert table.settled.locations() == base_paths

    with stop_at(Folder, "create_text", call=3), pytest.raises(SimulatedCrash):
        table.upsert(events(spark, (4, FEB)), ["id"])
    assert_table_rows((1, MAR), (2, None), (3, FEB), (4, FEB))
    table.upsert(events(spark, (4, FEB)), ["id"])
    assert_table_rows((1, MAR), (2, None), (3, FEB), (4, FEB))
    assert table.log.periods() == []


def test_overwrite_periods_rejects_rows_outside_target_partitions(spark, warehouse):
    table = warehouse.table(DATE_PARTITIONED_SPEC)
    table.overwrite(events(spark, (1, JAN), (2, FEB)))
    with pytest.raises(ValueError, match="2026-01"):
        table.overwrite_periods([table.period_of(FEB)], events(spark, (3, JAN)))
    table.overwrite_periods([table.period_of(FEB)], events(spark, (3, FEB)))
    assert collect_sorted_rows(table.read()) == [(1, JAN), (3, FEB)]


def test_concurrent_writer_fails_when_committing_second(
    spark, open_warehouse, monkeypatch
):
    slow_writer = open_warehouse().table(UNPARTITIONED_SPEC)
    fast_writer = open_warehouse().table(UNPARTITIONED_SPEC)
    original_create_text = Folder.create_text

    def create_text_after_concurrent_write(*args):
        monkeypatch.undo()
        fast_writer.overwrite(events(spark, (2, FEB)))
        original_create_text(*args)

    monkeypatch.setattr(Folder, "create_text", create_text_after_concurrent_write)
    with pytest.raises(FileExistsError):
        slow_writer.overwrite(events(spark, (1, JAN)))
    assert collect_sorted_rows(slow_writer.read()) == [(2, FEB)]


@pytest.mark.parametrize("spec", [DATE_PARTITIONED_SPEC, UNPARTITIONED_SPEC])
def test_failed_write_leaves_table_unchanged(spark, open_warehouse, spec):
    table = open_warehouse().table(spec)
    table.overwrite(events(spark, (1, JAN)))
    failing_df = spark.range(3).select(
        "id", F.raise_error(F.lit("lost")).cast("date").alias("day")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    with stop_at(Folder, "create_text"), pytest.raises(SimulatedCrash):
        table.upsert(events(spark, (1, FEB)), ["id"])
    assert (
        collect_sorted_rows(open_warehouse().table(spec).read())
        == published(spark, table)
        == [(1, JAN)]
    )

    open_warehouse().table(spec).upsert(events(spark, (1, FEB)), ["id"])
    assert collect_sorted_rows(table.read()) == published(spark, table) == [(1, FEB)]


def test_stale_catalog_is_synced_on_next_write(spark, warehouse):
    table = warehouse.table(DATE_PARTITIONED_SPEC)
    table.overwrite(events(spark, (1, JAN)))
    with stop_at(CatalogEntry, "point_partitions_at"), pytest.raises(SimulatedCrash):
        table.upsert(events(spark, (2, FEB)), ["id"])
    table.upsert(events(spark), ["id"])
    assert published(spark, table) == [(1, JAN), (2, FEB)]


def test_table_keeps_original_partition_grain(spark, open_warehouse):
    open_warehouse(grain="day").table(DATE_PARTITIONED_SPEC).overwrite(
        events(spark, (1, JAN))
    )
    table = open_warehouse(grain="year").table(DATE_PARTITIONED_SPEC)
    table.upsert(events(spark, (2, FEB)), ["id"])
    assert table.periods() == ["2026-01-05", "2026-02-05"]


def test_sequential_ids_and_repeated_amounts_compress_below_one_byte_per_row(
    spark, warehouse, tmp_path
):
    source_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id", "CAST(id % 9 AS DECIMAL(30, 2)) amount"
    )
    stored_df = warehouse.publish(UNPARTITIONED_SPEC, source_df)
    assert stored_df.count() == 100_000 and source_df.exceptAll(stored_df).isEmpty()
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*.parquet")) < 100_000
    )


def test_empty_write_creates_table_with_schema(spark, warehouse):
    table = warehouse.table(DATE_PARTITIONED_SPEC)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(events(spark))
    assert (
        table.exists()
        and table.read().columns == ["id", "day"]
        and table.read().isEmpty()
    )


def test_overwrite_does_not_drop_unowned_table_with_same_name(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    events(spark, (9, JAN)).write.saveAsTable(table.relation)
    with pytest.raises(ValueError, match="does not belong"):
        table.overwrite(events(spark, (1, FEB)))
    assert published(spark, table) == [(9, JAN)]
