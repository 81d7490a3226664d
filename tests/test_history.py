"""Tests for SCD Type 2 customer snapshots."""

from datetime import date, datetime

import pytest

from storemart.history import snapshots
from storemart.history.queries import customers_as_of
from storemart.warehouse.files import Folder
from storemart.warehouse.layers import Warehouse
from tests import awkward
from tests.support import (
    SimulatedCrash,
    create_df,
    collect_sorted_rows,
    stop_at,
    write_data_folder,
)

FIRST, SECOND, THIRD = (datetime(2026, month, 1) for month in (1, 2, 3))


@pytest.mark.parametrize(
    "snapshot", [snapshots.BY_SIGNUP_DATE, snapshots.BY_TRACKED_COLUMNS]
)
def test_incremental_runs_match_backfill_versions_and_ids(
    spark, open_warehouse, snapshot
):
    extracts = create_df(spark, "customer_extracts", awkward.customer_extracts)
    for extract_time in snapshots.get_extract_times(extracts):
        snapshots.apply_extracts(
            open_warehouse(grain="year"), snapshot, extracts, [extract_time]
        )
    backfill_warehouse = Warehouse.scratch(spark)
    snapshots.apply_extracts(backfill_warehouse, snapshot, extracts)

    versions = collect_sorted_rows(open_warehouse().table(snapshot.table).read())
    assert versions == collect_sorted_rows(
        backfill_warehouse.table(snapshot.table).read()
    )
    assert len({scd_id for scd_id, *_ in versions}) == len(versions)


def test_live_table_snapshots_are_atomic_and_idempotent(spark, open_warehouse):
    def take_snapshot(extract_time, *countries):
        rows = [
            (1, "Ana", "a@x.example", country, date(2025, 1, 1), "es")
            for country in countries
        ]
        extract = snapshots.build_customer_extract(
            create_df(spark, "raw_customers", rows), extract_time
        )
        snapshots.apply_extracts(
            open_warehouse(), snapshots.BY_TRACKED_COLUMNS, extract, [extract_time]
        )

    table = open_warehouse().table(snapshots.BY_TRACKED_COLUMNS.table)
    take_snapshot(FIRST, "DE", "ES")
    with stop_at(Folder, "create_text"), pytest.raises(SimulatedCrash):
        take_snapshot(SECOND, "FR")
    assert collect_sorted_rows(table.read(), "country", "valid_to") == [("ES", None)]

    take_snapshot(SECOND, "FR")
    paths_before = table.locations()
    take_snapshot(SECOND, "FR")
    assert table.locations() == paths_before

    take_snapshot(THIRD)
    assert collect_sorted_rows(table.read(), "country", "valid_to") == [
        ("ES", SECOND),
        ("FR", THIRD),
    ]
    assert len(set(paths_before) & set(table.locations())) == 1


def test_late_arriving_extract_is_rejected(spark, warehouse):
    rows = [(1, ts, "Ana", None, "ES", None, None) for ts in (FIRST, SECOND, THIRD)]
    extracts = create_df(spark, "customer_extracts", rows)
    snapshots.apply_extracts(
        warehouse, snapshots.BY_SIGNUP_DATE, extracts, [FIRST, THIRD]
    )
    snapshots.apply_extracts(warehouse, snapshots.BY_SIGNUP_DATE, extracts, [FIRST])
    with pytest.raises(snapshots.LateExtractError, match="has not seen 2026-02-01"):
        snapshots.apply_extracts(warehouse, snapshots.BY_SIGNUP_DATE, extracts)


def test_customers_as_of_returns_point_in_time_state(spark, tmp_path):
    extracts = [
        (1, ts, "Ana", None, c, None, None) for ts, c in [(FIRST, "ES"), (THIRD, "FR")]
    ]
    data_dir = write_data_folder(tmp_path, customer_extracts=extracts)
    cases = {datetime(2025, 1, 1): [], SECOND: [("ES",)], THIRD: [("FR",)]}
    for as_of, countries in cases.items():
        assert (
            collect_sorted_rows(customers_as_of(spark, data_dir, as_of), "country")
            == countries
        )
