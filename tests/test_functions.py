"""Tests for money, date, tier and random sampling column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storemart.functions import dates, money, tiers
from storemart.functions.draws import KeyedRandom
from tests.support import assert_distribution, create_df, collect_sorted_rows


def apply(spark, column_fn, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_cents_to_euros_returns_exact_decimals(spark):
    assert apply(spark, money.cents_to_euros, "int", [1999, -5, None]) == [
        Decimal("19.99"),
        Decimal("-0.05"),
        None,
    ]
    assert apply(
        spark, lambda c: money.cents_to_euros(c, 0), "int", [250, -250, 249]
    ) == [3, -3, 2]


def test_price_to_cents_rounds_half_to_even(spark):
    prices = [0.125, 0.375, 1.005, None, float("inf"), 1e12]
    assert apply(spark, money.price_to_cents, "double", prices) == [
        12,
        38,
        100,
        0,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "cents", [[2**63 - 1] * 3 + [-7, None], [-(2**63), -(2**63), 1], [0]]
)
def test_sums_are_exact_beyond_64_bits(spark, cents):
    expected = Decimal(sum(filter(None, cents))) / 100
    assert apply(spark, money.sum_as_euros, "bigint", cents) == [expected]


def test_growth_pct_rounds_once_half_away_from_zero(spark):
    cases = {
        ("200.01", "200.00"): Decimal("0.01"),
        ("199.99", "200.00"): Decimal("-0.01"),
        ("2000100.00", "2000000.01"): Decimal("0.00"),
        ("5.00", "0.00"): None,
        ("5.00", "-1.00"): None,
        ("46116860141324206.09", "0.01"): Decimal("461168601413242060800.00"),
    }
    amounts = [tuple(map(Decimal, pair)) for pair in cases]
    df = create_df(spark, "now decimal(30,2), before decimal(30,2)", amounts)
    growth = df.select(money.growth_pct(F.col("now"), F.col("before"))).collect()
    assert [value for (value,) in growth] == list(cases.values())


def test_parse_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02",
        "0000-01-01",
    ]
    assert (
        apply(spark, dates.parse_date, "string", date_strings)
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_timestamp_functions_ignore_dst(spark):
    timestamps = [datetime(2026, 3, 29, 2, 34, 59, 500), datetime(1969, 12, 31, 23, 59)]
    window_starts = apply(
        spark, lambda ts: dates.window_start(ts, 5), "timestamp_ntz", timestamps
    )
    assert window_starts == [
        datetime(2026, 3, 29, 2, 30),
        datetime(1969, 12, 31, 23, 55),
    ]
    assert apply(spark, dates.epoch_seconds, "timestamp_ntz", timestamps) == [
        1774751699,
        -60,
    ]
    formatted = apply(spark, dates.format_timestamp, "timestamp_ntz", timestamps)
    assert formatted == ["2026-03-29T02:34:59", "1969-12-31T23:59:00"]


def test_recency_segment_boundaries(spark):
    segments = apply(spark, tiers.recency_segment, "int", [-3, 90, 91, 365, 366, None])
    assert segments == [
        "active",
        "active",
        "returning",
        "returning",
        "churned",
        "unknown",
    ]


def test_lifetime_value_tier_boundaries(spark):
    amounts = [None, *map(Decimal, "0 -1 99.99 100 499.99 500 1999.99 2000".split())]
    expected = (
        "no_orders no_orders bronze bronze silver silver gold gold platinum".split()
    )
    assert apply(spark, tiers.lifetime_value_tier, "decimal(30,2)", amounts) == expected


def test_random_samples_are_independent_and_partition_invariant(spark):
    rng = KeyedRandom(F.col("id"))
    pair = F.concat(
        rng.weighted("size", {"s": 3, "l": 1}), rng.one_of("side", ["a", "b"])
    )
    sampled_rows = collect_sorted_rows(spark.range(0, 8000, 1, 1).select("id", pair))
    assert sampled_rows == collect_sorted_rows(
        spark.range(0, 8000, 1, 5).select("id", pair)
    )
    assert_distribution(
        [value for _, value in sampled_rows], {"sa": 3, "sb": 3, "la": 1, "lb": 1}
    )
