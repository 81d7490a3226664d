"""Tests for the synthetic shop data used in load tests."""

from statistics import NormalDist

import pytest

from storemart.loadtest.generator import (
    COUNTRY_SHARES,
    PRICE_RANGES,
    VARIANT_SPREAD,
    Shop,
    generate,
)
from storemart.loadtest.queries import load_test_dataset
from storemart.quality import profiling, suite
from storemart.quality.runner import run_checks
from storemart.schemas import RAW_SCHEMAS, STATUS_SHARES
from tests.support import assert_distribution, collect_sorted_rows


@pytest.mark.parametrize("shop", [Shop(1, 1, 20), Shop(300, 37, 2000)])
def test_generated_data_passes_schema_and_integrity_checks(spark, warehouse, shop):
    tables = generate(spark, shop)
    for name, schema in RAW_SCHEMAS.items():
        assert tables[name].schema.simpleString() == schema.simpleString()
    assert not run_checks(warehouse, tables, suite.source_checks()).failed
    assert (
        collect_sorted_rows(profiling.orphan_counts(tables), "orphaned") == [(0,)] * 3
    )


def test_generated_data_matches_configured_distributions(spark):
    orders, items, customers, products = (
        df.toPandas() for df in generate(spark, Shop(5000, 500, 20_000)).values()
    )
    assert_distribution(customers.country, COUNTRY_SHARES)
    assert set(customers[customers.country == "ES"].preferred_language) == {"es"}
    assert_distribution(orders.status, STATUS_SHARES)
    assert_distribution(items.quantity, dict.fromkeys(range(1, 6), 1))
    for category, (low, high) in PRICE_RANGES.items():
        prices = products[products.category == category].unit_price_cents
        assert len(prices) == 100
        assert prices.between(low - VARIANT_SPREAD, high + VARIANT_SPREAD).all()

    cdf = NormalDist(2.5, 1.2).cdf
    basket_size_shares = {
        1: cdf(2),
        2: cdf(3) - cdf(2),
        3: cdf(4) - cdf(3),
        4: 1 - cdf(4),
    }
    assert_distribution(
        items.groupby("order_id").size().clip(upper=4), basket_size_shares
    )
    assert not items.duplicated(["order_id", "product_id"]).any()
    assert len(items.merge(products, on=["product_id", "unit_price_cents"])) == len(
        items
    )


def test_written_dataset_scales_with_source_data(
    spark, mixed_rows, mixed_dir, tmp_path
):
    profile = load_test_dataset(
        spark, mixed_dir, scale=2, output_dir=str(tmp_path)
    ).toPandas()
    totals = profile.groupby("attribute").occurrences.sum()
    assert (
        totals["status"] == totals["basket_size"] == 2 * len(mixed_rows["raw_orders"])
    )
    assert {path.parent.name for path in tmp_path.glob("*/*.csv")} == RAW_SCHEMAS.keys()
