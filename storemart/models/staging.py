"""Staging models: one light cleaning step per raw table.

Rules are SQL expressions, so they can both clean a DataFrame and define the published view.
Duplicates are preserved so that the data quality checks can detect them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.schemas import RAW_SCHEMAS, TEST_STATUSES


@dataclass(frozen=True)
class StagingSpec:
    """Staging rules for a raw table: `cleaned` columns, `derived` columns and a `keep` filter."""

    source: str
    cleaned: Mapping[str, str]
    derived: Mapping[str, str]
    keep: str = "true"

    def __call__(self, df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Apply the staging rules. Columns outside the raw schema are passed through."""
        return df.filter(self.keep).selectExpr(*self._columns(df.columns, as_of))

    def clean(self, df: DataFrame) -> DataFrame:
        """Clean the string columns present in `df`, without filtering rows or adding columns."""
        present_cols = [name for name in self.cleaned if name in df.columns]
        return df.withColumns(
            {name: F.expr(self.cleaned[name]) for name in present_cols}
        )

    def without_derived(self, df: DataFrame) -> DataFrame:
        """Drop the derived columns to reduce shuffle size. Use `derive` to restore them."""
        return df.drop(*self.derived)

    def derive(self, df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Add the derived columns, without cleaning or filtering."""
        return df.selectExpr("*", *self._columns([], as_of))

    def view_query(self, relation: str, as_of: date) -> str:
        """Return the SQL for the staging view over the raw table `relation`."""
        columns = ", ".join(self._columns(RAW_SCHEMAS[self.source].names, as_of))
        return f"SELECT {columns} FROM {relation} WHERE {self.keep}"

    def _columns(self, names: list[str], as_of: date | None) -> list[str]:
        as_of_sql = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
        rules = {name: self.cleaned.get(name, name) for name in names} | dict(
            self.derived
        )
        return [
            f"{rule.format(as_of=as_of_sql)} AS {name}" for name, rule in rules.items()
        ]


_UNIT_PRICE = "CAST(unit_price_cents * 0.01 AS DECIMAL(12, 2))"

# Exclude test and sample orders, plus null-status orders, which cannot be distinguished from them.
stg_orders = StagingSpec(
    "raw_orders",
    cleaned={
        "status": "lower(trim(status))",
        "region": "trim(region)",
        "currency": "upper(trim(currency))",
    },
    derived={"order_year": "year(order_date)", "order_month": "month(order_date)"},
    keep=f"lower(trim(status)) NOT IN {TEST_STATUSES}",
)

stg_order_items = StagingSpec(
    "raw_order_items",
    cleaned={},
    derived={
        "unit_price": _UNIT_PRICE,
        "line_total": "CAST(CAST(quantity AS BIGINT) * unit_price_cents * 0.01 AS DECIMAL(20, 2))",
    },
)

# Without the UNICODE collation, `lower` and `upper` depend on the system locale for non-ASCII text.
stg_customers = StagingSpec(
    "raw_customers",
    cleaned={
        "customer_name": "trim(customer_name)",
        "email": "lower(trim(email) COLLATE UNICODE) COLLATE UTF8_BINARY",
        "country": "upper(trim(country) COLLATE UNICODE) COLLATE UTF8_BINARY",
        "preferred_language": "lower(trim(preferred_language) COLLATE UNICODE) COLLATE UTF8_BINARY",
    },
    derived={"account_age_days": "datediff({as_of}, signup_date)"},
)

stg_products = StagingSpec(
    "raw_products",
    cleaned={
        name: f"trim({name})" for name in ("product_name", "category", "subcategory")
    },
    derived={
        "unit_price": _UNIT_PRICE,
        "price_tier": (
            "CASE WHEN unit_price_cents < 1500 THEN 'budget'"
            " WHEN unit_price_cents < 15000 THEN 'standard' ELSE 'premium' END"
        ),
    },
)

STAGING_SPECS = {
    spec.source: spec
    for spec in (stg_orders, stg_order_items, stg_customers, stg_products)
}
