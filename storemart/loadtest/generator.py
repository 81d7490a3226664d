"""Synthetic raw tables that pass every source check.

Each value is a deterministic function of the seed and the row id, so tables are generated without
joins or shuffles and are identical regardless of partitioning.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.functions.draws import KeyedRandom
from storemart.schemas import LANGUAGES, SALES_REGIONS, STATUS_SHARES

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2026, 3, 21)
MAX_LINES, MAX_QUANTITY = 10, 5

# Share of customers per country, in percent.
COUNTRY_SHARES = {"ES": 70, "FR": 10, "DE": 8, "PT": 7, "IT": 5}

# Minimum and maximum base price per category, in cents.
PRICE_RANGES = {
    "Electronics": (990, 49900),
    "Clothing": (990, 14990),
    "Home": (990, 7990),
    "Sports": (990, 12990),
    "Books": (990, 3990),
}

# Each product family has a base product and variants priced within this many cents of it.
VARIANT_SPREAD = 200
_VARIANTS = ("Base", "Plus", "Eco", "Duo", "XL")
_SUBCATEGORIES = ("Básicos", "Novedades", "Temporada", "Regalos")
_GIVEN_NAMES = (
    "Aitana",
    "Bruno",
    "Celia",
    "Darío",
    "Estela",
    "Gael",
    "Iria",
    "Olaya",
    "Teo",
)
_SURNAMES = (
    "Alcázar",
    "Bellver",
    "Cañete",
    "Dorado",
    "Espinar",
    "Frías",
    "Luján",
    "Oñate",
)
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Shop:
    """Row counts and random seed for a synthetic shop dataset."""

    customers: int = 10_000
    products: int = 200
    orders: int = 100_000
    seed: int = 42

    def __post_init__(self):
        if self.customers < 1 or self.products < 1 or self.orders < 0:
            raise ValueError(
                "a shop needs a customer, a product, and zero or more orders"
            )


def generate(spark: SparkSession, config: Shop) -> dict[str, DataFrame]:
    """Generate the four raw tables, keyed by table name."""
    return {
        "raw_orders": _generate_orders(spark, config),
        "raw_order_items": _generate_order_items(spark, config),
        "raw_customers": _generate_customers(spark, config),
        "raw_products": _generate_products(spark, config),
    }


def _generate_customers(spark: SparkSession, config: Shop) -> DataFrame:
    rng = _seeded_random(config, F.col("id"))
    country = rng.weighted("country", COUNTRY_SHARES)
    name = F.concat_ws(
        " ",
        rng.one_of("given name", _GIVEN_NAMES),
        rng.one_of("first surname", _SURNAMES),
        rng.one_of("second surname", _SURNAMES),
    )
    language = F.when(country == "ES", "es").otherwise(
        rng.one_of("language", LANGUAGES)
    )
    return _ids(spark, config.customers).select(
        F.col("id").alias("customer_id"),
        name.alias("customer_name"),
        F.format_string("cliente%d@correo.example", "id").alias("email"),
        country.alias("country"),
        _random_date(rng, "signup").alias("signup_date"),
        language.alias("preferred_language"),
    )


def _generate_products(spark: SparkSession, config: Shop) -> DataFrame:
    product_id = F.col("id")
    family = _family_index(product_id)
    variant = F.lit(list(_VARIANTS))[_variant_index(product_id)]
    return _ids(spark, config.products).select(
        product_id.alias("product_id"),
        F.format_string("Artículo %d %s", family + 1, variant).alias("product_name"),
        F.lit(list(PRICE_RANGES))[_category_index(product_id)].alias("category"),
        _seeded_random(config, family)
        .one_of("subcategory", _SUBCATEGORIES)
        .alias("subcategory"),
        _catalog_price(config, product_id).alias("unit_price_cents"),
    )


def _generate_orders(spark: SparkSession, config: Shop) -> DataFrame:
    rng = _seeded_random(config, F.col("id"))
    return _ids(spark, config.orders).select(
        F.col("id").alias("order_id"),
        (rng.below("customer", config.customers) + 1).alias("customer_id"),
        _random_date(rng, "ordered").alias("order_date"),
        rng.weighted("status", STATUS_SHARES).alias("status"),
        rng.one_of("region", SALES_REGIONS).alias("region"),
        F.lit("EUR").alias("currency"),
    )


def _generate_order_items(spark: SparkSession, config: Shop) -> DataFrame:
    order_id, line = F.col("id"), F.col("line")
    rng = _seeded_random(config, order_id)
    sampled_count = rng.normal("lines", mean=2.5, deviation=1.2).cast("int")
    num_lines = F.least(
        F.greatest(sampled_count, F.lit(1)), F.lit(min(MAX_LINES, config.products))
    )
    # Bound the step so an order never cycles through the full catalog and repeats a product.
    step = rng.below("step", max(config.products // MAX_LINES, 1)) + 1
    product_id = (
        rng.below("first product", config.products) + line * step
    ) % config.products + 1
    quantity = _seeded_random(config, order_id, line).below("units", MAX_QUANTITY) + 1
    return (
        _ids(spark, config.orders)
        .withColumn("line", F.explode(F.sequence(F.lit(0), num_lines - 1)))
        .withColumn("product_id", product_id)
        .select(
            ((order_id - 1) * MAX_LINES + line + 1).alias("order_item_id"),
            order_id.alias("order_id"),
            "product_id",
            quantity.cast("int").alias("quantity"),
            _catalog_price(config, F.col("product_id")).alias("unit_price_cents"),
        )
    )


def _catalog_price(config: Shop, product_id: Column) -> Column:
    """A product's catalog price, which is also what its order lines pay."""
    low, high = (
        F.lit(list(bounds))[_category_index(product_id)]
        for bounds in zip(*PRICE_RANGES.values())
    )
    base = (
        low
        + _seeded_random(config, _family_index(product_id)).below(
            "price", F.floor((high - low) / 10)
        )
        * 10
    )
    offset = (
        _seeded_random(config, product_id).below("variant", 2 * VARIANT_SPREAD + 1)
        - VARIANT_SPREAD
    )
    return (base + F.when(_variant_index(product_id) > 0, offset).otherwise(0)).cast(
        "int"
    )


def _family_index(product_id: Column) -> Column:
    return F.floor((product_id - 1) / len(_VARIANTS))


def _variant_index(product_id: Column) -> Column:
    return ((product_id - 1) % len(_VARIANTS)).cast("int")


def _category_index(product_id: Column) -> Column:
    return (_family_index(product_id) % len(PRICE_RANGES)).cast("int")


def _random_date(rng: KeyedRandom, name: str) -> Column:
    offset = rng.below(name, (LAST_DAY - FIRST_DAY).days + 1)
    return F.date_add(F.lit(FIRST_DAY), offset.cast("int"))


def _seeded_random(config: Shop, *keys: Column) -> KeyedRandom:
    return KeyedRandom(F.lit(config.seed), *keys)


def _ids(spark: SparkSession, num_rows: int) -> DataFrame:
    max_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(
        1, num_rows + 1, numPartitions=min(max_partitions, num_rows // 10_000 + 1)
    )
