"""Transform polls of the shop's API (users and carts) into batches of raw records.

Each poll row maps to one batch row. All transformations operate on arrays within the row, so they
need no shuffle and work unchanged on a streaming DataFrame.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import epoch_seconds, format_timestamp, parse_date
from storemart.functions.draws import KeyedRandom
from storemart.functions.money import price_to_cents
from storemart.schemas import SALES_REGIONS, STATUS_SHARES

# The API does not provide country or language, so they are sampled with these weights.
COUNTRY_WEIGHTS = {"ES": 3, "FR": 1, "DE": 1, "PT": 1, "IT": 1}
LANGUAGE_WEIGHTS = {"es": 3, "en": 1, "fr": 1}
DEFAULT_SIGNUP_DATE = date(2023, 1, 1)


def polls_to_batches(polls: DataFrame) -> DataFrame:
    """Build one batch per poll, with a timestamp, an order count and four record arrays.

    Users and cart entries with a null id are excluded; `records_without_id` returns them.
    """
    entries = F.filter(_cart_entries(), lambda entry: entry["id"].isNotNull())
    prepared = polls.withColumns(
        {
            "first_order_id": epoch_seconds(F.col("fetched_at")) * 1000,
            "entries": entries,
        }
    ).withColumn("entries_by_product", F.sort_array("entries"))
    customers = F.transform(_or_empty(F.col("users")), _customer_struct)
    return prepared.select(
        "fetch_id",
        format_timestamp(F.col("fetched_at")).alias("batch_timestamp"),
        F.size(_or_empty(F.col("carts"))).cast("bigint").alias("order_count"),
        F.transform(_or_empty(F.col("carts")), _order_struct).alias("orders"),
        F.transform("entries", _order_item_struct).alias("order_items"),
        F.filter(customers, lambda customer: customer["customer_id"].isNotNull()).alias(
            "customers"
        ),
        F.transform(_deduplicate_products(), _product_struct).alias("products"),
    )


def records_without_id(polls: DataFrame) -> DataFrame:
    """Return users and cart entries with a null id and their positions, per affected poll."""
    indexed_users = F.transform(
        _or_empty(F.col("users")),
        lambda user, position: F.struct(position.alias("user_pos"), user.alias("user")),
    )
    rejected = polls.select(
        "fetch_id",
        format_timestamp(F.col("fetched_at")).alias("batch_timestamp"),
        F.filter(indexed_users, lambda row: row["user"]["id"].isNull()).alias("users"),
        F.filter(_cart_entries(), lambda entry: entry["id"].isNull()).alias("entries"),
    )
    with_counts = rejected.withColumn(
        "rejected", (F.size("users") + F.size("entries")).cast("bigint")
    )
    return with_counts.filter(F.col("rejected") > 0)


def explode_poll_records(
    batches: DataFrame, dataset: str, position: str | None = None
) -> DataFrame:
    """Explode the `dataset` array into rows, adding an index column named `position` if given."""
    # A non-outer explode makes Spark infer a non-empty filter that evaluates the array again.
    exploded = batches.select(
        "fetch_id", F.posexplode_outer(dataset).alias("place", "record")
    )
    position_columns = [F.col("place").alias(position)] if position else []
    return exploded.filter(F.col("place").isNotNull()).select(
        "fetch_id", *position_columns, "record.*"
    )


def record_counts() -> list[Column]:
    """Return columns counting a batch's orders, line items, customers and products."""
    arrays = dict(
        item_count="order_items", customer_count="customers", product_count="products"
    )
    sizes = [F.size(array).cast("bigint").alias(name) for name, array in arrays.items()]
    return [F.col("order_count"), *sizes]


def total_cents() -> Column:
    """Return the total value of a batch's line items, in cents."""
    return F.aggregate(
        "order_items",
        F.lit(0).cast("bigint"),
        lambda acc, item: acc
        + item["quantity"].cast("bigint") * item["unit_price_cents"],
    )


def preview_batches(polls: DataFrame) -> DataFrame:
    """Return the record counts and first two orders of the batch each poll would produce."""
    first_order = F.get("orders", 0)
    second_order = F.get("orders", 1)
    return polls_to_batches(polls).select(
        "fetch_id",
        F.col("batch_timestamp").cast("date").alias("order_date"),
        *record_counts(),
        first_order["order_id"].alias("first_order_id"),
        first_order["customer_id"].alias("first_customer_id"),
        second_order["order_id"].alias("second_order_id"),
        second_order["customer_id"].alias("second_customer_id"),
    )


def _or_empty(array: Column) -> Column:
    return F.coalesce(array, F.array())


def _cart_entries() -> Column:
    """Flatten a poll's cart entries in order. The structs sort by product id, then by position."""

    def extract_entries(cart: Column, cart_pos: Column) -> Column:
        return F.transform(
            _or_empty(cart["products"]),
            lambda entry, entry_pos: F.struct(
                entry["id"].alias("id"),
                cart_pos.alias("cart_pos"),
                entry_pos.alias("entry_pos"),
                *(
                    entry[name].alias(name)
                    for name in ("title", "category", "price", "quantity")
                ),
            ),
        )

    return F.flatten(F.transform(_or_empty(F.col("carts")), extract_entries))


def _deduplicate_products() -> Column:
    entries = F.col("entries_by_product")
    return F.filter(
        entries,
        lambda entry, index: ~entry["id"].eqNullSafe(F.get(entries, index - 1)["id"]),
    )


def _order_struct(cart: Column, position: Column) -> Column:
    rng = KeyedRandom(F.col("fetch_id"), position)
    return F.struct(
        (F.col("first_order_id") + position).alias("order_id"),
        cart["userId"].alias("customer_id"),
        F.col("fetched_at").cast("date").alias("order_date"),
        rng.weighted("status", STATUS_SHARES).alias("status"),
        rng.one_of("region", SALES_REGIONS).alias("region"),
        F.lit("EUR").alias("currency"),
    )


def _order_item_struct(entry: Column, position: Column) -> Column:
    order_id = F.col("first_order_id") + entry["cart_pos"]
    return F.struct(
        (order_id * 100 + position).alias("order_item_id"),
        order_id.alias("order_id"),
        entry["id"].alias("product_id"),
        F.coalesce(entry["quantity"], F.lit(1)).alias("quantity"),
        price_to_cents(entry["price"]).alias("unit_price_cents"),
    )


def _customer_struct(user: Column, position: Column) -> Column:
    rng = KeyedRandom(F.col("fetch_id"), position)
    birth_date = user["birthDate"]
    signup_date = F.when(birth_date.isNull(), DEFAULT_SIGNUP_DATE).otherwise(
        parse_date(birth_date, padded=False)
    )
    return F.struct(
        position.alias("user_pos"),
        user["id"].alias("customer_id"),
        F.concat_ws(" ", user["firstName"], user["lastName"]).alias("customer_name"),
        user["email"].alias("email"),
        rng.weighted("country", COUNTRY_WEIGHTS).alias("country"),
        signup_date.alias("signup_date"),
        rng.weighted("language", LANGUAGE_WEIGHTS).alias("preferred_language"),
    )


def _product_struct(entry: Column) -> Column:
    default_name = F.concat(F.lit("Product "), entry["id"].cast("string"))
    return F.struct(
        entry["id"].alias("product_id"),
        F.coalesce(entry["title"], default_name).alias("product_name"),
        F.coalesce(entry["category"], F.lit("Other")).alias("category"),
        F.lit("General").alias("subcategory"),
        price_to_cents(entry["price"]).alias("unit_price_cents"),
    )
