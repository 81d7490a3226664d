"""Explicit schemas for all inputs, and accepted values for the shop's categorical columns."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def record(**columns: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The first column of each raw table is its primary key.
RAW_SCHEMAS = {
    "raw_orders": record(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=DATE,
        status=TEXT,
        region=TEXT,
        currency=TEXT,
    ),
    "raw_order_items": record(
        order_item_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        unit_price_cents=INT,
    ),
    "raw_customers": record(
        customer_id=BIGINT,
        customer_name=TEXT,
        email=TEXT,
        country=TEXT,
        signup_date=DATE,
        preferred_language=TEXT,
    ),
    "raw_products": record(
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        unit_price_cents=INT,
    ),
}

RAW_KEYS = {table: schema.names[0] for table, schema in RAW_SCHEMAS.items()}

# Distinct column names across the raw tables, for outputs that combine records from all four.
RAW_COLUMNS = list(
    dict.fromkeys(name for schema in RAW_SCHEMAS.values() for name in schema.names)
)

_API_USER = record(id=BIGINT, firstName=TEXT, lastName=TEXT, email=TEXT, birthDate=TEXT)
_API_CART_ENTRY = record(
    id=BIGINT, title=TEXT, category=TEXT, price=DOUBLE, quantity=INT
)
_API_CART = record(userId=BIGINT, products=ArrayType(_API_CART_ENTRY))
_CHECK_RESULT = record(
    unique_id=TEXT, status=TEXT, message=TEXT, failures=BIGINT, execution_time=DOUBLE
)

INPUT_SCHEMAS = RAW_SCHEMAS | {
    "order_feed": record(
        order_id=BIGINT,
        loaded_at=TIMESTAMP,
        customer_id=BIGINT,
        order_date=DATE,
        status=TEXT,
        region=TEXT,
        currency=TEXT,
    ),
    "order_item_feed": record(
        order_item_id=BIGINT,
        loaded_at=TIMESTAMP,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        unit_price_cents=INT,
    ),
    "customer_extracts": record(
        customer_id=BIGINT,
        extracted_at=TIMESTAMP,
        customer_name=TEXT,
        email=TEXT,
        country=TEXT,
        signup_date=DATE,
        preferred_language=TEXT,
    ),
    "csv_lines": record(
        line_id=BIGINT, dataset=TEXT, file_name=TEXT, line_no=INT, csv_text=TEXT
    ),
    "api_fetches": record(
        fetch_id=BIGINT,
        fetched_at=TIMESTAMP,
        users=ArrayType(_API_USER),
        carts=ArrayType(_API_CART),
    ),
    "batch_files": record(
        file_id=BIGINT, file_name=TEXT, landed_at=TIMESTAMP, body=TEXT
    ),
    "check_runs": record(
        run_id=BIGINT, finished_at=TIMESTAMP, results=ArrayType(_CHECK_RESULT)
    ),
}

# Accepted values for the categorical columns.
ORDER_STATUSES = ("completed", "pending", "cancelled", "refunded")
COUNTRIES = ("ES", "FR", "DE", "PT", "IT")
LANGUAGES = ("es", "en", "fr")
CATEGORIES = ("Electronics", "Clothing", "Home", "Sports", "Books")

COMPLETED = "completed"
FAILED_STATUSES = ("cancelled", "refunded")
TEST_STATUSES = ("test", "sample")

# Sales regions and status distribution (in percent) for orders whose source provides neither.
SALES_REGIONS = (
    "Madrid",
    "Barcelona",
    "Valencia",
    "Sevilla",
    "Zaragoza",
    "Málaga",
    "Bilbao",
    "Murcia",
    "Alicante",
    "Córdoba",
    "Granada",
    "Valladolid",
    "Vitoria",
    "Palma de Mallorca",
    "Las Palmas",
)
STATUS_SHARES = {"completed": 65, "pending": 18, "cancelled": 10, "refunded": 7}
