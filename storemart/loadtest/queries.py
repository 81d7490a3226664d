"""Load-test dataset generation, scaled from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemart.functions.money import percent
from storemart.ingest.seeds import write_seeds
from storemart.loadtest.generator import Shop, generate
from storemart.models.staging import stg_products
from storemart.operators.joins import union_all
from storemart.schemas import RAW_SCHEMAS
from storemart.session import new_scratch_dir
from storemart.sources.csv_files import CSV_OPTIONS
from storemart.sources.tables import read_table


def load_test_dataset(
    spark: SparkSession,
    data_dir: str,
    scale: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write four synthetic CSV datasets, `scale` times the size of the source data.

    Returns the distributions of countries, statuses, price tiers and basket sizes in the files.
    """
    num_customers, num_products, num_orders = (
        max(int(read_table(spark, data_dir, name).count() * scale), 1)
        for name in ("raw_customers", "raw_products", "raw_orders")
    )
    target_dir = output_dir or new_scratch_dir(spark)
    write_seeds(
        generate(spark, Shop(num_customers, num_products, num_orders)), target_dir
    )

    tables = {
        name: spark.read.options(**CSV_OPTIONS).csv(f"{target_dir}/{name}", schema)
        for name, schema in RAW_SCHEMAS.items()
    }
    baskets = (
        tables["raw_order_items"]
        .groupBy("order_id")
        .agg(F.count("*").alias("basket_size"))
    )
    columns_to_profile = [
        ("raw_customers", "country", tables["raw_customers"]),
        ("raw_orders", "status", tables["raw_orders"]),
        ("raw_products", "price_tier", stg_products(tables["raw_products"])),
        ("raw_order_items", "basket_size", baskets),
    ]
    values = union_all(
        df.select(
            F.lit(dataset).alias("dataset"),
            F.lit(attribute).alias("attribute"),
            F.col(attribute).cast("string").alias("value"),
        )
        for dataset, attribute, df in columns_to_profile
    )
    counts = values.groupBy(values.columns).agg(F.count("*").alias("occurrences"))
    total = F.sum("occurrences").over(Window.partitionBy("attribute"))
    return counts.withColumn("share_pct", percent(F.col("occurrences"), total))
