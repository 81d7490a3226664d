"""Historical reports built from the customer extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.money import EURO_TYPE
from storemart.history.snapshots import (
    TRACKED_COLUMNS,
    clean_extracts,
    get_extract_times,
)
from storemart.operators.versions import latest_run_time, run_number


def compute_revenue_by_historical_country(
    orders: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Sum completed order revenue by year and by the customer's country as of the order date.

    Resolving the effective extract for each order turns a range join into an equi-join.
    Orders are pre-aggregated per customer, so high-volume accounts add few rows to the join.
    `in_history` is false when the customer is missing from the effective extract.
    """
    extract_time = latest_run_time(
        F.col("order_date").cast("timestamp_ntz"), get_extract_times(extracts)
    )
    customer_revenue = (
        orders.filter(F.col("is_completed") & F.col("order_date").isNotNull())
        .groupBy("order_year", "customer_id", extract_time.alias("extracted_at"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    countries = clean_extracts(
        extracts.select("customer_id", "extracted_at", "country")
    )
    country_lookup = countries.withColumn("held", F.lit(True))
    return (
        customer_revenue.join(country_lookup, ["customer_id", "extracted_at"], "left")
        .groupBy("order_year", F.col("held").isNotNull().alias("in_history"), "country")
        .agg(
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("revenue").cast(EURO_TYPE).alias("revenue"),
        )
    )


def summarize_extract_changes(extracts: DataFrame) -> DataFrame:
    """Count customers added, re-added, deleted and updated between consecutive extracts.

    `silent_changes` counts the updates that a history versioned by signup date would miss.
    """
    value_cols = [*TRACKED_COLUMNS, "signup_date"]
    run = run_number(F.col("extracted_at"), get_extract_times(extracts))
    records = clean_extracts(
        extracts.select("customer_id", "extracted_at", *value_cols)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("run")
    with_previous = records.withColumn("run", run).withColumn(
        "before", F.lag(F.struct("run", *value_cols)).over(customer_window)
    )

    previous = F.col("before")
    is_retained = previous["run"] == F.col("run") - 1
    name_changed, email_changed, country_changed = (
        is_retained & ~F.col(c).eqNullSafe(previous[c]) for c in TRACKED_COLUMNS
    )
    signup_advanced = F.coalesce(
        F.col("signup_date") > previous["signup_date"], F.lit(False)
    )
    counts = with_previous.groupBy("extracted_at").agg(
        F.count("*").alias("customers"),
        F.count_if(previous.isNull()).alias("added"),
        F.count_if(~is_retained).alias("returned"),
        F.count_if(is_retained).alias("stayed"),
        F.count_if(name_changed).alias("name_changed"),
        F.count_if(email_changed).alias("email_changed"),
        F.count_if(country_changed).alias("country_changed"),
        F.count_if(
            (name_changed | email_changed | country_changed) & ~signup_advanced
        ).alias("silent_changes"),
    )
    # The unpartitioned window is safe because there is only one row per extract.
    previous_count = F.lag("customers", default=0).over(Window.orderBy("extracted_at"))
    removed = (previous_count - F.col("stayed")).alias("removed")
    return counts.select(
        *(removed if column == "stayed" else column for column in counts.columns)
    )
