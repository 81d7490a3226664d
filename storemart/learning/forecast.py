"""Forecast daily orders per region as recent level x weekday factor x yearly seasonal factor.

Orders are aggregated by region and day once. All later steps use those counts.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.session import materialized

_LEVEL_DAYS = 28
# Exactly 52 weeks, so that weekdays align year over year.
_YEAR_DAYS = 364
# Order count at which the regional and global estimates get equal weight.
_SMOOTHING_ORDERS = 200


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count distinct orders per region and day."""
    valid_orders = orders.dropna(subset=["region", "order_date"])
    by_region_day = valid_orders.groupBy(
        "region", F.col("order_date").alias("report_date")
    )
    return by_region_day.agg(F.count_distinct("order_id").alias("orders"))


def forecast_orders(
    counts: DataFrame, start_date: date, end_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual orders per region for the `horizon_days` days after `end_date`.

    The forecast is fitted on the history from `start_date` to `end_date`. Small regions are noisy,
    so their level and weekday factors are shrunk toward the global estimates.
    """
    day = F.col("report_date")
    counts = materialized(
        counts.filter(
            day.between(F.lit(start_date), F.lit(end_date + timedelta(horizon_days)))
        )
    )
    history = counts.filter(day <= F.lit(end_date)).withColumn(
        "age", F.datediff(F.lit(end_date), day)
    )
    history_days = (end_date - start_date).days + 1

    weekday_columns = [f"weekday_{n}" for n in range(7)]
    region_totals = history.groupBy("region").agg(
        F.sum("orders").alias("ever"),
        _sum_orders_if(F.col("age") < _YEAR_DAYS).alias("last_year"),
        _sum_orders_if(F.col("age") < _LEVEL_DAYS).alias("recent"),
        *(
            _sum_orders_if(F.weekday(day) == n).alias(name)
            for n, name in enumerate(weekday_columns)
        ),
    )
    prior_orders = F.zeroifnull(
        F.try_divide(
            F.col("last_year") * _sum_over_regions("recent"),
            _sum_over_regions("last_year"),
        )
    )
    region_weight = prior_orders / (prior_orders + _SMOOTHING_ORDERS)
    level = (
        region_weight * F.col("recent") + (1 - region_weight) * prior_orders
    ) / min(_LEVEL_DAYS, history_days)
    weekday_factors = [
        (
            F.col(name)
            + _SMOOTHING_ORDERS * _sum_over_regions(name) / _sum_over_regions("ever")
        )
        * (7 / (F.col("ever") + _SMOOTHING_ORDERS))
        for name in weekday_columns
    ]
    fitted = region_totals.select(
        "region", level.alias("level"), F.array(*weekday_factors).alias("pattern")
    )

    forecast_dates = F.sequence(
        F.lit(end_date + timedelta(1)), F.lit(end_date + timedelta(horizon_days))
    )
    seasonal_factor = _estimate_seasonal_factor(history, history_days, horizon_days)
    forecast = F.col("level") * F.col("pattern")[F.weekday(day)] * seasonal_factor
    return (
        fitted.withColumn("report_date", F.explode(forecast_dates))
        .join(counts, ["region", "report_date"], "left")
        .select(
            "region",
            "report_date",
            F.zeroifnull("orders").alias("actual_orders"),
            forecast.alias("forecast_orders"),
        )
    )


def _estimate_seasonal_factor(
    history: DataFrame, history_days: int, horizon_days: int
) -> float:
    """Estimate the forecast weeks' order rate relative to the preceding weeks, from prior years."""
    years = (history_days - _LEVEL_DAYS) // _YEAR_DAYS
    rounded_horizon_days = -(-horizon_days // 7) * 7
    age = F.col("age")
    age_in_year = F.col("age") % _YEAR_DAYS
    prior_years = history.filter(
        age.between(_LEVEL_DAYS, years * _YEAR_DAYS + _LEVEL_DAYS - 1)
    )
    baseline_orders, horizon_orders = prior_years.agg(
        _sum_orders_if(age_in_year < _LEVEL_DAYS),
        _sum_orders_if(age_in_year >= _YEAR_DAYS - rounded_horizon_days),
    ).first()
    return (horizon_orders * _LEVEL_DAYS / rounded_horizon_days + _SMOOTHING_ORDERS) / (
        baseline_orders + _SMOOTHING_ORDERS
    )


def _sum_orders_if(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("orders"))))


def _sum_over_regions(column: str) -> Column:
    """Sum `column` over all regions. The unpartitioned window holds only one row per region."""
    return F.sum(column).over(Window.partitionBy())
