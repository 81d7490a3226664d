"""Operators on time-ordered events, grouped by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the greatest `order_by` values for each key.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(*key, "_row.*").select(*df.columns)


def with_adjacent_value(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value: Column,
    output_col: str,
    later: bool = False,
) -> DataFrame:
    """Add `output_col` with the `value` from the key's previous row, or its next row if `later`.

    Equivalent to `lag` or `lead` ordered by `time_col`, but avoids sorting all events of a hot key
    in one task. The first window is partitioned by key and day. The second links days using only
    each day's first and last row. Timestamps must be unique within a key.
    """
    order_by = F.col(time_col).desc() if later else F.col(time_col).asc()
    day = F.col(time_col).cast("date")
    day_window = Window.partitionBy(*key, day).orderBy(order_by)
    intraday = df.withColumns(
        {
            output_col: F.lag(value).over(day_window),
            "_opens_day": F.lag(time_col).over(day_window).isNull(),
            "_closes_day": F.lead(time_col).over(day_window).isNull(),
        }
    )
    non_boundary_day = F.when(~(F.col("_opens_day") | F.col("_closes_day")), day)
    cross_day_lag = F.lag(value).over(
        Window.partitionBy(*key, non_boundary_day).orderBy(order_by)
    )
    adjacent_value = F.when(F.col("_opens_day"), cross_day_lag).otherwise(
        F.col(output_col)
    )
    return intraday.withColumn(output_col, adjacent_value).drop(
        "_opens_day", "_closes_day"
    )


def drop_consecutive_duplicates(
    df: DataFrame, key: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Keep each key's first row and every row whose `columns` differ from the previous row."""
    current = F.struct(*columns)
    with_previous = with_adjacent_value(df, key, time_col, current, "_before")
    return with_previous.filter(~current.eqNullSafe(F.col("_before"))).drop("_before")
