"""Strict date parsing and timestamp arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept surrounding whitespace, missing components and trailing text.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_UNPADDED_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def parse_date(text: Column, padded: bool = True) -> Column:
    """Parse a `yyyy-MM-dd` date (`yyyy-M-d` if `padded` is false), returning null if invalid."""
    return F.when(
        text.rlike(_DATE_PATTERN if padded else _UNPADDED_DATE_PATTERN),
        text.try_cast("date"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` timestamp, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss`."""
    return F.translate(F.substring_index(moment.cast("string"), ".", 1), " ", "T")


def moment_literal(moment: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def month_label(date_col: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def epoch_seconds(moment: Column) -> Column:
    """Convert a `timestamp_ntz` to whole seconds since 1970-01-01 00:00."""
    return seconds_between(moment_literal(datetime(1970, 1, 1)), moment)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, both `timestamp_ntz`."""
    return (end - start).cast("bigint")


def window_start(moment: Column, minutes: int) -> Column:
    """Floor a `timestamp_ntz` to the start of its tumbling window. `minutes` must divide 60."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    minute_of_day = (
        F.floor(seconds_between(midnight, moment) / (60 * minutes)) * minutes
    )
    return midnight + F.make_dt_interval(mins=minute_of_day.cast("int"))
