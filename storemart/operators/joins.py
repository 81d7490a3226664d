"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ANY_PARTITION_COUNT = 2**31 - 1

# Bucket resolution for detecting gaps between ids. Skipping a narrow gap would save no I/O.
_CELLS = 4096
_MIN_GAP = 100
_MAX_RANGES = 32


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A lookup aggregated on
    the join key is already partitioned by it, so the hot key would stay in one task. A no-op
    `coalesce` discards the known output partitioning, at the cost of reshuffling the aggregated
    rows. A small lookup is still broadcast.
    """
    joined = df.join(lookup.coalesce(_ANY_PARTITION_COUNT), on, how)
    return joined.coalesce(_ANY_PARTITION_COUNT)


@dataclass(frozen=True)
class IdRanges:
    """A small set of inclusive ranges over an id column, plus whether the ids include null."""

    column: str
    ranges: Sequence[tuple[int, int]]
    has_null: bool

    @classmethod
    def of(cls, keys: DataFrame) -> "IdRanges":
        """Build ranges covering every id in the first column of `keys`, split at the widest gaps.

        Ids increase over time, so an incremental batch is one range of new ids plus a few older
        ones. Filtering on these ranges prunes most files and row groups of a large table.
        """
        name = keys.columns[0]
        key = F.col(name)
        low, high, has_null = keys.agg(
            F.min(key), F.max(key), F.bool_or(key.isNull())
        ).first()
        if low is None:
            return cls(name, [], bool(has_null))
        bucket = F.call_function("div", key, F.lit((high - low) // _CELLS + 1))
        stats = (
            keys.filter(key.isNotNull())
            .groupBy(bucket)
            .agg(F.min(key), F.max(key))
            .collect()
        )
        bounds = sorted((min_id, max_id) for _, min_id, max_id in stats)
        gaps = [
            (end, start)
            for (_, end), (start, _) in pairwise(bounds)
            if start - end > _MIN_GAP
        ]
        widest_gaps = nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        return cls(
            name, list(batched([low, *chain(*sorted(widest_gaps)), high], 2)), has_null
        )

    def condition(self) -> Column:
        """Return a predicate for these ranges that can be pushed down to Parquet scans."""
        key = F.col(self.column)
        predicates = [key.between(low, high) for low, high in self.ranges]
        return reduce(or_, predicates, key.isNull() if self.has_null else F.lit(False))

    def overlap(self, low: int | None, high: int | None, has_null: bool) -> bool:
        """Return whether [`low`, `high`] overlaps any range, or both sides include null."""
        overlaps = low is not None and any(
            start <= high and low <= end for start, end in self.ranges
        )
        return overlaps or (has_null and self.has_null)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a null-safe match in `keys`, using all its columns as the join key."""
    return _filter_by_keys(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in `keys`, using null-safe equality."""
    return _filter_by_keys(df, keys, "left_anti")


def fetch_by_keys(
    df: DataFrame, keys: DataFrame, id_ranges: IdRanges | None = None
) -> DataFrame:
    """Apply `semi_join` to a large stored table, scanning only the ranges of a small set of ids.

    Pass `id_ranges` to reuse precomputed ranges.
    """
    return semi_join(df.filter((id_ranges or IdRanges.of(keys)).condition()), keys)


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return `key` values present in `child` but missing from `parent`, with their `row_count`.

    Null is treated as a regular value. Aggregating the union instead of using an anti join lets
    Spark partially aggregate hot keys on either side before the shuffle.
    """
    combined = child.select(key, F.lit(False).alias("in_parent")).unionByName(
        parent.select(key, F.lit(True).alias("in_parent"))
    )
    key_counts = combined.groupBy(key).agg(
        F.count("*").alias("row_count"), F.bool_or("in_parent").alias("in_parent")
    )
    return key_counts.filter(~F.col("in_parent")).drop("in_parent")


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    combined = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(-1))
    )
    count_diffs = combined.groupBy(left.columns).agg(F.sum("_side").alias("_balance"))
    return count_diffs.filter("_balance <> 0").drop("_balance")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_cols = keys.columns
    aliased_keys = keys.toDF(*(f"_key_{name}" for name in key_cols))
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _key_{name}" for name in key_cols)
    )
    return lookup_join(df, aliased_keys, join_condition, how)
