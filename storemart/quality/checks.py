"""Data check types. A check selects failing rows and passes if there are none.

To add a custom rule, use `RowCheck` for a row-level condition, `ValueCheck` for a condition on
a column's distinct values, or `QueryCheck` for anything else.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.operators.joins import union_all, find_orphan_keys

type Tables = Mapping[str, DataFrame]


@dataclass(frozen=True, eq=False)
class Check:
    """A named rule for one column. Only a failure of severity `error` fails the run."""

    table: str
    column: str
    name: str
    _: KW_ONLY
    severity: str = "error"

    @property
    def id(self) -> str:
        """The identifier under which results and failing rows are stored."""
        return f"{self.name}_{self.table}_{self.column}"


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """Counts one failure per row where `violated` is true."""

    violated: Column


@dataclass(frozen=True, eq=False)
class ValueCheck(Check):
    """Counts one failure per distinct column value where `violated` is true."""

    violated: Column


@dataclass(frozen=True, eq=False)
class QueryCheck(Check):
    """Counts one failure per row returned by `offenders`, or sums the `weight` column if set."""

    offenders: Callable[[Tables], DataFrame]
    weight: str | None = None


def not_null(table: str, column: str) -> Check:
    """Build a check that counts rows where `column` is null."""
    return RowCheck(table, column, "not_null", F.col(column).isNull())


def no_future_dates(table: str, column: str, as_of: date) -> Check:
    """Build a check that counts rows dated after `as_of`."""
    return RowCheck(table, column, "no_future_dates", F.col(column) > F.lit(as_of))


def between(
    table: str, column: str, low: float | None = None, high: float | None = None
) -> Check:
    """Build a check that counts rows outside the inclusive bounds. Either bound may be omitted."""
    out_of_range = (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high))
    return RowCheck(table, column, "between", out_of_range)


def unique(table: str, column: str) -> Check:
    """Build a check that counts non-null values occurring more than once."""

    def find_duplicates(tables: Tables) -> DataFrame:
        return value_counts(tables[table], column).filter(F.col("row_count") > 1)

    return QueryCheck(table, column, "unique", find_duplicates)


def accepted_values(table: str, column: str, values: Sequence[str | int]) -> Check:
    """Build a check that counts distinct non-null values not in `values`."""
    return ValueCheck(table, column, "accepted_values", ~F.col(column).isin(*values))


def relationships(table: str, column: str, parent: str) -> Check:
    """Build a check that counts rows whose non-null key is not in the same column of `parent`."""

    def find_orphans(tables: Tables) -> DataFrame:
        orphan_keys = find_orphan_keys(tables[table], tables[parent], column)
        return orphan_keys.filter(F.col(column).isNotNull())

    return QueryCheck(table, column, "relationships", find_orphans, weight="row_count")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the `row_count` for each non-null value in `column`."""
    non_null_rows = df.filter(F.col(column).isNotNull())
    return non_null_rows.groupBy(column).agg(F.count("*").alias("row_count"))


def find_failing_rows(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return the failing rows for one table's checks, each with a `check_id` and `failures` count.

    All row checks share one scan and all value checks another. Their filters are pushed down to
    use Parquet statistics.
    """
    failure_dfs = []
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        failure_dfs.append(
            _find_row_violations(row_checks, tables[row_checks[0].table])
        )
    if value_checks := [check for check in checks if isinstance(check, ValueCheck)]:
        failure_dfs.append(
            _find_failing_values(value_checks, tables[value_checks[0].table])
        )
    failure_dfs += [
        check.offenders(tables).select(
            F.lit(check.id).alias("check_id"), _failures(check.weight), "*"
        )
        for check in checks
        if isinstance(check, QueryCheck)
    ]
    return union_all(failure_dfs)


def _find_row_violations(
    checks: Sequence[RowCheck | ValueCheck], df: DataFrame
) -> DataFrame:
    """Return each row once per check it violates, tagged with that `check_id`."""
    violated_ids = F.array(*(F.when(check.violated, check.id) for check in checks))
    return (
        df.filter(reduce(or_, (check.violated for check in checks)))
        .select(F.explode(violated_ids).alias("check_id"), _failures(None), "*")
        .filter(F.col("check_id").isNotNull())
    )


def _find_failing_values(checks: Sequence[ValueCheck], df: DataFrame) -> DataFrame:
    """Return each check's distinct failing values in their original column, with a `row_count`."""
    value_columns = []
    for column in dict.fromkeys(check.column for check in checks):
        check_ids = [check.id for check in checks if check.column == column]
        value_columns.append(
            F.when(F.col("check_id").isin(check_ids), F.col(column)).alias(column)
        )
    grouped = _find_row_violations(checks, df).groupBy(
        "check_id", "failures", *value_columns
    )
    return grouped.agg(F.count("*").alias("row_count"))


def _failures(weight: str | None) -> Column:
    return (
        (F.lit(1) if weight is None else F.col(weight)).cast("bigint").alias("failures")
    )
