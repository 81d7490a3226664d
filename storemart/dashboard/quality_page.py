"""Metrics for the dashboard's data quality page."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.money import percent
from storemart.operators.joins import union_all
from storemart.quality import profiling, results
from storemart.quality.checks import Tables


@dataclass(frozen=True)
class QualityPage:
    """Metrics and failed checks. `figures` has `panel`, `subject`, `measure` and `value`."""

    figures: DataFrame
    failed_checks: DataFrame


def build_quality_page(raw_tables: Tables, check_runs: DataFrame) -> QualityPage:
    """Compute raw table volumes, null rates and orphan counts, plus the latest check results."""
    table = F.col("table_name")
    row_count = F.col("row_count")
    null_count = row_count - F.col("filled_count")
    # Table volumes repeat for every column, so deduplicate them.
    profile_metrics = _unpivot_metrics(
        profiling.column_counts(raw_tables),
        _metric_struct("volume", table, "rows", row_count),
        _metric_struct("volume", table, "columns", F.col("column_count")),
        _metric_struct(
            "null_rate",
            table,
            F.col("column_name"),
            F.when(null_count > 0, percent(null_count, row_count)),
        ),
    ).distinct()
    orphan_metrics = _unpivot_metrics(
        profiling.orphan_counts(raw_tables),
        _metric_struct("orphans", F.col("check_name"), "rows", F.col("orphaned")),
    )
    latest_run = results.get_latest_run(check_runs)
    test_metrics = _unpivot_metrics(
        results.summarise_runs(latest_run).filter(F.col("total") > 0),
        *(
            _metric_struct("tests", "latest", name, F.col(name))
            for name in ("total", "passed", "failed")
        ),
    )
    return QualityPage(
        union_all([profile_metrics, orphan_metrics, test_metrics]),
        results.failed_checks(latest_run),
    )


def _metric_struct(
    panel: str, subject: str | Column, measure: str | Column, value: Column
) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        F.lit(subject).alias("subject"),
        F.lit(measure).alias("measure"),
        value.cast("double").alias("value"),
    )


def _unpivot_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
    return df.select(F.inline(F.array(*metrics))).filter(F.col("value").isNotNull())
