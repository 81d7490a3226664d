"""Mix sources by a curriculum whose weights change over training, using only built-in functions.

A source's schedule is a piecewise linear weight function, with knots evenly spaced from the start
of training to the end. Its integral determines the source's total contribution, and its running
integral gives the cumulative demand over time. Each source is read in the same seeded order every
epoch. Inverting the cumulative demand gives the time at which a document is scheduled, and the
cumulative demand of all sources at that time is its position in the training stream.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storemart.llm.corpus import bind, doc_id, unwrap_rows, word_count, wrap_rows

# Each source's read order is split into 2**_SLICE_BITS ranges that are summed separately, to spread
# a large source over many tasks. This value does not affect the result.
_SLICE_BITS = 10


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules and the total size of the mix.

    `schedules` maps source names to schedules; unlisted sources are excluded. A plain sequence is
    assigned round-robin to the sources in code point order, nulls last. The mix is `volume` times
    the size of the corpus. No source is read more than `max_epochs` times; any shortfall is
    redistributed to the other sources in proportion to their weights.
    """

    schedules: Mapping[str | None, Sequence[float]] | Sequence[Sequence[float]]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if len({len(weights) for weights in self._all_weights}) != 1 or self.phases < 1:
            raise ValueError("schedules need the same number of weights, two or more")
        if (
            min(map(min, self._all_weights)) < 0
            or self.volume < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and volume cannot be negative, nor max_epochs below 1"
            )

    @property
    def phases(self) -> int:
        """The number of linear segments in each schedule."""
        return len(self._all_weights[0]) - 1

    def schedule_of_source(self) -> Column:
        """Return each row's schedule, for a DataFrame with one row per `source`."""
        weight_table = [
            [float(weight) for weight in weights] for weights in self._all_weights
        ]
        if isinstance(self.schedules, Mapping):
            matches = (F.col("source").eqNullSafe(name) for name in self.schedules)
            return F.lit([[0.0] * len(weight_table[0]), *weight_table])[
                F.array_position(F.array(*matches), True)
            ]
        source_index = (
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        )
        return F.lit(weight_table)[source_index % len(weight_table)]

    @property
    def _all_weights(self) -> list[Sequence[float]]:
        is_mapping = isinstance(self.schedules, Mapping)
        return list(self.schedules.values() if is_mapping else self.schedules)


def mix(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Build the training stream: one row per sampled document and epoch, range-sorted by position.

    Adds `epoch` (0-based) and `position`, replacing any columns with those names. Ties in position
    are broken by source, id and epoch. See `assign_positions` for details.
    """
    wrapped = wrap_rows(
        docs, doc_id=doc_id(), source=F.col("source"), size=_document_size(size)
    )
    positioned = assign_positions(wrapped, curriculum, F.col("size"))
    exploded = positioned.select(
        "row", F.posexplode("positions").alias("epoch", "position")
    )
    ordered = exploded.orderBy("position", "row.source", "row.doc_id", "epoch")
    return unwrap_rows(ordered, "epoch", "position")


def assign_positions(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Add each document's `size` and `positions`, and its source's `source_size` and `target`.

    `size` defaults to the word count of the full text. `positions` holds the stream offset of the
    document's midpoint for each time it is sampled. Documents are never split, so a source misses
    its target by at most half a document. Documents of zero or null size, such as null and empty
    texts, are never sampled. A null source is treated like any other, each duplicate or null-id row
    is a separate document, and empty input yields no rows. The added columns replace any of the
    same name. The result does not depend on partitioning.
    """
    wrapped = wrap_rows(
        docs,
        source=F.col("source").cast("string"),
        size=_document_size(size),
        doc_id=doc_id(),
    )
    wrapped = wrapped.withColumn(
        "draw", F.xxhash64(F.lit(curriculum.seed), "doc_id", "size")
    )
    slice_key = F.struct(
        "source", F.shiftright("draw", 64 - _SLICE_BITS).alias("slice")
    )
    wrapped = wrapped.select("row", "size", "draw", slice_key.alias("cell"))

    slice_sizes = wrapped.groupBy("cell").agg(F.sum("size").alias("size"))
    slice_sizes = slice_sizes.withColumn("key", F.struct("cell.source"))
    preceding_slices = _preceding(Window.partitionBy("key").orderBy("cell.slice"))
    sources = slice_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    offsets = slice_sizes.select(
        "cell", "key", F.sum("size").over(preceding_slices).alias("offset")
    )
    offsets = offsets.join(
        _compute_demand(sources.select("*", "key.source"), curriculum), "key"
    )

    preceding_rows = _preceding(Window.partitionBy("cell").orderBy("draw"))
    start_offset = F.zeroifnull("offset") + F.zeroifnull(
        F.sum("size").over(preceding_rows)
    )
    midpoint = start_offset + F.col("size") / 2
    positioned = wrapped.join(offsets, "cell").withColumn("middle", midpoint)
    epochs = F.sequence(F.lit(0), F.lit(curriculum.max_epochs - 1))
    read_offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    sampled_offsets = F.filter(
        read_offsets, lambda amount: (amount < F.col("target")) & (F.col("size") > 0)
    )
    positioned = positioned.withColumn(
        "positions", F.transform(sampled_offsets, _stream_position)
    )
    return unwrap_rows(positioned, "size", "source_size", "target", "positions")


def _compute_demand(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's `target`, and the per-source and total demand at each schedule knot.

    `rate` is the demand per phase at each knot and `due` is the cumulative demand. The
    unpartitioned windows hold only one row per source.
    """
    knots = range(curriculum.phases + 1)
    by_source = Window.orderBy("source")
    all_sources = by_source.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def integrate(column: str) -> Column:
        areas = ((F.col(column)[k] + F.col(column)[k + 1]) / 2 for k in knots[:-1])
        return F.array(*accumulate(areas, initial=F.lit(0.0)))

    weight = F.col("weight")
    capacity = F.col("source_size") * curriculum.max_epochs
    scheduled = (
        sources.withColumn("schedule", curriculum.schedule_of_source())
        .withColumn("weight", integrate("schedule")[curriculum.phases])
        .withColumn(
            "budget", F.sum("source_size").over(all_sources) * curriculum.volume
        )
    )
    # Water-filling: sources are exhausted in order of capacity / weight. For each exhausted prefix,
    # the others share the remaining budget; the largest share per unit weight is the actual one.
    by_exhaustion = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    remaining_budget = F.col("budget") - F.zeroifnull(
        F.sum(capacity).over(_preceding(by_exhaustion))
    )
    remaining_weight = F.sum(weight).over(all_sources) - F.zeroifnull(
        F.sum(weight).over(_preceding(by_exhaustion))
    )
    scale = F.zeroifnull(F.try_divide(F.col("target"), weight))
    return (
        scheduled.withColumn(
            "share",
            F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight)),
        )
        .withColumn(
            "target",
            F.least(capacity, F.zeroifnull(F.max("share").over(all_sources)) * weight),
        )
        .withColumn("rate", F.transform("schedule", lambda value: value * scale))
        .withColumn(
            "all_rate",
            F.array(*(F.sum(F.col("rate")[k]).over(all_sources) for k in knots)),
        )
        .withColumns({"due": integrate("rate"), "all_due": integrate("all_rate")})
        .select("key", "source_size", "target", "rate", "due", "all_rate", "all_due")
    )


def _stream_position(amount: Column) -> Column:
    """Return the total cumulative demand at the time the row's source reaches demand `amount`."""

    def interpolate(phase: Column) -> Column:
        rate = F.col("rate")[phase]
        total_rate = F.col("all_rate")[phase]
        slope = F.col("rate")[phase + 1] - rate
        total_slope = F.col("all_rate")[phase + 1] - total_rate
        remaining = amount - F.col("due")[phase]
        # Solve rate * x + slope * x**2 / 2 = remaining, in a form that also handles a zero slope.
        sqrt_discriminant = F.sqrt(
            F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0))
        )
        elapsed = F.zeroifnull(F.try_divide(2 * remaining, rate + sqrt_discriminant))
        return F.col("all_due")[phase] + elapsed * (
            total_rate + total_slope * elapsed / 2
        )

    knots_reached = F.size(F.filter("due", lambda demand: demand <= amount))
    return bind(F.least(knots_reached, F.size("due") - 1) - 1, interpolate)


def _document_size(size: Column | None) -> Column:
    return word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
