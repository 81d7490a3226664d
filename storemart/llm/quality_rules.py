"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

No fixed cutoff suits every group: German words are longer than English ones, and forums contain
more symbols than books. Each signal's distribution is sketched per language and source, and outlier
thresholds derived from its interquartile range (IQR) are joined back to the documents.

The sketch counts values in buckets of equal relative width (Masson et al., "DDSketch", 2019). It is
a small table, merges by adding counts, and does not depend on the order or partitioning of rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.llm.corpus import (
    WORD_PATTERN,
    bind,
    doc_id,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from storemart.operators.joins import lookup_join, union_all
from storemart.session import materialized

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_SMALLEST_VALUE = 1e-9


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, flagged as an outlier when too high or, if `two_sided`, too low.

    Most documents have no symbols or duplicate lines, so the IQR can be zero. `min_spread` sets a
    lower bound on it.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The signal's ratio, computed from the count columns added by `measure`."""
        return F.try_divide(F.col(self.count), F.col(self.per))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def assess_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Evaluate each document against the base rules and thresholds computed from `docs`.

    Columns: `doc_id`, `lang`, `source`, the `COUNT_COLUMNS`, `base_failed`, `outliers` and `kept`.

    Each text is read once, in full. Null or empty text has no words and fails the base rules. A
    null language or source forms its own group. Rows are counted and evaluated individually, so
    duplicates get the same result. Thresholds are inclusive. Empty input yields no rows. Other
    columns are ignored.
    """
    group_columns = [F.col(name).cast("string") for name in ("lang", "source")]
    metrics = materialized(
        measure(docs.select(doc_id(), *group_columns, "text")).drop("text")
    )
    return apply_quality_rules(
        metrics,
        compute_thresholds(build_sketches(metrics), iqr_multiplier, min_documents),
    )


def filter_by_quality(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, that pass the base rules and `thresholds`.

    `thresholds` is the output of `compute_thresholds`.
    """
    wrapped = wrap_rows(
        docs, text=F.col("text"), lang=F.col("lang"), source=F.col("source")
    )
    return unwrap_rows(apply_quality_rules(measure(wrapped), thresholds).filter("kept"))


def measure(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS` for each text, replacing existing columns of the same name.

    `n_lines` counts lines containing a word, and `n_dup_lines` those that duplicate an earlier one.
    `n_repeat_words` counts the words covered by word trigrams that occur more than once.
    """
    text = sanitized_text()
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _words_in_repeated_windows(words),
            F.size(lines),
        )
        return F.struct(
            *(
                v.cast("long").alias(n)
                for n, v in zip(COUNT_COLUMNS, values, strict=True)
            )
        )

    counts = bind(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: bind(
            lines_with_words, lambda lines: compute_counts(words, lines)
        ),
    )
    # Unlike a projection, a generator prevents downstream filters from recomputing the counts.
    return docs.drop(*COUNT_COLUMNS).select("*", F.inline(F.array(counts)))


def build_sketches(metrics: DataFrame) -> DataFrame:
    """Count the `documents` passing the base rules per `lang`, `source`, `signal` and `bucket`."""
    buckets = []
    for signal in SIGNALS:
        log_value = F.log(F.greatest(signal.value, F.lit(_SMALLEST_VALUE))) / math.log(
            _BUCKET_GROWTH_FACTOR
        )
        buckets += [F.lit(signal.name), F.ceil(log_value)]
    bucketed = metrics.filter(~_fails_base_rules()).select(
        "lang", "source", F.explode(F.create_map(*buckets)).alias("signal", "bucket")
    )
    return bucketed.groupBy(bucketed.columns).agg(F.count("*").alias("documents"))


def merge_sketches(
    *sketches: DataFrame, by: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Merge sketches from several parts of a corpus, or roll them up to coarser groups."""
    grouped = union_all(sketches).groupBy(*by, "signal", "bucket")
    return grouped.agg(F.sum("documents").alias("documents"))


def estimate_quartiles(
    sketches: DataFrame, by: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Count `documents` and estimate `q1` and `q3` within `RELATIVE_ERROR` per group and signal."""
    window = Window.partitionBy(*by, "signal")
    cumulative_share = F.sum("documents").over(window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(window)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    return (
        sketches.withColumn("share", cumulative_share)
        .groupBy(*by, "signal")
        .agg(
            F.sum("documents").alias("documents"),
            F.min(F.when(F.col("share") >= 0.25, bucket_value)).alias("q1"),
            F.min(F.when(F.col("share") >= 0.75, bucket_value)).alias("q3"),
        )
    )


def compute_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Compute `limits`, the lower and upper bound of each signal, per `lang` and `source`.

    The bounds lie `iqr_multiplier` times the IQR outside the quartiles. A source with fewer than
    `min_documents` in a language falls back to that language's merged sketch.
    """
    sketches = materialized(sketches)
    by_source = estimate_quartiles(sketches).alias("own")
    by_language = estimate_quartiles(
        merge_sketches(sketches, by=["lang"]), ["lang"]
    ).alias("language")
    joined = by_source.join(
        by_language,
        F.expr("own.lang <=> language.lang AND own.signal = language.signal"),
    )
    has_enough_docs = F.col("own.documents") >= min_documents
    q1, q3 = (
        F.when(has_enough_docs, F.col(f"own.{q}")).otherwise(F.col(f"language.{q}"))
        for q in ("q1", "q3")
    )

    def compute_bounds(signal: Signal) -> Column:
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.min_spread))
        low = q1 - margin if signal.two_sided else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (q3 + margin).alias("high"))
        return F.max(F.when(F.col("own.signal") == signal.name, bounds)).alias(
            signal.name
        )

    # Materialize the result so Spark knows its size and broadcasts it without shuffling the texts.
    grouped = joined.groupBy("own.lang", "own.source")
    return materialized(
        grouped.agg(F.struct(*map(compute_bounds, SIGNALS)).alias("limits"))
    )


def apply_quality_rules(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `base_failed`, `outliers` (comma-separated out-of-bounds signals) and `kept`.

    Outlier checks are skipped for rows that fail the base rules and for groups without thresholds.
    """
    join_key = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    signal_values = {
        signal.name: F.when(~_fails_base_rules(), signal.value) for signal in SIGNALS
    }
    wrapped = wrap_rows(
        metrics, group=join_key, base_failed=_fails_base_rules(), **signal_values
    )
    joined = lookup_join(
        wrapped, thresholds.select(join_key.alias("group"), "limits"), "group"
    )
    outlier_names = (
        F.when(
            F.expr(f"{name} NOT BETWEEN limits.{name}.low AND limits.{name}.high"), name
        )
        for name in signal_values
    )
    flagged = joined.withColumn("outliers", F.concat_ws(",", *outlier_names))
    flagged = flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("outliers") == "")
    )
    return unwrap_rows(flagged, "base_failed", "outliers", "kept")


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, which takes O(n log n) time and needs no shuffle.
    """

    def build_trigram(pos: Column) -> Column:
        phrase = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(phrase.alias("phrase"), pos.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(trigrams) - 1),
            lambda i: trigrams[i]["phrase"] == trigrams[i - 1]["phrase"],
        )
        pairs = F.transform(
            duplicate_indices,
            lambda i: F.array(trigrams[i - 1]["at"], trigrams[i]["at"]),
        )
        starts = F.flatten(pairs)
        positions = F.flatten(
            F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
        )
        return F.size(F.array_distinct(positions))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(
        F.size(words) > 3, bind(sorted_trigrams, count_covered_words)
    ).otherwise(0)
