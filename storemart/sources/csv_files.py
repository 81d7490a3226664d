"""Read and write the shop's CSV dialect: UTF-8, a header, commas, and quotes escaped by doubling.

CSV input has one row per record: `line_id`, `dataset`, `file_name`, `line_no` and `csv_text`.
Spark's CSV reader is unsuitable: it cannot report the line number of a malformed record, accepts
numbers and dates that the schema does not, and reads each multiline file in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from storemart.functions.dates import parse_date
from storemart.operators.joins import lookup_join
from storemart.schemas import DATE, RAW_SCHEMAS, TEXT
from storemart.session import materialized

# These options let any string round-trip unchanged. Spark cannot split multiline files,
# so the number of records per file is capped.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxRecordsPerFile": "1000000",
}

LOADED = "loaded"

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'("{_QUOTED_TEXT}"|[^,]*+),'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'

_TABLE = f"({'|'.join(RAW_SCHEMAS)})"
_TABLE_FILE_PATTERN = rf"/{_TABLE}(?:[_-]\d[\dT_-]*)?\.\w+$"
_TABLE_FOLDER_PATTERN = rf"[/=]{_TABLE}/(?:[^/=]+=[^/]*/)*[^/]+$"
_RECORD_COLUMNS = ("line_id", "dataset", "file_name", "line_no", "csv_text")


def read_csv_lines(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> DataFrame:
    """Recursively read CSV records from `folder`, each with its starting line number.

    `dataset` is the raw table matching the file name (with an optional number or date suffix),
    falling back to the directory name. It is null if neither matches.

    A newline inside quotes is part of the record. Large files are still read in parallel blocks,
    and only lines that can open or close a multiline record are sorted. Lines after an unclosed
    quote remain separate records.
    """
    lines = _with_line_numbers(materialized(_scan_lines(spark, folder, pattern)))
    transitions = lines.filter(
        F.col("has_breaks") & (F.col("if_outside") >= F.col("if_inside"))
    )
    multiline_index = materialized(_find_multiline_records(transitions))
    join_keys = ["file", "line_no"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "csv_text")))[
        "csv_text"
    ]
    multiline_df = (
        lines.join(multiline_index, join_keys)
        .groupBy("dataset", "file_name", "record")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("csv_text"),
        )
    )
    single_line_df = lines.join(multiline_index, join_keys, "left_anti")
    records = single_line_df.select(*_RECORD_COLUMNS).union(
        multiline_df.select(*_RECORD_COLUMNS)
    )
    text = F.col("csv_text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records.withColumn("csv_text", stripped_text)


def parse_csv_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse the CSV records of one raw table into typed columns and an `outcome`.

    The outcome is `field_count` for too few or too many fields, `bad_value` for an invalid number
    or date or a quoted field that does not end with a closing quote, and otherwise `loaded`.
    Empty fields become null. A malformed record never prevents the others from being parsed.
    """
    schema = RAW_SCHEMAS[dataset]
    text = F.col("csv_text")
    raw_fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD), 1)
    # Unquoting column by column would generate a method too long for the JVM to compile.
    unquoted_fields = F.transform(raw_fields, _unquote_field)
    fields = F.when(text.contains('"'), unquoted_fields).otherwise(F.split(text, ","))
    is_record = (F.col("dataset") == dataset) & (F.col("line_no") != 1) & (text != "")
    # Use a generator so the record is split only once, however many expressions use its fields.
    records = lines.filter(is_record).withColumn("_fields", F.explode(F.array(fields)))

    values, invalid_flags = [], []
    for index, column in enumerate(schema):
        field = F.get("_fields", index)
        is_non_empty = ~field.eqNullSafe("")
        values.append(
            F.when(is_non_empty, _cast_field(field, column.dataType)).alias(column.name)
        )
        invalid_flags.append(is_non_empty & F.col(column.name).isNull())
    outcome = (
        F.when(F.size("_fields") != len(schema), "field_count")
        .when(F.greatest(*invalid_flags), "bad_value")
        .otherwise(LOADED)
    )
    # Likewise, use a generator so that filtering on the outcome does not repeat the casts.
    typed = records.select("*", F.inline(F.array(F.struct(*values))))
    return typed.withColumn("outcome", outcome).drop("_fields")


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write `rows` as CSV files with a header to `folder`, which must not already exist."""
    rows.write.options(**CSV_OPTIONS).csv(folder)


def _scan_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read all lines and flag whether each ends inside quotes, for both initial quote states."""
    text = F.col("value")
    has_quote = text.contains('"')
    with_open_quote = F.concat(F.lit('"'), text)
    lines = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        text.alias("csv_text"),
        (has_quote & text.rlike(_ENDS_IN_QUOTES)).cast("int").alias("if_outside"),
        (~has_quote | with_open_quote.rlike(_ENDS_IN_QUOTES))
        .cast("int")
        .alias("if_inside"),
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_no`, `dataset`, a numeric `file` ID and `has_breaks` (file has quoted newlines).

    Line IDs are consecutive within a block, so the metadata is computed once per block.
    """
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("line_id").alias("first_id"),
        F.count("*").alias("lines"),
        F.max("if_outside").alias("opens"),
    )
    file_window = Window.partitionBy("file_name")
    lines_before = F.sum("lines").over(
        _cumulative_window(file_window.orderBy("block"))
    ) - F.col("lines")
    tables = (
        F.regexp_extract("file_name", regex, 1)
        for regex in (_TABLE_FILE_PATTERN, _TABLE_FOLDER_PATTERN)
    )
    block_metadata = blocks.select(
        "file_name",
        "block",
        F.coalesce(*(F.nullif(table, F.lit("")) for table in tables)).alias("dataset"),
        F.min("first_id").over(file_window).alias("file"),
        (F.max("opens").over(file_window) == 1).alias("has_breaks"),
        (lines_before + 1 - F.col("first_id")).alias("shift"),
    )
    joined = lookup_join(
        lines, materialized(block_metadata), ["file_name", "block"], "inner"
    )
    return joined.withColumn("line_no", F.col("line_id") + F.col("shift"))


def _find_multiline_records(transitions: DataFrame) -> DataFrame:
    """Return `file`, `record` and `line_no` for every line that is part of a multiline record.

    `transitions` holds the lines that can open or close quotes. Each block is evaluated for both
    initial quote states, then a one-row-per-block summary determines which state applies.
    """
    transitions = materialized(_with_outcomes(transitions))
    actual_outcome = F.col("outcomes")[F.col("starts_quoted")]
    resolved = lookup_join(
        transitions, materialized(_resolve_block_states(transitions)), ["file", "block"]
    ).withColumn(
        "record",
        F.col("records_before")
        + actual_outcome["records"]
        - (1 - actual_outcome["ends_quoted"]),
    )
    is_multiline = actual_outcome["starts_quoted"] + actual_outcome["ends_quoted"] > 0
    return (
        resolved.filter(is_multiline & (F.col("record") < F.col("records")))
        .groupBy("file", "record")
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .select(
            "file", "record", F.explode(F.sequence("first", "last")).alias("line_no")
        )
    )


def _with_outcomes(lines: DataFrame) -> DataFrame:
    """Compute each line's `outcomes`, one for each initial quote state of its block.

    An outcome holds whether the line starts and ends inside quotes, and a running count of the
    given lines in the block that end a record.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line_no")
    end_states = {
        f"ends_{start}": _ends_in_quotes(start, block_window) for start in (0, 1)
    }
    outcomes = [
        F.struct(
            F.lag(name, default=start).over(block_window).alias("starts_quoted"),
            F.col(name).alias("ends_quoted"),
            F.sum(1 - F.col(name))
            .over(_cumulative_window(block_window))
            .alias("records"),
        )
        for start, name in enumerate(end_states)
    ]
    outcomes_array = F.array(outcomes).alias("outcomes")
    return lines.withColumns(end_states).select(
        "file", "block", "line_no", outcomes_array
    )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state, record offset and file-level `records` count."""
    blocks = lines.groupBy("file", "block").agg(
        F.max_by(F.col("outcomes")[0]["ends_quoted"], "line_no").alias("if_outside"),
        F.max_by(F.col("outcomes")[1]["ends_quoted"], "line_no").alias("if_inside"),
        F.array(
            *(F.max(F.col("outcomes")[start]["records"]) for start in (0, 1))
        ).alias("ended"),
    )
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("block")
    record_count = F.col("ended")[F.col("starts_quoted")]
    return (
        blocks.withColumn("ends_quoted", _ends_in_quotes(0, ordered_window))
        .withColumn(
            "starts_quoted", F.lag("ends_quoted", default=0).over(ordered_window)
        )
        .select(
            "file",
            "block",
            "starts_quoted",
            (
                F.sum(record_count).over(_cumulative_window(ordered_window))
                - record_count
            ).alias("records_before"),
            F.sum(record_count).over(file_window).alias("records"),
        )
    )


def _ends_in_quotes(start: int, window: WindowSpec) -> Column:
    """Return 1 if a row ends inside quotes, else 0, given the window's initial state `start`.

    `if_outside` and `if_inside` give a row's end state for each start state, so a row preserves,
    toggles or resets the state. The result is the last reset value with all later toggles applied.
    """
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    toggles = F.sum((if_outside > if_inside).cast("int")).over(
        _cumulative_window(window)
    )
    last_reset = F.last(
        F.when(if_outside == if_inside, if_outside + toggles), True
    ).over(_cumulative_window(window))
    return ((F.coalesce(last_reset, F.lit(start)) + toggles) % 2).cast("int")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _unquote_field(field: Column) -> Column:
    inner = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(~field.startswith('"'), field).when(
        field.endswith('"') & (field != '"'), inner
    )


def _cast_field(text: Column, kind: DataType) -> Column:
    if kind == TEXT:
        return text
    if kind == DATE:
        return parse_date(text)
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast(kind))
