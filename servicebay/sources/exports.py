"""Read manually entered CSV exports without dropping records, splitting large files across tasks.

Spark's CSV reader needs one task per file when values contain line breaks, and cannot detect records with too many
fields. This module reads the export as blocks of lines instead. Whether a line ends inside quotes depends only on
its text and its initial quote state. Each block is therefore evaluated for both initial states, and a pass over one
summary row per block resolves the actual state. Lines that are complete records in both states skip this step.
"""

import csv

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from servicebay.functions import csv_text
from servicebay.functions.text import clean_name, lower_case
from servicebay.operators.layout import estimate_task_count
from servicebay.schema import CORRUPT_RECORD, SchemaError
from servicebay.sources import filesystem
from servicebay.sources.scratch import (
    materialize,
    materialize_split,
    materialize_with_metrics,
)

TOO_MANY_FIELDS = "too_many_fields"
STRAY_QUOTE = "stray_quote"

_BLOCK = ["file", "block"]
_LINES_PER_BLOCK = 2**13


class BrokenExportError(ValueError):
    """Raised when an export cannot be read without losing records."""


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of files with the same header, as one row of strings per record.

    Short records are padded with nulls, and empty lines and files are skipped. A record is corrupt if it has more
    fields than the header or a stray quote makes it span lines. Its data columns are null, and ``broken_record``
    holds the ``file``, ``reason`` and raw ``record`` text. The export is rejected if a file ends inside quotes,
    if the headers differ, or if it contains a CSV file that Spark would skip as hidden.

    The lines are materialized, but fields are parsed on every read. ``materialize`` the result before reusing it.
    """
    hidden = (
        file.path
        for file in filesystem.walk(spark, path)
        if file.hidden and file.path.lower().endswith(".csv")
    )
    if hidden_path := next(hidden, None):
        raise BrokenExportError(
            f"{hidden_path} cannot be read, because a name in its path starts with '_' or '.'"
        )
    complete_records, lines = materialize_split(
        _read_lines_with_quote_states(spark, path), _is_single_line_record()
    )
    blocks, metrics = materialize_with_metrics(
        _resolve_block_states(lines),
        cut_off=F.min(when(col("is_last") & col("ends_open"), col("file"))),
        lowest_header=F.min(_header_variant()),
        highest_header=F.max(_header_variant()),
    )
    if truncated_file := metrics["cut_off"]:
        raise BrokenExportError(
            f"{truncated_file} ends inside a quoted value; close or remove its last opening quote"
        )
    header = _parse_common_header(
        metrics["lowest_header"], metrics["highest_header"], path
    )

    fields, reason = col("fields"), col("reason")
    error = when(size(fields) > len(header), TOO_MANY_FIELDS)
    error = error.when(
        col("record").contains("\n") & exists(fields, csv_text.swallows_lines),
        STRAY_QUOTE,
    )
    records = _assemble_records(complete_records, lines, blocks).withColumn(
        "fields", csv_text.split_fields(col("record"))
    )
    parsed = records.withColumn("reason", error).select(
        when(reason.isNull(), transform(fields, csv_text.unquote)).alias("cells"),
        when(reason.isNotNull(), struct("file", "reason", "record")).alias("broken"),
    )
    cells = (
        nullif(get("cells", index), lit("")).alias(f"cell_{index}")
        for index in range(len(header))
    )
    names = (
        f"{name}_" if clean_name(name).lower() == CORRUPT_RECORD else name
        for name in header
    )
    return parsed.select(*cells, "broken").toDF(*names, CORRUPT_RECORD)


def _ends_in_quotes(running_window: WindowSpec, starts_open: bool) -> Column:
    """Return whether each row ends inside quotes, given the ``from_outside`` and ``from_inside`` state transitions.

    A row whose transitions agree resets the state; any other row preserves or toggles it. ``odd_flips`` must
    hold ``_has_odd_quote_toggles`` computed over the same window.
    """
    reset_state = when(
        col("from_outside") == col("from_inside"),
        col("from_outside") != col("odd_flips"),
    )
    return coalesce(
        last(reset_state, ignorenulls=True).over(running_window), lit(starts_open)
    ) != col("odd_flips")


def _has_odd_quote_toggles(running_window: WindowSpec) -> Column:
    return (
        count_if(col("from_outside") & ~col("from_inside")).over(running_window) % 2
        == 1
    )


def _is_non_empty_line() -> Column:
    return ~col("line").rlike(r"\A\x{FEFF}?\r?\z")


def _read_lines_with_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote states and a running count of completed records per block.

    ``starts_open``, ``ends_open`` and the ``finished`` count are pairs: one value for a block that starts outside
    quotes and one for a block that starts inside them. ``inner`` marks lines after the block's first non-empty line
    (which may be the header) and before its last line (which provides the block summary).
    """
    line_id = col("number")
    text = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
    numbered = text.select(
        "value", "_metadata", monotonically_increasing_id().alias("number")
    ).select(
        col("_metadata.file_path").alias("file"),
        struct(
            "_metadata.file_block_start",
            expr(f"number div {_LINES_PER_BLOCK}").alias("part"),
        ).alias("block"),
        line_id,
        col("value").alias("line"),
    )
    block_window = Window.partitionBy(*_BLOCK).orderBy(line_id)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_open = coalesce(lag("ends_open").over(block_window), lit([False, True]))
    is_inner = (count_if(_is_non_empty_line()).over(running_window) > 1) & lead(
        line_id
    ).over(block_window).isNotNull()
    return (
        numbered.repartition(estimate_task_count(numbered), *_BLOCK)
        .withColumn("from_outside", ~csv_text.is_complete(col("line")))
        .withColumn("from_inside", ~csv_text.is_complete(concat(lit('"'), "line")))
        .withColumn("odd_flips", _has_odd_quote_toggles(running_window))
        .withColumn(
            "ends_open",
            array(
                _ends_in_quotes(running_window, False),
                _ends_in_quotes(running_window, True),
            ),
        )
        .withColumn(
            "finished",
            array(
                *(
                    count_if(~col("ends_open")[state]).over(running_window)
                    for state in (0, 1)
                )
            ),
        )
        .withColumns({"starts_open": starts_open, "inner": is_inner})
        .select(
            *_BLOCK, line_id, "line", "starts_open", "ends_open", "finished", "inner"
        )
    )


def _is_single_line_record() -> Column:
    """Return whether a line is a complete data record in both states and not needed by ``_resolve_block_states``."""
    return (
        col("inner")
        & ~array_contains("starts_open", True)
        & ~array_contains("ends_open", True)
    )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state (``case``), record offset (``finished_before``) and file ``header``."""
    non_empty_line = when(_is_non_empty_line(), struct("block", "number", "line"))
    blocks = lines.groupBy(*_BLOCK).agg(
        max_by(col("ends_open")[0], "number").alias("from_outside"),
        max_by(col("ends_open")[1], "number").alias("from_inside"),
        max_by("finished", "number").alias("finished"),
        F.min(non_empty_line).alias("header"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_count = col("finished")[col("case")]
    return (
        blocks.withColumn("odd_flips", _has_odd_quote_toggles(running_window))
        .withColumn("ends_open", _ends_in_quotes(running_window, False))
        .withColumn("case", lag("ends_open", 1, False).over(file_window).cast("int"))
        .select(
            *_BLOCK,
            "case",
            "ends_open",
            lead("block").over(file_window).isNull().alias("is_last"),
            (F.sum(record_count).over(running_window) - record_count).alias(
                "finished_before"
            ),
            F.min("header").over(running_window).alias("header"),
        )
    )


def _header_variant() -> Column:
    line = regexp_replace("header.line", r"\A\x{FEFF}|\r\z", "")
    return when(
        col("header").isNotNull(),
        struct(lower_case(line).alias("lower"), line.alias("line"), "file"),
    )


def _parse_common_header(
    min_header: Row | None, max_header: Row | None, path: str
) -> list[str]:
    if min_header and min_header["lower"] != max_header["lower"]:
        raise SchemaError(
            f"{min_header['file']} and {max_header['file']} have different headers; ingest {path} first"
        )
    return next(csv.reader([min_header["line"]])) if min_header else []


def _assemble_records(
    complete_records: DataFrame, lines: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the ``file`` and ``record`` text of each data record. Only multiline records are shuffled."""
    starts_open, ends_open, record_count = (
        col(name)[col("case")] for name in ("starts_open", "ends_open", "finished")
    )
    sortable_line = struct("block", "number", "line")
    body = lines.join(blocks.drop("ends_open"), _BLOCK).filter(
        sortable_line > col("header")
    )
    record_no = col("finished_before") + record_count + ends_open.cast("int")
    record_text = array_join(
        sort_array(collect_list(sortable_line))["line"], "\n"
    ).alias("line")
    multiline = (
        body.filter(starts_open | ends_open)
        .groupBy("file", record_no)
        .agg(record_text)
        .select("file", "line")
    )
    single_line = body.filter(~starts_open & ~ends_open).select("file", "line")
    records = complete_records.select("file", "line").union(
        materialize(single_line.union(multiline))
    )
    return records.select(
        "file", regexp_replace("line", r"\r\z", "").alias("record")
    ).filter(col("record") != "")
