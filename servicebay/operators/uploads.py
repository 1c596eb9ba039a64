"""Parse and validate CSV uploads whose headers, column order and data quality vary between files.

Each upload is one row with ``file_id``, ``file_name`` and the file contents in ``csv_text``. Workshops correct a
file by re-uploading it under the same name, so only the highest ``file_id`` per name is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from servicebay.functions import csv_text
from servicebay.functions.parsing import parse_integer, parse_number
from servicebay.functions.text import clean_header, is_missing_marker, null_if_missing
from servicebay.operators.cleaning import HEADER_TARGETS
from servicebay.operators.layout import repartition_if_needed, estimate_task_count
from servicebay.schema import REQUIRED_COLUMNS, VISIT_COLUMNS
from servicebay.sources.exports import TOO_MANY_FIELDS
from servicebay.sources.scratch import materialize

ACCEPTED = "accepted"
REPLACED = "replaced"
UNREADABLE = "unreadable"
MISSING_REQUIRED = "missing_required"
HIDDEN_NAME = "hidden_name"

_RECORDS_PER_BLOCK = 500


def _raw_header() -> Column:
    return transform(
        csv_text.split_fields(csv_text.first_record(col("csv_text"))), csv_text.unquote
    )


def extract_header_names(uploads: DataFrame) -> DataFrame:
    """Return one row per header field of each upload, with its raw and normalized names."""
    return uploads.select(
        "file_id", posexplode(_raw_header()).alias("position", "raw_name")
    ).select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        "raw_name",
        clean_header(col("raw_name")).alias("clean_name"),
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the highest ``file_id`` for each ``file_name``."""
    return uploads.groupBy("file_name").agg(F.max("file_id").alias("file_id"))


def get_superseded_uploads(uploads: DataFrame, latest_uploads: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each upload that is not in ``latest_uploads``."""
    return uploads.select("file_id").join(latest_uploads, "file_id", "left_anti")


def validate_uploads(
    uploads: DataFrame, superseded: DataFrame | None = None
) -> DataFrame:
    """Add each upload's status (``verdict``), normalized ``header`` and field-to-visit-column mapping (``feeds``).

    Pass ``superseded`` to account for earlier uploads as well. Superseded IDs are computed without reading file
    contents and are usually few, so the join does not need to shuffle the contents.
    """
    if superseded is None:
        superseded = materialize(
            get_superseded_uploads(uploads, get_latest_uploads(uploads))
        )
    header_mapping = map_from_arrays(
        lit(list(HEADER_TARGETS)), lit(list(HEADER_TARGETS.values()))
    )

    def null_if_duplicate(target: Column, position: Column) -> Column:
        return when(array_position(col("targets"), target) == position + 1, target)

    # Filtering on the verdict re-evaluates each expression it references, so reference the full-text scan only once.
    status = (
        when(col("replaced"), REPLACED)
        .when(col("csv_text").isNull(), HIDDEN_NAME)
        .when(~col("readable"), UNREADABLE)
        .when(
            size(array_except(lit(list(REQUIRED_COLUMNS)), "targets")) > 0,
            MISSING_REQUIRED,
        )
        .otherwise(ACCEPTED)
    )
    return (
        repartition_if_needed(uploads)
        .join(superseded.withColumn("replaced", lit(True)), "file_id", "left")
        .withColumn("names", transform(_raw_header(), clean_header))
        .withColumn(
            "readable", col("names").isNotNull() & csv_text.is_complete(col("csv_text"))
        )
        .withColumn(
            "targets",
            transform(
                "names", lambda name: try_element_at(header_mapping, lower(name))
            ),
        )
        .select(
            *uploads.columns,
            status.alias("verdict"),
            when(col("readable"), col("names")).alias("header"),
            when(col("readable"), transform("targets", null_if_duplicate)).alias(
                "feeds"
            ),
        )
    )


def get_rejected_uploads(validated: DataFrame) -> DataFrame:
    """Return rejected uploads with their full contents, and their ``verdict`` as the ``reason``."""
    rejected = validated.filter(col("verdict") != ACCEPTED)
    return rejected.select(
        "file_id", "file_name", col("verdict").alias("reason"), "csv_text"
    )


def _is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def _explode_records(validated: DataFrame, condition: Column) -> DataFrame:
    """Explode uploads matching ``condition`` into one row per record, with ``record_no``, ``record`` and ``fields``.

    Uploads are first split into blocks of records and repartitioned, to spread very large files across tasks.
    """
    blocks = when(condition, csv_text.split_blocks(col("csv_text"), _RECORDS_PER_BLOCK))
    metadata_columns = ("file_id", "file_name", "header", "feeds")
    return (
        validated.select(
            *metadata_columns, posexplode(blocks).alias("block_no", "block")
        )
        .repartition(estimate_task_count(validated), "file_id", "block_no")
        .select(
            *metadata_columns,
            "block_no",
            posexplode(csv_text.split_records(col("block"))).alias(
                "position", "record"
            ),
        )
        .select(
            *metadata_columns,
            (col("block_no") * _RECORDS_PER_BLOCK + col("position") + 1).alias(
                "record_no"
            ),
            "record",
            csv_text.split_fields(col("record")).alias("fields"),
        )
    )


def _fits_header() -> Column:
    return array_size("fields") <= array_size("header")


def audit_uploads(validated: DataFrame) -> DataFrame:
    """Report each upload's status, with counts of missing and unknown columns and of short and long records."""
    is_readable = col("header").isNotNull()
    header_width = array_size("header")
    width_diff = array_size("fields") - header_width
    mapped_count = array_size(array_compact("feeds"))
    count_exprs = {
        "records": count("*"),
        "short_records": count_if(width_diff < 0),
        "long_records": count_if(width_diff > 0),
    }
    records_by_file = _explode_records(validated, is_readable).groupBy("file_id")
    record_counts = records_by_file.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    column_counts = validated.select(
        "file_id",
        "file_name",
        "verdict",
        (len(VISIT_COLUMNS) - mapped_count).alias("absent_columns"),
        (header_width - mapped_count).alias("unknown_columns"),
    )
    zero_if_readable = when(col("absent_columns").isNotNull(), 0)
    return column_counts.join(record_counts, "file_id", "left").withColumns(
        {name: coalesce(name, zero_if_readable) for name in count_exprs}
    )


def read_records(validated: DataFrame) -> DataFrame:
    """Parse accepted uploads into string-typed visit columns, collecting unmapped fields in ``unknown_columns``.

    A record with more fields than its header cannot be mapped, so its data appears only in ``overlong_record``.
    Cache the result before splitting it with ``raw_visits`` and ``rejected_records``.
    """

    def extract_unmapped_field(name: Column, position: Column) -> Column:
        entry = struct(name.alias("name"), get("cells", position).alias("value"))
        return when(get("feeds", position).isNull(), entry)

    cells = when(
        _fits_header(),
        transform(transform("fields", csv_text.unquote), null_if_missing),
    )
    return (
        _explode_records(validated, _is_accepted())
        .withColumn("cells", cells)
        .select(
            "file_id",
            "file_name",
            "record_no",
            *(
                F.expr(
                    f"get(cells, int(array_position(feeds, '{name}')) - 1) AS {name}"
                )
                for name in VISIT_COLUMNS
            ),
            array_compact(transform("header", extract_unmapped_field)).alias(
                "unknown_columns"
            ),
            when(~_fits_header(), col("record")).alias("overlong_record"),
        )
    )


def raw_visits(records: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from ``read_records``."""
    return records.filter(col("overlong_record").isNull()).drop("overlong_record")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rows from ``read_records`` that have too many fields, with their original text."""
    overlong = col("overlong_record")
    reason = lit(TOO_MANY_FIELDS).alias("reason")
    rejected = records.filter(overlong.isNotNull())
    return rejected.select(
        "file_id", "file_name", "record_no", reason, overlong.alias("record")
    )


def infer_column_types(validated: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-missing values in each column of each accepted upload."""
    cell = col("cell")
    cell_type = (
        when(parse_integer(cell).isNotNull(), "bigint")
        .when(parse_number(cell).isNotNull(), "double")
        .when(lower(cell).isin("true", "false"), "boolean")
        .otherwise("string")
    )
    type_counts = (
        _explode_records(validated, _is_accepted())
        .select(
            "file_id",
            posexplode(when(_fits_header(), col("fields"))).alias("position", "field"),
        )
        .withColumn("cell", csv_text.unquote(col("field")))
        .filter(~is_missing_marker(cell))
        .select("file_id", "position", cell_type.alias("kind"))
        .groupBy("file_id", "position")
        .agg(
            count("*").alias("known_values"),
            *(
                count_if(col("kind") == name).alias(name)
                for name in ("bigint", "double", "boolean")
            ),
        )
    )
    accepted_header = when(_is_accepted(), col("header"))
    columns = validated.select(
        "file_id", posexplode(accepted_header).alias("position", "clean_name")
    )
    non_missing_count = coalesce("known_values", lit(0))
    inferred_type = (
        when(non_missing_count == 0, "empty")
        .when(non_missing_count == col("bigint"), "bigint")
        .when(non_missing_count == col("bigint") + col("double"), "double")
        .when(non_missing_count == col("boolean"), "boolean")
        .otherwise("string")
    )
    return columns.join(type_counts, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        "clean_name",
        non_missing_count.alias("known_values"),
        inferred_type.alias("inferred_type"),
    )
