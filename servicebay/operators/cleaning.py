"""Clean the manually entered export into typed visits, and report rejected rows and unparseable values."""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    count,
    count_if,
    from_json,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    percentile_approx,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, NumericType, StringType, StructField, StructType

from servicebay.functions.numeric import finite, known
from servicebay.functions.parsing import (
    parse_category,
    parse_date,
    parse_flag,
    parse_money,
    parse_number,
)
from servicebay.functions.text import clean_name, column, is_missing, null_if_missing
from servicebay.operators.layout import (
    source_bytes,
    repartition_if_needed,
    estimate_task_count,
)
from servicebay.operators.ranking import cumulative_distribution, median
from servicebay.operators.relational import build_label_grid, create_small_dataframe
from servicebay.schema import (
    CORRUPT_RECORD,
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    VISIT_COLUMNS,
    present_columns,
    require_columns,
)
from servicebay.sources.scratch import materialize_split

# Maps each cleaned, lower-cased header to its visit column. Exports name the visit date just "Date".
HEADER_TARGETS = {"date": "visit_date", **{name: name for name in VISIT_COLUMNS}}

# Approximate medians have a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 4000

# Minimum total file size at which it is faster to pre-parse an export's frequent values into lookup maps.
LEAST_BYTES_FOR_LOOKUPS = 2**23

# Spark scans map literals linearly, so lookups are kept small and ordered by descending frequency.
_LOOKUP_SPELLINGS, _SPELLING_BYTES = 64, 100
_PREVIEW_ROWS = 5000

_RAW = "_raw_cells"

_PARSERS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys(DATE_COLUMNS, parse_date),
    **dict.fromkeys(MONEY_COLUMNS, parse_money),
    **dict.fromkeys(NUMBER_COLUMNS, parse_number),
    **dict.fromkeys(CATEGORY_COLUMNS, parse_category),
    **dict.fromkeys(FLAG_COLUMNS, parse_flag),
}


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Rename export columns to match the visit schema. Later duplicate names are suffixed with their position."""
    names: dict[str, str] = {}
    for position, header in enumerate(map(clean_name, raw.columns), start=1):
        name = HEADER_TARGETS.get(header.lower(), header)
        while not name or name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return raw.toDF(*names.values())


@cache
def _typed(field: StructField) -> Column:
    """Build a column's parsing expression. Cached so that streaming jobs don't rebuild it for every micro-batch."""
    col = column(field.name)
    if isinstance(field.dataType, StringType):
        return _PARSERS.get(field.name, null_if_missing)(col)
    if field.name in MEASURE_COLUMNS and isinstance(field.dataType, NumericType):
        return finite(col.cast("double"))
    if field.name in DATE_COLUMNS:
        return col.cast("date")
    if field.name in CATEGORY_COLUMNS + FLAG_COLUMNS:
        return _PARSERS[field.name](col.cast("string"))
    return col


def parse_columns(raw: DataFrame) -> DataFrame:
    """Parse known columns and convert missing-value markers to null in the rest. No rows are dropped."""
    return raw.select(*(_typed(field).alias(field.name) for field in raw.schema))


def _common_spellings(raw: DataFrame) -> dict[str, list[str]]:
    """Return each column's most frequent raw values, if they cover most of its values in the first rows."""
    candidate_cols = present_columns(
        raw, CATEGORY_COLUMNS + FLAG_COLUMNS + NUMBER_COLUMNS
    )
    names = [
        name for name in candidate_cols if raw.schema[name].dataType == StringType()
    ]
    if not names or source_bytes(raw) < LEAST_BYTES_FOR_LOOKUPS:
        return {}
    sample_cols = (
        when((octet_length(name) <= _SPELLING_BYTES) & is_valid_utf8(name), F.col(name))
        for name in names
    )
    sample_rows = raw.select(*sample_cols).take(_PREVIEW_ROWS)
    frequent_values = {}
    for name, values in zip(names, zip(*sample_rows)):
        counts = Counter(filter(None, values))
        top_counts = dict(counts.most_common(_LOOKUP_SPELLINGS))
        if 2 * sum(top_counts.values()) > counts.total():
            frequent_values[name] = list(top_counts)
    return frequent_values


def _parse_with_lookups(raw: DataFrame) -> dict[str, Column]:
    """Build each column's parsing expression, looking up pre-parsed frequent values and falling back to ``_typed``."""
    exprs = {field.name: _typed(field) for field in raw.schema}
    frequent_values = _common_spellings(raw)
    for parser in dict.fromkeys(map(_PARSERS.get, frequent_values)):
        names = [name for name in frequent_values if _PARSERS[name] is parser]
        values_df = create_small_dataframe(
            raw.sparkSession,
            [(value,) for name in names for value in frequent_values[name]],
            "cell string",
        )
        parsed_df = values_df.withColumn("value", parser(F.col("cell")))
        parsed_values, map_type = dict(parsed_df.collect()), MapType(
            StringType(), parsed_df.schema["value"].dataType
        )
        for name in names:
            lookup = from_json(
                lit(
                    json.dumps(
                        {value: parsed_values[value] for value in frequent_values[name]}
                    )
                ),
                map_type,
            )
            exprs[name] = coalesce(try_element_at(lookup, F.col(name)), exprs[name])
    return exprs


def _is_valid_visit() -> Column:
    return F.col("customer_id").isNotNull() & F.col("visit_date").isNotNull()


def valid_visits(raw: DataFrame) -> DataFrame:
    """Return the parsed rows that have a customer and a valid date, without imputing missing values."""
    require_columns(raw, REQUIRED_COLUMNS, "the raw visit table")
    return parse_columns(raw).filter(_is_valid_visit())


def rejected_visits(raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``valid_visits`` drops, with the reasons in ``no_customer`` and ``date_problem``."""
    require_columns(raw, REQUIRED_COLUMNS, "the raw visit table")
    missing_date = is_missing(F.col("visit_date").cast("string"))
    rejection_reasons = {
        "no_customer": _typed(raw.schema["customer_id"]).isNull(),
        "date_problem": when(missing_date, "missing").when(
            _typed(raw.schema["visit_date"]).isNull(), "unreadable"
        ),
    }
    return raw.withColumns(rejection_reasons).filter(
        F.col("no_customer") | F.col("date_problem").isNotNull()
    )


def valid_measures(raw: DataFrame) -> DataFrame:
    """Return ``valid_visits`` pruned to the required and measure columns, which is enough to compute medians."""
    return valid_visits(
        repartition_if_needed(
            raw.select(*present_columns(raw, REQUIRED_COLUMNS + MEASURE_COLUMNS))
        )
    )


def exact_medians(visits: DataFrame) -> DataFrame:
    """Compute the exact median of each measure column, along with its non-null and null counts."""
    measures = present_columns(visits, MEASURE_COLUMNS)
    long_df = visits.select(*(known(name).alias(name) for name in measures)).unpivot(
        [], measures, "column_name", "value"
    )
    distribution_df = cumulative_distribution(
        long_df, "value", ["column_name"], also=[count("*").alias("cells")]
    )
    all_measures_df = build_label_grid(visits.sparkSession, column_name=measures)
    return (
        distribution_df.unionByName(all_measures_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("known"), lit(0)).alias("known_values"),
            coalesce(F.sum(F.col("cells") - F.col("known")), lit(0)).alias(
                "null_values"
            ),
            median("value").alias("median_value"),
        )
    )


def approximate_medians(
    visits: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Compute the approximate median of each measure column in a single pass with bounded memory."""
    measures = present_columns(visits, MEASURE_COLUMNS)
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(known(name)).alias("known_values"),
            percentile_approx(known(name), 0.5, accuracy).alias("approx_median"),
        )
        for name in measures
    )
    # One task merges all sketches, so scan at full parallelism and shuffle only the measures into fewer partitions.
    measures_df = visits.select(*measures).repartition(estimate_task_count(visits))
    return measures_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def compute_fill_values(visits: DataFrame) -> dict[str, float]:
    """Return each measure's median by column name, omitting columns that have no median."""
    if not present_columns(visits, MEASURE_COLUMNS):
        return {}
    medians_df = exact_medians(visits).filter(F.col("median_value").isNotNull())
    return dict(medians_df.select("column_name", "median_value").collect())


def fill_measures(visits: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill nulls using the per-column values in ``fill_values``."""
    return visits.withColumns(
        {
            name: coalesce(name, lit(fill_values[name]))
            for name in present_columns(visits, fill_values)
        }
    )


def _raw_cells(schema: StructType) -> tuple[Column, list[Column]]:
    """Build the expressions that pack a raw row into one array per data type and unpack its columns from ``_RAW``.

    Parquet has a per-field overhead even where a struct is null, which this one is in nearly every row.
    """
    by_type, unpacked = {}, []
    for field in schema:
        array_name, cols = by_type.setdefault(
            field.dataType, (f"type_{len(by_type)}", [])
        )
        unpacked.append(F.col(_RAW)[array_name][len(cols)].alias(field.name))
        cols.append(column(field.name))
    return (
        struct(
            *(array(*cols).alias(array_name) for array_name, cols in by_type.values())
        ),
        unpacked,
    )


def clean_and_reject(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``clean_visits`` and ``rejected_visits`` in a single pass over the export.

    Parsed rows are materialised once, with invalid rows stored separately along with their raw values. The medians
    then read only six typed columns. Corrupt CSV records have no field values, so they are among the rejected rows.
    """
    require_columns(raw, REQUIRED_COLUMNS, "the raw visit table")
    exprs, (packed, unpacked) = _parse_with_lookups(
        raw.drop(CORRUPT_RECORD)
    ), _raw_cells(raw.schema)
    raw_if_invalid = when(
        exprs["visit_date"].isNull() | exprs["customer_id"].isNull(), packed
    ).alias(_RAW)
    parsed_df = repartition_if_needed(raw).select(
        *(expr.alias(name) for name, expr in exprs.items()), raw_if_invalid
    )
    valid_df, invalid_df = materialize_split(
        parsed_df, _is_valid_visit(), statistics=False
    )
    return fill_measures(
        valid_df.drop(_RAW), compute_fill_values(valid_df)
    ), rejected_visits(invalid_df.select(*unpacked))


def clean_visits(raw: DataFrame) -> DataFrame:
    """Parse the export, drop invalid rows and impute missing measures with the medians of the valid rows.

    Job card numbers, customer ids, notes and unrecognised columns keep their original type and formatting.
    """
    return clean_and_reject(raw.drop(CORRUPT_RECORD))[0]


def audit_cells(raw: DataFrame) -> DataFrame:
    """Count the missing, unparseable and valid values in each column, per workshop."""
    audit_cols = [
        name
        for name in present_columns(raw, VISIT_COLUMNS)
        if name not in ("visit_id", "notes")
    ]
    counts_df = (
        repartition_if_needed(raw.select(*audit_cols))
        .groupBy(_typed(raw.schema["workshop_location"]).alias("workshop_location"))
        .agg(
            count("*").alias("cells"),
            array(
                *(
                    count_if(is_missing(F.col(name).cast("string")))
                    for name in audit_cols
                )
            ).alias("missing_cells"),
            array(*(count(_typed(raw.schema[name])) for name in audit_cols)).alias(
                "usable_cells"
            ),
        )
    )
    column_counts = arrays_zip(
        lit(audit_cols).alias("column_name"), "missing_cells", "usable_cells"
    )
    return counts_df.select("workshop_location", "cells", inline(column_counts)).select(
        "workshop_location",
        "column_name",
        "missing_cells",
        (F.col("cells") - F.col("missing_cells") - F.col("usable_cells")).alias(
            "unreadable_cells"
        ),
        "usable_cells",
    )
