"""Write stage tables as CSV and read them back with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructType

from servicebay.functions.numeric import known
from servicebay.functions.text import column, null_if_missing
from servicebay.schema import SchemaError
from servicebay.sources import filesystem

# An explicit line separator makes the reader preserve carriage returns inside values.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each file is read by a single task. This is about 10 MB of visits.
ROWS_PER_FILE = 50_000


def _missing_to_null(df: DataFrame) -> DataFrame:
    rules = {StringType(): null_if_missing, DoubleType(): known}
    return df.withColumns(
        {
            field.name: rules[field.dataType](column(field.name))
            for field in df.schema
            if field.dataType in rules
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header and at most ``ROWS_PER_FILE`` rows.

    Null, NaN and missing-value markers are written as empty fields. Nested values are serialized as JSON.
    """
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    serialized = df.withColumns({name: to_json(column(name)) for name in nested_cols})
    _missing_to_null(serialized).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stage table with the given schema.

    One header is validated eagerly. Every file's header and values are validated when the file is scanned.
    """
    options = {**_CSV_OPTIONS, "multiLine": True}
    header = spark.read.options(**options).csv(path).columns
    if header and header != schema.names:
        raise SchemaError(
            f"the header of {path} is {header}, but the schema declares {schema.names}"
        )
    reader = spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
    return _missing_to_null(reader.schema(schema).csv(path))


def read_optional_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` with ``read_csv``, or return an empty DataFrame if it does not exist."""
    return (
        read_csv(spark, path, schema)
        if filesystem.exists(spark, path)
        else spark.createDataFrame([], schema)
    )
