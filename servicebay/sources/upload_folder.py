"""Load a directory of CSV files as a table of uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, timestamp_millis, when

from servicebay.operators.ranking import with_row_number
from servicebay.operators.relational import create_small_dataframe
from servicebay.sources import filesystem


def read_uploads(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Recursively read each CSV file in a directory as one upload row, so files can have different headers.

    If two files share a name, the more recently modified one gets the higher ``file_id`` and supersedes the
    other. Files must be smaller than 2 GB; use ``read_export`` for larger ones.

    Spark skips empty files and files whose names start with ``_`` or ``.``. Both are added from the directory
    listing so they get quarantined. Hidden files use their full path as ``file_name`` and have a null ``csv_text``.
    """
    files_df = spark.read.load(
        upload_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[cC][sS][vV]",
    )
    files_df = files_df.select(
        "path",
        col("modificationTime").alias("landed_at"),
        col("content").cast("string"),
    )
    skipped_files = [
        (file.path, file.modified_ms, None if file.hidden else "")
        for file in filesystem.walk(spark, upload_dir)
        if file.path.lower().endswith(".csv") and (file.hidden or not file.size)
    ]
    if skipped_files:
        skipped_df = create_small_dataframe(
            spark, skipped_files, "path string, landed_at long, content string"
        )
        files_df = files_df.unionByName(
            skipped_df.withColumn("landed_at", timestamp_millis("landed_at"))
        )
    arrival_order_df = with_row_number(
        files_df.select("path", "landed_at"), ["landed_at", "path"]
    )
    file_name = when(col("content").isNull(), col("path")).otherwise(
        substring_index("path", "/", -1)
    )
    return files_df.join(arrival_order_df.select("path", "place"), "path").select(
        col("place").alias("file_id"),
        file_name.alias("file_name"),
        "landed_at",
        col("content").alias("csv_text"),
    )
