"""Helpers for building test DataFrames and comparing results."""

import math
import threading
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servicebay.schema import VISIT_SCHEMA
from servicebay.session import temporary_settings

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_visit(customer_id, iso_date, **columns):
    return {
        "visit_id": 0,
        "customer_id": customer_id,
        "visit_date": date.fromisoformat(iso_date),
        **columns,
    }


def create_visits_df(spark, *visits):
    return table(spark, VISIT_SCHEMA, visits)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows([tuple(row) for row in df.select(*columns or ["*"]).collect()])


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(
        *([row.values() for row in result.to_pylist()] for result in (actual, expected))
    )


def pairwise_auc(labels, scores):
    """Compute the exact ROC AUC over all positive/negative pairs, or return None if a class is missing."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    if labels.all() or not labels.any():
        return None
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def rmse(actual: pd.Series, predicted: pd.Series):
    return math.sqrt(((actual - predicted) ** 2).mean())


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_read(spark, *locations):
    """Yield a list, filled on exit with the row count of each scan in the block whose path contains any of ``locations``."""

    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    previous_execution_id = get_last_execution_id()
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield row_counts
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        metric_values = (
            status_store.executionMetrics(execution_id).mkString("\n").splitlines()
        )
        metric_values = dict(
            line.split(" -> ") for line in metric_values if " -> " in line
        )
        for node in to_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan") and any(
                location in node.desc() for location in locations
            ):
                rows_metric = next(
                    metric
                    for metric in to_list(node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_counts.append(
                    int(
                        metric_values.get(
                            str(rows_metric.accumulatorId()), "0"
                        ).replace(",", "")
                    )
                )


@contextmanager
def losing_shuffle_output(spark, after_seconds):
    """Drop all shuffle output after each delay in ``after_seconds``. Spark aborts a stage after four consecutive failures."""
    spark_env = spark._jsc.sc().env()

    def drop_shuffle_output():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    timers = [threading.Timer(delay, drop_shuffle_output) for delay in after_seconds]
    for timer in timers:
        timer.start()
    try:
        yield
    finally:
        for timer in timers:
            timer.cancel()
            timer.join()


def interrupt_after_writes(workspace, table_name, writes=1):
    """Return a copy of the workspace that raises InterruptedError once ``table_name`` is written ``writes`` times."""
    written_tables = []

    def interrupt_job(job, name):
        written_tables.append(name)
        if name == table_name and written_tables.count(name) == writes:
            raise InterruptedError(f"stopped {job} on purpose")

    return replace(workspace, after_write=interrupt_job)
