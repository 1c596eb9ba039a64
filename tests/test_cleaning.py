from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col, raise_error, when

from servicebay.operators import cleaning
from servicebay.plans import preparation
from servicebay.queries import cleaning as queries
from servicebay.queries.cleaning_sql import CLEAN_VISITS
from servicebay.schema import MEASURE_COLUMNS, SchemaError
from servicebay.sources.tables import read_raw_visits, read_table
from tests.support import assert_matches_sql, table, collect_sorted_tuples


def test_median_imputation_excludes_rejected_rows(spark):
    ratings = [
        ("A", "1/1/2024", rating, None) for rating in ("1", "2", "3", "4", "n/a")
    ] + [("B", "soon", "5", "7")]
    raw_df = table(
        spark,
        "customer_id string, visit_date string, rating string, parts_cost string",
        ratings,
    )
    assert collect_sorted_tuples(
        cleaning.clean_visits(raw_df), "rating", "parts_cost"
    ) == [(r, None) for r in (1, 2, 2.5, 3, 4)]


def test_schema_error_names_missing_required_column(spark, workspace):
    with pytest.raises(SchemaError, match="visit_date"):
        preparation.clean(workspace, table(spark, "customer_id string", [("A",)]))
    assert workspace.find(preparation.CLEAN) is None


def test_cleans_input_with_only_required_columns(spark):
    raw_df = table(
        spark,
        "customer_id string, visit_date string",
        [(" a ", "3/4/2024"), ("NA", "3/4/2024")],
    )
    assert collect_sorted_tuples(cleaning.clean_visits(raw_df)) == [
        (" a ", date(2024, 4, 3))
    ]


def test_preserves_values_of_already_typed_columns(spark):
    schema = (
        "customer_id bigint, visit_date date, service_cost double, return_visit boolean"
    )
    rows = [(1, date(2024, 4, 3), cost, True) for cost in (-500.0, 1.2e7, float("nan"))]
    assert collect_sorted_tuples(
        cleaning.clean_visits(table(spark, schema, rows)),
        "service_cost",
        "return_visit",
    ) == [
        (-500.0, 1),
        (1.2e7, 1),
        (5_999_750.0, 1),
    ]


def test_cleans_csv_export_and_normalizes_headers(spark, workspace, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        'Customer ID,Date, Service Cost ,Return Visit?,Bay No.,DATE?\r\nA,3/4/2024,"₦30,000",Yes,"b\n2",x\r\n,,,,,\r\n',
        encoding="utf-8-sig",
    )
    release = preparation.clean(workspace, read_raw_visits(spark, str(export_path)))
    assert [row.asDict() for row in release.read("visits").collect()] == [
        {
            "customer_id": "A",
            "visit_date": date(2024, 4, 3),
            "service_cost": 30_000.0,
            "return_visit": 1,
            "Bay_No.": "b\n2",
            "visit_date_6": "x",
        }
    ]
    assert collect_sorted_tuples(
        release.read("rejected_visits"), "no_customer", "date_problem"
    ) == [(True, "missing")]


def test_clean_and_rejected_rows_reconcile_with_raw_input(
    spark, workspace, awkward_dir
):
    raw_df = read_table(spark, awkward_dir, "raw_visits")
    release = preparation.clean(workspace, raw_df)
    assert (
        release.rows_written("visits") + release.rows_written("rejected_visits")
        == raw_df.count()
    )
    assert (
        release.read("rejected_visits")
        .select(*raw_df.columns)
        .exceptAll(raw_df)
        .isEmpty()
    )


def test_large_export_skips_per_row_parsing_of_frequent_values(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    statuses = [" Done "] * 20_000 + ["Seen  LATE", "N/A", None]
    rows = [("A", "1/1/2024", status, rng.randbytes(250).hex()) for status in statuses]
    export_df = table(
        spark,
        "customer_id string, visit_date string, status string, notes string",
        rows,
    )
    export_df.coalesce(1).write.parquet(str(tmp_path / "export"))
    parse_field = cleaning._typed
    fail_on_frequent_value = when(
        col("status") == " Done ", raise_error("parsed again")
    )
    monkeypatch.setattr(
        cleaning,
        "_typed",
        lambda field: (
            fail_on_frequent_value.otherwise(parse_field(field))
            if field.name == "status"
            else parse_field(field)
        ),
    )
    visits_df = cleaning.clean_visits(spark.read.parquet(str(tmp_path / "export")))
    assert dict(visits_df.groupBy("status").count().collect()) == {
        "done": 20_000,
        "seen late": 1,
        None: 2,
    }


def test_lookup_optimization_does_not_change_results(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "LEAST_BYTES_FOR_LOOKUPS", 0)
    assert_matches_sql(queries.clean_visits(spark, data_dir), data_dir, CLEAN_VISITS)


def test_rejected_rows_preserve_raw_values_and_types(spark):
    schema = "card bigint, customer_id string, paid date, visit_date string, `bay.no` bigint, parts array<string>"
    rows = [
        (1, "NA", date(2024, 4, 3), " soon", None, ["a", None]),
        (2, "A", None, "1/1/2024", 3, []),
    ]
    raw_df = table(spark, schema, rows)
    _, rejected_df = cleaning.clean_and_reject(raw_df)
    assert rejected_df.dtypes[:-2] == raw_df.dtypes and collect_sorted_tuples(
        rejected_df
    ) == [(*rows[0], True, "unreadable")]


def test_approximate_medians_are_within_rank_error_bound(spark, data_dir):
    measures = cleaning.valid_measures(
        read_table(spark, data_dir, "raw_visits")
    ).toPandas()
    estimates = queries.approx_fill_medians(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(MEASURE_COLUMNS)
    for column_name, non_null_count, estimate in estimates:
        values = measures[column_name].dropna()
        assert non_null_count == len(values) and (values == estimate).any()
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * non_null_count + 1
        )
