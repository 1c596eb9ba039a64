import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, input_file_name, lit

from servicebay.operators import ranking
from servicebay.session import temporary_settings
from tests.support import assert_same_rows, get_final_plan, table

pytestmark = pytest.mark.usefixtures("cluster_like")

SCHEMA = "shop string, id int, value double, weight int"


@pytest.fixture(scope="module")
def rows():
    """Return rows in one large group, one null-key group and many small groups, with a third of the values tied."""
    rng = random.Random(3)
    shops = ["big"] * 30 + [None] * 10 + [f"small {n}" for n in range(30)]
    return [
        (
            rng.choice(shops),
            n,
            rng.choice([5.0, rng.random(), rng.randint(-9, 9) / 2]),
            n % 4,
        )
        for n in range(600)
    ]


def group_by_shop(rows):
    return {
        shop: [row for row in rows if row[0] == shop]
        for shop in {row[0] for row in rows}
    }


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_running_totals_are_independent_of_partition_count(spark, rows, slices):
    expected = []
    for group in group_by_shop(rows).values():
        group.sort(key=lambda row: (-row[2], row[1]))
        weights = [row[3] for row in group]
        expected += [
            (*row, sum(weights[: n + 1]), sum(weights)) for n, row in enumerate(group)
        ]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        totals = ranking.with_running_totals(
            table(spark, SCHEMA, rows), [desc("value"), "id"], ["weight"], ["shop"]
        )
    assert_same_rows(totals.collect(), expected)


def test_row_number_avoids_single_partition_sort(spark):
    tied_df = spark.range(8000).withColumn("value", lit(1.0))
    ranked_df = ranking.with_row_number(tied_df, ["value", "id"], size="rows")
    assert ranked_df.where(
        (col("place") != col("id") + 1) | (col("rows") != 8000)
    ).isEmpty()
    partition_sizes = (
        ranked_df.select(input_file_name().alias("slice")).groupBy("slice").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 2000


def test_top_k_per_group(spark, rows):
    expected = [
        (*row, rank)
        for group in group_by_shop(rows).values()
        for rank, row in enumerate(
            sorted(group, key=lambda row: (-row[2], row[1]))[:5], start=1
        )
    ]
    assert_same_rows(
        ranking.top_k(
            table(spark, SCHEMA, rows), 5, [desc("value"), "id"], ["shop"]
        ).collect(),
        expected,
    )


def test_medians_skip_nulls(spark, rows):
    with_nulls = table(
        spark, SCHEMA, [*rows, ("big", -1, None, 0), ("unknown", -2, None, 0)]
    )
    medians = (
        ranking.cumulative_distribution(with_nulls, "value", ["shop"])
        .groupBy("shop")
        .agg(ranking.median("value"))
    )
    expected = [
        (shop, statistics.median(row[2] for row in group))
        for shop, group in group_by_shop(rows).items()
    ]
    assert_same_rows(medians.collect(), [*expected, ("unknown", None)])


def test_percentile_rank_averages_ties(spark, rows):
    values = pd.Series([row[2] for row in rows])
    ranks = ranking.cumulative_distribution(table(spark, SCHEMA, rows), "value").select(
        "value", ranking.percentile_rank()
    )
    assert_same_rows(
        ranks.collect(), set(zip(values, values.rank(pct=True), strict=True))
    )


def test_range_partitioning_is_balanced_and_uses_one_shuffle(spark):
    df = spark.range(40_000).selectExpr(
        "id", "if(id % 3 = 0, null, string(id % 50)) AS shop", "id % 7 / 2 AS value"
    )
    partitioned_df = ranking._range_partition(df, ["shop", desc("value"), "id"])
    plan = get_final_plan(partitioned_df)
    assert plan.count("Exchange") == 1 and "from_json" not in plan
    partition_ids = partitioned_df.orderBy("shop", desc("value"), "id").toPandas()[
        "_slice"
    ]
    assert (
        partition_ids.is_monotonic_increasing
        and partition_ids.value_counts().max()
        < 2 * 40_000 / partition_ids.nunique()
        < 40_000
    )
