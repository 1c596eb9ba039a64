import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import arrow_udf, col, repeat, rpad

from servicebay.llm.tasks import CHUNK_BYTES, map_groups, map_partitions
from servicebay.llm.toxicity import ToxicityModel, toxicity_score

TEXTS, TEXT_BYTES = 100, 100_000


@pytest.fixture
def texts(spark):
    """Return one partition holding several Arrow batches of text, in a session no operator has configured yet."""
    df = spark.newSession().range(TEXTS, numPartitions=1)
    return df.select(
        col("id").alias("doc_id"),
        rpad(col("id").cast("string"), TEXT_BYTES, " a").alias("text"),
    )


def collect_batch_sizes(df):
    def measure_batches(batches):
        return (
            [[pc.sum(pc.binary_length(batch["text"])).as_py()]] for batch in batches
        )

    return [
        row.size for row in map_partitions(df, measure_batches, "size long").collect()
    ]


def test_map_partitions_limits_arrow_batch_size(texts):
    sizes = collect_batch_sizes(texts)
    assert sum(sizes) == TEXTS * TEXT_BYTES
    assert max(sizes) <= CHUNK_BYTES + TEXT_BYTES


def test_toxicity_scoring_limits_arrow_batch_size(texts):
    @arrow_udf("long")
    def count_batch_rows(values: pa.Array) -> pa.Array:
        return pa.array([len(values)] * len(values))

    model = ToxicityModel(np.empty(0, np.int64), np.empty(0), -30.0, 0.0)
    scored_rows = texts.select(
        toxicity_score(texts, model), count_batch_rows("text").alias("rows")
    ).collect()
    assert len(scored_rows) == TEXTS
    assert max(row.rows for row in scored_rows) * TEXT_BYTES <= CHUNK_BYTES + TEXT_BYTES


def test_text_or_group_exceeding_batch_size_is_not_split(texts):
    assert (
        collect_batch_sizes(
            texts.filter("doc_id < 2").withColumn("text", repeat("text", 50))
        )
        == [50 * TEXT_BYTES] * 2
    )
    keyed_df = texts.withColumn("half", col("doc_id") % 2)
    assert (
        map_groups(
            keyed_df, ["half"], lambda group: [[len(group)]], "rows long"
        ).collect()
        == [(TEXTS // 2,)] * 2
    )


def test_session_batch_size_config_is_not_overridden(texts):
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert collect_batch_sizes(texts) == [TEXTS * TEXT_BYTES]
