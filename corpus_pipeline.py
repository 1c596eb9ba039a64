"""Corpus preparation pipeline: toxicity filtering, near-duplicate removal, decontamination, redaction and packing.

Each stage takes a session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except packing preserves its input columns, including any extra ones. Texts are
never truncated. Null and empty texts pass through and are packed as an end token; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from servicebay.functions.text import column
from servicebay.llm import toxicity
from servicebay.llm.credentials import find_credentials, redact
from servicebay.llm.decontamination import find_benchmark_passages
from servicebay.llm.jaccard import similarity_classes
from servicebay.llm.packing import pack_documents
from servicebay.llm.queries import PACKING_END_ID, is_held_out
from servicebay.llm.tasks import store, unique_column_name
from servicebay.llm.tokens import Vocabulary
from servicebay.operators.layout import repartition_if_needed
from servicebay.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``. Rows are scored by text, even with a null id."""
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return repartition_if_needed(docs).filter(
        toxicity.toxicity_score(docs, model) < toxicity.THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles.

    Rows with a null id are dropped because they are not traceable. For duplicate ids, the longest text is kept.
    """
    components = similarity_classes(docs, shingle_words=5, threshold=0.8)
    canonical_ids = store(
        components.filter(col("doc_id") == col("component_id")).select("doc_id")
    )
    rank_col = unique_column_name(docs, "place")
    longest_first = Window.partitionBy("doc_id").orderBy(
        octet_length("text").desc(), xxhash64("text")
    )
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").withColumn(
        rank_col, row_number().over(longest_first)
    )
    return ranked.filter(col(rank_col) == 1).select(*map(column, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` item, all rows sharing their ids, and rows with a null id."""
    matches = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = store(matches.select("doc_id").distinct())
    return (
        docs.dropna(subset="doc_id")
        .join(contaminated_ids, "doc_id", "left_anti")
        .select(*map(column, docs.columns))
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated credential parts, and update ``n_chars`` where the text length changed.

    Duplicate rows are each redacted. Rows with a null id are dropped.
    """
    length_col = unique_column_name(docs, "original_length")
    redacted = redact(
        docs.dropna(subset="doc_id").withColumn(length_col, length("text")),
        find_credentials(docs),
    )
    if "n_chars" in docs.columns:
        n_chars = when(length("text") != col(length_col), length("text")).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows with an id into cost-balanced 2,048-token sequences and return the chunks with their token ids."""
    return pack_documents(
        docs, Vocabulary.load(PACKING_END_ID), capacity=2048
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
