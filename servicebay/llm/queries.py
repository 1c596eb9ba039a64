"""Predefined corpus queries over a data directory.

The input tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding). Texts and token ids are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from servicebay.llm import toxicity
from servicebay.llm.credentials import DETECTORS, find_credentials
from servicebay.llm.decontamination import find_benchmark_passages
from servicebay.llm.jaccard import similarity_classes
from servicebay.llm.neighbours import nearest_neighbours
from servicebay.llm.packing import pack_documents
from servicebay.llm.repeats import remove_repeats
from servicebay.llm.token_files import read_documents, write_token_files
from servicebay.llm.tokens import Vocabulary
from servicebay.llm.url_filter import ALLOW, BLOCK, build_url_index, with_url_verdicts
from servicebay.operators.relational import create_small_dataframe
from servicebay.sources.scratch import new_scratch_path
from servicebay.sources.tables import read_table

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

PACKING_END_ID = 1
FILE_END_ID = 0


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    return find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced sequences of 2,048 tokens and return the position of each piece."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(PACKING_END_ID),
        capacity=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to allow or block each page. Pages that match no rule are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_verdicts(
        pages, build_url_index(rules, new_scratch_path(spark))
    ).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte window that occurs in an earlier document."""
    return remove_repeats(read_table(spark, data_dir, "documents"), window=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, from a model trained without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.offending_sentences(documents, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "sentences"
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credential findings per document.

    Returns counts by kind and a checksum for the strong findings, and lists all findings as ``kind:start:end``.
    A strong finding spans its full match, so an assignment is covered from its name to the end of its value.
    """
    documents = read_table(spark, data_dir, "documents")
    detector_order = array_position(
        lit([detector.kind for detector in DETECTORS]), col("kind")
    )
    start = when(col("weak"), col("start")).otherwise(col("match_start"))
    finding = struct(
        start, detector_order, concat_ws(":", "kind", start, "end").alias("label")
    )
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]

    def concat_labels(findings: Column) -> Column:
        return array_join(sort_array(collect_list(findings))["label"], ",")

    doc_ids = documents.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(find_credentials(documents), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"n_{kind}")
                for kind in strong_kinds
            ),
            sha2(concat_labels(when(~col("weak"), finding)), 256).alias("base_sha256"),
            concat_labels(when(col("kind").isNotNull(), finding)).alias("spans"),
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def document_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``similar_documents`` with the number of near-duplicates directly linked to each document."""
    documents = read_table(spark, data_dir, "documents")
    return similarity_classes(
        documents, shingle_words=3, threshold=0.9, count_links=True
    )


def token_file_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as Arrow token files, by default to a temporary directory, and list the files' contents."""
    output_dir = output or new_scratch_path(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.load(FILE_END_ID),
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
