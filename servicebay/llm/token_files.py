"""Store token ids as Arrow files of fixed-length sequences that a trainer can index without copying or parsing.

A directory contains one file per document id range and a Parquet ``manifest`` that lists the files in order. The
manifest is written last, so a directory without one is incomplete. Each file has one row per sequence:

- ``ids`` and ``mask``: fixed-size lists. Documents are packed contiguously and may span rows.
  Only the last row of a file is padded, and ``mask`` is false for the padding.
- ``doc_ids`` and ``doc_tokens``: the ids and total token counts of the documents that end in the row. The
  end-of-document token cannot mark the boundaries, because it may also occur as an ordinary token.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from servicebay.llm.arrays import binary_array, lengths_to_offsets
from servicebay.llm.arrow_files import create_file, new_file_name, open_file
from servicebay.llm.tasks import (
    Columns,
    select_id_and_text,
    iter_chunks,
    map_partitions,
    store,
)
from servicebay.llm.tokens import Vocabulary
from servicebay.operators.layout import estimate_task_count
from servicebay.operators.ranking import with_running_totals
from servicebay.sources import filesystem

MANIFEST = "manifest"


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents and write them in ascending id order to a new directory shared by all executors.

    Returns the manifest: ``file``, ``start`` (global token offset), ``n_tokens`` and ``n_sequences``. A completed
    directory is never overwritten. A null or empty text produces only the end-of-document token. Rows with a null id
    are dropped; rows with duplicate ids are all written, ordered by text. Empty input produces no token files.
    """
    spark = documents_df.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, filesystem.join(folder, MANIFEST)):
        raise FileExistsError(f"{folder} already holds token files")
    texts_df = select_id_and_text(documents_df, id_column, text_column)
    sorted_df = texts_df.repartitionByRange(
        estimate_task_count(texts_df), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    write_partition = partial(
        _write_file, folder, vocabulary, sequence_length, sequences_per_batch
    )
    files_df = store(
        map_partitions(
            sorted_df,
            write_partition,
            "number int, file string, n_tokens long, n_sequences long",
        )
    )
    start = (col("n_tokens_running") - col("n_tokens")).alias("start")
    manifest_df = with_running_totals(files_df, ["number"], ["n_tokens"]).select(
        "file", start, "n_tokens", "n_sequences"
    )
    manifest_df.write.parquet(filesystem.join(folder, MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed directory."""
    return spark.read.parquet(filesystem.join(folder, MANIFEST))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tokenized documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers and include the end-of-document token.
    """
    files_df = read_manifest(spark, folder)
    read_partition = partial(_read_files, filesystem.qualify_path(spark, folder))
    partitioned_df = files_df.repartitionByRange(max(files_df.count(), 1), "start")
    return map_partitions(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random access to a file's sequences. On a mounted file system, they are views of the memory-mapped file."""

    def __init__(self, path: str):
        self._reader = open_file(path)
        self._per_batch = self._reader.get_batch(0).num_rows
        last_batch_index = self._reader.num_record_batches - 1
        self._count = (
            last_batch_index * self._per_batch
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and its mask, which uses one bit per token."""
        batch_index, row_index = divmod(range(self._count)[number], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["ids"][row_index].values.to_numpy(zero_copy_only=True),
            batch["mask"][row_index].values,
        )


def _write_file(
    folder: str,
    vocabulary: Vocabulary,
    length: int,
    rows: int,
    texts: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    batches = _sequence_batches(vocabulary, length, rows, iter_chunks(texts))
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    n_tokens = 0
    n_sequences = 0
    file_name = new_file_name(partition_id)
    with create_file(filesystem.join(folder, file_name), first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_tokens += batch["mask"].flatten().true_count
            n_sequences += batch.num_rows
    yield [partition_id], [file_name], [n_tokens], [n_sequences]


def _sequence_batches(
    vocabulary: Vocabulary, length: int, rows: int, chunks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack texts into batches of exactly ``rows`` sequences. The last batch may be smaller."""
    tokens_per_batch = length * rows
    # Buffer the unwritten token ids, plus (id, token count, end offset) for each document that ends in the buffer.
    pending_ids = np.empty(0, vocabulary.id_type)
    doc_metadata = np.empty((0, 3), np.int64)
    for chunk in chunks:
        ids, offsets = vocabulary.encode(chunk["text"])
        chunk_metadata = np.column_stack(
            [
                chunk["doc_id"].to_numpy(),
                np.diff(offsets),
                len(pending_ids) + offsets[1:],
            ]
        )
        pending_ids = np.concatenate([pending_ids, ids])
        doc_metadata = np.concatenate([doc_metadata, chunk_metadata])
        while len(pending_ids) >= tokens_per_batch:
            n_complete_docs = np.searchsorted(
                doc_metadata[:, 2], tokens_per_batch, side="right"
            )
            yield _build_sequence_batch(
                pending_ids[:tokens_per_batch], doc_metadata[:n_complete_docs], length
            )
            pending_ids = pending_ids[tokens_per_batch:]
            doc_metadata = doc_metadata[n_complete_docs:] - [0, 0, tokens_per_batch]
    if len(pending_ids):
        yield _build_sequence_batch(pending_ids, doc_metadata, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_metadata: np.ndarray, length: int
) -> pa.RecordBatch:
    padded_ids = np.pad(ids, (0, -len(ids) % length))
    doc_ids, doc_tokens, doc_ends = doc_metadata.T
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded_ids) + 1, length), side="right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded_ids), length),
            "mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded_ids)) < len(ids)), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_tokens": pa.ListArray.from_arrays(list_offsets, doc_tokens),
        }
    )


def _read_files(folder: str, manifest: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        reader = open_file(filesystem.join(folder, entry["file"]))
        start = entry["start"]
        pending_ids = np.empty(0, "<u4")
        for batch in map(reader.get_batch, range(reader.num_record_batches)):
            pending_ids = np.concatenate(
                [
                    pending_ids,
                    batch["ids"].flatten().filter(batch["mask"].flatten()).to_numpy(),
                ]
            )
            lengths = batch["doc_tokens"].flatten().to_numpy()
            offsets = lengths_to_offsets(lengths)
            yield batch["doc_ids"].flatten(), start + offsets[
                :-1
            ], lengths, binary_array(pending_ids, offsets)
            start = start + offsets[-1]
            pending_ids = pending_ids[offsets[-1] :]
