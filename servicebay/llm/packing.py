"""Pack documents into training sequences with minimal padding and balanced compute cost.

With attention masked to each document, a piece of ``n`` tokens costs ``n + attention_weight * n ** 2``. Pieces are
assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.

The corpus is hash-partitioned into shards of a few thousand pieces, which are packed independently. Each shard is
a representative sample of the length distribution, so costs are as balanced across shards as within them.
"""

import math
from collections.abc import Sequence
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from servicebay.llm.arrays import (
    binary_array,
    expand_counts,
    flatten_bytes,
    lengths_to_offsets,
)
from servicebay.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    map_texts,
    total_bytes,
)
from servicebay.llm.tokens import Vocabulary
from servicebay.operators.layout import repartition_if_needed

# A transformer layer with hidden size h takes 24 h^2 n + 4 h n^2 FLOPs for n tokens. This is the ratio for h = 1024.
ATTENTION_WEIGHT = 1 / (6 * 1024)

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    attention_weight: float = ATTENTION_WEIGHT,
    shard_bytes: int = 2**23,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and assign every token to exactly one sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, contiguous from 0), ``cost`` and ``ids`` (little-endian uint32).
    A document is split only if it exceeds ``capacity`` or no sequence has room for it. Each shard holds about
    ``shard_bytes`` of text and needs less than one sequence of padding. Sequence ids are unique but not consecutive.

    Null or empty text is encoded as just the end-of-document token. Rows with a null id are dropped, and duplicate
    rows are all packed. Ties are broken by id for equal lengths and by lowest sequence for equal costs, so the result
    does not depend on input partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = select_id_and_text(documents, id_column, text_column)
    num_shards = total_bytes(texts) // shard_bytes + 1
    chunks_df = map_texts(
        repartition_if_needed(texts),
        partial(_encode_chunks, vocabulary, capacity),
        _CHUNK_SCHEMA,
    )
    sharded_df = chunks_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "start"), lit(num_shards))
    )
    pack = partial(
        _pack_shard, vocabulary.id_type, capacity, attention_weight, num_shards
    )
    return map_groups(sharded_df, ["shard"], pack, _PIECE_SCHEMA)


def padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence: ordered ``doc_ids`` and ``lengths``, ``cost`` and padded ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        F.sum("cost").alias("cost"),
        rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def _encode_chunks(
    vocabulary: Vocabulary, capacity: int, texts: pa.RecordBatch
) -> Columns:
    ids, offsets = vocabulary.encode(texts["text"])
    lengths = np.diff(offsets)
    row_idx, chunk_idx = expand_counts(-(-lengths // capacity))
    start = chunk_idx * capacity
    return (
        texts["doc_id"].take(row_idx),
        start,
        lengths[row_idx],
        binary_array(ids, np.append(offsets[row_idx] + start, len(ids))),
    )


def _pack_shard(
    id_type: np.dtype,
    capacity: int,
    attention_weight: float,
    shards: int,
    chunks: pa.Table,
) -> Columns:
    sort_keys = [
        ("size", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
        ("ids", "ascending"),
    ]
    chunks = chunks.append_column("size", pc.binary_length(chunks["ids"])).sort_by(
        sort_keys
    )
    data, offsets = flatten_bytes(chunks["ids"].combine_chunks())
    assignments = assign(
        (np.diff(offsets) // id_type.itemsize).tolist(), capacity, attention_weight
    )
    chunk_idx, chunk_offset, length, sequence_id, sequence_offset = np.array(
        sorted(assignments)
    ).T
    return (
        chunks["doc_id"].take(chunk_idx),
        chunks["start"].to_numpy()[chunk_idx] + chunk_offset,
        length,
        chunks["doc_tokens"].take(chunk_idx),
        sequence_id * shards + chunks["shard"][0].as_py(),
        sequence_offset,
        length + attention_weight * length**2,
        binary_array(data.view(id_type).astype("<u4"), lengths_to_offsets(length)),
    )


def assign(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack items into the fewest possible sequences. ``lengths`` must be descending and at most ``capacity``.

    Returns (item index, offset in item, length, sequence id, offset in sequence) for each piece. Items that fit in
    no sequence are deferred until the rest are placed, then split across the sequences with the most free space.
    """
    num_sequences = math.ceil(sum(lengths) / capacity)
    token_counts = [0] * num_sequences
    costs = [0.0] * num_sequences
    pieces = []
    deferred = []
    # Two min-heaps: sequences known to have room, keyed by cost, and the rest, keyed by token count.
    cost_heap = []
    size_heap = [(0, sequence_id) for sequence_id in range(num_sequences)]

    def add_piece(
        item_idx: int, item_offset: int, length: int, sequence_id: int
    ) -> None:
        pieces.append(
            (item_idx, item_offset, length, sequence_id, token_counts[sequence_id])
        )
        token_counts[sequence_id] += length
        costs[sequence_id] += length + attention_weight * length**2
        heappush(size_heap, (token_counts[sequence_id], sequence_id))

    for item_idx, length in enumerate(lengths):
        while size_heap and size_heap[0][0] + length <= capacity:
            _, sequence_id = heappop(size_heap)
            heappush(cost_heap, (costs[sequence_id], sequence_id))
        if cost_heap:
            add_piece(item_idx, 0, length, heappop(cost_heap)[1])
        else:
            deferred.append(item_idx)

    size_heap.extend(
        (token_counts[sequence_id], sequence_id) for _, sequence_id in cost_heap
    )
    heapify(size_heap)
    for item_idx in deferred:
        item_offset = 0
        while item_offset < lengths[item_idx]:
            used_tokens, sequence_id = heappop(size_heap)
            length = min(lengths[item_idx] - item_offset, capacity - used_tokens)
            add_piece(item_idx, item_offset, length, sequence_id)
            item_offset += length
    return pieces
