"""Detect benchmark contamination in documents using only built-in DataFrame functions.

Each sliding window with the same word count as a benchmark item gets a 64-bit SimHash (Charikar, STOC 2002).
Fingerprints are split into four blocks, and two within Hamming distance ``radius`` differ in at most ``radius // 4``
bits of some block. Items are indexed under all such block variants, so an equi-join finds every item within the radius
(multi-index hashing; Norouzi, Punjani and Fleet, CVPR 2012). Candidates are then verified by the weighted Jaccard
similarity of their shingles.

There is one window per word position and item size. A window that covers too little shingle weight of every item of
its size would fail verification regardless of its fingerprint, so segments containing only such windows are pruned
before fingerprinting. A common phrase that happens to appear in an item therefore costs only one lookup.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log1p,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from servicebay.functions.numeric import constant_array
from servicebay.llm.tasks import select_id_and_text, store
from servicebay.operators.layout import repartition_if_needed
from servicebay.session import temporary_settings

BLOCKS, BLOCK_BITS = 4, 16

# Narrow numeric tables are broadcast up to this many rows (about 40 MB). Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 10**6

# Weights are scaled to integers so that their sums do not depend on the order of addition.
_WEIGHT_SCALE = 10**6

# The mask selects bits i and i + 32 of a hash shifted by i, so one 64-bit sum counts the votes for two bits.
_LANES, _TWO_BITS = 32, 2**32 + 1

_SEGMENT_KEY = ["doc_id", "size", "stretch", "variant"]


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 11,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Return the most similar window for each matching document and benchmark item. Ties go to the earliest.

    The columns are ``doc_id``, ``item_id``, ``start_word`` (zero-based), ``n_words``, ``distance`` (at most ``radius``
    bits) and ``similarity`` (at least ``threshold``). Words are case-insensitive runs of letters and digits. Each
    shingle occurrence has the IDF weight ``ln(1 + items / items containing it)``, which down-weights text shared by
    many items. A shingle that appears in no item gets the same weight as the rarest.

    An item shorter than a shingle must appear in full. A document shorter than an item is treated as one window.
    Null, empty and wordless texts never match, on either side. Rows with a null id are skipped. Rows that share an
    id are searched separately and reported once.
    """
    if not 0 < threshold <= 1 or not 0 <= radius <= 64 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, radius from 0 to 64, and shingle_words positive"
        )
    texts = select_id_and_text(documents, id_column, text_column)
    items = _prepare_benchmark_items(
        select_id_and_text(benchmark, item_id_column, item_text_column), shingle_words
    )
    weight = F.round(
        log1p(items.count() / coalesce("holders", lit(1))) * _WEIGHT_SCALE
    ).cast("long")
    item_shingles = _materialize_lookup_table(
        _weighted_item_shingles(items, shingle_words, weight), broadcast_rows
    )

    # Whole-stage codegen is required for exploded rows to share a text's word array instead of each copying it.
    with temporary_settings(
        documents.sparkSession, {"spark.sql.codegen.wholeStage": "true"}
    ):
        candidate_segments = _materialize_lookup_table(
            _find_candidate_segments(texts, item_shingles, threshold), broadcast_rows
        )
    segments = store(_extract_segments(texts, candidate_segments))
    item_segments = items.withColumns(
        {"doc_id": col("item_id"), "stretch": lit(0), "variant": col("item")}
    )
    item_fingerprints = window_fingerprints(item_segments).select(
        col("variant").alias("item"), "size", "fingerprint"
    )
    candidates = join_within_hamming_radius(
        window_fingerprints(segments), item_fingerprints, radius, broadcast_rows
    )

    words = F.slice("words", col("skipped") + 1, col("size"))
    windows = candidates.join(segments, _SEGMENT_KEY).withColumn("words", words)
    scored = _with_similarity(store(windows), item_shingles, shingle_words, weight)
    matches = scored.filter(col("similarity") >= threshold)
    start = (
        (col("stretch") * col("size") + col("skipped")).cast("long").alias("start_word")
    )
    best = F.min(
        struct(-col("similarity"), start, "n_words", "distance", "similarity")
    ).alias("best")
    best_matches = matches.groupBy("doc_id", "item_id").agg(best)
    return best_matches.select(
        "doc_id",
        "item_id",
        "best.start_word",
        "best.n_words",
        "best.distance",
        "best.similarity",
    )


def window_fingerprints(segments: DataFrame) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of every window of ``size`` consecutive ``words`` in each segment.

    ``skipped`` is the window's word offset in the segment. Bit votes are running sums: each step adds the incoming
    word and subtracts the outgoing one. A bit is set if it is set in more than half of the word hashes.
    """
    position, size = col("place"), col("size")
    steps = transform(
        "words",
        lambda word, i: struct(
            i.alias("place"),
            xxhash64(word).alias("enters"),
            when(i >= size, xxhash64(get("words", i - size)))
            .otherwise(0)
            .alias("leaves"),
        ),
    )
    rows = segments.select(
        *_SEGMENT_KEY,
        least(size, F.size("words")).alias("n_words"),
        steps.alias("steps")
    )
    rows = rows.select(*_SEGMENT_KEY, "n_words", inline_outer("steps"))

    def extract_lane_bits(hash_column: str, lane: int) -> Column:
        return shiftrightunsigned(hash_column, lane).bitwiseAND(_TWO_BITS)

    cumulative_window = (
        Window.partitionBy(*_SEGMENT_KEY)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    votes = [
        F.sum(
            extract_lane_bits("enters", lane) - extract_lane_bits("leaves", lane)
        ).over(cumulative_window)
        for lane in range(_LANES)
    ]
    # Repartition first so that the shuffle moves two hashes per row instead of one value per lane.
    with_votes = (
        rows.repartition(*_SEGMENT_KEY)
        .withColumn("votes", array(*votes))
        .filter(position >= col("n_words") - 1)
    )

    def compute_majority_bits(lane: int) -> Column:
        low, high = col("votes")[lane].bitwiseAND(2**32 - 1), shiftright(
            col("votes")[lane], 32
        )
        low, high = ((2 * count > col("n_words")).cast("long") for count in (low, high))
        return shiftleft(low, lane).bitwiseOR(shiftleft(high, lane + _LANES))

    fingerprint = reduce(
        lambda left, right: left.bitwiseOR(right),
        map(compute_majority_bits, range(_LANES)),
    )
    offset = position + 1 - col("n_words")
    return with_votes.select(
        *_SEGMENT_KEY,
        "n_words",
        offset.alias("skipped"),
        fingerprint.alias("fingerprint")
    )


def join_within_hamming_radius(
    windows: DataFrame,
    items: DataFrame,
    radius: int,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each window once to every ``item`` of the same ``size`` with a ``fingerprint`` within ``radius`` bits."""
    block_radius = radius // BLOCKS
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(block_radius + 1)
        for bits in combinations(range(BLOCK_BITS), n)
    ]

    def split_into_blocks(value: Column) -> list[Column]:
        return [
            shiftrightunsigned(value, n * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1)
            for n in range(BLOCKS)
        ]

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            posexplode(array(*split_into_blocks(col("fingerprint")))).alias(
                "block", "bits"
            ),
        )

    variants = explode_blocks(items).withColumn(
        "flip", explode(constant_array(flip_masks, "long"))
    )
    bits = col("bits").bitwiseXOR(col("flip")).alias("bits")
    index = variants.select(
        "size", "block", bits, "item", col("fingerprint").alias("own")
    )
    differing_bits = col("fingerprint").bitwiseXOR(col("own"))
    matching_blocks = [
        when(bit_count(block) <= block_radius, n)
        for n, block in enumerate(split_into_blocks(differing_bits))
    ]
    return (
        explode_blocks(windows)
        .join(
            _materialize_lookup_table(index, broadcast_rows), ["size", "block", "bits"]
        )
        .filter(
            (col("block") == coalesce(*matching_blocks))
            & (bit_count(differing_bits) <= radius)
        )
        .select(*windows.columns, "item", bit_count(differing_bits).alias("distance"))
    )


def _materialize_lookup_table(df: DataFrame, broadcast_rows: int) -> DataFrame:
    """Materialize a table and, if it is small, add a broadcast hint that also covers its projections and aggregates."""
    materialized = store(df)
    return (
        broadcast(materialized)
        if materialized.count() <= broadcast_rows
        else materialized
    )


def _words() -> Column:
    # Normalize to upper case, because lower-casing would not make a sharp s match "SS".
    return array_remove(split(upper("text"), r"[^\p{L}\p{N}\p{M}]+"), "").alias("words")


def _shingle_hash(width: int) -> Column:
    """Hash the shingle starting at index ``place`` in ``words``. Shingles near the end of the array are truncated."""
    return xxhash64(*(get("words", col("place") + n) for n in range(width)))


def _shingles(shingle_words: int) -> Column:
    """Return the shingle hashes of ``words``. An array shorter than ``shingle_words`` produces one shingle."""
    starts = sequence(lit(0), greatest(F.size("words") - shingle_words, lit(0)))
    return transform(
        starts,
        lambda start: xxhash64(
            *(get("words", start + n) for n in range(shingle_words))
        ),
    )


def _prepare_benchmark_items(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Tokenize and deduplicate items, dropping wordless ones. ``item`` distinguishes texts sharing an ``item_id``."""
    items = texts.select(col("doc_id").alias("item_id"), _words()).distinct()
    size = F.size("words")
    derived_columns = {
        "item": xxhash64("item_id", "words"),
        "size": size,
        "width": least(size, lit(shingle_words)),
    }
    return store(items.withColumns(derived_columns).filter(size > 0))


def _count_shingles(
    df: DataFrame, keys: Sequence[str], shingle_words: int, count_column: str
) -> DataFrame:
    shingles = df.select(*keys, explode(_shingles(shingle_words)).alias("shingle"))
    return shingles.groupBy(*keys, "shingle").agg(F.count("*").alias(count_column))


def _weighted_item_shingles(
    items: DataFrame, shingle_words: int, weight: Column
) -> DataFrame:
    """Return each item's distinct shingles with their item count (``holders``), ``weight`` and total ``item_weight``."""
    counts = _count_shingles(
        items, ["item", "item_id", "size", "width"], shingle_words, "in_item"
    )
    item_frequencies = counts.groupBy("shingle").agg(F.count("*").alias("holders"))
    item_weight = F.sum(col("in_item") * weight).over(Window.partitionBy("item"))
    return counts.join(item_frequencies, "shingle").withColumns(
        {"weight": weight, "item_weight": item_weight}
    )


def _find_candidate_segments(
    texts: DataFrame, item_shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return the segments whose shingles could cover ``threshold`` of the weight of an item of their ``size``.

    Segment ``n`` contains the windows with a start offset in ``[n * size, (n + 1) * size)``. Each shingle
    contributes its largest weight share in any item of that size, rounded up, so there are no false negatives.
    """
    widths = sorted(
        row["width"] for row in item_shingles.select("width").distinct().collect()
    ) or [1]
    share = floor(col("weight") / col("item_weight") * _WEIGHT_SCALE) + 1
    max_shares = item_shingles.groupBy("shingle", "size").agg(
        F.max(share).alias("share")
    )

    # Outer generators stop Spark from tokenizing each text a second time just to check for an empty array.
    words = (
        repartition_if_needed(texts)
        .select("doc_id", _words())
        .select("*", posexplode_outer("words").alias("place", "word"))
    )
    shingle = explode_outer(array(*map(_shingle_hash, widths))).alias("shingle")
    hits = words.select("doc_id", "place", shingle).join(max_shares, "shingle")
    segment_index = floor(col("place") / col("size")).cast("int")
    segment_hits = hits.withColumn(
        "stretch", explode(array(segment_index, segment_index - 1))
    ).filter(col("stretch") >= 0)
    totals = segment_hits.groupBy("doc_id", "size", "stretch").agg(
        F.sum("share").alias("share")
    )
    return totals.filter(col("share") >= int(threshold * _WEIGHT_SCALE)).drop("share")


def _extract_segments(texts: DataFrame, candidate_segments: DataFrame) -> DataFrame:
    """Extract the ``words`` of each candidate segment."""
    by_document = candidate_segments.groupBy("doc_id").agg(
        collect_list(struct("size", "stretch")).alias("wanted")
    )
    candidate_texts = (
        texts.join(candidate_segments, "doc_id", "left_semi")
        .distinct()
        .join(store(by_document), "doc_id")
    )
    candidate_texts = candidate_texts.select(
        "doc_id", xxhash64("text").alias("variant"), "wanted", _words()
    )
    slices = transform(
        "wanted",
        lambda segment: segment.withField(
            "words",
            F.slice("words", segment.stretch * segment.size + 1, 2 * segment.size - 1),
        ),
    )
    segments = candidate_texts.select("doc_id", "variant", inline(slices))
    return segments.filter(
        F.size("words") >= when(col("stretch") > 0, col("size")).otherwise(1)
    )


def _with_similarity(
    windows: DataFrame, item_shingles: DataFrame, shingle_words: int, weight: Column
) -> DataFrame:
    """Add ``item_id`` and the weighted Jaccard ``similarity`` to candidate windows.

    Each distinct window text is scored once per item, regardless of how many documents contain it.
    """
    item_weights = item_shingles.select("item", "item_id", "item_weight").distinct()
    windows = windows.withColumn("wording", unhex(sha2(array_join("words", " "), 256)))
    intersection_count = least("in_window", coalesce("in_item", lit(0)))
    weight_sums = (
        _count_shingles(
            windows.dropDuplicates(["item", "wording"]),
            ["item", "wording"],
            shingle_words,
            "in_window",
        )
        .join(item_shingles.select("shingle", "holders").distinct(), "shingle", "left")
        .join(
            item_shingles.select("item", "shingle", "in_item"),
            ["item", "shingle"],
            "left",
        )
        .groupBy("item", "wording")
        .agg(
            F.sum(intersection_count * weight).alias("shared"),
            F.sum(col("in_window") * weight).alias("window_weight"),
        )
    )
    similarity = col("shared") / (
        col("window_weight") + col("item_weight") - col("shared")
    )
    scored = weight_sums.join(item_weights, "item").select(
        "item", "wording", "item_id", similarity.alias("similarity")
    )
    return windows.drop("words").join(store(scored), ["item", "wording"])
