"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

1. Documents with identical shingle sets are deduplicated to one representative.
2. With shingles ordered from rare to common, two similar sets share at least ``OVERLAP`` of their leading elements,
   their *prefixes*. This reduces the problem to an overlap join on prefixes.
3. *Light* (small) sets enumerate the ``OVERLAP``-subsets of their prefix and join on equal subsets. *Heavy* sets
   scan the inverted lists of their prefix and count overlaps. The size boundary minimizes the combined cost.
4. Candidates are verified on their full sets.

Document pairs are never materialized as rows. Likely matches are grouped into *blocks* of bounded size, inverted
lists reference blocks instead of sets, and each set is routed to every block containing one of its candidates. The
sets for a pair of blocks (a *tile*) are compared in one matrix product, which yields a count and one link per set.

A cluster of near-duplicates too large for one block is first linked within random blocks. Sets already known to be
connected are skipped as candidates, so the cost of a dense cluster is linear in its size. Only members that remain
unconnected are compared with all the others. If every link must be counted, all members are compared.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from servicebay.llm.arrays import expand_counts, run_start_mask
from servicebay.llm.components import connected_components
from servicebay.llm.shingles import frequency_sketch, shingle_sets
from servicebay.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    map_texts,
    prefilter_by_key,
    store,
)
from servicebay.operators.layout import repartition_if_needed
from servicebay.operators.relational import look_up

OVERLAP = 3

# Padding appended to every set so that even the smallest have ``OVERLAP`` elements to share.
_FILLERS = np.arange(1, OVERLAP)

_BLOCK_SETS = 512
_BLOCK_SHINGLES = 2**19
_GROUPS_PER_BLOCK = 8
_MATRIX_CELLS = 2**22
_SIZE_CLASSES_PER_DOUBLING = 4

# Set metadata columns included in each posting. Sets in the same group are known to be connected.
_POSTER = ("set_id", "size", "block", "group")


def similarity_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    boundary: int | None = None,
    sketch_cells: int = 2**24,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected
    component. ``count_links`` adds ``n_links``, the number of other documents directly linked to it. No link is
    missed; shingles are compared by 64-bit hashes. ``boundary`` overrides the cost-based minimum size of a heavy set.
    ``sketch_cells`` limits the size of the broadcast shingle frequency sketch. Neither affects the result.

    A null or blank text has no shingles and no links. Rows with a null id are skipped. Rows that share an id are
    treated as one document, represented by the text with the most shingles.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle must have a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(documents, id_column, text_column)
    sketch = documents.sparkSession.sparkContext.broadcast(
        frequency_sketch(texts, shingle_words, sketch_cells)
    )
    summarize = partial(_summarize_shingle_sets, shingle_words, min_similarity, sketch)
    summaries = store(
        map_texts(
            repartition_if_needed(texts),
            summarize,
            "doc_id long, size long, digest binary, prefix array<long>",
        )
    )
    sketch.destroy()

    largest_sets = summaries.groupBy("doc_id").agg(
        F.max(struct("size", "digest")).alias("set")
    )
    document_sets = largest_sets.select("doc_id", "set.*")
    sets = store(
        document_sets.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
    )
    prefixes = summaries.withColumnRenamed("doc_id", "set_id").join(
        sets, ["set_id", "digest"], "left_semi"
    )

    shared_postings = _shared_postings(prefixes)
    verify = partial(_verify, texts, sets, shingle_words, min_similarity)
    assignments = (
        _assign_leaders(shared_postings)
        if count_links
        else _merge_connected_groups(_assign_leaders(shared_postings), verify)
    )
    set_blocks = assignments.select("set_id", "group", _block_id().alias("block"))
    postings = store(
        shared_postings.join(set_blocks, "set_id")
        .select("signature", *_POSTER)
        .distinct()
    )
    links = verify(
        _route_to_candidate_blocks(
            postings,
            min_similarity,
            choose_size_boundary(postings) if boundary is None else boundary,
        )
    )

    edges = links.select("set_id", "root").union(assignments.select("set_id", "group"))
    components = connected_components(edges, "set_id", "root").toDF(
        "set_id", "component"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = (
        sets.join(components, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(
            "digest",
            "copies",
            coalesce("component", "set_id").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    has_words = col("size") > 0
    return look_up(
        document_sets, store(classes), ["digest"], "copies", "doc_id"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        *(
            [when(has_words, col("n_links")).otherwise(0).alias("n_links")]
            if count_links
            else []
        ),
    )


def _hash_shingle_set(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _summarize_shingle_sets(
    width: int, least: Fraction, sketch: Broadcast, chunk: pa.RecordBatch
) -> Columns:
    frequencies = sketch.value

    def build_prefix(shingles: np.ndarray) -> np.ndarray:
        length = (
            len(shingles) - math.ceil(least * len(shingles)) + OVERLAP
            if len(shingles)
            else 0
        )
        rarest_indices = np.argsort(
            frequencies[shingles % len(frequencies)], kind="stable"
        )[:length]
        return np.concatenate([shingles[rarest_indices], _FILLERS])[:length]

    sets = shingle_sets(chunk["text"], width)
    return (
        chunk["doc_id"],
        list(map(len, sets)),
        list(map(_hash_shingle_set, sets)),
        list(map(build_prefix, sets)),
    )


def _shared_postings(prefixes: DataFrame) -> DataFrame:
    """Return postings for elements found in multiple prefixes, with each inverted list's length and smallest set id."""
    postings = prefixes.select("set_id", "size", explode("prefix").alias("signature"))
    list_stats = postings.groupBy("signature").agg(
        count("*").alias("length"), F.min("set_id").alias("leader")
    )
    return store(
        postings.join(store(list_stats.filter(col("length") > 1)), "signature")
    )


def _assign_leaders(shared_postings: DataFrame) -> DataFrame:
    """Assign each set that could have a match the ``leader`` of its longest inverted list and a singleton ``group``.

    Any block assignment would produce the same links. This one co-locates near-duplicates, so they probe few blocks.
    """
    leader = F.min(struct(-col("length"), "leader"))["leader"].alias("leader")
    sets = (
        shared_postings.groupBy("set_id", "size")
        .agg(leader, count("*").alias("shared"))
        .filter(col("shared") >= OVERLAP)
    )
    return _with_block_counts(
        sets.select("set_id", "size", "leader", col("set_id").alias("group"))
    )


def _with_block_counts(assignments: DataFrame) -> DataFrame:
    """Add ``blocks``, the number of blocks needed for all sets assigned to the same leader."""
    assignments = store(assignments)
    load = F.sum(greatest("size", lit(_BLOCK_SHINGLES // _BLOCK_SETS)))
    block_counts = assignments.groupBy("leader").agg(
        ceil(load / _BLOCK_SHINGLES).alias("blocks")
    )
    return assignments.join(store(block_counts), "leader")


def _block_id(seed: int = 0) -> Column:
    return xxhash64("leader", lit(seed), pmod(xxhash64("set_id", lit(seed)), "blocks"))


def _merge_connected_groups(
    assignments: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge connected sets in a multi-block cluster into one ``group``, and give large groups dedicated blocks.

    Each set is compared within its block under two different random partitionings, so components span blocks.
    """
    multi_block_sets = assignments.filter(col("blocks") > 1)
    if not multi_block_sets.count():
        return assignments
    routes = multi_block_sets.select(
        "set_id", explode(array(_block_id(1), _block_id(2))).alias("block")
    )
    links = verify(routes.withColumn("hosts", array("block")))
    roots = connected_components(links, "set_id", "root").toDF("set_id", "root")
    group_sizes = store(roots.groupBy(col("root").alias("group")).count())
    grouped = assignments.join(roots, "set_id", "left").withColumn(
        "group", coalesce("root", "set_id")
    )
    leader = when(
        col("count") >= _BLOCK_SETS / _GROUPS_PER_BLOCK, xxhash64("group")
    ).otherwise(col("leader"))
    with_group_sizes = grouped.join(group_sizes, "group", "left")
    return _with_block_counts(
        with_group_sizes.select("set_id", "size", leader.alias("leader"), "group")
    )


def choose_size_boundary(postings: DataFrame) -> int:
    """Return the minimum heavy set size that minimizes light-set subsets plus heavy-set inverted list entries.

    Costs are aggregated over all postings into geometrically growing size classes, so at most about 130 rows
    are collected to the driver.
    """
    block_counts = store(
        postings.groupBy("signature").agg(count_distinct("block").alias("width"))
    )
    by_set = postings.join(block_counts, "signature").groupBy("set_id", "size")
    n_subsets = math.prod((count("*") - i) / (i + 1) for i in range(OVERLAP))
    costs = by_set.agg((n_subsets - F.sum("width")).alias("extra_if_light"))
    by_class = costs.groupBy(floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING))
    size_classes = by_class.agg(
        F.max("size").alias("size"), F.sum("extra_if_light").alias("extra")
    ).collect()
    size_classes.sort(key=lambda row: row["size"])
    n_light_classes = int(
        np.argmin(np.cumsum([0, *(row["extra"] for row in size_classes)]))
    )
    return size_classes[n_light_classes - 1]["size"] + 1 if n_light_classes else 0


def _route_to_candidate_blocks(
    postings: DataFrame, least: Fraction, boundary: int
) -> DataFrame:
    """Return each set that has candidates, with its own ``block`` and its candidates' blocks as ``hosts``."""
    light_postings = _subset_postings(postings.filter(col("size") < boundary))
    # The largest light sets are in the inverted lists too, since they can be similar to the smallest heavy ones.
    heavy_postings = postings.filter(col("size") >= math.ceil(least * boundary))
    all_postings = light_postings.withColumn("needed", lit(1)).unionByName(
        heavy_postings.withColumn("needed", lit(OVERLAP))
    )
    return store(
        _find_candidate_blocks(all_postings, least)
        .groupBy("set_id", "block")
        .agg(collect_set("host").alias("hosts"))
    )


def _subset_postings(postings: DataFrame) -> DataFrame:
    """Return postings whose signatures are hashes of the ``OVERLAP``-subsets of each set's shared prefix elements."""
    subsets = postings.groupBy(*_POSTER).agg(
        sort_array(collect_list("signature")).alias("rest")
    )
    subsets = subsets.withColumn("signature", lit(0).cast("long"))
    for _ in range(OVERLAP):
        subsets = subsets.select(
            "*", posexplode("rest").alias("place", "element")
        ).select(
            *_POSTER,
            xxhash64("signature", "element").alias("signature"),
            F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
        )
    return subsets.drop("rest")


def _find_candidate_blocks(postings: DataFrame, least: Fraction) -> DataFrame:
    """Pair each set with blocks where size-compatible sets from other groups share at least ``needed`` signatures."""
    inverted_index = postings.groupBy("signature", col("block").alias("host")).agg(
        when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    inverted_index = store(inverted_index).withColumn(
        "section", struct("signature", "only_group")
    )
    # Filter index sections before expanding them to blocks, so sets in a large group never join to its own blocks.
    sections = inverted_index.select("signature", "only_group", "section").distinct()
    cross_group_postings = postings.join(sections, "signature").filter(
        ~col("only_group").eqNullSafe(col("group"))
    )
    size = col("size")
    numerator = least.numerator
    denominator = least.denominator
    size_filter = (col("largest") * denominator >= size * numerator) & (
        size * denominator >= col("smallest") * numerator
    )
    hits = (
        cross_group_postings.join(inverted_index, "section")
        .filter(size_filter)
        .groupBy("set_id", "block", "host", "needed")
        .count()
    )
    return hits.filter(col("count") >= col("needed"))


def _verify(
    texts: DataFrame, sets: DataFrame, width: int, least: Fraction, visits: DataFrame
) -> DataFrame:
    """Verify candidates per tile, returning each linked set's link count and smallest reachable set id in that tile."""

    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        computed_sets = shingle_sets(chunk["text"], width)
        digests = chunk["digest"].to_pylist()
        # When several texts share an id, only the document's representative text is compared.
        shingles = [
            hashes if _hash_shingle_set(hashes) == digest else None
            for hashes, digest in zip(computed_sets, digests, strict=True)
        ]
        return (
            chunk["set_id"],
            chunk["copies"],
            chunk["block"],
            chunk["hosts"],
            shingles,
        )

    prefiltered = prefilter_by_key(
        texts.withColumnRenamed("doc_id", "set_id"), visits, "set_id"
    )
    candidate_texts = prefiltered.join(visits.join(sets, "set_id"), "set_id")
    schema = (
        "set_id long, copies long, block long, hosts array<long>, shingles array<long>"
    )
    tiles = (
        map_texts(candidate_texts, compute_shingles, schema)
        .filter(col("shingles").isNotNull())
        .withColumn("host", explode("hosts"))
        .withColumns(
            {"low": F.least("block", "host"), "high": greatest("block", "host")}
        )
        .drop("hosts", "host")
    )
    return store(
        map_groups(
            tiles,
            ["low", "high"],
            partial(_verify_candidates, least),
            "set_id long, links long, root long",
        )
    )


def _verify_candidates(least: Fraction, tile: pa.Table) -> Columns:
    ids, row_indices = np.unique(tile["set_id"].to_numpy(), return_index=True)
    shingles = tile["shingles"].combine_chunks().take(row_indices)
    sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
    intersections = _intersection_sizes(shingles.flatten().to_numpy(), sizes)
    adjacency = (
        intersections * least.denominator
        >= (sizes[:, None] + sizes - intersections) * least.numerator
    )
    np.fill_diagonal(adjacency, False)

    # Count each pair only in the tile for its own two blocks, to avoid double counting.
    block_ids = tile["block"].to_numpy()[row_indices]
    counted_links = (
        adjacency
        if tile["low"][0] == tile["high"][0]
        else adjacency & (block_ids[:, None] != block_ids)
    )
    has_link = adjacency.any(axis=1)
    return (
        ids[has_link],
        (counted_links @ tile["copies"].to_numpy()[row_indices])[has_link],
        ids[_component_roots(adjacency)][has_link],
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of concatenated sets. Only off-diagonal entries are meaningful."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_indices = expand_counts(sizes)[0][order[is_shared]]
    element_indices = np.cumsum(is_run_start[is_shared]) - 1
    n_elements = int(is_run_start[is_shared].sum())
    batch_size = max(_MATRIX_CELLS // len(sizes), 1)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for offset in range(0, n_elements, batch_size):
        start, end = np.searchsorted(element_indices, [offset, offset + batch_size])
        incidence = np.zeros(
            (len(sizes), min(batch_size, n_elements - offset)), np.float32
        )
        incidence[set_indices[start:end], element_indices[start:end] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
