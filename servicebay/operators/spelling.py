"""Detect misspelled category values by fuzzy matching rare values to common ones, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    reverse,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from servicebay.schema import CATEGORY_COLUMNS, present_columns
from servicebay.sources.scratch import materialize, materialize_with_metrics

# A suggestion must be at least this many times as frequent as the value it corrects, and within edit distance 2.
MIN_ROW_RATIO = 20
_MAX_EDITS = 2

# Values up to this length are matched on deletion variants, whose count grows quadratically with length.
_SHORT_VALUE = 48

# Longer values are split into three segments and compared pairwise with the suggestions that share a segment,
# unless that segment's bucket holds more than this many suggestions.
_CROWD = 32

_PAIR = (
    "column_name",
    "suspect_value",
    "suspect_rows",
    "suggested_value",
    "suggested_rows",
)


def _with_deletion_variants(df: DataFrame) -> DataFrame:
    """Explode ``core`` into every variant with up to two characters deleted, stored in ``remainder``.

    ``first`` and ``second`` are the deleted positions, applied in that order; 0 means no deletion.
    """

    def delete_char(text: Column, position: Column) -> Column:
        return when(position == 0, text).otherwise(overlay(text, lit(""), position, 1))

    return (
        df.withColumn("first", explode(sequence(lit(0), length("core"))))
        .withColumn(
            "second", explode(sequence(lit(0), greatest(col("first") - 1, lit(0))))
        )
        .withColumn(
            "remainder",
            delete_char(delete_char(col("core"), col("first")), col("second")),
        )
    )


def _match_by_deletion_variants(
    suspects: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Generate candidate pairs within each ``bucket`` by symmetric delete matching on ``core``.

    Two strings within edit distance 2 always share a deletion variant. Suggestions with the same variant and
    deleted positions align with a suspect identically, so only the most frequent can be the best match. Keeping
    only that one bounds each suspect's candidate count by its length, however many similar values exist.
    """
    sort_key = struct(-col("suggested_rows"), "suggested_value")
    best = min_by(struct("suggested_value", "suggested_rows"), sort_key)
    best_suggestions = (
        _with_deletion_variants(suggestions)
        .groupBy("bucket", "remainder", "first", "second")
        .agg(best.alias("best"))
        .select("bucket", "remainder", "best.*")
    )
    return (
        _with_deletion_variants(suspects)
        .join(best_suggestions, ["bucket", "remainder"])
        .select(*_PAIR)
    )


def _short_candidates(suspects: DataFrame, suggestions: DataFrame) -> DataFrame:
    def prepare_values(df: DataFrame, column: str, max_length: int) -> DataFrame:
        short_values = df.filter(length(column) <= max_length)
        return short_values.withColumns(
            {"bucket": col("column_name"), "core": col(column)}
        )

    return _match_by_deletion_variants(
        prepare_values(suspects, "suspect_value", _SHORT_VALUE),
        prepare_values(suggestions, "suggested_value", _SHORT_VALUE + _MAX_EDITS),
    )


def _common_prefix_length(value: Column) -> Column:
    """Return an aggregate expression for the common prefix length of multiple distinct, equal-length strings."""
    char_matches = zip_with(
        split(F.min(value), ""),
        split(F.max(value), ""),
        lambda left, right: left == right,
    )
    return (array_position(char_matches, False) - 1).cast("int")


def _long_candidates(suspects: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Generate candidate pairs for long values, using each value's three segments as blocking keys.

    Two edits leave at least one segment intact, shifted by at most two positions. Oversized buckets fall back to
    deletion-variant matching after stripping the prefix and suffix common to their suggestions. This keeps the
    number of pairs linear in the number of values at any length.
    """
    num_segments = _MAX_EDITS + 1
    offsets = explode(sequence(lit(-_MAX_EDITS), lit(_MAX_EDITS)))

    def bucket_by_segment(df: DataFrame, column: str) -> DataFrame:
        start, end = (
            ((col("third") + step) * col("length") / num_segments).cast("int")
            for step in (0, 1)
        )
        segment_text = substr(col(column), start + col("shift") + 1, end - start)
        segments = df.withColumn("third", explode(lit(list(range(num_segments)))))
        bucket = struct(
            "column_name", "length", "third", xxhash64(segment_text).alias("digest")
        )
        return segments.withColumn("bucket", bucket).drop("length", "shift", "third")

    def strip_affixes(
        df: DataFrame, column: str, prefix_len: Column, suffix_len: Column
    ) -> DataFrame:
        core = substr(
            col(column), prefix_len + 1, length(column) - prefix_len - suffix_len
        )
        return df.filter(
            col("crowded") & (least(prefix_len, suffix_len) >= 0)
        ).withColumn("core", core)

    suggested = col("suggested_value")
    prefix_len = col("head")
    suffix_len = col("tail")
    segmented = bucket_by_segment(
        suggestions.withColumns({"length": length(suggested), "shift": lit(0)}),
        "suggested_value",
    )
    bucket_stats = materialize(
        segmented.groupBy("bucket").agg(
            (count("*") > _CROWD).alias("crowded"),
            _common_prefix_length(suggested).alias("head"),
            _common_prefix_length(reverse(suggested)).alias("tail"),
        )
    )
    shifted_suspects = (
        suspects.filter(length("suspect_value") > _SHORT_VALUE)
        .withColumn("shift", offsets)
        .withColumn("length", offsets)
        .withColumn("length", length("suspect_value") + col("length"))
    )
    segment_index = segmented.join(bucket_stats, "bucket")
    probes = (
        bucket_by_segment(shifted_suspects, "suspect_value")
        .join(bucket_stats, "bucket")
        .distinct()
    )
    small_bucket_pairs = (
        probes.filter(~col("crowded"))
        .drop("column_name")
        .join(segment_index.filter(~col("crowded")), "bucket")
    )

    # Edits within the common prefix or suffix shift the boundaries of a suspect's core substring.
    shifted_probes = probes.withColumn("before", offsets).withColumn("after", offsets)
    shifted_probes = shifted_probes.filter(
        F.abs("before") + F.abs("after") <= _MAX_EDITS
    )
    large_bucket_pairs = _match_by_deletion_variants(
        strip_affixes(
            shifted_probes,
            "suspect_value",
            prefix_len + col("before"),
            suffix_len + col("after"),
        ),
        strip_affixes(segment_index, "suggested_value", prefix_len, suffix_len),
    )
    return small_bucket_pairs.select(*_PAIR).unionByName(large_bucket_pairs)


def find_misspelt_categories(
    visits: DataFrame, min_row_ratio: int = MIN_ROW_RATIO
) -> DataFrame:
    """Return the best correction for each suspected misspelling.

    Suggestions are ranked by lowest edit distance, then highest row count, then lexicographic order.
    """
    if min_row_ratio <= 1:
        raise ValueError("a suggestion must be more common than the value it corrects")
    unpivoted = visits.unpivot(
        [], present_columns(visits, CATEGORY_COLUMNS), "column_name", "value"
    )
    counts, stats = materialize_with_metrics(
        unpivoted.filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .count(),
        long_values=count_if(length("value") > _SHORT_VALUE),
    )
    suspects = counts.toDF("column_name", "suspect_value", "suspect_rows")
    suggestions = counts.filter(col("count") >= min_row_ratio).toDF(
        "column_name", "suggested_value", "suggested_rows"
    )
    candidates = _short_candidates(suspects, suggestions)
    if stats["long_values"]:
        candidates = candidates.unionByName(_long_candidates(suspects, suggestions))
    sort_key = struct("edits", -col("suggested_rows"), "suggested_value")
    return (
        candidates.filter(col("suggested_rows") >= col("suspect_rows") * min_row_ratio)
        .withColumn(
            "edits", levenshtein("suspect_value", "suggested_value", _MAX_EDITS)
        )
        .filter(col("edits") >= 0)
        .groupBy(*suspects.columns)
        .agg(
            min_by(
                struct("suggested_value", "suggested_rows", "edits"), sort_key
            ).alias("best")
        )
        .select(*suspects.columns, "best.*")
    )
