"""Exact string similarity self-join for edit distances of up to two.

If the shorter string of a matching pair is split into segments, two edits affect at most two of
them, and the rest appear in the longer string, possibly shifted. Each string is therefore assigned
to one bucket per two-segment deletion pattern, and only strings in the same bucket are compared
(the pigeonhole filter of Li et al., "Pass-Join", 2011). Strings in a bucket differ only in the
deleted segments, so oversized buckets are split again on those segments to avoid pairwise
comparison.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import ensure_parallelism, union_all
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialise

MAX_EDITS = 2
SEGMENTS = 6
MAX_BUCKET_SIZE = 128


def _segment_deletion_patterns() -> list[tuple[int, int, int, int]]:
    """Return tuples of two segment indices and their length deltas (longer minus shorter string)."""
    non_adjacent_deltas = [(0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1)]
    adjacent_deltas = [(0, 0), (0, 1), (1, 1)]
    return [
        (first, second, *deltas)
        for first, second in combinations(range(SEGMENTS), 2)
        for deltas in (adjacent_deltas if second == first + 1 else non_adjacent_deltas)
    ]


def _bucket(members: DataFrame) -> DataFrame:
    """Split each bucket by hashing its members' `rest` values with two segments deleted.

    Each row represents its string as the longer side of a pair, with a length difference of
    `surplus`. Rows where `is_anchor` is true also represent it as the shorter side.
    """
    patterns = F.expr(
        "array("
        + ", ".join(f"struct{pattern}" for pattern in _segment_deletion_patterns())
        + ")"
    )
    first_delta = F.col("first_growth")
    length_diff = F.col("surplus")

    def segment_offset(segment: Column) -> Column:
        return (segment * F.col("shorter_length") / SEGMENTS).cast("int")

    def slice_rest(start_col: str, end_col: str) -> Column:
        return F.substring(
            "rest", F.col(start_col) + 1, F.col(end_col) - F.col(start_col)
        )

    segmented = (
        members.withColumn(
            "shorter_length", (F.length("rest") - length_diff).cast("bigint")
        )
        .select(
            "*",
            F.inline(patterns).alias(
                "first", "second", "first_growth", "second_growth"
            ),
        )
        .filter(first_delta + F.col("second_growth") == length_diff)
        .withColumns(
            {
                "start_1": segment_offset(F.col("first")),
                "end_1": segment_offset(F.col("first") + 1) + first_delta,
                "start_2": segment_offset(F.col("second")) + first_delta,
                "end_2": segment_offset(F.col("second") + 1) + length_diff,
            }
        )
        .filter("start_1 <= end_1 AND start_2 <= end_2")
    )
    signature_parts = [
        F.left("rest", "start_1"),
        slice_rest("end_1", "start_2"),
        F.substr("rest", segmented.end_2 + 1),
    ]
    return segmented.select(
        F.xxhash64(
            "bucket", "shorter_length", "first", "second", *signature_parts
        ).alias("bucket"),
        "text",
        F.concat(slice_rest("start_1", "end_1"), slice_rest("start_2", "end_2")).alias(
            "rest"
        ),
        "surplus",
        (F.col("is_anchor") & (first_delta == 0)).alias("is_anchor"),
    )


def _anchors(members: DataFrame) -> DataFrame:
    return members.filter("is_anchor").select("bucket", F.col("text").alias("other"))


def find_near_duplicates(
    texts: DataFrame, crowded_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs (`text_a` < `text_b`, `distance`) with a Levenshtein distance of 1 or 2.

    `texts` should be materialised and have distinct values in its `text` column. Buckets with more
    than `crowded_bucket` rows are split further where possible.
    """
    members = ensure_parallelism(texts, "text").select(
        F.lit(0).alias("bucket"),
        "text",
        F.col("text").alias("rest"),
        F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))).alias("surplus"),
    )
    members = members.withColumn("is_anchor", F.col("surplus") == 0)
    candidates = []
    while True:
        members = _bucket(members)
        oversized_buckets = materialise(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), F.bool_or("is_anchor").alias("has_anchor"))
            .filter(F.col("size") > crowded_bucket)
        )
        small_bucket_members = salted_join(
            members, oversized_buckets, ["bucket"], "left_anti"
        )
        # Force a sort-merge join: size estimates ignore the bucket fan-out, so broadcast is unsafe.
        candidates.append(
            small_bucket_members.join(
                _anchors(small_bucket_members).hint("merge"), "bucket"
            )
        )
        if oversized_buckets.isEmpty():
            break
        anchored_buckets = oversized_buckets.filter("has_anchor")
        members = materialise(
            salted_join(members, anchored_buckets, ["bucket"], "left_semi")
        )
        # Strings that agree in all but two characters cannot be split further, and mostly match.
        is_splittable = F.length("rest") - F.col("surplus") > MAX_EDITS
        unsplittable = members.filter(~is_splittable)
        candidates.append(
            salted_join(
                unsplittable,
                _anchors(unsplittable),
                ["bucket"],
                "inner",
                crowded_bucket,
            )
        )
        members = members.filter(is_splittable)

    return (
        union_all(candidates)
        .filter(F.col("text") != F.col("other"))
        .select(
            F.least("text", "other").alias("text_a"),
            F.greatest("text", "other").alias("text_b"),
            F.levenshtein("text", "other", MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )
