"""Set similarity self-join using MinHash locality-sensitive hashing (LSH) to avoid comparing all pairs.

MinHash signatures (Broder, 1997) are split into bands, and only sets that match on a whole band are
compared. MinHash is unaffected by duplicates, so the first pass shuffles only one signature per set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct, to_json, xxhash64

from matchlake.operators.constraints import find_duplicate_key_rows
from matchlake.operators.joins import skew_safe_join, skew_safe_join_distinct
from matchlake.sources.scratch import materialize

# The false negative rate at similarity s is (1 - s^6)^16: 0.8% at 0.8, and 5 in a million at 0.9.
NUM_BANDS = 16
HASHES_PER_BAND = 6

_TILE_SIZE = 256
_EXPLODE_TILES_SQL = "explode(sequence(0, tiles - 1)) AS tile"


def find_similar_sets(
    df: DataFrame, set_id_column: str, element_columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return pairs (first, second, similarity) of sets whose exact Jaccard similarity is at least `threshold`.

    The bands are tuned for thresholds of 0.8 and above. Identical sets are never missed, and are compared with
    other sets through one representative, so a large group of duplicates costs no more than its output.
    """
    elements = df.select(col(set_id_column).alias("id"), *element_columns)
    collisions = materialize(
        find_duplicate_key_rows(
            _compute_lsh_buckets(elements, element_columns), ["bucket"], "sets"
        )
    )
    members = materialize(
        skew_safe_join_distinct(
            elements, collisions.select("id").distinct(), ["id"], "left_semi"
        ).select("id", struct(*element_columns).alias("element"))
    )
    set_groups = materialize(_group_identical_sets(members))
    representatives = set_groups.filter("id = leader").select("id", "size")

    candidate_sets = materialize(
        _filter_candidate_sets(
            members.join(representatives, "id", "left_semi"), threshold
        )
    )
    candidate_pairs = _generate_candidate_pairs(
        collisions.select("id", "bucket").join(candidate_sets, "id"), threshold
    )
    similar_pairs = _with_similarity(candidate_pairs, members).filter(
        col("similarity") >= threshold
    )
    self_pairs = representatives.selectExpr(
        "id AS first", "id AS second", "1D AS similarity"
    )
    return _expand_group_pairs(similar_pairs.unionByName(self_pairs), set_groups)


def _compute_lsh_buckets(
    elements: DataFrame, element_columns: Sequence[str]
) -> DataFrame:
    """Return one row (id, bucket) per set and band."""
    band_exprs = (
        ", ".join(
            f"min(hash({band * HASHES_PER_BAND + i}, token))"
            for i in range(HASHES_PER_BAND)
        )
        for band in range(NUM_BANDS)
    )
    buckets = expr(
        f"array({', '.join(f'xxhash64({minhashes})' for minhashes in band_exprs)})"
    )
    signatures = (
        elements.select("id", xxhash64(*element_columns).alias("token"))
        .groupBy("id")
        .agg(buckets.alias("buckets"))
    )
    return materialize(signatures).select("id", explode("buckets").alias("bucket"))


def _group_identical_sets(members: DataFrame) -> DataFrame:
    """Return one row (id, size, leader) per set. Sets with the same size and 128-bit fingerprint share a `leader`."""
    fingerprint_halves = (
        expr(f"bit_xor(xxhash64({seed}, text)) AS half_{seed}") for seed in (1, 2)
    )
    serialized_df = members.select("id", to_json("element").alias("text"))
    fingerprints = serialized_df.groupBy("id").agg(
        count("*").alias("size"), *fingerprint_halves
    )
    fingerprint_key = ["size", "half_1", "half_2"]
    representatives = fingerprints.groupBy(*fingerprint_key).agg(
        F.min("id").alias("leader")
    )
    return skew_safe_join(
        fingerprints, representatives, fingerprint_key, "inner"
    ).select("id", "size", "leader")


def _filter_candidate_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return the sets (id, size, is_anchor) that share enough elements with other sets to reach the threshold.

    An element unique to one set lowers its similarity to every other set. An anchor is a set that could still
    reach the threshold with its unique elements counted twice. In any similar pair, the set with fewer of them
    is an anchor. Sets that only share a common subset have no anchor, so their large bucket yields no pairs.
    """
    shared_elements = members.groupBy("element").count().filter("count > 1")
    set_stats = (
        skew_safe_join(members, shared_elements, ["element"])
        .groupBy("id")
        .agg(count("*").alias("size"), count("count").alias("shared"))
    )
    is_anchor = expr("shared / (2 * size - shared)") >= threshold
    return set_stats.filter(expr("shared / size") >= threshold).select(
        "id", "size", is_anchor.alias("is_anchor")
    )


def _generate_candidate_pairs(bucket_entries: DataFrame, threshold: float) -> DataFrame:
    """Return distinct pairs of an anchor and a set of compatible size in its bucket, salting large buckets into tiles."""
    num_tiles = expr(f"int(ceil(sets / {_TILE_SIZE}))")
    tiled_df = find_duplicate_key_rows(bucket_entries, ["bucket"], "sets").withColumn(
        "tiles", num_tiles
    )
    anchors = tiled_df.filter("is_anchor").selectExpr(
        "bucket", _EXPLODE_TILES_SQL, "id AS first", "size AS first_size"
    )
    salted_sets = tiled_df.selectExpr(
        "bucket",
        "pmod(hash(id), tiles) AS tile",
        "id AS second",
        "size AS second_size",
        "is_anchor",
    )
    return (
        anchors.join(salted_sets, ["bucket", "tile"])
        .filter("first < second OR NOT is_anchor")
        .filter(
            expr("least(first_size, second_size) / greatest(first_size, second_size)")
            >= threshold
        )
        .select("first", "second", "first_size", "second_size")
        .distinct()
    )


def _with_similarity(pairs: DataFrame, members: DataFrame) -> DataFrame:
    shared_elements = pairs.join(members.toDF("first", "element"), "first").join(
        members.toDF("second", "element"), ["second", "element"], "left_semi"
    )
    intersection_sizes = shared_elements.groupBy(*pairs.columns).count()
    return intersection_sizes.selectExpr(
        "first", "second", "count / (first_size + second_size - count) AS similarity"
    )


def _expand_group_pairs(
    representative_pairs: DataFrame, set_groups: DataFrame
) -> DataFrame:
    """Expand pairs of representatives into pairs of the sets in their groups, salting large groups across tasks."""
    num_partitions = int(
        set_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left_df = representative_pairs.join(
        set_groups.selectExpr("leader AS first", "id AS one"), "first"
    )
    tile_counts = (
        set_groups.groupBy("leader")
        .agg(expr(f"int(ceil(count(*) / {_TILE_SIZE}))"))
        .toDF("second", "tiles")
    )
    right_df = skew_safe_join(
        set_groups.selectExpr("leader AS second", "id AS other"),
        tile_counts,
        ["second"],
        "inner",
    )
    return (
        skew_safe_join(left_df, tile_counts, ["second"], "inner")
        .selectExpr("first", "second", "one", "similarity", _EXPLODE_TILES_SQL)
        .repartition(num_partitions, "second", "tile")
        .join(
            right_df.selectExpr("second", "other", "pmod(hash(other), tiles) AS tile"),
            ["second", "tile"],
        )
        .filter("first != second OR one < other")
        .selectExpr(
            "least(one, other) AS first", "greatest(one, other) AS second", "similarity"
        )
    )
