"""SimHash fingerprints, and permuted block tables that find all of them within a Hamming radius.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). Everything here is a built-in expression.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lower,
    lpad,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matchlake.llm.words import explode_shingles
from matchlake.operators.joins import skew_safe_join
from matchlake.sources.scratch import materialize

FINGERPRINT_BITS = 64
TILE_SIZE = 1024


def simhash(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shingle_words: int = 5,
    weight: Callable[[Column], Column] = octet_length,
) -> DataFrame:
    """One row (*keys, fingerprint bigint) per document, from its whole text.

    Every occurrence of a term, a shingle of words, casts its `weight` for each bit that is set in the
    term's XXH64 and against each other bit. A fingerprint bit is 1 if its votes add up to more than 0.
    By default a term weighs its frequency times its length: long terms are the rare ones, and unlike a
    corpus statistic this leaves a fingerprint dependent on its own text alone.

    A null, empty or blank text has fingerprint 0. Rows with equal keys, null included, vote as one
    document, so a repeated row changes nothing.
    """
    term = col("term")
    ballots = explode_shingles(docs, list(keys), shingle_words).select(
        *keys,
        xxhash64(term).alias("_hash"),
        when(term == "", 0).otherwise(weight(term)).alias("_weight"),
    )
    votes = [
        f"sum(((shiftright(_hash, {bit}) & 1) * 2 - 1) * _weight)"
        for bit in range(FINGERPRINT_BITS)
    ]
    bits = [
        f"if({vote} > 0, shiftleft(1L, {bit}), 0L)" for bit, vote in enumerate(votes)
    ]
    return ballots.groupBy(*keys).agg(expr(" | ".join(bits)).alias("fingerprint"))


def hamming_distance(left: Column, right: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """The share of equal bits: 1 for equal texts and about a half for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def build_table_masks(radius: int, key_blocks: int) -> list[int]:
    """The key bits of each table, as signed 64-bit masks.

    The bits are dealt into `radius + key_blocks` blocks, and each table puts another choice of
    `key_blocks` of them first. `radius` differing bits leave that many blocks whole, so two fingerprints
    within the radius have the same key in at least one table.
    """
    count = radius + key_blocks
    if radius < 0 or key_blocks < 1 or count > FINGERPRINT_BITS:
        raise ValueError(
            f"Cannot cut {FINGERPRINT_BITS} bits into {radius} + {key_blocks} blocks"
        )
    blocks = [
        sum(1 << bit for bit in range(first, FINGERPRINT_BITS, count))
        for first in range(count)
    ]
    masks = [sum(leading) for leading in combinations(blocks, key_blocks)]
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def build_lsh_buckets(
    fingerprints: DataFrame, masks: Sequence[int], tile_size: int
) -> DataFrame:
    """The buckets of all tables, as rows (table_no, key, tile, tiles, members) of distinct fingerprints.

    A crowded bucket is hashed into `tiles` rows of about `tile_size` members, so no task holds it whole.
    A fingerprint that is alone in a bucket has no neighbour there, and is left out of it.
    """
    keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    entries = distinct.select("fingerprint", posexplode(keys).alias("table_no", "key"))
    shared = entries.groupBy("table_no", "key").count().filter("count > 1")
    sizes = shared.selectExpr(
        "table_no", "key", f"int(ceil(count / {tile_size})) AS tiles"
    )
    return (
        skew_safe_join(entries, sizes, ["table_no", "key"], "inner")
        .groupBy(
            "table_no",
            "key",
            expr("int(pmod(xxhash64(fingerprint), tiles))").alias("tile"),
            "tiles",
        )
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )


def find_near_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """One row (fingerprint, neighbours) per distinct `fingerprint` that has others within `radius` bits.

    The sorted list is complete, and its length is bounded by the radius (43,744 for 3 bits) however large
    the corpus. Copies share one fingerprint and are not expanded. Null fingerprints take no part. The
    defaults give 20 tables with keys of about 32 bits, enough for billions of documents.
    """
    masks = build_table_masks(radius, key_blocks)
    tiles = materialize(build_lsh_buckets(fingerprints, masks, tile_size))
    probes = tiles.selectExpr(
        "table_no",
        "key",
        "members AS probes",
        "explode(sequence(0, tiles - 1)) AS tile",
    )
    met = probes.join(tiles, ["table_no", "key", "tile"])

    def found_here(probe: Column, member: Column) -> Column:
        """A pair is reported only by the first table in which its keys agree."""
        differing = probe.bitwiseXOR(member)
        is_new = [
            (col("table_no") <= no) | (differing.bitwiseAND(mask) != 0)
            for no, mask in enumerate(masks)
        ]
        return (bit_count(differing) <= radius) & reduce(
            operator.and_, is_new, differing != 0
        )

    def search(probe: Column) -> Column:
        found = F.filter("members", lambda member: found_here(probe, member))
        return struct(probe.alias("fingerprint"), found.alias("found"))

    hits = met.select(
        inline(
            F.filter(transform("probes", search), lambda hit: size(hit["found"]) > 0)
        )
    )
    return hits.groupBy("fingerprint").agg(
        sort_array(flatten(collect_list("found"))).alias("neighbours")
    )
