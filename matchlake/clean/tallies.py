"""Exact distinct counts of balls and wickets in a delivery table that contains duplicate rows.

Deduplicating first would shuffle every row of the largest table. Instead, each ball position maps to
one bit in a 64-bit bitmap per span (eight overs of an innings). Rows are aggregated into bitmaps before
the shuffle. Duplicates set the same bit, so the bit count equals the number of distinct positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bitwise_not, broadcast, col, expr

from matchlake.functions.text import parse_runs_or_zero
from matchlake.operators.joins import fits_broadcast, skew_safe_join, union_all
from matchlake.operators.versions import deduplicate_by_key
from matchlake.sources.scratch import materialize
from matchlake.tables import DELIVERY_ROW_KEY, INNINGS_KEY, MATCH_NUMBER

SPAN_KEY = (*INNINGS_KEY, "over_span", "ball_span")

# Extras for which the ball is bowled again.
ILLEGAL_EXTRAS = ("wides", "noballs")

# Dismissals that are credited to the bowler.
BOWLER_WICKET_KINDS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)

IS_BALL = "row_no = 1"
IS_WICKET = "player_out_kind IS NOT NULL"
IS_ILLEGAL = f"extra_type IN {ILLEGAL_EXTRAS}"
IS_BOWLER_WICKET = f"player_out_kind IN {BOWLER_WICKET_KINDS}"

_RUN_COLUMNS = ("runs", "extras", "total")
_SPAN_EXPRS = {"over_span": "over_no >> 3", "ball_span": "ball_no >> 3"}
_POSITION_BIT_SQL = "shiftleft(1L, (over_no & 7) * 8 + (ball_no & 7))"


def build_position_bitmaps(
    deliveries: DataFrame, *group_cols: str, **conditions: str
) -> DataFrame:
    """Build one bitmap of matching ball positions per condition, grouped by span and `group_cols`.

    Run count columns in `group_cols` are parsed as integers, defaulting to 0 if invalid.
    """
    bitmaps_df = (
        deliveries.filter(
            " OR ".join(f"({condition})" for condition in conditions.values())
        )
        .groupBy(
            *INNINGS_KEY,
            *(expr(span_sql).alias(name) for name, span_sql in _SPAN_EXPRS.items()),
            *group_cols,
        )
        .agg(
            *(
                expr(f"bit_or(if({condition}, {_POSITION_BIT_SQL}, 0L)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return bitmaps_df.withColumns(
        {name: parse_runs_or_zero(name) for name in group_cols if name in _RUN_COLUMNS}
    )


def split_possible_duplicates(
    dfs: Sequence[DataFrame], *key_cols: str
) -> list[tuple[DataFrame, DataFrame]]:
    """Split each DataFrame into (unique rows, possible duplicates) by position and `key_cols` across all inputs.

    A span contains duplicates if it has more rows than set bits. If those spans are few enough to
    broadcast, only their rows are split off, and the rest keep their partitioning and order.
    Otherwise, every row is treated as a possible duplicate.
    """
    span_hash = expr(
        f"xxhash64({', '.join([*INNINGS_KEY, *_SPAN_EXPRS.values(), *key_cols])})"
    )
    bits_df = union_all(
        [
            df.select(span_hash.alias("_span"), expr(_POSITION_BIT_SQL).alias("bit"))
            for df in dfs
        ]
    )
    span_flags_df = bits_df.groupBy("_span").agg(
        expr("count(*) > zeroifnull(bit_count(bit_or(bit))) AS has_repeats")
    )
    duplicate_spans = materialize(span_flags_df.filter("has_repeats").select("_span"))
    if not fits_broadcast(duplicate_spans):
        return [(df.limit(0), df) for df in dfs]

    def join_duplicate_spans(df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(duplicate_spans), span_hash == col("_span"), how)

    return [
        (join_duplicate_spans(df, "left_anti"), join_duplicate_spans(df, "left_semi"))
        for df in dfs
    ]


def distinct_rows(deliveries: DataFrame, *existing_dfs: DataFrame) -> DataFrame:
    """Deduplicate deliveries and drop rows already in `existing_dfs`. Only spans with duplicates are shuffled."""
    (unique_df, candidates_df), *existing_splits = split_possible_duplicates(
        [deliveries, *existing_dfs], "row_no"
    )
    deduplicated_df = deduplicate_by_key(candidates_df, DELIVERY_ROW_KEY)
    for _, existing_candidates_df in existing_splits:
        deduplicated_df = deduplicated_df.join(
            existing_candidates_df, list(DELIVERY_ROW_KEY), "left_anti"
        )
    return unique_df.unionByName(deduplicated_df)


def count_positions(bitmap: Column | str) -> Column:
    """Count the positions set in a bitmap."""
    return bit_count(bitmap).cast("bigint")


def count_positions_excluding(bitmap: str, excluded: str) -> Column:
    """Count the positions set in `bitmap` that are not set in `excluded` on any row of the same span."""
    exclusion_mask = bit_or(excluded).over(Window.partitionBy(*SPAN_KEY))
    return count_positions(col(bitmap).bitwiseAND(bitwise_not(exclusion_mask)))


def last_over(bitmap: str) -> Column:
    """Return the highest over number with a position set in `bitmap`, which must be non-zero."""
    return expr(f"over_span * 8 + int((length(bin({bitmap})) - 1) div 8)")


def count_balls(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Return partial `balls` counts per innings and `group_cols`, to be summed by the caller."""
    return build_position_bitmaps(
        deliveries, *group_cols, ball_bits=IS_BALL
    ).withColumn("balls", count_positions("ball_bits"))


def sum_weighted_by_balls(value_sql: str) -> Column:
    """Sum a numeric or boolean expression, weighted by the `balls` count."""
    return expr(f"sum(bigint({value_sql}) * balls)")


def union_wicket_bitmaps(
    bitmaps_df: DataFrame, deliveries: DataFrame, *group_cols: str
) -> DataFrame:
    """Union `bitmaps_df` with `wicket_bits` rows grouped by `group_cols`, filling missing bitmaps with 0.

    Wickets are aggregated separately so that each counts once, even if its duplicate rows differ in other columns.
    """
    wickets_df = build_position_bitmaps(
        deliveries, *group_cols, "player_out", "player_out_kind", wicket_bits=IS_WICKET
    )
    return bitmaps_df.unionByName(wickets_df, allowMissingColumns=True).fillna(0)


def aggregate_over_scores(deliveries: DataFrame) -> DataFrame:
    """Aggregate `runs` and `wickets` for every over with at least one row."""
    bitmaps_df = build_position_bitmaps(
        deliveries, "over_no", "total", ball_bits=IS_BALL, row_bits="true"
    )
    return (
        union_wicket_bitmaps(bitmaps_df, deliveries, "over_no")
        .withColumn("balls", count_positions("ball_bits"))
        .groupBy(*INNINGS_KEY, "over_no")
        .agg(
            sum_weighted_by_balls("total").alias("runs"),
            F.sum(count_positions("wicket_bits")).alias("wickets"),
        )
    )


def aggregate_innings_scores(deliveries: DataFrame) -> DataFrame:
    """Aggregate `runs` for every innings and batting team with at least one ball."""
    ball_counts_df = count_balls(deliveries, "team_name", "total")
    return ball_counts_df.groupBy(*INNINGS_KEY, "team_name").agg(
        sum_weighted_by_balls("total").alias("runs")
    )


def with_team_scores(
    matches: DataFrame, deliveries: DataFrame, innings_filter: str = "true"
) -> DataFrame:
    """Add `first_score` and `second_score` over innings matching `innings_filter`; null if a team faced no balls."""
    score_exprs = (
        expr(
            f"sum(runs) FILTER (WHERE team_name = {side}_team AND ({innings_filter})) AS {side}_score"
        )
        for side in ("first", "second")
    )
    scores_df = (
        skew_safe_join(
            aggregate_innings_scores(deliveries), matches, [MATCH_NUMBER], "inner"
        )
        .groupBy(MATCH_NUMBER)
        .agg(*score_exprs)
    )
    return matches.join(scores_df, MATCH_NUMBER, "left")
