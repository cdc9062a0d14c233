"""Bowling and fielding statistics, including extras conceded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count_if,
    explode_outer,
    expr,
    struct,
    when,
)

from matchlake.clean.matches import get_latest_matches, fielding_team
from matchlake.clean.tallies import (
    ILLEGAL_EXTRAS,
    IS_BOWLER_WICKET,
    IS_ILLEGAL,
    SPAN_KEY,
    count_balls,
    sum_weighted_by_balls,
    count_positions,
    build_position_bitmaps,
)
from matchlake.functions.json_values import json_as, json_string, with_parsed_json
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.sequences import with_rank
from matchlake.operators.versions import earliest_per_key
from matchlake.tables import (
    DELIVERY_ROW_KEY,
    INNINGS_KEY,
    MATCH_NUMBER,
    BALL_KEY,
    SIDE_COLUMNS,
)

WICKET_KEY = (*BALL_KEY, "player_out", "player_out_kind")
SEASON_KEY = ("season", "match_type", "gender")
KNOWN_EXTRA_TYPES = (*ILLEGAL_EXTRAS, "byes", "legbyes")


def build_bowling_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return one scorecard row per bowler and innings. Wides and no-balls count against the bowler; byes do not."""
    bowler_bitmaps = (
        count_balls(deliveries, "over_no", "bowler", "runs")
        .groupBy(*SPAN_KEY, "over_no", "bowler")
        .agg(
            bit_or("ball_bits").alias("ball_bits"),
            sum_weighted_by_balls("runs").alias("runs"),
        )
    )

    def sum_bowler_events_sql(field: str) -> str:
        merge_expr = f"so_far + event.{field} * bit_count(ball_bits & event.bits)"
        return f"zeroifnull(aggregate(events, 0L, (so_far, event) -> {merge_expr}))"

    overs = (
        bowler_bitmaps.join(
            _aggregate_bowling_events(deliveries), [*SPAN_KEY, "over_no"], "left"
        )
        .groupBy(*INNINGS_KEY, "bowler", "over_no")
        .agg(
            F.sum(count_positions(expr("ball_bits & ~zeroifnull(illegal_bits)"))).alias(
                "legal_balls"
            ),
            expr(f"sum(runs + {sum_bowler_events_sql('extra_runs')})").alias(
                "runs_conceded"
            ),
            expr(f"sum({sum_bowler_events_sql('wickets')})").alias("wickets"),
        )
    )
    return (
        overs.groupBy(*INNINGS_KEY, "bowler")
        .agg(
            F.sum("legal_balls").alias("legal_balls"),
            expr("count_if(legal_balls >= 6 AND runs_conceded = 0)").alias("maidens"),
            F.sum("runs_conceded").alias("runs_conceded"),
            F.sum("wickets").alias("wickets"),
        )
        .withColumn("economy", expr("try_divide(6D * runs_conceded, legal_balls)"))
    )


def rank_top_wicket_takers(
    deliveries: DataFrame, details: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` bowlers by wickets per season, format and gender, including ties."""
    wickets = (
        deliveries.filter(IS_BOWLER_WICKET).select(*WICKET_KEY, "bowler").distinct()
    )
    per_match = wickets.groupBy(MATCH_NUMBER, "bowler").count()
    per_season = (
        skew_safe_join(
            per_match,
            get_latest_matches(details, *SEASON_KEY).dropna(),
            [MATCH_NUMBER],
            "inner",
        )
        .groupBy(*SEASON_KEY, "bowler")
        .agg(F.sum("count").alias("wickets"), F.max("count").alias("best_match"))
    )
    ranked = with_rank(per_season, SEASON_KEY, ["wickets"])
    return ranked.filter(col("place") <= top_n).select(
        *SEASON_KEY, "bowler", "place", "wickets", "best_match"
    )


def count_fielding_credits(deliveries: DataFrame) -> DataFrame:
    """Count catches, stumpings and run-outs per fielder name. Caught and bowled credits only the bowler."""
    wicket_rows = deliveries.filter(
        "player_out_kind IN ('caught', 'caught and bowled', 'stumped', 'run out')"
    )
    wickets = earliest_per_key(
        wicket_rows.select(*WICKET_KEY, "row_no", "bowler", "player_out_fielders"),
        WICKET_KEY,
        ["row_no"],
    )
    is_caught_and_bowled = col("player_out_kind") == "caught and bowled"
    fielders = json_as(
        "player_out_fielders", "$", "array<struct<name: variant, substitute: variant>>"
    )
    credits = (
        with_parsed_json(wickets, "player_out_fielders")
        .withColumn("listed", explode_outer(when(~is_caught_and_bowled, fielders)))
        .withColumn(
            "fielder",
            when(is_caught_and_bowled, col("bowler")).otherwise(
                json_string("listed.name")
            ),
        )
        .filter("fielder IS NOT NULL")
        .groupBy(*WICKET_KEY, "fielder")
        .agg(expr("bool_or(to_json(listed.substitute) <=> 'true') AS is_substitute"))
    )
    return credits.groupBy("fielder").agg(
        expr("count_if(player_out_kind IN ('caught', 'caught and bowled'))").alias(
            "catches"
        ),
        expr("count_if(player_out_kind = 'stumped')").alias("stumpings"),
        expr("count_if(player_out_kind = 'run out')").alias("run_outs"),
        count_if("is_substitute").alias("as_substitute"),
    )


def pivot_extras_conceded(deliveries: DataFrame, details: DataFrame) -> DataFrame:
    """Sum the extras conceded per fielding team and season, pivoted to one column per extra type."""
    extras = deliveries.select(
        *DELIVERY_ROW_KEY, "team_name", "extra_type", "extra_runs"
    ).filter("extra_type IS NOT NULL")
    type_conditions = {name: f"extra_type = '{name}'" for name in KNOWN_EXTRA_TYPES}
    type_conditions |= {
        "other_extras": f"extra_type NOT IN {KNOWN_EXTRA_TYPES}",
        "all_extras": "true",
    }
    per_match = (
        earliest_per_key(extras, [*BALL_KEY, "extra_type"], ["row_no"])
        .groupBy(MATCH_NUMBER, "team_name")
        .agg(
            *(
                expr(f"sum(if({condition}, zeroifnull(extra_runs), 0)) AS {name}")
                for name, condition in type_conditions.items()
            )
        )
    )
    return (
        skew_safe_join(
            per_match,
            get_latest_matches(details, "season", *SIDE_COLUMNS),
            [MATCH_NUMBER],
            "inner",
        )
        .withColumn("fielding_team", fielding_team())
        .dropna(subset=["fielding_team", "season"])
        .groupBy("fielding_team", "season")
        .agg(*(F.sum(name).alias(name) for name in type_conditions))
    )


def _aggregate_bowling_events(deliveries: DataFrame) -> DataFrame:
    """Aggregate each over into a bitmap of illegal deliveries and an array of extra and wicket events.

    Each bitmap covers eight ball positions of an over, so `events` has at most eight elements.
    """
    max_extras_exprs = (
        f"zeroifnull(max(extra_runs) FILTER (WHERE extra_type = '{name}'))"
        for name in ILLEGAL_EXTRAS
    )
    per_position = (
        deliveries.filter(f"{IS_ILLEGAL} OR {IS_BOWLER_WICKET}")
        .groupBy(*BALL_KEY)
        .agg(
            expr(f"bool_or({IS_ILLEGAL}) AS is_illegal"),
            expr(" + ".join(max_extras_exprs)).alias("extra_runs"),
            expr(
                f"count(DISTINCT if({IS_BOWLER_WICKET}, struct(player_out, player_out_kind), NULL)) AS wickets"
            ),
        )
    )
    return (
        build_position_bitmaps(
            per_position,
            "over_no",
            "extra_runs",
            "wickets",
            bits="true",
            illegal_bits="is_illegal",
        )
        .groupBy(*SPAN_KEY, "over_no")
        .agg(
            bit_or("illegal_bits").alias("illegal_bits"),
            collect_list(struct("bits", "extra_runs", "wickets")).alias("events"),
        )
    )
