"""Streaming jobs for delivery rows, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, explode, expr
from pyspark.sql.streaming import DataStreamWriter

from matchlake.clean.tallies import (
    IS_BALL,
    IS_ILLEGAL,
    SPAN_KEY,
    distinct_rows,
    last_over,
    sum_weighted_by_balls,
    count_positions,
    build_position_bitmaps,
    union_wicket_bitmaps,
)
from matchlake.functions.text import parse_unsigned_integer
from matchlake.operators.concurrency import run_concurrently
from matchlake.operators.joins import (
    skew_safe_join,
    resolve_dimension_ids,
    with_join_hint,
)
from matchlake.sources.scratch import materialize
from matchlake.sources.table import Table
from matchlake.sources.warehouse import Warehouse
from matchlake.star import dimensions
from matchlake.star.delivery_fact import (
    CORRECTED_DELIVERY_FACT,
    EVENT_DEFAULTS,
    LINE_UP,
    STRETCH,
)
from matchlake.streaming.batches import for_each_batch, filter_to_batch_keys
from matchlake.tables import DELIVERY_ROW_KEY, INNINGS_KEY, MATCH_NUMBER, PLAYERS, TEAMS

BATTING_ROLES = ("batter", "non_striker")

_TALLY_COLUMNS = {
    "team_name": "string",
    "total": "bigint",
    "player_out": "string",
    "player_out_kind": "string",
}
_BITMAP_COLUMNS = ("ball_bits", "illegal_bits", "row_bits", "wicket_bits")

SCOREBOARD_INPUT_COLUMNS = (*DELIVERY_ROW_KEY, "extra_type", *_TALLY_COLUMNS)
FACT_INPUT_COLUMNS = (*DELIVERY_ROW_KEY, *LINE_UP, "runs", *EVENT_DEFAULTS)

SCORE_TALLIES = Table(
    "consumption",
    "score_tallies",
    {
        MATCH_NUMBER: "bigint",
        **dict.fromkeys(SPAN_KEY[1:], "int"),
        **_TALLY_COLUMNS,
        **dict.fromkeys(_BITMAP_COLUMNS, "bigint"),
    },
    sort_key=MATCH_NUMBER,
)

SCOREBOARD = Table(
    "consumption",
    "scoreboard",
    {
        MATCH_NUMBER: "bigint",
        "innings_no": "int",
        "team_name": "string",
        "runs": "bigint",
        "wickets": "bigint",
        "legal_balls": "bigint",
        "last_over": "int",
    },
    merge_key=INNINGS_KEY,
)

# Delivery rows do not include the fielding team, so the bowler is stored by name rather than by id.
LIVE_DELIVERY_FACT = Table(
    "consumption",
    "delivery_fact_live",
    {
        **{
            name: sql_type
            for name, sql_type in CORRECTED_DELIVERY_FACT.columns.items()
            if name != "bowler_id"
        },
        "bowler": "string",
    },
    key=DELIVERY_ROW_KEY,
    required=(*DELIVERY_ROW_KEY, "team_id", "batter_id", "non_striker_id"),
    parents={"team_id": TEAMS, "batter_id": PLAYERS, "non_striker_id": PLAYERS},
    sort_key=MATCH_NUMBER,
)


def keep_scores(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update the runs, wickets and legal balls of every innings.

    State is stored as per-batch bitmaps, which are much smaller than the input rows. They are merged with a
    bitwise OR, so duplicates have no effect and the rows of one ball can arrive in different batches.
    """

    def update_scoreboard(batch: DataFrame) -> None:
        bitmaps = build_position_bitmaps(
            batch,
            "team_name",
            "total",
            ball_bits=IS_BALL,
            illegal_bits=IS_ILLEGAL,
            row_bits="true",
        )
        tallies = warehouse.append(SCORE_TALLIES, union_wicket_bitmaps(bitmaps, batch))
        warehouse.upsert(
            SCOREBOARD,
            _aggregate_scores(filter_to_batch_keys(tallies, batch, MATCH_NUMBER)),
        )

    return for_each_batch(
        deliveries.select(*SCOREBOARD_INPUT_COLUMNS), update_scoreboard
    )


def append_to_fact(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append deduplicated delivery rows to the live fact, after adding new teams and batters to the dimensions."""

    def append_batch(batch: DataFrame) -> None:
        batter_ids, new_rows = run_concurrently(
            warehouse.spark,
            lambda: _ensure_batters(warehouse, batch),
            lambda: _filter_new_rows(warehouse, batch),
        )
        fact_rows = resolve_dimension_ids(
            new_rows,
            dict.fromkeys(BATTING_ROLES, (col("team_name"),)),
            batter_ids,
            STRETCH,
        )
        fact_rows = skew_safe_join(
            fact_rows,
            with_join_hint(dimensions.get_team_ids(warehouse.read(TEAMS))),
            ["team_name"],
        )
        warehouse.append(
            LIVE_DELIVERY_FACT,
            fact_rows.withColumn("runs", parse_unsigned_integer("runs")).fillna(
                EVENT_DEFAULTS
            ),
        )

    return for_each_batch(deliveries.select(*FACT_INPUT_COLUMNS), append_batch)


def _ensure_batters(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Add the batch's new teams and batters to the dimensions, and return the ids of all its batters."""
    batters = materialize(
        batch.select(
            "team_name", explode(array(*BATTING_ROLES)).alias("player_name")
        ).distinct()
    )
    teams = dimensions.add_teams(warehouse, batters)
    candidate_players = dimensions.add_players(warehouse, batters).join(
        batters, "player_name", "left_semi"
    )
    return materialize(
        dimensions.get_player_ids(candidate_players, teams).select(
            "player_name", "team_name", "player_id"
        )
    )


def _filter_new_rows(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    existing_keys = filter_to_batch_keys(
        warehouse.read(LIVE_DELIVERY_FACT), batch, MATCH_NUMBER
    ).select(*DELIVERY_ROW_KEY)
    return distinct_rows(batch, existing_keys)


def _aggregate_scores(tallies: DataFrame) -> DataFrame:
    # Repartition first: a task rarely reads two tallies of the same span, so map-side aggregation would only waste memory.
    by_span = tallies.repartition(*SPAN_KEY)
    merged = by_span.groupBy(*SPAN_KEY, *_TALLY_COLUMNS).agg(
        *(bit_or(name).alias(name) for name in _BITMAP_COLUMNS)
    )
    span_totals = (
        merged.withColumn("balls", count_positions("ball_bits"))
        .groupBy(*SPAN_KEY)
        .agg(
            F.max("team_name").alias("team_name"),
            sum_weighted_by_balls("total").alias("runs"),
            F.sum(count_positions("wicket_bits")).alias("wickets"),
            count_positions(expr("bit_or(ball_bits) & ~bit_or(illegal_bits)")).alias(
                "legal_balls"
            ),
            bit_or("row_bits").alias("row_bits"),
        )
    )
    return span_totals.groupBy(*INNINGS_KEY).agg(
        F.max("team_name").alias("team_name"),
        *(F.sum(name).alias(name) for name in ("runs", "wickets", "legal_balls")),
        F.max(last_over("row_bits")).alias("last_over"),
    )
