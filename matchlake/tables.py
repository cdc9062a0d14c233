"""Table definitions for the land, raw, clean and consumption layers."""

from matchlake.sources.table import Table

MATCH_NUMBER = "match_type_number"

# Placeholder for a missing stage, winner, city or format.
NOT_AVAILABLE = "NA"

LINEAGE_COLUMNS = {
    "stg_file_name": "string",
    "stg_file_row_number": "int",
    "stg_file_hashkey": "string",
    "stg_modified_ts": "timestamp_ntz",
}

# Deduplication key for loaded documents.
DOCUMENT_KEY = ("stg_file_name", "stg_file_row_number", "stg_modified_ts")

# When a match has multiple documents, the one that sorts last by these columns is the current version.
RECENCY_ORDER = ("stg_modified_ts", "stg_file_name", "stg_file_row_number")

INNINGS_KEY = (MATCH_NUMBER, "innings_no")
BALL_KEY = (*INNINGS_KEY, "over_no", "ball_no")

# Deduplication key for delivery rows.
DELIVERY_ROW_KEY = (*BALL_KEY, "row_no")

UPLOADS = Table(
    "land",
    "uploads",
    {
        "upload_id": "bigint",
        "file_name": "string",
        "modified_ts": "timestamp_ntz",
        "content": "string",
    },
    key=("upload_id",),
)

CORRECTIONS = Table(
    "land",
    "match_corrections",
    {
        "correction_id": "bigint",
        "fix_kind": "string",
        MATCH_NUMBER: "bigint",
        "new_number": "bigint",
        "new_info": "string",
    },
    key=("correction_id",),
)

ROOT_COLUMNS = ("meta", "info", "innings")

RAW_MATCHES = Table(
    "raw",
    "match_raw_tbl",
    {**LINEAGE_COLUMNS, **dict.fromkeys(ROOT_COLUMNS, "string")},
    required=(*LINEAGE_COLUMNS, *ROOT_COLUMNS),
    merge_key=("stg_file_name",),
)

MATCH_DETAILS = Table(
    "clean",
    "match_detail_clean_tbl",
    {
        MATCH_NUMBER: "bigint",
        "event_name": "string",
        "match_stage": "string",
        "event_date": "date",
        "event_year": "int",
        "event_month": "int",
        "event_day": "int",
        "match_type": "string",
        "season": "string",
        "team_type": "string",
        "overs": "string",
        "city": "string",
        "venue": "string",
        "gender": "string",
        "first_team": "string",
        "second_team": "string",
        "match_result": "string",
        "winner": "string",
        "toss_winner": "string",
        "toss_decision": "string",
        **LINEAGE_COLUMNS,
    },
    key=(MATCH_NUMBER,),
    required=(MATCH_NUMBER,),
    merge_key=(MATCH_NUMBER,),
)

MATCH_PLAYERS = Table(
    "clean",
    "player_clean_tbl",
    {
        MATCH_NUMBER: "bigint",
        "player_name": "string",
        "country": "string",
        **LINEAGE_COLUMNS,
    },
    required=(MATCH_NUMBER, "player_name", "country"),
    parents={MATCH_NUMBER: MATCH_DETAILS},
    merge_key=(MATCH_NUMBER,),
)

DELIVERIES = Table(
    "clean",
    "delivery_clean_tbl",
    {
        MATCH_NUMBER: "bigint",
        "innings_no": "int",
        "over_no": "int",
        "ball_no": "int",
        "row_no": "int",
        "team_name": "string",
        "bowler": "string",
        "batter": "string",
        "non_striker": "string",
        "runs": "string",
        "extras": "string",
        "total": "string",
        "extra_type": "string",
        "extra_runs": "bigint",
        "player_out_kind": "string",
        "player_out_fielders": "string",
        "player_out": "string",
    },
    required=(MATCH_NUMBER, "team_name", "over_no", "bowler", "batter", "non_striker"),
    parents={MATCH_NUMBER: MATCH_DETAILS},
    merge_key=(MATCH_NUMBER,),
)

# Match numbers whose clean rows have changed since the last fact table refresh.
PENDING_MATCHES = Table("clean", "pending_matches", {MATCH_NUMBER: "bigint"})


def _define_dimension(
    name: str,
    id_column: str,
    natural_key: dict[str, str],
    attributes: dict[str, str],
    **table_options,
) -> Table:
    columns = {id_column: "bigint", **natural_key, **attributes}
    return Table(
        "consumption",
        name,
        columns,
        key=(id_column,),
        required=(id_column, *natural_key),
        member_key=tuple(natural_key),
        **table_options,
    )


DATES = _define_dimension(
    "date_tbl",
    "date_id",
    {"full_date": "date"},
    {
        "day_num": "int",
        "month_num": "int",
        "year_num": "int",
        "quarter_num": "int",
        "day_of_week": "int",
        "day_of_month": "int",
        "day_of_year": "int",
        "day_of_week_name": "string",
        "is_weekend": "boolean",
    },
)

REFEREES = _define_dimension(
    "referee_tbl",
    "referee_id",
    {"referee_name": "string", "referee_type": "string"},
    {},
)

TEAMS = _define_dimension("team_tbl", "team_id", {"team_name": "string"}, {})

PLAYERS = _define_dimension(
    "player_tbl",
    "player_id",
    {"team_id": "bigint", "player_name": "string"},
    {},
    parents={"team_id": TEAMS},
)

VENUES = _define_dimension(
    "venue_tbl",
    "venue_id",
    {"venue_name": "string", "city": "string"},
    {
        "state": "string",
        "country": "string",
        "continent": "string",
        "end_names": "string",
        "capacity": "bigint",
        "pitch": "string",
        "flood_light": "boolean",
        "established_date": "date",
        "playing_area": "string",
        "other_sports": "string",
        "curator": "string",
        "lattitude": "decimal(10,6)",
        "longitude": "decimal(10,6)",
    },
)

MATCH_TYPES = _define_dimension(
    "match_type_tbl", "match_type_id", {"match_type": "string"}, {}
)

SIDE_COLUMNS = ("first_team", "second_team")

# The match fact table stores each measure once per side, as `<measure>_by_<side>`.
TEAM_MEASURES = (
    "overs_played",
    "bowls_played",
    "extra_bowls_played",
    "extra_runs_scored",
    "fours",
    "sixes",
    "total_score",
    "wicket_lost",
)

SIDE_MEASURES = {
    f"{measure}_by_{side}": "bigint"
    for side in SIDE_COLUMNS
    for measure in TEAM_MEASURES
}

# Maximum values supported by downstream consumers of the match fact table.
TEAM_LIMITS = {
    "overs_played": 99,
    "bowls_played": 999,
    "extra_runs_scored": 999,
    "total_score": 999,
    "wicket_lost": 99,
}

MATCH_FACT = Table(
    "consumption",
    "match_fact_tbl",
    {
        "match_id": "bigint",
        "date_id": "bigint",
        "referee_id": "bigint",
        "first_team_id": "bigint",
        "second_team_id": "bigint",
        "match_type_id": "bigint",
        "venue_id": "bigint",
        "city": "string",
        "total_overs": "bigint",
        "balls_per_over": "int",
        **SIDE_MEASURES,
        "toss_winner_team_id": "bigint",
        "toss_decision": "string",
        "match_result": "string",
        "winner_team_id": "bigint",
    },
    key=("match_id",),
    required=(
        "match_id",
        "date_id",
        "first_team_id",
        "second_team_id",
        "match_type_id",
        "toss_winner_team_id",
        "toss_decision",
        "match_result",
        "winner_team_id",
    ),
    parents={
        "date_id": DATES,
        "referee_id": REFEREES,
        "first_team_id": TEAMS,
        "second_team_id": TEAMS,
        "match_type_id": MATCH_TYPES,
        "venue_id": VENUES,
        "toss_winner_team_id": TEAMS,
        "winner_team_id": TEAMS,
    },
    merge_key=("match_id",),
    limits={
        "total_overs": 999,
        **{
            f"{measure}_by_{side}": limit
            for side in SIDE_COLUMNS
            for measure, limit in TEAM_LIMITS.items()
        },
    },
)

DELIVERY_FACT = Table(
    "consumption",
    "delivery_fact",
    {
        "match_id": "bigint",
        "team_id": "bigint",
        "bowler_id": "bigint",
        "batter_id": "bigint",
        "non_striker_id": "bigint",
        "over_no": "int",
        "runs": "bigint",
        "extra_runs": "bigint",
        "extra_type": "string",
        "player_out": "string",
        "player_out_kind": "string",
    },
    parents={
        "match_id": MATCH_FACT,
        "team_id": TEAMS,
        "bowler_id": PLAYERS,
        "batter_id": PLAYERS,
        "non_striker_id": PLAYERS,
    },
    merge_key=("match_id",),
    limits={"extra_type": 300, "player_out": 300, "player_out_kind": 300},
)

# Dimension members no longer referenced by the clean tables as of the last star schema refresh.
RETIRED_MEMBERS = Table(
    "consumption", "retired_members", {"dimension": "string", "member_id": "bigint"}
)

CLEAN_TABLES = (MATCH_DETAILS, MATCH_PLAYERS, DELIVERIES)
STAR_TABLES = (
    DATES,
    REFEREES,
    TEAMS,
    PLAYERS,
    VENUES,
    MATCH_TYPES,
    MATCH_FACT,
    DELIVERY_FACT,
)
