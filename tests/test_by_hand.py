"""Test reports and data quality checks on a synthetic season against manually calculated results."""

from datetime import date

import pytest

from matchlake.catalog import discover_jobs
from tests.support.datasets import Dataset
from tests.support.samples import MODIFIED_TS, delivery, lineage_fields, match_row

CUP_FIELDS = {"event_name": "Cup", "season": "2020", "gender": "male"}
TOUR_FIELDS = {
    "match_type": "ODI",
    "first_team": "C",
    "second_team": "D",
    "winner": "C",
    "toss_winner": "D",
}
MATCHES = [
    match_row(1, venue="Oval, Town", **CUP_FIELDS),
    match_row(
        2,
        first_team="B",
        second_team="A",
        match_result="Tie",
        winner="NA",
        event_date=date(2020, 2, 1),
        **CUP_FIELDS
    ),
    # Match number 5 is shared by a match, its duplicate with no event name, and a later match.
    match_row(5, "5a", event_name="Tour", **TOUR_FIELDS),
    match_row(5, "5b", **TOUR_FIELDS),
    match_row(
        5,
        "5c",
        event_name="Tour",
        event_date=date(2020, 6, 1),
        toss_decision="Field",
        **TOUR_FIELDS
    ),
    match_row(None),
]

# Team A scores 14: a four that was loaded twice, a wide, a six off a no-ball with two byes, a catch, and a maiden
# over that ends in a run-out. Team B scores 16, although the match record lists A as the winner.
MAIDEN_OVER_FIELDS = {"over_no": 2, "bowler": "B2", "batter": "A2", "non_striker": "A3"}
SECOND_INNINGS_FIELDS = {
    "innings_no": 2,
    "team_name": "B",
    "bowler": "A2",
    "batter": "B1",
    "non_striker": "B2",
}
SUBSTITUTE_FIELDER_JSON = '[{"name": "B2", "substitute": true}]'
DELIVERIES = [
    *[delivery(runs=4)] * 2,
    delivery(ball_no=2, extras="1", total="1", extra_type="wides", extra_runs=1),
    delivery(ball_no=3, runs=6, extras="3", total="9", extra_type="byes", extra_runs=2),
    delivery(
        ball_no=3,
        row_no=2,
        runs=6,
        extras="3",
        total="9",
        extra_type="noballs",
        extra_runs=1,
    ),
    delivery(
        ball_no=4,
        player_out="A1",
        player_out_kind="caught",
        player_out_fielders=SUBSTITUTE_FIELDER_JSON,
    ),
    *(delivery(ball_no=ball_no, **MAIDEN_OVER_FIELDS) for ball_no in range(1, 6)),
    delivery(
        ball_no=6,
        player_out="A3",
        player_out_kind="run out",
        player_out_fielders='[{"name": "B1"}]',
        **MAIDEN_OVER_FIELDS
    ),
    *(
        delivery(ball_no=ball_no, runs=runs, **SECOND_INNINGS_FIELDS)
        for ball_no, runs in enumerate((6, 6, 4), start=1)
    ),
]

# A3 is missing from both the squads and the known players, B2 is listed for the wrong team, and team B is duplicated.
SQUADS = [
    (1, "A", "A1"),
    (1, "A", "A2"),
    (1, "A", "B2"),
    (1, "B", "B1"),
    (7, "A", "A1"),
]
TEAMS = ["A", "B", "B", "NA", "C"]
PLAYERS = [(1, "A1"), (1, "A2"), (2, "B1"), (2, "B2"), (9, "Z")]


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    return Dataset.write(
        spark,
        tmp_path_factory.mktemp("season"),
        match_details=MATCHES,
        deliveries=DELIVERIES,
        match_players=[
            {
                "match_type_number": number,
                "country": team,
                "player_name": name,
                **lineage_fields("squads.json"),
            }
            for number, team, name in SQUADS
        ],
        known_teams=[
            {"team_id": team_id, "team_name": name}
            for team_id, name in enumerate(TEAMS, start=1)
        ],
        known_players=[
            {"player_id": player_id, "team_id": team_id, "player_name": name}
            for player_id, (team_id, name) in enumerate(PLAYERS, start=1)
        ],
    )


def test_not_null_check_flags_only_missing_match_number(season):
    (violation,) = (
        row for row in season.run(discover_jobs()["check_not_null"]) if row["violated"]
    )
    assert tuple(violation.values()) == (
        "match_details",
        "match_type_number",
        6,
        1,
        True,
        True,
    )
