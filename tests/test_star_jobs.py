"""Tests for dimension and fact loads with generated surrogate keys, and the warehouse tables they write."""

from datetime import datetime, timedelta

import pytest

from matchlake.catalog import load_sql_statement
from matchlake.star import dimensions, queries, yearly
from matchlake.tables import TEAMS, VENUES
from tests.support import by_hand, samples
from tests.support.by_hand import parse_json
from tests.support.datasets import (
    assert_same_rows,
    distinct,
    grouped,
    select_columns,
    collect_rows,
    drop_columns,
)

TEAM_MEMBERS_SQL = load_sql_statement("star", "team_members")
VENUE_MEMBERS_SQL = load_sql_statement("star", "venue_members")
SQUAD_MEMBERS_SQL = load_sql_statement("star", "squad_members")
MATCH_TYPE_MEMBERS_SQL = load_sql_statement("star", "match_type_members")


def run_job_twice(data, job, warehouse):
    rows = data.run(job, warehouse.root)
    assert_same_rows(data.run(job, warehouse.root), rows)
    return rows


def assert_ids_unique_above(rows, id_column, lower_bound=0):
    ids = [row[id_column] for row in rows]
    assert len(set(ids)) == len(ids)
    assert all(value > lower_bound for value in ids)


@pytest.mark.parametrize(
    ("job", "id_column", "members"),
    [
        (queries.load_team_dim, "team_id", TEAM_MEMBERS_SQL),
        (queries.load_match_type_dim, "match_type_id", MATCH_TYPE_MEMBERS_SQL),
        (queries.load_venue_dim, "venue_id", VENUE_MEMBERS_SQL),
    ],
    ids=["teams", "formats", "venues"],
)
def test_dimension_has_one_row_per_member(data, warehouse, job, id_column, members):
    rows = run_job_twice(data, job, warehouse)
    assert_same_rows(drop_columns(rows, id_column), data.sql(members))
    assert_ids_unique_above(rows, id_column)


def test_players_reference_existing_teams_or_are_quarantined(data, warehouse):
    rows = run_job_twice(data, queries.load_player_dim, warehouse)
    team_ids = {row.team_name: row.team_id for row in warehouse.read(TEAMS).collect()}
    assert team_ids.keys() == {row["team_name"] for row in data.sql(TEAM_MEMBERS_SQL)}
    squad_members = data.sql(SQUAD_MEMBERS_SQL)
    matched_rows = [
        member | {"team_id": team_ids[member["team_name"]]}
        for member in squad_members
        if member["team_name"] in team_ids
    ]
    assert_same_rows(drop_columns(rows, "player_id"), matched_rows)
    assert_ids_unique_above(rows, "player_id")
    unmatched_rows = [
        member | {"reason": "unknown_team"}
        for member in squad_members
        if member["team_name"] not in team_ids
    ]
    assert_same_rows(
        collect_rows(warehouse.read_quarantine(dimensions.PLAYERS_WITHOUT_TEAM)),
        unmatched_rows,
    )


def test_date_dim_assigns_ids_in_chronological_order(data, warehouse):
    days = sorted({row["event_date"] for row in data.rows("match_details")} - {None})
    expected = [
        {
            "date_id": date_id,
            "full_date": day,
            "day_num": day.day,
            "month_num": day.month,
            "year_num": day.year,
            "quarter_num": (day.month + 2) // 3,
            "day_of_week": day.isoweekday() % 7,
            "day_of_month": day.day,
            "day_of_year": day.timetuple().tm_yday,
            "day_of_week_name": day.ctime()[:3],
            "is_weekend": day.isoweekday() >= 6,
        }
        for date_id, day in enumerate(days, start=1)
    ]
    assert_same_rows(run_job_twice(data, queries.load_date_dim, warehouse), expected)


def test_referee_dim_has_one_row_per_official_and_role(data, warehouse):
    expected = [
        {
            "referee_name": name,
            "referee_type": role.removeprefix("first_").removeprefix("second_"),
        }
        for row in data.rows("raw_matches")
        for role, name in by_hand.officials(row).items()
        if name
    ]
    rows = run_job_twice(data, queries.load_referee_dim, warehouse)
    assert_same_rows(drop_columns(rows, "referee_id"), distinct(expected))
    assert_ids_unique_above(rows, "referee_id")


def test_extend_player_dim_preserves_existing_rows_and_ids(data, warehouse):
    teams = data.rows("known_teams")
    existing_players = data.rows("known_players")
    team_names = {team["team_id"]: team["team_name"] for team in teams}
    rows = run_job_twice(data, queries.extend_player_dim, warehouse)

    retained_rows = [row for row in rows if row["stored_player_id"] is not None]
    assert_same_rows(
        select_columns(retained_rows, "player_id", "team_id", "player_name"),
        existing_players,
    )
    for row in retained_rows:
        assert (row["stored_player_id"], row["team_name"]) == (
            row["player_id"],
            team_names.get(row["team_id"]),
        )

    inserted_rows = [row for row in rows if row["stored_player_id"] is None]
    existing_by_key = grouped(retained_rows, "team_name", "player_name")
    new_members = [
        member
        for member in data.sql(SQUAD_MEMBERS_SQL)
        if tuple(member.values()) not in existing_by_key
    ]
    assert_same_rows(
        select_columns(inserted_rows, "team_name", "player_name"), new_members
    )
    assert_ids_unique_above(
        inserted_rows, "player_id", max(row["player_id"] for row in existing_players)
    )

    min_team_ids = {
        name: team_id for team_id, name in sorted(team_names.items(), reverse=True)
    }
    assert all(
        row["team_id"] == min_team_ids[row["team_name"]]
        for row in inserted_rows
        if row["team_name"] in min_team_ids
    )
    new_teams = distinct(
        select_columns(
            [row for row in inserted_rows if row["team_name"] not in min_team_ids],
            "team_name",
            "team_id",
        )
    )
    assert len(new_teams) == len(grouped(new_teams, "team_name"))
    assert_ids_unique_above(
        new_teams, "team_id", max(row["team_id"] for row in teams + existing_players)
    )


def test_extend_venue_dim_preserves_manually_maintained_attributes(data, warehouse):
    existing_venues = data.rows("known_venues")
    rows = run_job_twice(data, queries.extend_venue_dim, warehouse)
    retained_rows = [row for row in rows if row["stored_venue_id"] == row["venue_id"]]
    assert_same_rows(drop_columns(retained_rows, "stored_venue_id"), existing_venues)

    inserted_rows = [row for row in rows if row not in retained_rows]
    existing_by_key = grouped(existing_venues, "venue_name", "city")
    null_row = dict.fromkeys(drop_columns(rows, "venue_id")[0])
    expected = [
        null_row | member
        for member in data.sql(VENUE_MEMBERS_SQL)
        if tuple(member.values()) not in existing_by_key
    ]
    assert_same_rows(drop_columns(inserted_rows, "venue_id"), expected)
    assert_ids_unique_above(
        inserted_rows, "venue_id", max(row["venue_id"] for row in existing_venues)
    )


def test_merges_venue_aliases_but_not_distinct_venues_with_same_name(make_data):
    venue_city_pairs = [
        ("Märsh Park, Oldtown", "Oldtown"),
        ("MARSH PARK ,Oldtown", "Oldtown"),
        ("Märsh Park, Oldtown", "Newtown"),
        ("Big Bank Märsh Park", "Newtown"),
        ("Märsh Park", None),
        ("Tea Co Märsh Park", None),
        ("Mill Field", "East"),
        ("Mill Field", "West"),
        ("Mill Field, Shire", "East"),
        ("Mill Field, Shire", "West"),
        ("Mill Field", None),
        ("Hill Sports Field", "East"),
        ("Sports Field", "East"),
        (None, "East"),
    ]
    data = make_data(
        match_details=[
            samples.match_row(match_number, venue=venue, city=city)
            for match_number, (venue, city) in enumerate(venue_city_pairs)
        ],
        known_venues=[
            {"venue_id": venue_id, "venue_name": "Märsh Park", "city": "Oldtown"}
            for venue_id in (4, 9)
        ],
    )
    rows = data.run(queries.merge_venue_aliases)
    assert {
        (row["venue_name"], row["city"]): (row["ground_venue_id"], row["difference"])
        for row in rows
    } == {
        ("Märsh Park", "Oldtown"): (4, "none"),
        ("MARSH PARK ", "Oldtown"): (4, "spelling"),
        ("Märsh Park", "Newtown"): (4, "renamed_city"),
        ("Big Bank Märsh Park", "Newtown"): (4, "sponsor_name"),
        ("Märsh Park", "NA"): (4, "missing_city"),
        ("Tea Co Märsh Park", "NA"): (4, "sponsor_name"),
        ("Mill Field", "East"): (None, "none"),
        ("Mill Field", "West"): (None, "none"),
        ("Mill Field", "NA"): (None, "none"),
        ("Hill Sports Field", "East"): (None, "none"),
        ("Sports Field", "East"): (None, "none"),
    }


def test_refresh_overwrites_only_changed_year_partitions(make_data, warehouse):
    cutoff = datetime(2023, 1, 1)
    before_cutoff = cutoff - timedelta(microseconds=1)
    initial_matches = [
        samples.match_row(year, modified_ts=before_cutoff, event_year=year)
        for year in (1, 2, 3)
    ]
    moved_to_year_3 = samples.match_row(2, modified_ts=cutoff, event_year=3)
    deliveries = [samples.delivery(match_number) for match_number in (1, 2, 2, 3)]

    def list_year_1_partition_files():
        return [
            path
            for path in warehouse.read(yearly.YEARLY_DELIVERIES).inputFiles()
            if "event_year=1/" in path
        ]

    make_data(match_details=initial_matches, deliveries=deliveries).run(
        queries.refresh_fact_years, warehouse.root
    )
    initial_files = list_year_1_partition_files()
    updated_data = make_data(
        match_details=[*initial_matches, moved_to_year_3], deliveries=deliveries
    )
    summary = run_job_twice(updated_data, queries.refresh_fact_years, warehouse)
    assert sorted(tuple(row.values()) for row in summary) == [
        (1, 1, 1, 0, False),
        (3, 2, 2, 1, True),
    ]
    assert initial_files and list_year_1_partition_files() == initial_files
