"""Test query plan properties that matter at scale, and code paths that only run on large tables."""

import json
import re
from collections import Counter
from contextlib import ExitStack

import pytest

from matchlake.analytics import queries as analytics
from matchlake.catalog import get_reference_sql
from matchlake.clean import flatten, layer
from matchlake.operators import joins, sequences
from matchlake.operators.versions import deduplicate_by_key
from matchlake.quality import queries as quality
from matchlake.raw import queries as raw
from matchlake.raw.documents import to_raw_rows
from matchlake.raw.extracts import with_match_number
from matchlake.raw.loading import reload_folder
from matchlake.session import setting
from matchlake.sources.inputs import land_input_files
from matchlake.sources.landing import read_landing
from matchlake.star import yearly
from matchlake.star import queries as star
from matchlake.streaming import deliveries as live
from matchlake.streaming import queries as streaming
from matchlake.tables import DELIVERIES, DELIVERY_ROW_KEY, PLAYERS
from tests.support import samples
from tests.support.datasets import assert_same_rows, collect_rows
from tests.support.settings import (
    FORCE_SHUFFLE_SETTINGS,
    get_final_plan,
    settings,
    count_shuffled_rows,
    write_plans,
)


@pytest.mark.parametrize(
    ("table", "transform"),
    [
        ("landed_files", to_raw_rows),
        ("raw_matches", flatten.match_rows),
        ("raw_matches", flatten.player_rows),
        ("raw_matches", lambda df: flatten.delivery_rows(with_match_number(df))),
    ],
)
def test_loading_and_flattening_avoid_shuffles_and_python_udfs(
    awkward, table, transform
):
    plan = get_final_plan(transform(awkward.frame(table)))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_match_filter_is_pushed_below_innings_parsing(awkward):
    deliveries_df = flatten.delivery_rows(
        with_match_number(awkward.frame("raw_matches"))
    )
    plan = get_final_plan(deliveries_df.filter("match_type_number = 987654"))
    assert plan.index("987654") > plan.rindex("from_json")
    assert plan.count("regexp_replace(info") == 1


def test_header_extracts_prune_innings_column(spark, awkward):
    assert "innings" not in get_final_plan(
        raw.extract_match_overview(spark, str(awkward.folder))
    )


def test_duplicates_are_dropped_before_shuffle(awkward):
    plan = get_final_plan(
        deduplicate_by_key(awkward.frame("deliveries"), DELIVERY_ROW_KEY)
    )
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


@pytest.mark.parametrize(
    "job",
    [
        analytics.partnerships,
        analytics.over_progression,
        analytics.batter_recent_form,
        analytics.team_win_streaks,
        analytics.player_team_spells,
    ],
)
def test_ordered_reports_match_reference_sql_when_groups_are_split(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(sequences, "LONGEST_UNSPLIT_GROUP", 1)
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert_same_rows(awkward.run(job), awkward.sql(get_reference_sql(job)))


@pytest.mark.parametrize("job", [quality.audit_run_arithmetic, star.refresh_fact_years])
def test_jobs_match_reference_sql_when_broadcast_is_disabled(awkward, monkeypatch, job):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(awkward.run(job), awkward.sql(get_reference_sql(job)))


def generate_delivery_rows() -> list[dict]:
    """Return deliveries for 20 matches of 120 balls each, plus one duplicate row."""
    ball_keys = [
        (number, over, ball)
        for number in range(1, 21)
        for over in range(1, 21)
        for ball in range(1, 7)
    ]
    return [
        samples.delivery(number, 1, over, ball)
        for number, over, ball in [*ball_keys, ball_keys[0]]
    ]


@pytest.fixture
def season(make_data, monkeypatch):
    """Build matches that reference three players from a dimension too large to broadcast in full."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 5_000)
    players = [
        (1, "A1"),
        (1, "A2"),
        (2, "B1"),
        *((2, f"Retired {number}") for number in range(200)),
    ]
    return make_data(
        deliveries=generate_delivery_rows(),
        match_details=[
            samples.match_row(number, event_year=2000 + number)
            for number in range(1, 21)
        ],
        known_teams=[
            {"team_id": 1, "team_name": "A"},
            {"team_id": 2, "team_name": "B"},
        ],
        known_players=[
            {"player_id": number, "team_id": team_id, "player_name": name}
            for number, (team_id, name) in enumerate(players)
        ],
    )


@pytest.mark.parametrize("limit", [-1, 10**6])
def test_dimension_lookup_handles_duplicate_names_and_nulls_at_any_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    fact_rows = [
        (1, "A", "x"),
        (None, "B", "x"),
        (2, None, "x"),
        (3, "A", None),
        (4, "A", "y"),
    ]
    fact_df = spark.createDataFrame(fact_rows, "game int, team string, batter string")
    dimension_df = spark.createDataFrame(
        [("x", "A", 1), ("x", "A", 2), ("x", "B", 3), ("x", None, 4), (None, "A", 5)]
    )
    for how, unresolved in (("inner", []), ("left", [(2, None), (3, None), (4, None)])):
        resolved_df = joins.resolve_dimension_ids(
            fact_df, {"batter": [fact_df.team]}, dimension_df, ["game"], how
        ).select("game", "batter_id")
        assert Counter(map(tuple, resolved_df.collect())) == Counter(
            [(1, 1), (1, 2), (None, 3), *unresolved]
        )


def test_setting_is_restored_when_last_overlapping_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {config_key: "3"}), ExitStack() as first_context:
        first_context.enter_context(setting(spark, config_key, "9"))
        with setting(spark, config_key, "9"):
            first_context.close()
            assert spark.conf.get(config_key) == "9"
        assert spark.conf.get(config_key) == "3"


def test_reading_upserted_table_does_not_shuffle_its_rows(spark, season, warehouse):
    deliveries_df = season.frame("deliveries")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        warehouse.replace(DELIVERIES, deliveries_df)
        warehouse.upsert(
            DELIVERIES, deliveries_df.filter("match_type_number <= 2 AND over_no = 2")
        )
        merged_df = warehouse.upsert(
            DELIVERIES,
            deliveries_df.filter("match_type_number IN (2, 3) AND ball_no = 1"),
        )
        assert count_shuffled_rows(merged_df, carrying="batter") == 0
    row_counts = Counter(row.match_type_number for row in merged_df.collect())
    assert row_counts == {1: 6, 2: 20, 3: 20, **dict.fromkeys(range(4, 21), 120)}


def test_batch_deduplication_against_fact_table_shuffles_only_candidate_duplicates(
    spark, season, warehouse
):
    deliveries_df = season.frame("deliveries").select(*live.FACT_INPUT_COLUMNS)
    warehouse.append(live.LIVE_DELIVERY_FACT, deliveries_df.filter("ball_no > 3"))
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        new_df = live._filter_new_rows(
            warehouse,
            deliveries_df.filter(
                "ball_no <= 3 OR match_type_number = 2 AND over_no = 1"
            ),
        )
        assert count_shuffled_rows(new_df) < 200
    assert_same_rows(
        collect_rows(new_df),
        collect_rows(deliveries_df.filter("ball_no <= 3").distinct()),
    )


def test_table_is_split_into_stream_batches_without_sorting(spark, season):
    with write_plans(spark, "/waiting") as plans:
        scores = season.run(streaming.stream_live_scores)
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert_same_rows(
        scores, season.sql(get_reference_sql(streaming.stream_live_scores))
    )


def test_partition_refresh_shuffles_only_candidate_duplicates(
    spark, season, warehouse, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        warehouse, "replace_partitions", lambda table, df, years: written_dfs.append(df)
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yearly.refresh_year_partitions(
            warehouse, season.frame("match_details"), season.frame("deliveries")
        )
        assert count_shuffled_rows(written_dfs[0], carrying="batter") < 50
    assert written_dfs[0].count() == 2400


def test_small_landed_files_are_coalesced_on_load(spark, warehouse, tmp_path):
    (folder := tmp_path / "landing").mkdir()
    for number in range(200):
        (folder / f"{number}.json").write_text(json.dumps(samples.document(number)))
    with settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        with setting(spark, "spark.sql.files.minPartitionNum", "1"):
            loaded_df = reload_folder(warehouse, str(folder))
    assert (loaded_df.count(), len(loaded_df.inputFiles())) == (200, 1)


def test_file_name_join_does_not_shuffle_landed_content(spark, awkward):
    folder = land_input_files(spark, str(awkward.folder))
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        files_df = read_landing(spark, folder)
        assert count_shuffled_rows(files_df, carrying="content") == 0
    assert files_df.count() == len(
        {row["file_name"] for row in awkward.rows("landed_files")}
    )


@pytest.fixture
def troubled(make_data):
    """Build documents covering every cleaning outcome, each identified by a dummy team name in its innings."""

    def make_raw_row(file_name, number, team, **lineage):
        return samples.raw_row(
            file_name, samples.document(number, [samples.innings(team)]), **lineage
        )

    return make_data(
        raw_matches=[
            make_raw_row("a.json", 1, "plain"),
            *[make_raw_row("b.json", 2, "copied")] * 2,
            *[
                make_raw_row(
                    "c.json",
                    3,
                    "superseded",
                    modified_ts=samples.MODIFIED_TS.replace(year=2023),
                )
            ]
            * 2,
            make_raw_row("c.json", 3, "revised"),
            make_raw_row("d.json", 4, "stays"),
            make_raw_row("e.json", 4, "moves"),
            make_raw_row("f.json", 5, "shared"),
            make_raw_row("g.json", 5, "shared"),
            make_raw_row("h.json", None, "unnumbered"),
            make_raw_row("i.json", 6, "undated", modified_ts=None),
        ],
        match_corrections=[samples.correction_row(1, "renumber", 4, 40)],
    )


def test_finding_latest_versions_and_shared_numbers_does_not_shuffle_headers(
    spark, troubled
):
    documents_df = troubled.frame("raw_matches")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        headers_df = layer.build_repaired_headers(
            documents_df, troubled.frame("match_corrections")
        )
        assert [
            count_shuffled_rows(df, carrying="info")
            for df in (layer.get_latest_versions(documents_df), headers_df)
        ] == [0, 0]


def test_innings_are_shuffled_only_for_duplicated_accepted_documents(spark, troubled):
    documents_df = troubled.frame("raw_matches")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        headers_df = layer.build_repaired_headers(
            documents_df, troubled.frame("match_corrections")
        )
        assert (
            count_shuffled_rows(
                layer.get_accepted_innings(documents_df, headers_df), carrying="innings"
            )
            == 1
        )


@pytest.mark.parametrize("limit", [-1, 10**6])
def test_documents_are_classified_without_sort_merge_join_at_any_broadcast_limit(
    spark, troubled, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    documents_df = troubled.frame("raw_matches")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        headers_df = layer.build_repaired_headers(
            documents_df, troubled.frame("match_corrections")
        )
        innings_df = layer.get_accepted_innings(documents_df, headers_df)
        assert "SortMergeJoin" not in get_final_plan(headers_df) + get_final_plan(
            innings_df
        )
    teams = sorted(
        (number, json.loads(innings_json)[0]["team"])
        for number, innings_json in innings_df.collect()
    )
    assert teams == [
        (1, "plain"),
        (2, "copied"),
        (3, "revised"),
        (4, "stays"),
        (40, "moves"),
    ]
    reason_counts = Counter(row.reason for row in headers_df.collect())
    assert reason_counts == {None: 5, "shared_number": 2, "null_match_type_number": 1}
