"""End-to-end build tests: a manually verified corpus, a Python reference implementation, reruns and failures."""

import json
import math
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from matchlake.cli import main
from matchlake.plans import queries, resumable
from matchlake.plans.views import create_views
from matchlake.raw.loading import reload_folder
from matchlake.tables import (
    DELIVERIES,
    MATCH_DETAILS,
    MATCH_FACT,
    MATCH_PLAYERS,
    PLAYERS,
    RAW_MATCHES,
    TEAMS,
    VENUES,
)
from tests.support import by_hand
from tests.support.by_hand import part
from tests.support.datasets import assert_same_rows, distinct, collect_rows
from tests.support.samples import ball, correction_row, document, innings, raw_row

SQUADS = {"A": ["A1", "A2"], "B": ["B1", "B2", "X"], "C": ["C1", "C2", "X"]}


def match(number, day, teams, outcome, innings_list=(), **info):
    toss = {"winner": teams[1], "decision": "field"}
    squads = {team: SQUADS[team] for team in teams}
    header = {
        "dates": [f"2024-01-{day:02}"],
        "teams": list(teams),
        "match_type": "ODI",
        "overs": 50,
    }
    return document(
        number,
        innings_list,
        **header,
        outcome=outcome,
        toss=toss,
        players=squads,
        **info,
    )


FIRST_MATCH = match(
    1,
    6,
    "AB",
    {"winner": "A"},
    [
        innings(
            "A",
            [ball(runs=4), ball(extras={"noballs": 1, "byes": 2})],
            [
                ball(bowler="X", runs=6),
                ball(bowler="X", wickets=[{"kind": "caught", "player_out": "A1"}]),
            ],
        ),
        innings(
            "B",
            [
                ball("B1", "B2", "A1", runs=1),
                ball(
                    "B2",
                    "B1",
                    "A1",
                    extras={"wides": 1},
                    wickets=[
                        {"kind": "stumped", "player_out": "B2"},
                        {"kind": "retired hurt", "player_out": "B1"},
                    ],
                ),
            ],
        ),
    ],
    venue="Oval, North",
    city="North",
)


@pytest.fixture
def landing_dir(tmp_path):
    """Create a landing directory with six documents (two duplicate keys) and four deliberately invalid files."""
    final_innings = [
        innings("C", [ball("C1", "C2", "A1", runs=2)]),
        innings("A", [ball(bowler="C1", runs=2)]),
    ]
    files = {
        "m1.json": FIRST_MATCH
        | {"info": FIRST_MATCH["info"] | {"event": {"name": "Cup", "match_number": 1}}},
        "m2.json": match(
            2,
            7,
            "AC",
            {"result": "tie"},
            final_innings,
            event={"name": "Cup", "stage": "Final"},
            venue="Oval, North",
        ),
        "m3.json": match(3, 8, "BC", {"result": "no result"}, venue="Park", city=""),
        "copy.json": FIRST_MATCH,
        "pair.json": [
            match(
                3,
                9,
                "AB",
                {"winner": "B"},
                event={"name": "Cup", "match_number": 2},
                venue="Dome",
                city="East",
            ),
            match(
                5,
                9,
                "BC",
                {"result": "draw"},
                event={"name": "Cup", "match_number": 3},
                venue="Dome",
                city="West",
            ),
        ],
        "bad.json": json.dumps(FIRST_MATCH)[:200],
        "noinnings.json": part(FIRST_MATCH, ["meta", "info"]),
        "empty.json": "",
        "joined.json": json.dumps(FIRST_MATCH) * 2,
    }
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
    return str(folder)


def test_reload_detects_changes_by_content_hash_not_mtime(landing_dir, warehouse):
    def reload_file_hashes():
        return {
            (row.stg_file_name, row.stg_file_hashkey)
            for row in reload_folder(warehouse, landing_dir).collect()
        }

    original_hashes = reload_file_hashes()
    new_content = json.dumps(FIRST_MATCH)
    same_mtime_file = Path(landing_dir, "m2.json")
    original_times = (
        same_mtime_file.stat().st_atime_ns,
        same_mtime_file.stat().st_mtime_ns,
    )
    same_mtime_file.write_text(new_content)
    os.utime(same_mtime_file, ns=original_times)
    Path(landing_dir, "bad.json").write_text(new_content)

    changed_hashes = dict.fromkeys(["bad.json", "m2.json"], by_hand.sha256(new_content))
    assert reload_file_hashes() == set((dict(original_hashes) | changed_hashes).items())
    assert (
        warehouse.read_quarantine(RAW_MATCHES)
        .filter("stg_file_name = 'bad.json'")
        .isEmpty()
    )


def test_cli_builds_warehouse_and_runs_sql(
    spark, landing_dir, warehouse, tmp_path, capsys
):
    main(["build", landing_dir, warehouse.root])
    assert "match_fact_tbl" in capsys.readouterr().out

    Path(landing_dir, "late.json").write_text(
        json.dumps(
            FIRST_MATCH | {"info": FIRST_MATCH["info"] | {"match_type_number": 77}}
        )
    )
    main(["peek", landing_dir, "late.json"])
    assert "late.json" in capsys.readouterr().out
    main(["update", landing_dir, warehouse.root, "--path", "late.json"])
    assert warehouse.read(MATCH_FACT).filter("match_id = 77").count() == 1

    statement = """
        SELECT info:event.name::string AS event, reason FROM match_raw_tbl
        JOIN match_detail_clean_tbl_quarantine USING (stg_file_name) WHERE stg_file_name = 'm1.json'
    """
    main(["sql", warehouse.root, statement, "--output", str(tmp_path / "answer")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        {"event": "Cup", "reason": "shared_number"}
    ]


def test_sql_views_expose_decimals_as_numbers(spark, make_data, warehouse):
    raw_df = make_data(
        raw_matches=[raw_row("1.json", document(1, run_rate=4.5))]
    ).frame("raw_matches")
    warehouse.replace(RAW_MATCHES, raw_df)
    create_views(warehouse)
    assert (
        spark.sql("SELECT info:run_rate::double FROM match_raw_tbl").first()[0] == 4.5
    )


def test_cli_lists_and_runs_jobs(awkward, warehouse, capsys):
    main(["list"])
    assert "load_team_dim: Fill the team dimension" in capsys.readouterr().out
    main(
        ["run", "load_team_dim", str(awkward.folder), "--warehouse-dir", warehouse.root]
    )
    assert warehouse.has(TEAMS)
    with pytest.raises(SystemExit, match="writes no tables"):
        main(
            [
                "run",
                "toss_effect",
                str(awkward.folder),
                "--warehouse-dir",
                warehouse.root,
            ]
        )


def test_resumed_build_loads_each_document_exactly_once(data):
    expected = [
        {
            **part(row, resumable.SOURCE_KEY),
            "raw_rows": 1,
            "match_rows": 1,
            "player_rows": len(by_hand.player_rows(row, complete_only=False)),
            "delivery_rows": len(by_hand.delivery_rows(row, complete_only=False)),
        }
        for row in by_hand.raw_rows(
            by_hand.get_latest_uploads(data.rows("landed_files"))
        )
    ]
    assert_same_rows(data.run(queries.resume_stopped_build), expected)


def test_run_resumes_from_failed_table_write(landing_dir, warehouse, monkeypatch):
    original_player_rows = resumable.player_rows
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        failure = raise_error("disk full")
        patch.setattr(
            resumable,
            "player_rows",
            lambda df: original_player_rows(df).withColumn("country", failure),
        )
        resumable.flatten_files(warehouse, landing_dir, "monday/1")

    assert not warehouse.has(resumable.STAGED_PLAYERS)
    remaining_tables = [resumable.STAGED_PLAYERS, resumable.STAGED_DELIVERIES]
    assert (
        resumable.flatten_files(warehouse, landing_dir, "monday/1") == remaining_tables
    )
    assert resumable.flatten_files(warehouse, landing_dir, "monday/1") == []
    assert len(resumable.flatten_files(warehouse, landing_dir, "tuesday")) == 4
    assert [warehouse.read(table).count() for table in remaining_tables] == [32, 18]
