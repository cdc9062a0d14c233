"""Builders for synthetic input rows, with defaults so that tests only specify the relevant fields."""

import hashlib
import json
from datetime import date, datetime

MODIFIED_TS = datetime(2024, 2, 1, 12)


def ball(
    batter="A1", non_striker="A2", bowler="B1", runs=0, extras=None, wickets=None
) -> dict:
    extra_runs = sum((extras or {}).values())
    run_counts = {"batter": runs, "extras": extra_runs, "total": runs + extra_runs}
    events = {
        name: value
        for name, value in (("extras", extras), ("wickets", wickets))
        if value
    }
    return {
        "batter": batter,
        "bowler": bowler,
        "non_striker": non_striker,
        "runs": run_counts,
        **events,
    }


def innings(team: str, *overs: list[dict]) -> dict:
    return {
        "team": team,
        "overs": [
            {"over": number, "deliveries": balls} for number, balls in enumerate(overs)
        ],
    }


def document(number, innings_list=(), **info) -> dict:
    meta = {"data_version": "1.0.0", "created": "2024-02-01", "revision": 1}
    return {
        "meta": meta,
        "info": {"match_type_number": number, **info},
        "innings": list(innings_list),
    }


def upload_row(
    upload_id: int, file_name: str, content, modified_ts=MODIFIED_TS
) -> dict:
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "upload_id": upload_id,
        "file_name": file_name,
        "modified_ts": modified_ts,
        "content": text,
    }


def lineage_fields(
    file_name: str, row_number=1, modified_ts=MODIFIED_TS, content: str | None = None
) -> dict:
    return {
        "stg_file_name": file_name,
        "stg_file_row_number": row_number,
        "stg_file_hashkey": hashlib.sha256(
            (content or f"{file_name} {modified_ts}").encode()
        ).hexdigest(),
        "stg_modified_ts": modified_ts,
    }


def raw_row(file_name: str, doc: dict, **place) -> dict:
    return {
        **lineage_fields(file_name, **place),
        **{root: json.dumps(value) for root, value in doc.items()},
    }


def match_row(number, file_name=None, modified_ts=MODIFIED_TS, **columns) -> dict:
    return {
        "match_type_number": number,
        "match_stage": "NA",
        "event_date": date(2020, 1, 1),
        "event_year": 2020,
        "match_type": "T20",
        "overs": "20",
        "first_team": "A",
        "second_team": "B",
        "match_result": "Result declared",
        "winner": "A",
        "toss_winner": "A",
        "toss_decision": "Bat",
        **lineage_fields(file_name or f"{number}.json", modified_ts=modified_ts),
        **columns,
    }


def delivery(
    number=1, innings_no=1, over_no=1, ball_no=1, row_no=1, runs=0, **columns
) -> dict:
    return {
        "match_type_number": number,
        "innings_no": innings_no,
        "over_no": over_no,
        "ball_no": ball_no,
        "row_no": row_no,
        "team_name": "A",
        "bowler": "B1",
        "batter": "A1",
        "non_striker": "A2",
        "runs": str(runs),
        "extras": "0",
        "total": str(runs),
        **columns,
    }


def correction_row(
    correction_id: int, fix_kind: str, number: int, new_number=None, new_info=None
) -> dict:
    return {
        "correction_id": correction_id,
        "fix_kind": fix_kind,
        "match_type_number": number,
        "new_number": new_number,
        "new_info": new_info,
    }
