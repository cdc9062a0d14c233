"""Row-by-row reference implementation of the loading, flattening and correction rules in plain Python."""

import hashlib
import json
import re
from collections import Counter
from datetime import date
from fractions import Fraction

from tests.support.datasets import distinct, grouped

NULL_TOKENS = ("", "null", "\\n")
INVALID_JSON = object()
DOCUMENT_KEY = ("stg_file_name", "stg_file_row_number", "stg_modified_ts")
LINEAGE_COLUMNS = (
    "stg_file_name",
    "stg_file_row_number",
    "stg_file_hashkey",
    "stg_modified_ts",
)
ROOT_COLUMNS = ("meta", "info", "innings")
COPIED_FIELDS = (
    "match_type",
    "season",
    "team_type",
    "overs",
    "city",
    "venue",
    "gender",
)
PLAYER_ROLES = ("bowler", "batter", "non_striker")


def parse_json(content):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return json.loads(
            content, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def get_path(value, *path):
    for segment in path:
        if isinstance(segment, int):
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else None
            )
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def items(value, *path) -> list:
    node = get_path(value, *path)
    return node if isinstance(node, list) else []


def members(value, *path) -> dict:
    node = get_path(value, *path)
    return node if isinstance(node, dict) else {}


def text(value, *path):
    node = get_path(value, *path)
    return (
        str(node)
        if type(node) in (str, int, float) and node not in NULL_TOKENS
        else None
    )


def integer(value, *path, bits=64):
    int_str = text(value, *path)
    is_integer = (
        int_str
        and re.fullmatch("-?[0-9]+", int_str)
        and -(2 ** (bits - 1)) <= int(int_str) < 2 ** (bits - 1)
    )
    return int(int_str) if is_integer else None


def day(value, *path):
    date_str = text(value, *path) or ""
    try:
        return (
            date.fromisoformat(date_str)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str)
            else None
        )
    except ValueError:
        return None


def json_type_name(value) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def part(row: dict, columns) -> dict:
    return {name: row[name] for name in columns}


def recency(row: dict) -> tuple:
    return row["stg_modified_ts"], row["stg_file_name"], row["stg_file_row_number"]


def sha256(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def get_latest_uploads(uploads: list[dict]) -> list[dict]:
    return [
        max(group, key=lambda row: row["upload_id"])
        for group in grouped(uploads, "file_name").values()
    ]


def documents(content: str) -> list[tuple[int, object]]:
    value = parse_json(content)
    return (
        []
        if value is INVALID_JSON
        else list(enumerate(value if isinstance(value, list) else [value], start=1))
    )


def get_reject_reason(document):
    if not isinstance(document, dict):
        return "not_object"
    if not isinstance(document.get("meta"), dict):
        return "bad_meta"
    if document.get("info") is None:
        return "bad_info"
    return None if isinstance(document.get("innings"), list) else "bad_innings"


def find_rejects(content: str) -> list[tuple[int, str]]:
    if parse_json(content) is INVALID_JSON:
        return [(0, "malformed" if content.strip(" \t\r\n") else "empty")]
    return [
        (doc_no, get_reject_reason(document))
        for doc_no, document in documents(content)
        if get_reject_reason(document)
    ]


def raw_rows(files: list[dict]) -> list[dict]:
    return [
        {
            "stg_file_name": file["file_name"],
            "stg_file_row_number": doc_no,
            "stg_file_hashkey": sha256(file["content"]),
            "stg_modified_ts": file["modified_ts"],
            **{column: json.dumps(document[column]) for column in ROOT_COLUMNS},
        }
        for file in files
        for doc_no, document in documents(file["content"])
        if not get_reject_reason(document)
    ]


def normalize_json_columns(rows: list[dict], *columns: str) -> list[dict]:
    """Canonicalize JSON columns so that equivalent values compare equal as strings."""

    def canonicalize(content):
        if parse_json(content) is INVALID_JSON:
            return content
        return json.dumps(
            json.loads(
                content, parse_int=parse_exact_number, parse_float=parse_exact_number
            ),
            sort_keys=True,
        )

    def parse_exact_number(literal):
        return {"number": str(Fraction(literal))}

    return [row | {name: canonicalize(row[name]) for name in columns} for row in rows]


def number_of(raw: dict):
    return integer(parse_json(raw["info"]), "match_type_number")


def get_latest_documents(rows: list[dict], key_func=number_of) -> dict[int, dict]:
    return {
        key_func(row): row
        for row in sorted(rows, key=recency)
        if key_func(row) is not None
    }


def match_row(raw: dict) -> dict:
    info = parse_json(raw["info"])
    event_date = day(info, "dates", 0)
    winner = text(info, "outcome", "winner")
    result = text(info, "outcome", "result")
    toss_decision = text(info, "toss", "decision")
    return {
        "match_type_number": number_of(raw),
        "event_name": text(info, "event", "name"),
        "match_stage": text(info, "event", "match_number")
        or text(info, "event", "stage")
        or "NA",
        "event_date": event_date,
        "event_year": event_date and event_date.year,
        "event_month": event_date and event_date.month,
        "event_day": event_date and event_date.day,
        **{name: text(info, name) for name in COPIED_FIELDS},
        "first_team": text(info, "teams", 0),
        "second_team": text(info, "teams", 1),
        "match_result": (
            "Result declared"
            if winner
            else {"tie": "Tie", "no result": "No result"}.get(result, result)
        ),
        "winner": winner or "NA",
        "toss_winner": text(info, "toss", "winner"),
        "toss_decision": toss_decision
        and " ".join(word.capitalize() for word in toss_decision.split(" ")),
        **part(raw, LINEAGE_COLUMNS),
    }


def officials(raw: dict) -> dict:
    officials_by_role = get_path(parse_json(raw["info"]), "officials")
    return {
        "match_referee": text(officials_by_role, "match_referees", 0),
        "reserve_umpire": text(officials_by_role, "reserve_umpires", 0),
        "tv_umpire": text(officials_by_role, "tv_umpires", 0),
        "first_umpire": text(officials_by_role, "umpires", 0),
        "second_umpire": text(officials_by_role, "umpires", 1),
    }


def player_rows(raw: dict, complete_only=True) -> list[dict]:
    match_number = number_of(raw)
    rows = [
        {
            "match_type_number": match_number,
            "player_name": text(name),
            "country": team,
            **part(raw, LINEAGE_COLUMNS),
        }
        for team, squad in members(parse_json(raw["info"]), "players").items()
        for name in items(squad)
    ]
    return [row for row in rows if not complete_only or None not in row.values()]


def balls(raw: dict):
    """Yield (position, context, ball) for each ball, where context holds its match, team, over and players."""
    match_number = number_of(raw)
    for innings_no, innings in enumerate(items(parse_json(raw["innings"])), start=1):
        for over_position, over in enumerate(items(innings, "overs"), start=1):
            source_over_no = integer(over, "over", bits=32)
            for ball_no, ball in enumerate(items(over, "deliveries"), start=1):
                position = {
                    "innings_no": innings_no,
                    "over_place": over_position,
                    "ball_no": ball_no,
                }
                context = {
                    "match_type_number": match_number,
                    "team_name": text(innings, "team"),
                    "over_no": None if source_over_no is None else source_over_no + 1,
                    **{role: text(ball, role) for role in PLAYER_ROLES},
                }
                yield position, context, ball


def extract_run_counts(ball, getter) -> dict:
    json_keys = {"runs": "batter", "extras": "extras", "total": "total"}
    return {column: getter(ball, "runs", key) for column, key in json_keys.items()}


def delivery_rows(raw: dict, complete_only=True) -> list[dict]:
    def to_compact_json(value):
        is_missing = value is None or value in NULL_TOKENS
        return (
            None
            if is_missing
            else json.dumps(
                value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            )
        )

    return [
        {
            **context,
            **extract_run_counts(ball, text),
            "extra_type": extra_type,
            "extra_runs": integer(extra_runs),
            "player_out_kind": text(wicket, "kind"),
            "player_out_fielders": to_compact_json(get_path(wicket, "fielders")),
            "player_out": text(wicket, "player_out"),
        }
        for _, context, ball in balls(raw)
        if not complete_only or None not in context.values()
        for extra_type, extra_runs in members(ball, "extras").items() or [(None, None)]
        for wicket in items(ball, "wickets") or [None]
    ]


def apply_corrections(raw: list[dict], corrections: list[dict]) -> list[dict]:
    """Apply the corrections and return the remaining documents with their final `info` and `repair` type."""
    corrections_by_key = grouped(
        sorted(corrections, key=lambda row: row["correction_id"]),
        "match_type_number",
        "fix_kind",
    )
    corrected_rows = []
    for (match_number,), group in grouped(
        [match_row(row) | row for row in distinct(raw)], "match_type_number"
    ).items():
        if (match_number, "delete") in corrections_by_key:
            group = [row for row in group if row["event_name"]] or group
        valid_renumbers = [
            fix
            for fix in corrections_by_key.get((match_number, "renumber"), [])
            if fix["new_number"] is not None
        ]
        if valid_renumbers and len(group) > 1:
            latest_row = max(
                group, key=lambda row: (row["event_date"] or date.min, *recency(row))
            )
            new_info = parse_json(valid_renumbers[-1]["new_info"])
            latest_row["repair"] = (
                "replaced" if isinstance(new_info, dict) else "renumbered"
            )
            info = (
                new_info
                if isinstance(new_info, dict)
                else parse_json(latest_row["info"])
            )
            latest_row["info"] = json.dumps(
                info | {"match_type_number": valid_renumbers[-1]["new_number"]}
            )
        corrected_rows += [
            part({"repair": "none"} | row, (*LINEAGE_COLUMNS, *ROOT_COLUMNS, "repair"))
            for row in group
        ]
    return corrected_rows


def clean_documents(
    raw: list[dict], corrections: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Return the documents that enter the clean layer and the documents that are quarantined."""
    latest_ts = {
        row["stg_file_name"]: row["stg_modified_ts"] for row in sorted(raw, key=recency)
    }
    corrected_rows = apply_corrections(
        [
            row
            for row in raw
            if row["stg_modified_ts"] == latest_ts[row["stg_file_name"]]
        ],
        corrections,
    )
    counts_by_number = Counter(
        number for number in map(number_of, corrected_rows) if number is not None
    )
    return (
        [row for row in corrected_rows if counts_by_number[number_of(row)] == 1],
        [row for row in corrected_rows if counts_by_number[number_of(row)] != 1],
    )
