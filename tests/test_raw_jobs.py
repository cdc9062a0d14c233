"""Test the landing and raw layer jobs against a pure Python reference implementation."""

import json
from collections import Counter
from itertools import pairwise

from matchlake.functions.json_syntax import first_error
from matchlake.raw import queries
from matchlake.tables import RAW_MATCHES
from tests.support import by_hand, samples
from tests.support.by_hand import (
    DOCUMENT_KEY,
    INVALID_JSON,
    LINEAGE_COLUMNS,
    ROOT_COLUMNS,
    get_path,
    normalize_json_columns,
    integer,
    parse_json,
    part,
    text,
)
from tests.support.datasets import (
    assert_same_rows,
    distinct,
    grouped,
    select_columns,
    collect_rows,
)


def test_listing_returns_latest_upload_of_each_file(data):
    expected = [
        {
            **part(file, ["file_name", "modified_ts"]),
            "file_bytes": len(file["content"].encode()),
        }
        for file in by_hand.get_latest_uploads(data.rows("landed_files"))
    ]
    assert_same_rows(data.run(queries.list_landed_files), expected)


def test_scan_reports_json_type_of_each_root_field(data):
    expected = [
        {
            "file_name": file["file_name"],
            "doc_no": doc_no,
            "modified_ts": file["modified_ts"],
            "file_bytes": len(file["content"].encode()),
            **{
                f"{root}_type": (
                    by_hand.json_type_name(document[root])
                    if root in by_hand.members(document)
                    else "missing"
                )
                for root in ROOT_COLUMNS
            },
        }
        for file in by_hand.get_latest_uploads(data.rows("landed_files"))
        for doc_no, document in by_hand.documents(file["content"])
    ]
    assert_same_rows(data.run(queries.scan_landed_documents), expected)


def test_load_keeps_valid_documents_and_quarantines_rejects(data, warehouse):
    files = by_hand.get_latest_uploads(data.rows("landed_files"))
    expected = [
        row | {"innings_count": len(parse_json(row["innings"]))}
        for row in by_hand.raw_rows(files)
    ]
    assert_same_rows(
        normalize_json_columns(
            data.run(queries.load_raw_matches, warehouse.root), *ROOT_COLUMNS
        ),
        normalize_json_columns(expected, *ROOT_COLUMNS),
    )

    expected_rejects = [
        {
            "stg_file_name": file["file_name"],
            "stg_file_row_number": doc_no,
            "reason": reason,
        }
        for file in files
        for doc_no, reason in by_hand.find_rejects(file["content"])
    ]
    quarantine_df = warehouse.read_quarantine(RAW_MATCHES).select(
        "stg_file_name", "stg_file_row_number", "reason"
    )
    assert_same_rows(collect_rows(quarantine_df), expected_rejects)


def test_reject_history_includes_superseded_uploads(data):
    uploads = data.rows("landed_files")
    latest_upload_ids = {
        file["upload_id"] for file in by_hand.get_latest_uploads(uploads)
    }
    expected = [
        {
            "upload_id": upload["upload_id"],
            "doc_no": doc_no,
            "file_name": upload["file_name"],
            "reason": reason,
            "superseded": upload["upload_id"] not in latest_upload_ids,
        }
        for upload in uploads
        for doc_no, reason in by_hand.find_rejects(upload["content"])
    ]
    assert_same_rows(data.run(queries.report_load_rejects), expected)


def test_every_invalid_json_upload_has_an_error_position(data):
    expected = []
    for upload in data.rows("landed_files"):
        try:
            json.loads(upload["content"], parse_constant=int)
        except ValueError:
            error_location = zip(
                ("error_line", "error_position", "ends_early"),
                first_error(upload["content"]),
                strict=True,
            )
            expected.append(
                part(upload, ["upload_id", "file_name"]) | dict(error_location)
            )
    assert_same_rows(data.run(queries.locate_json_errors), expected)


def test_reconciliation_reports_status_of_every_file(data):
    files = {
        file["file_name"]: file
        for file in by_hand.get_latest_uploads(data.rows("landed_files"))
    }
    loaded_by_file = {
        name: rows
        for (name,), rows in grouped(data.rows("raw_matches"), "stg_file_name").items()
    }
    expected = []
    for name in files.keys() | loaded_by_file.keys():
        rows = loaded_by_file.get(name, [])
        loadable_count = len(by_hand.raw_rows([files[name]])) if name in files else 0
        if name not in files:
            status = "not_landed"
        elif any(
            row["stg_file_hashkey"] == by_hand.sha256(files[name]["content"])
            for row in rows
        ):
            status = "loaded"
        else:
            status = (
                "failed" if not loadable_count else "changed" if rows else "pending"
            )
        expected.append(
            {
                "file_name": name,
                "status": status,
                "loadable_docs": loadable_count,
                "raw_rows": len(rows),
            }
        )
    assert_same_rows(data.run(queries.reconcile_landed_files), expected)


def test_reload_replaces_changed_files_and_is_idempotent(data, warehouse):
    rows_by_file = grouped(
        [row | {"origin": "kept"} for row in data.rows("raw_matches")], "stg_file_name"
    )
    loadable_rows = by_hand.raw_rows(
        by_hand.get_latest_uploads(data.rows("landed_files"))
    )
    for name, rows in grouped(loadable_rows, "stg_file_name").items():
        if all(
            existing["stg_file_hashkey"] != rows[0]["stg_file_hashkey"]
            for existing in rows_by_file.get(name, [])
        ):
            rows_by_file[name] = [
                row | {"origin": "replaced" if name in rows_by_file else "added"}
                for row in rows
            ]
    expected = [row for rows in rows_by_file.values() for row in rows]

    origins = data.run(queries.reload_changed_files, warehouse.root)
    assert_same_rows(
        origins, distinct(select_columns(expected, *LINEAGE_COLUMNS, "origin"))
    )
    rejects = collect_rows(warehouse.read_quarantine(RAW_MATCHES))

    assert {
        row["origin"] for row in data.run(queries.reload_changed_files, warehouse.root)
    } == {"kept"}
    stored_rows = normalize_json_columns(
        collect_rows(warehouse.read(RAW_MATCHES)), *ROOT_COLUMNS
    )
    assert_same_rows(
        stored_rows,
        normalize_json_columns(
            select_columns(expected, *LINEAGE_COLUMNS, *ROOT_COLUMNS), *ROOT_COLUMNS
        ),
    )
    assert_same_rows(collect_rows(warehouse.read_quarantine(RAW_MATCHES)), rejects)


def test_overview_casts_each_field(data):
    expected = []
    for row in data.rows("raw_matches"):
        meta = parse_json(row["meta"])
        info = parse_json(row["info"])
        expected.append(
            {
                **part(row, ["stg_file_name", "stg_file_row_number"]),
                "data_version": text(meta, "data_version"),
                "date_created": by_hand.day(meta, "created"),
                "revision": integer(meta, "revision"),
                "match_type_number": by_hand.number_of(row),
                "match_type": text(info, "match_type"),
                "season": text(info, "season"),
                "overs": integer(info, "overs", bits=32),
                "city": text(info, "city"),
                "venue": text(info, "venue"),
            }
        )
    assert_same_rows(data.run(queries.extract_match_overview), expected)


def test_officials_are_extracted_by_position(data):
    raw_rows = data.rows("raw_matches")
    expected = [
        {"match_type_number": by_hand.number_of(row), **by_hand.officials(row)}
        for row in raw_rows
    ]
    assert_same_rows(data.run(queries.extract_match_officials), expected)


def test_lookup_returns_documents_referenced_by_corrections(data):
    correction_counts = Counter(
        row["match_type_number"] for row in data.rows("match_corrections")
    )

    def to_json_or_none(value):
        return None if value is None or value is INVALID_JSON else json.dumps(value)

    expected = [
        {
            **part(row, DOCUMENT_KEY),
            "match_type_number": number,
            "corrections": correction_counts[number],
            "teams": to_json_or_none(get_path(parse_json(row["info"]), "teams")),
            "players": to_json_or_none(get_path(parse_json(row["info"]), "players")),
            "innings": to_json_or_none(parse_json(row["innings"])),
        }
        for row in distinct(data.rows("raw_matches"))
        if (number := by_hand.number_of(row)) in correction_counts
    ]
    json_columns = ("teams", "players", "innings")
    assert_same_rows(
        normalize_json_columns(data.run(queries.lookup_match_documents), *json_columns),
        normalize_json_columns(expected, *json_columns),
    )


def test_every_innings_is_listed_once(data):
    expected = [
        {
            **part(row, DOCUMENT_KEY),
            "innings_no": innings_no,
            "match_type_number": by_hand.number_of(row),
            "team_name": text(innings, "team"),
            "overs": len(by_hand.items(innings, "overs")),
            "balls": sum(
                len(by_hand.items(over, "deliveries"))
                for over in by_hand.items(innings, "overs")
            ),
        }
        for row in distinct(data.rows("raw_matches"))
        for innings_no, innings in enumerate(
            by_hand.items(parse_json(row["innings"])), start=1
        )
    ]
    assert_same_rows(data.run(queries.list_innings), expected)


def test_profile_counts_values_and_documents_per_path(data):
    def iter_path_types(path, value):
        yield path, by_hand.json_type_name(value)
        for item in by_hand.items(value):
            yield from iter_path_types(f"{path}[]", item)
        for key, member in by_hand.members(value).items():
            yield from iter_path_types(
                f"{path}.{'*' if path in ('info.players', 'info.registry.people') else key}",
                member,
            )

    occurrence_counts = Counter()
    document_counts = Counter()
    for row in data.rows("raw_matches"):
        version = get_path(parse_json(row["meta"]), "data_version")
        profile_keys = [
            (version if isinstance(version, str) else "NA", *path_and_type)
            for root in ROOT_COLUMNS
            if (value := parse_json(row[root])) is not INVALID_JSON
            for path_and_type in iter_path_types(root, value)
        ]
        occurrence_counts.update(profile_keys)
        document_counts.update(set(profile_keys))
    actual = {
        tuple(row.values())[:3]: tuple(row.values())[3:]
        for row in data.run(queries.profile_json_paths)
    }
    assert actual == {
        key: (occurrence_counts[key], document_counts[key]) for key in occurrence_counts
    }


def test_unparseable_values_are_counted_with_an_example_from_the_source(data):
    expected = {}
    for row in distinct(data.rows("raw_matches")):
        meta = parse_json(row["meta"])
        info = parse_json(row["info"])
        field_checks = [
            ("meta.revision", integer, get_path(meta, "revision")),
            ("meta.created", by_hand.day, get_path(meta, "created")),
            ("info.match_type_number", integer, get_path(info, "match_type_number")),
            ("info.overs", integer, get_path(info, "overs")),
            ("info.dates[0]", by_hand.day, get_path(info, "dates", 0)),
        ]
        for *_, ball in by_hand.balls(row):
            field_checks += [
                (f"runs.{key}", integer, get_path(ball, "runs", key))
                for key in ("batter", "extras", "total")
            ]
        for field, parser, value in field_checks:
            if (
                value is not None
                and value not in by_hand.NULL_TOKENS
                and parser(value) is None
            ):
                example = (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, separators=(",", ":"))
                )
                expected.setdefault(
                    (*part(row, DOCUMENT_KEY).values(), field), []
                ).append(example)

    actual = grouped(data.run(queries.report_unreadable_values), *DOCUMENT_KEY, "field")
    assert actual.keys() == expected.keys()
    for key, (row,) in actual.items():
        assert row["bad_values"] == len(expected[key])
        assert row["example"] in expected[key]


def test_revisions_are_diffed_against_previous_version(data):
    def iter_leaves(path, value):
        if type(value) in (str, int, float, bool):
            yield path, value if isinstance(value, str) else json.dumps(value)
        for index, item in enumerate(by_hand.items(value)):
            yield from iter_leaves(f"{path}[{index}]", item)
        for key, member in by_hand.members(value).items():
            yield from iter_leaves(f"{path}.{key}", member)

    expected = []
    for versions in grouped(
        distinct(data.rows("raw_matches")), "stg_file_name", "stg_file_row_number"
    ).values():
        for pair in pairwise(sorted(versions, key=by_hand.recency)):
            old, new = (
                dict(
                    leaf
                    for root in ROOT_COLUMNS
                    for leaf in iter_leaves(root, parse_json(row[root]))
                )
                for row in pair
            )
            expected += [
                {
                    **part(pair[1], DOCUMENT_KEY),
                    "path": path,
                    "old_value": old.get(path),
                    "new_value": new.get(path),
                }
                for path in old.keys() | new.keys()
                if old.get(path) != new.get(path)
            ]
    assert_same_rows(data.run(queries.diff_document_revisions), expected)


def test_salvage_reports_exactly_the_malformed_files(data):
    malformed_files = [
        file
        for file in by_hand.get_latest_uploads(data.rows("landed_files"))
        if parse_json(file["content"]) is INVALID_JSON
    ]
    rows = data.run(queries.salvage_malformed_files)
    assert {row["file_name"] for row in rows} == {
        file["file_name"] for file in malformed_files
    }
    for row in rows:
        document = {root: row[root] and parse_json(row[root]) for root in ROOT_COLUMNS}
        assert (row["outcome"] == "lost") == bool(by_hand.get_reject_reason(document))


def test_salvage_recovers_documents_from_malformed_json(make_data):
    balls = [samples.ball(runs=runs) for runs in (1, 2, 3)]
    original_document = samples.document(7, [samples.innings("A", balls)])
    content = json.dumps(original_document)
    last_ball_offset = content.rindex('"total"')
    # Each payload is deliberately corrupted for this test.
    corrupt_files = {
        "comma": content.replace(', "bowler"', ' "bowler"'),
        "joined": f"{content}\n{content}",
        "key": content.replace('"revision": 1', '"revision": 0, "revision": 1'),
        "cut": f"[{content}, {content[:last_ball_offset]}",
        "page": "<html>busy</html>",
    }
    uploads = [
        samples.upload_row(upload_id, *file)
        for upload_id, file in enumerate({**corrupt_files, "sound": content}.items())
    ]
    rows = make_data(landed_files=uploads).run(queries.salvage_malformed_files)

    assert sorted(
        (row["file_name"], row["doc_no"], row["outcome"], row["repairs"])
        for row in rows
    ) == [
        ("comma", 1, "recovered", "lost_comma"),
        ("cut", 1, "recovered", "cut_off"),
        ("cut", 2, "partial", "cut_off"),
        ("joined", 1, "recovered", "joined_documents"),
        ("joined", 2, "recovered", "joined_documents"),
        ("key", 1, "recovered", "repeated_key"),
        ("page", 0, "lost", ""),
    ]
    expected_by_outcome = {
        "recovered": original_document,
        "partial": samples.document(7, [samples.innings("A", balls[:2])]),
    }
    for row in rows:
        if row["outcome"] in expected_by_outcome:
            assert {
                root: json.loads(row[root]) for root in ROOT_COLUMNS
            } == expected_by_outcome[row["outcome"]]
            assert row["match_type_number"] == 7
