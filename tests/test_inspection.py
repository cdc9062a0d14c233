"""Test in-place data inspection and ingestion edge cases that could lose data. All inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from matchlake.clean import queries as clean
from matchlake.functions.json_syntax import repair_json
from matchlake.plans import queries as plans
from matchlake.raw import queries as raw
from matchlake.raw.documents import split_documents, to_raw_rows, with_json_validity
from matchlake.raw.loading import read_landed_documents
from matchlake.tables import ROOT_COLUMNS
from tests.support import by_hand, samples
from tests.support.samples import ball, delivery, document, innings, raw_row


def test_landed_path_query_returns_documents_for_folder_and_latest_file(data):
    files = [
        file
        for file in by_hand.get_latest_uploads(data.rows("landed_files"))
        if by_hand.documents(file["content"])
    ]
    scoped_files = [
        *(("folder", file) for file in files),
        ("file", max(files, key=lambda file: file["upload_id"])),
    ]
    expected = {
        (
            scope,
            file["file_name"],
            number,
            by_hand.sha256(file["content"]),
            file["modified_ts"],
        ): [by_hand.get_path(doc, root) for root in ROOT_COLUMNS]
        for scope, file in scoped_files
        for number, doc in by_hand.documents(file["content"])
    }
    rows = data.run(raw.query_landed_path)
    actual = {
        tuple(row.values())[:5]: [
            row[root] and by_hand.parse_json(row[root]) for root in ROOT_COLUMNS
        ]
        for row in rows
    }
    assert len(rows) == len(expected) and actual == expected


def test_reads_only_files_under_requested_path(spark, tmp_path):
    for name in ("2024/a [1].json", "2024/b.json", "2024-old/c.json"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps(document(1)))
    for folder, path, expected_names in (
        (tmp_path, "2024", ["2024/a [1].json", "2024/b.json"]),
        (tmp_path, "2024/a [1].json", ["2024/a [1].json"]),
        (tmp_path / "2024/b.json", "", ["b.json"]),
    ):
        documents_df = read_landed_documents(spark, str(folder), path)
        assert (
            sorted(row.stg_file_name for row in documents_df.collect())
            == expected_names
        )
        assert sum(file.endswith(".json") for file in documents_df.inputFiles()) == len(
            expected_names
        )
    with pytest.raises(FileNotFoundError):
        read_landed_documents(spark, str(tmp_path / "2024"), "../2024-old")


def test_array_exceeding_variant_size_limit_loads_all_documents(spark):
    doc_json = json.dumps(document(1, notes="x" * 100_000))
    content = concat(
        lit("["),
        repeat(lit(f"{doc_json},"), (col("id") + 1_420).cast("int")),
        lit(f"{doc_json}]"),
    )
    file_df = spark.range(1).select(
        lit("all.json").alias("file_name"), lit(None).alias("modified_ts"), content
    )
    counts_df = (
        to_raw_rows(file_df.toDF("file_name", "modified_ts", "content"))
        .groupBy("reason")
        .count()
    )
    assert dict(counts_df.collect()) == {None: 1_421}


def test_exceeding_parser_limit_is_not_reported_as_malformed(spark):
    nested = '{"a":' * 1_200 + "1" + "}" * 1_200
    # All inputs except the first two are deliberately malformed.
    reasons = {
        nested: "over_parser_limit",
        f"[{nested}]": "over_parser_limit",
        nested[:-1]: "malformed",
    }
    reasons |= dict.fromkeys(
        ["[1]]", "[1],[2]", "[1] x", "['a']", "[NaN]", '[1,{"a":1,"a":2},3]', "[1,]"],
        "malformed",
    )
    files_df = spark.createDataFrame(
        [(text, text) for text in reasons], "file_name string, content string"
    )
    rows = (
        split_documents(with_json_validity(files_df))
        .select("file_name", "reason", "is_valid")
        .collect()
    )
    assert sorted(rows) == sorted(
        (text, reason, reason != "malformed") for text, reason in reasons.items()
    )


@pytest.mark.parametrize("broken", [0, 1, 2])
@pytest.mark.parametrize(
    "damage",
    [
        ('"revision": 1', '"revision": oops'),
        ('"total": 2', '"total: 2'),
        ("]}]}]}", ""),
    ],
)
def test_salvage_resumes_after_malformed_document(broken, damage):
    documents = [
        document(number, [innings("A", [ball(runs=1), ball(runs=2)])])
        for number in range(4)
    ]
    texts = list(map(json.dumps, documents))
    texts[broken] = texts[broken].replace(*damage) + ("" if damage[1] else ', {"bat')
    expected = [
        None if number == broken else doc for number, doc in enumerate(documents)
    ]
    for text in (f"[{', '.join(texts)}]", "\n".join(texts)):
        assert json.loads(repair_json(text, ROOT_COLUMNS).content) == expected


def test_salvage_emits_row_for_unrecoverable_document(make_data):
    text = json.dumps([document(number) for number in (1, 22, 3, 4)]).replace(
        "22", "oops"
    )
    rows = make_data(landed_files=[samples.upload_row(1, "a.json", text)]).run(
        raw.salvage_malformed_files
    )
    outcomes = sorted(
        (row["doc_no"], row["outcome"], row["match_type_number"]) for row in rows
    )
    assert outcomes == [
        (1, "recovered", 1),
        (2, "lost", None),
        (3, "recovered", 3),
        (4, "recovered", 4),
    ]


def test_profile_has_no_depth_limit_and_counts_each_document_once_per_path(make_data):
    nested = json.loads("[" * 15 + "1" + "]" * 15)
    row = raw_row("1.json", document(1, deep=nested, a={"b": 1}, **{"a.b": 2}))
    profile = make_data(raw_matches=[row] * 2).run(raw.profile_json_paths)
    counts = {
        path_stats["path"]: tuple(path_stats.values())[2:] for path_stats in profile
    }
    assert counts["info.deep" + "[]" * 15] == ("number", 2, 2) and counts[
        "info.a.b"
    ] == ("number", 4, 2)


def test_spot_check_returns_every_section_of_every_version(make_data):
    balls = [ball(batter=None), ball(extras={"byes": 1, "noballs": 1})]
    full_doc = document(
        7,
        [innings("A", balls), {"team": "B"}],
        teams=["A", None],
        players={"": ["A1", "A1"], "B": 3},
    )
    rows = [
        raw_row("a", full_doc),
        raw_row("a", full_doc),
        raw_row("b", document("7", teams=["C"])),
    ]
    other_matches = [("c", 1), ("c", 1), ("d", 8), ("e", 8), ("f", None)]
    rows += [
        raw_row(name, document(number, teams=["X"])) for name, number in other_matches
    ]
    data = make_data(raw_matches=rows)
    columns = (
        "stg_file_name",
        "section",
        "team_name",
        "player_name",
        "innings_no",
        "ball_no",
        "batter",
        "extra_type",
    )
    assert sorted(
        (tuple(map(row.get, columns)) for row in data.run(clean.spot_check_match)),
        key=str,
    ) == [
        ("a", "delivery", "A", None, 1, 1, None, None),
        ("a", "delivery", "A", None, 1, 2, "A1", "byes"),
        ("a", "delivery", "A", None, 1, 2, "A1", "noballs"),
        ("a", "innings", "A", None, 1, None, None, None),
        ("a", "innings", "B", None, 2, None, None, None),
        *[("a", "player", "", "A1", None, None, None, None)] * 2,
        ("a", "team", "A", None, None, None, None, None),
        ("a", "team", None, None, None, None, None, None),
        ("b", "team", "C", None, None, None, None, None),
    ]
    assert data.run(clean.spot_check_match, 404) == []


def test_sql_explodes_wicket_fielders(spark, make_data):
    fielders_json = '[{"name": "F", "substitute": true}, {"name": "null", "substitute": "true"}, {"name":5}, {"Name":"G"}, 1]'
    texts = [
        fielders_json,
        "[]",
        None,
        '{"name": "F"}',
        '[{"name": "F"}] cut',
        '[{"name": "F", "name": "G"}]',
    ]
    rows = [
        delivery(ball_no=ball_no, player_out="A1", player_out_fielders=text)
        for ball_no, text in enumerate(texts, start=1)
    ]
    rows += [
        rows[0],
        rows[0] | {"row_no": 2},
        delivery(ball_no=9, player_out_fielders=fielders_json),
    ]
    actual = make_data(deliveries=rows).run(plans.sql_wicket_fielders)
    assert sorted(
        (row["ball_no"], row["row_no"], *tuple(row.values())[-3:]) for row in actual
    ) == [
        (1, 1, 1, "F", True),
        *((1, 1, position, None, False) for position in range(2, 6)),
        *((ball_no, 1, 0, None, False) for ball_no in range(2, 7)),
    ]
    count_query = (
        "SELECT count(*), count(player_out_fielders:[0].name) FROM delivery_clean_tbl"
    )
    assert tuple(spark.sql(count_query).first()) == (9, 4)
