"""Tests for the warehouse, the landing directory and the shared scratch directory."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from matchlake.operators.concurrency import run_concurrently
from matchlake.raw.documents import to_raw_rows
from matchlake.sources import warehouse as warehouse_module
from matchlake.sources.landing import list_landing, read_landing
from matchlake.sources.scratch import materialize, get_scratch_root, short_lived_steps
from matchlake.sources.table import Table
from matchlake.sources.upload_log import land_uploads
from tests.support import samples
from tests.support.settings import get_final_plan

SCORES_TABLE = Table(
    "test",
    "scores",
    {"team": "string", "runs": "bigint", "year": "int"},
    merge_key=("team",),
)


def scores(spark, values, columns="team, runs"):
    return spark.sql(f"SELECT * FROM VALUES {values} AS given({columns})")


def content(df):
    return sorted((row.team, row.runs) for row in df.collect())


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(SCORES_TABLE).collect() == []
    assert dict(warehouse.read(SCORES_TABLE).dtypes) == SCORES_TABLE.columns


def test_append_matches_columns_by_name_casts_types_and_fills_missing_with_null(
    spark, warehouse
):
    stored_df = warehouse.append(
        SCORES_TABLE, scores(spark, "('7', 'A', 'x')", "runs, team, unknown")
    )
    assert list(map(tuple, stored_df.collect())) == [("A", 7, None)]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, warehouse):
    original_df = warehouse.replace(SCORES_TABLE, scores(spark, "('A', 1), ('B', 2)"))
    assert content(warehouse.replace(SCORES_TABLE, original_df.filter("runs > 1"))) == [
        ("B", 2)
    ]
    assert content(original_df) == [("A", 1), ("B", 2)]
    (unused_dir,) = warehouse.unused_folders(SCORES_TABLE)
    assert all(Path(unused_dir).name in path for path in original_df.inputFiles())


def test_uncommitted_rows_are_never_read(spark, warehouse, monkeypatch):
    warehouse.replace(SCORES_TABLE, scores(spark, "('A', 1)"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "_commit", lambda *_: 1 / 0)
        warehouse.replace(SCORES_TABLE, scores(spark, "('B', 2)"))
    assert content(warehouse.read(SCORES_TABLE)) == [("A", 1)]
    assert content(warehouse.append(SCORES_TABLE, scores(spark, "('C', 3)"))) == [
        ("A", 1),
        ("C", 3),
    ]


def test_upsert_replaces_all_rows_per_merge_key_unless_update_is_quarantined(
    spark, warehouse
):
    warehouse.replace(
        SCORES_TABLE, scores(spark, "('A', 1), ('A', 2), ('B', 3), ('C', 4), ('D', 5)")
    )
    updates_df = scores(
        spark, "('A', 9, NULL), ('B', -1, 'negative')", "team, runs, reason"
    )
    warehouse.upsert(SCORES_TABLE, updates_df, clearing=scores(spark, "('C')", "team"))
    assert content(warehouse.append(SCORES_TABLE, scores(spark, "('A', 10)"))) == [
        ("A", 9),
        ("A", 10),
        ("B", 3),
        ("D", 5),
    ]
    assert [
        (row.team, row.reason)
        for row in warehouse.read_quarantine(SCORES_TABLE).collect()
    ] == [("B", "negative")]


def test_compaction_preserves_valid_and_quarantined_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "WRITES_BEFORE_COMPACTION", 2)
    for values in (
        "('A', 1, NULL), ('B', -1, 'negative')",
        "('A', 2, string(NULL))",
        "('C', 3, string(NULL))",
    ):
        stored_df = warehouse.upsert(
            SCORES_TABLE, scores(spark, values, "team, runs, reason")
        )
    assert content(stored_df) == [("A", 2), ("C", 3)]
    assert content(warehouse.read_quarantine(SCORES_TABLE)) == [("B", -1)]
    assert "Join" not in get_final_plan(stored_df)


def test_recent_appends_are_compacted_in_sort_key_order_without_rewriting_base_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "WRITES_BEFORE_COMPACTION", 3)
    sorted_table = replace(SCORES_TABLE, sort_key="runs")
    base_files = warehouse.replace(sorted_table, scores(spark, "('A', 0)")).inputFiles()
    for runs in (3, 1, 2, 5, 4):
        stored_df = warehouse.append(sorted_table, scores(spark, f"('A', {runs})"))
    files = sorted(stored_df.inputFiles())
    assert [
        [row.runs for row in spark.read.parquet(file).collect()] for file in files
    ] == [[0], [1, 2, 3], [4, 5]]
    assert files[:1] == base_files


def test_partitions_are_replaced_emptied_and_pruned(spark, warehouse):
    partitioned_table = replace(SCORES_TABLE, partition_column="year")
    warehouse.replace(
        partitioned_table,
        scores(
            spark, "('A', 1, 2020), ('B', 2, 2021), ('C', 3, 2022)", "team, runs, year"
        ),
    )
    stored_df = warehouse.replace_partitions(
        partitioned_table,
        scores(spark, "('D', 4, 2021)", "team, runs, year"),
        [2021, 2022],
    )
    assert content(stored_df) == [("A", 1), ("D", 4)]
    assert (
        "= 2020)"
        in get_final_plan(stored_df.filter("year = 2020"))
        .split("PartitionFilters:")[1]
        .split("]")[0]
    )


def test_all_landing_files_are_read_with_modification_times(spark, tmp_path):
    # The Latin-1 file is a synthetic example of a file with the wrong encoding.
    files = {
        "_a.json": b"{}",
        ".b/c d/ü%20.json": b"[1]",
        "empty.json": b"",
        "x/latin.json": '"é"'.encode("latin-1"),
    }
    landing_dir = tmp_path / "landing zone"
    for name, content_bytes in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content_bytes)
        os.utime(landing_dir / name, ns=(0, 1_600_000_000_123_000_000))

    listing = {
        (row.file_name, row.file_bytes, row.modified_ts)
        for row in list_landing(spark, str(landing_dir)).collect()
    }
    assert listing == {
        (name, len(payload), datetime(2020, 9, 13, 12, 26, 40, 123000))
        for name, payload in files.items()
    }
    reasons = {
        row.stg_file_name: row.reason
        for row in to_raw_rows(read_landing(spark, str(landing_dir))).collect()
    }
    assert reasons == dict(
        zip(files, ["bad_meta", "not_object", "empty", "malformed"], strict=True)
    )
    assert [
        row.content
        for row in read_landing(spark, str(landing_dir), path=".b/").collect()
    ] == ["[1]"]


def test_later_uploads_overwrite_landed_files_without_path_traversal(
    spark, make_data, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    for uploads in [(1, "../a.json", "1"), (2, "b.json", "2")], [(3, "../a.json", "3")]:
        upload_log = make_data(
            landed_files=[samples.upload_row(*upload) for upload in uploads]
        )
        land_uploads(upload_log.frame("landed_files"), landing_dir)
    contents = {
        row.file_name: row.content for row in read_landing(spark, landing_dir).collect()
    }
    assert contents == {"../a.json": "3", "b.json": "2"}
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_landing(spark, str(tmp_path / "absent"))


def test_intermediate_results_are_materialized_under_scratch_root(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_directory_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_cleanup_removes_only_files_materialized_in_scope(spark):
    def materialize_sample_files():
        return [
            Path(path.removeprefix("file://"))
            for path in materialize(spark.range(3)).inputFiles()
        ]

    retained_files = materialize_sample_files()
    with short_lived_steps():
        (temp_files,) = run_concurrently(spark, materialize_sample_files)
        assert all(path.exists() for path in temp_files)
    assert all(path.exists() for path in retained_files) and not any(
        path.exists() for path in temp_files
    )
