"""Parquet tables under one root directory, with atomic commits so that a failed job cannot corrupt them.

Spark's overwrite mode deletes a table before it writes the new rows, and cannot read the table it
replaces. Here every write goes to its own directory, and is visible only once its commit marker exists:

    <root>/<layer>/<table>/load=<id>/status=accepted/       accepted rows
    <root>/<layer>/<table>/load=<id>/status=quarantined/    rejected rows, each with a reason
    <root>/<layer>/<table>/_done/<id>.<mode>.<label>        commit marker, created last

Files are never deleted. A table supports a single writer and any number of concurrent readers.
"""

import logging
import uuid
from collections.abc import Iterable
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from matchlake.operators.joins import skew_safe_join, with_join_hint
from matchlake.sources.filesystem import Location
from matchlake.sources.partitions import write_partitioned
from matchlake.sources.scratch import new_scratch_path
from matchlake.sources.table import REASON_COLUMN, Table

WRITES_BEFORE_COMPACTION = 32

_CLEARED = "cleared"
_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    id: str
    mode: str
    label: str

    @property
    def number(self) -> int:
        return int(self.id.partition("-")[0])

    @property
    def first_number(self) -> int:
        """The sequence number of the earliest commit that this one covers."""
        return (
            0
            if self.mode == "replace"
            else int(self.label) if self.mode == "fold" else self.number
        )


class Warehouse:
    """Reads and writes declared tables under `root`, which defaults to a new shared scratch directory.

    Rows written with a non-null `reason` column go to the table's quarantine, in the same pass and
    the same commit as the accepted rows. Every write returns the updated table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        # Commits are immutable, so the file listing for a given set of commits can be cached.
        self._read = lru_cache(maxsize=64)(self._scan)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self._read(table, self._loads(table), "accepted").drop(REASON_COLUMN)

    def read_quarantine(self, table: Table) -> DataFrame:
        """Return the table's quarantined rows with their rejection reason."""
        return self._read(table, self._loads(table), "quarantined")

    def read_with_quarantine(self, table: Table) -> DataFrame:
        """Return both accepted and quarantined rows; `reason` is null for accepted rows."""
        return self.read(table).unionByName(
            self.read_quarantine(table), allowMissingColumns=True
        )

    def has(self, table: Table) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._loads(table))

    def label(self, table: Table) -> str | None:
        """Return the label of the latest commit, or None if the table was never written."""
        commits = self._loads(table)
        return unquote(commits[-1].label) if commits else None

    def replace(self, table: Table, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(table, self._write(table, df), "replace", label)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df`, matching columns by name and filling missing columns with null.

        Small appends are compacted in tiers. A compacted commit is merged again only once later commits cover as
        many writes as it does, so a row is rewritten a logarithmic number of times however long a stream runs.
        """
        self._commit(table, self._write(table, df), "append")
        if len(commits := self._loads(table)) > WRITES_BEFORE_COMPACTION:

            def is_compactable(commit: _Commit) -> bool:
                is_small_enough = (
                    commit.number - commit.first_number
                    <= commits[-1].number - commit.number
                )
                return commit.mode in ("append", "fold") and is_small_enough

            to_compact = tuple(takewhile(is_compactable, reversed(commits)))[::-1]
            self._commit(
                table,
                self._write(table, self._rewritten(table, to_compact)),
                "fold",
                str(to_compact[0].first_number),
            )
        return self._kept_compact(table)

    def upsert(
        self, table: Table, df: DataFrame, clearing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df` by merge key, and delete the stored rows whose key is in `clearing`.

        Only the changes are written (merge-on-read). Readers filter out superseded rows until the next compaction.
        """
        if clearing is not None:
            tombstones = clearing.select(
                *table.merge_key, lit(_CLEARED).alias(REASON_COLUMN)
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._commit(table, self._write(table, df), "upsert")
        return self._kept_compact(table)

    def compact(self, table: Table) -> DataFrame:
        """Rewrite the table, including its quarantine, as a single commit."""
        return self.replace(table, self._rewritten(table, self._loads(table)))

    def replace_partitions(
        self, table: Table, df: DataFrame, partition_values: Iterable[int]
    ) -> DataFrame:
        """Overwrite the partitions in `partition_values` with `df`, emptying those that receive no rows."""
        load_id = self._write(table, df)
        for value in partition_values:
            partition_path = f"{self._accepted_folder(table, load_id)}/{table.partition_column}={value}"
            Location(self.spark, partition_path).create_folder()
        self._commit(table, load_id, "partitions")
        return self.read(table)

    def unused_folders(self, table: Table) -> list[str]:
        """List directories of superseded or uncommitted writes, which a retention job may delete while no writer runs."""
        active_dirs = {f"load={commit.id}" for commit in self._loads(table)}
        names = Location(self.spark, self._folder(table)).child_names()
        return [
            f"{self._folder(table)}/{name}"
            for name in names
            if name.startswith("load=") and name not in active_dirs
        ]

    def _kept_compact(self, table: Table) -> DataFrame:
        return (
            self.compact(table)
            if len(self._loads(table)) > WRITES_BEFORE_COMPACTION
            else self.read(table)
        )

    def _rewritten(self, table: Table, commits: tuple[_Commit, ...]) -> DataFrame:
        df = self._read(table, commits, "accepted").union(
            self._read(table, commits, "quarantined")
        )
        return df.orderBy(table.sort_key) if table.sort_key else df

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _accepted_folder(self, table: Table, load_id: str) -> str:
        return f"{self._folder(table)}/load={load_id}/status=accepted"

    def _loads(self, table: Table) -> tuple[_Commit, ...]:
        """Return the commits that have not been superseded, oldest first."""
        commits: list[_Commit] = []
        for marker in Location(
            self.spark, f"{self._folder(table)}/_done"
        ).child_names():
            commit = _Commit(*marker.split(".", 2))
            commits = [
                *(
                    previous
                    for previous in commits
                    if previous.number < commit.first_number
                ),
                commit,
            ]
        return tuple(commits)

    def _data_folders(self, table: Table, commits: tuple[_Commit, ...]) -> list[str]:
        if not table.partition_column:
            return [f"{self._folder(table)}/load={commit.id}" for commit in commits]
        paths_by_partition: dict[str, list[str]] = {}
        for commit in commits:
            parent = self._accepted_folder(table, commit.id)
            for name in Location(self.spark, parent).child_names():
                if name.startswith(f"{table.partition_column}="):
                    previous_paths = (
                        []
                        if commit.mode == "partitions"
                        else paths_by_partition.get(name, [])
                    )
                    paths_by_partition[name] = [*previous_paths, f"{parent}/{name}"]
        return [path for paths in paths_by_partition.values() for path in paths]

    def _scan(
        self, table: Table, commits: tuple[_Commit, ...], status: str
    ) -> DataFrame:
        paths = self._data_folders(table, commits)
        if not paths:
            return table.conform(
                self.spark.sql(f"SELECT string(NULL) AS {REASON_COLUMN} LIMIT 0"),
                REASON_COLUMN,
            )
        reader = self.spark.read.schema(
            f"{table.ddl}, {REASON_COLUMN} string, load string, status string"
        )
        stored_df = reader.option("basePath", self._folder(table)).parquet(*paths)
        df = stored_df.filter(f"status = '{status}'")
        if upsert_ids := [
            commit.id for commit in commits[1:] if commit.mode == "upsert"
        ]:
            df = _drop_superseded_rows(
                df,
                stored_df.filter("status != 'quarantined'"),
                table.merge_key,
                upsert_ids,
            )
        return df.selectExpr(*(f"`{name}`" for name in table.columns), REASON_COLUMN)

    def _write(self, table: Table, df: DataFrame) -> str:
        commits = self._loads(table)
        sequence_number = commits[-1].number + 1 if commits else 1
        load_id = f"{sequence_number:09d}-{uuid.uuid4().hex[:8]}"
        partition_columns = [table.partition_column] if table.partition_column else []
        if REASON_COLUMN in df.columns:
            status = expr(
                f"decode({REASON_COLUMN}, NULL, 'accepted', '{_CLEARED}', '{_CLEARED}', 'quarantined')"
            )
            with_status = table.conform(df, REASON_COLUMN).withColumn("status", status)
            write_partitioned(
                with_status,
                f"{self._folder(table)}/load={load_id}",
                "status",
                *partition_columns,
            )
        else:
            write_partitioned(
                table.conform(df),
                self._accepted_folder(table, load_id),
                *partition_columns,
            )
        return load_id

    def _commit(self, table: Table, load_id: str, mode: str, label: str = "") -> None:
        marker = f"{load_id}.{mode}.{quote(label, safe='')}"
        Location(
            self.spark, f"{self._folder(table)}/_done/{marker}"
        ).create_empty_file()
        _log.info("Finished write %s (%s) of %s", load_id, mode, self._folder(table))


def _drop_superseded_rows(
    df: DataFrame, changes: DataFrame, key: tuple[str, ...], upsert_ids: list[str]
) -> DataFrame:
    """Drop rows whose key was updated or deleted by a later commit in `upsert_ids`.

    Spark would estimate the changed keys from file size and shuffle the whole table, so join hints use their actual size.
    """
    load_id, (*earlier_ids, latest_id) = col("load"), upsert_ids
    latest_keys = changes.filter(load_id == latest_id).select(*key).distinct()
    older_rows = skew_safe_join(
        df.filter(load_id < latest_id), with_join_hint(latest_keys), key, "left_anti"
    )
    if earlier_ids:
        last_change_per_key = (
            changes.filter(load_id.isin(earlier_ids))
            .groupBy(*key)
            .agg(F.max(load_id).alias("changed_in"))
        )
        older_rows = skew_safe_join(
            older_rows, with_join_hint(last_change_per_key), key
        ).filter("changed_in IS NULL OR load >= changed_in")
    return older_rows.select(*df.columns).union(df.filter(load_id >= latest_id))
