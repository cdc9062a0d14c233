"""Helpers for reading a folder of input tables with Spark, DuckDB or plain Python, and for comparing results."""

import math
from collections import Counter
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.sources.inputs import INPUT_TABLES, read_input


class Dataset:
    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder

    @classmethod
    def write(cls, spark, folder: Path, **tables: list[dict]) -> "Dataset":
        for table_name in INPUT_TABLES:
            write_table(
                table_name, tables.get(table_name, []), folder / f"{table_name}.parquet"
            )
        return cls(spark, folder)

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()

    def frame(self, table_name: str) -> DataFrame:
        return read_input(self.spark, str(self.folder), table_name)

    def run(self, job, *args) -> list[dict]:
        return collect_rows(job(self.spark, str(self.folder), *args))

    def sql(self, query: str) -> list[dict]:
        cursor = self._duckdb.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]

    @cached_property
    def _duckdb(self):
        connection = duckdb.connect()
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{self.folder}/{table_name}.parquet'"
            )
        return connection


def write_table(table_name: str, rows: list[dict], path: Path) -> None:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name].ddl))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_columns(rows, *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def drop_columns(rows, *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def distinct(rows) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def grouped(rows, *columns: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in columns), []).append(row)
    return groups


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns match in order and rows match in any order, comparing floats within `tolerance`."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])

    def non_float_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    actual_counts = Counter(map(non_float_key, actual))
    expected_counts = Counter(map(non_float_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )
    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key),
        sorted(expected, key=non_float_key),
        strict=True,
    ):
        for name, value in actual_row.items():
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
                ), (actual_row, expected_row)
