"""Table definitions: schema, keys and constraints."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

REASON_COLUMN = "reason"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `columns` maps names to SQL types, and `parents` maps foreign keys to the referenced tables.

    `member_key` is a dimension's natural key, as opposed to its surrogate `key`.
    `merge_key` identifies the group of rows that an upsert replaces as a whole, such as a file or a match.
    `limits` maps columns to the maximum absolute value, or maximum string length, that downstream consumers support.
    `sort_key` orders the rows during compaction, so that reads filtered on that key can skip most files.
    """

    layer: str
    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: dict[str, "Table"] = field(default_factory=dict)
    member_key: tuple[str, ...] = ()
    merge_key: tuple[str, ...] = ()
    partition_column: str | None = None
    limits: dict[str, int] = field(default_factory=dict)
    sort_key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def too_wide(self) -> dict[str, str]:
        """Map each column in `limits` to a SQL predicate that is true when its value exceeds the limit."""
        size_exprs = {
            name: f"length({name})" if self.columns[name] == "string" else name
            for name in self.limits
        }
        return {
            name: f"{size_exprs[name]} NOT BETWEEN -{limit} AND {limit}"
            for name, limit in self.limits.items()
        }

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast `df` to the declared schema, followed by `extra_columns`. Missing columns become null."""
        input_columns = set(df.columns)
        source_exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        casts = [
            f"CAST({source_exprs[name]} AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        ]
        return df.selectExpr(*casts, *extra_columns)
