"""Profile the JSON paths in raw documents and diff values between document versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    udf,
    when,
)

from matchlake.functions.json_trees import changed_leaves
from matchlake.functions.json_values import (
    evaluate_once,
    json_as,
    json_type,
    parse_plain_variant,
    with_parsed_json,
)
from matchlake.operators.joins import skew_safe_join, union_all
from matchlake.operators.sequences import (
    with_range_blocks,
    last_non_null,
    with_running_aggregates,
)
from matchlake.operators.wide_rows import fetch_few
from matchlake.sources.scratch import materialize
from matchlake.tables import DOCUMENT_KEY, NOT_AVAILABLE, ROOT_COLUMNS

# Objects whose keys are team and person names.
DYNAMIC_KEY_PATHS = ("info.players", "info.registry.people")

_SOURCE_KEY = ("stg_file_name", "stg_file_row_number")
_LEVELS_PER_PASS = 12

# Child values grouped by path: one entry per object key, followed by one entry for all array elements.
_CHILDREN_SQL = f"""
    array_append(
        if(path IN {DYNAMIC_KEY_PATHS},
           array(struct(path || '.*' AS path, members.value AS found)),
           transform(array_distinct(members.key),
                     name -> struct(path || '.' || name AS path, filter(members, m -> m.key = name).value AS found))),
        struct(path || '[]' AS path, flatten(arrays) AS found))
"""

_TYPE_COUNTS_SQL = """
    map('object', size(objects), 'array', size(arrays),
        'string', size(scalars) - size(array_remove(scalars, 'STRING')),
        'boolean', size(scalars) - size(array_remove(scalars, 'BOOLEAN')),
        'null', size(scalars) - size(array_remove(scalars, 'VOID')),
        'number', size(array_remove(array_remove(array_remove(scalars, 'STRING'), 'BOOLEAN'), 'VOID')))
"""


def path_profile(raw: DataFrame) -> DataFrame:
    """Count values, and the documents containing them, per file version, path and JSON type.

    The traversal is breadth-first, with one row holding all of a document's values at a path, and ends when no
    objects or arrays remain. Each pass expands multiple levels, and only counts are shuffled.
    """
    version = when(
        json_type("header", "$.data_version") == "string",
        json_as("header", "$.data_version", "string"),
    )
    documents = with_parsed_json(raw, header="meta").select(
        version.otherwise(NOT_AVAILABLE).alias("data_version"),
        monotonically_increasing_id().alias("row_id"),
        *ROOT_COLUMNS,
    )
    nodes = (
        documents.unpivot(
            ["data_version", "row_id"], list(ROOT_COLUMNS), "path", "text"
        )
        .withColumn("root", evaluate_once(parse_plain_variant("text")))
        .filter("root IS NOT NULL")
        .selectExpr("data_version", "row_id", "path", "array(root) AS found")
        .withColumn("counts", lit(None).cast("map<string, int>"))
    )
    count_dfs = []
    while not count_dfs or not nodes.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_next_level(nodes)
        nodes = materialize(nodes)
        count_dfs.append(
            nodes.select(
                "data_version",
                "row_id",
                "path",
                explode("counts").alias("json_type", "number"),
            )
        )
        nodes = nodes.filter("counts IS NULL")
    return (
        union_all(count_dfs)
        .filter("number > 0")
        .groupBy("data_version", "path", "json_type")
        .agg(
            F.sum("number").alias("occurrences"),
            count_distinct("row_id").alias("documents"),
        )
    )


def diff_revisions(raw: DataFrame) -> DataFrame:
    """Return the leaf values that differ between each version of a document and its previous version.

    Versions are paired using only their lineage columns, and only root fields whose text differs are traversed.
    """
    revision_flags = raw.groupBy(*_SOURCE_KEY).agg(
        expr("min(stg_modified_ts) < max(stg_modified_ts) AS is_revised")
    )
    versions = skew_safe_join(
        raw.select(*DOCUMENT_KEY),
        revision_flags.filter("is_revised"),
        _SOURCE_KEY,
        "left_semi",
    ).distinct()
    version_pairs = with_running_aggregates(
        with_range_blocks(versions, DOCUMENT_KEY),
        _SOURCE_KEY,
        ["stg_modified_ts"],
        previous_ts=last_non_null(col("stg_modified_ts")),
    )
    lookup_keys = version_pairs.filter("previous_ts IS NOT NULL").selectExpr(
        *_SOURCE_KEY,
        "stg_modified_ts AS revised_ts",
        "stack(2, 'old', previous_ts, 'new', stg_modified_ts) AS (side, stg_modified_ts)",
    )
    changed_roots = (
        fetch_few(raw, materialize(lookup_keys), DOCUMENT_KEY)
        .unpivot(
            [*_SOURCE_KEY, "revised_ts", "side"], list(ROOT_COLUMNS), "root", "text"
        )
        .groupBy(*_SOURCE_KEY, "revised_ts", "root")
        .agg(
            *(
                expr(f"max(text) FILTER (WHERE side = '{side}') AS {side}_text")
                for side in ("old", "new")
            )
        )
        .filter("old_text != new_text")
    )
    diff_udf = udf(
        changed_leaves,
        "array<struct<path: string, old_value: string, new_value: string>>",
        useArrow=True,
    )
    return changed_roots.select(
        *_SOURCE_KEY,
        col("revised_ts").alias("stg_modified_ts"),
        inline(diff_udf("root", "old_text", "new_text")),
    )


def _expand_next_level(nodes: DataFrame) -> DataFrame:
    """Expand each row of `found` values into a `counts` row and one row per child path. Counted rows pass through."""
    as_object, as_array = (
        f"try_cast(value AS {sql_type})"
        for sql_type in ("map<string, variant>", "array<variant>")
    )
    with_containers = nodes.selectExpr(
        "*",
        f"""inline(array(struct(array_compact(transform(found, value -> {as_object})) AS objects,
                                array_compact(transform(found, value -> {as_array})) AS arrays)))""",
    )
    scalars_sql = f"""CASE size(objects) + size(arrays) WHEN 0 THEN found WHEN size(found) THEN array()
                       ELSE filter(found, value -> {as_object} IS NULL AND {as_array} IS NULL) END"""
    with_members = with_containers.selectExpr(
        "*",
        f"transform({scalars_sql}, value -> schema_of_variant(value)) AS scalars",
        "flatten(transform(objects, object -> map_entries(object))) AS members",
    )
    children_sql = (
        f"coalesce(filter({_CHILDREN_SQL}, child -> size(child.found) > 0), array())"
    )
    return with_members.selectExpr(
        "data_version",
        "row_id",
        f"""inline(array_append(transform({children_sql}, child -> struct(child.path, child.found, counts)),
                                struct(path, CAST(NULL AS array<variant>) AS found,
                                       coalesce(counts, {_TYPE_COUNTS_SQL}) AS counts)))""",
    )
