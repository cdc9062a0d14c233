"""Mix data sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, and a second time with probability
0.4. The cube method draws the sample so that the source's word and document counts both stay on target, whereas
independent draws would let them drift.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    expr,
    get,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.cube import LANDING_UNITS, fly, fly_and_land
from matchlake.llm.words import count_words
from matchlake.operators.joins import fits_broadcast, skew_safe_join, union_all
from matchlake.operators.sequences import (
    with_range_blocks,
    with_running_aggregates,
    running_sum,
)
from matchlake.sources.scratch import materialize

register_pickle_by_value(__name__)


def assign_cyclic_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Return rows (source, weight), assigning `weights` round-robin to sources in code point order, nulls last."""
    order_by = [asc_nulls_last("source")]
    ranked = with_running_aggregates(
        with_range_blocks(docs.select("source").distinct(), order_by),
        [],
        order_by,
        place=running_sum(lit(1)),
    )
    return ranked.select(
        "source",
        get(lit(weights), (col("place") % len(weights)).cast("int")).alias("weight"),
    )


def with_target_sizes(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` to rows of (source_size, weight), allocating `budget_share` of the total size by weight.

    Uses water-filling: each target is capped at `max_epochs` times its source's size, and the excess is redistributed
    by weight. Every target is therefore the minimum of its cap and a common level times its weight. With sources sorted
    by cap / weight, that level is the maximum of remaining budget / remaining weight when all earlier sources are capped.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    order_by = [try_divide(cap, weight).asc_nulls_last(), "source"]
    blocks = with_range_blocks(sources, order_by)
    total_size, total_weight = blocks.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(weight))"
    ).first()
    running_totals = with_running_aggregates(
        blocks.filter(weight > 0),
        [],
        order_by,
        given=running_sum(cap),
        served=running_sum(weight),
    )
    candidate_level = try_divide(
        budget_share * total_size - col("given"), total_weight - col("served")
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return blocks.select(*sources.columns, least(cap, weight * level).alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
    block_size: int = 1024,
) -> DataFrame:
    """Return one row (doc_id, source, size, source_size, target, copies) per document of `docs`.

    `docs` must have a `source` column, `weights` has rows (source, weight), and sizes are word counts. No task has to
    hold a whole source: the flight phase runs on blocks of about `block_size` documents, undecided units are merged into
    fewer blocks, and the landing phase runs on each source's final block. The result depends only on the rows and `seed`.

    A null text has size 0, and null is treated as its own source. A source with no positive weight or no words gets zero
    copies. Rows with the same id and source, including nulls, form one sampling unit with their sizes summed.
    """
    doc_sizes = docs.select("doc_id", "source", count_words("text").alias("size"))
    units = materialize(
        doc_sizes.groupBy("doc_id", "source").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )
    unit_sizes = units.selectExpr("source", "size", "0D AS weight")
    sources = (
        unit_sizes.unionByName(
            weights.selectExpr("source", "double(weight)"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.max("weight").alias("weight"),
            ceil(count("size") / block_size).alias("blocks"),
        )
        .filter("blocks > 0")
    )
    targets = (
        with_target_sizes(sources, budget_share, max_epochs)
        .withColumn("stratum", struct("source"))
        .drop("source")
    )
    undecided = (
        skew_safe_join(
            units.withColumn("stratum", struct("source")), targets, ["stratum"], "inner"
        )
        .withColumn("epochs", expr("zeroifnull(try_divide(target, source_size))"))
        .withColumn("draw", xxhash64("doc_id", lit(seed)))
        .withColumns(
            {"block": pmod("draw", "blocks"), "chance": expr("epochs - floor(epochs)")}
        )
        .drop("stratum", "weight")
    )
    copies = expr("int(floor(epochs) + chance) AS copies")
    return _run_cube_sampling(undecided, block_size).select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of `docs` `copies` times, per `plan_mix`. Texts are not shuffled if the plan can be broadcast."""
    copy_overrides = plan.filter("copies != 1").select("doc_id", "source", "copies")
    if fits_broadcast(copy_overrides):
        copy_overrides = broadcast(copy_overrides)
    join_condition = expr("docs.doc_id <=> plan.doc_id AND docs.source <=> plan.source")
    docs_with_copies = docs.alias("docs").join(
        copy_overrides.alias("plan"), join_condition, "left"
    )
    return docs_with_copies.selectExpr(
        "inline(array_repeat(struct(docs.*), coalesce(plan.copies, 1)))"
    )


def _run_cube_sampling(undecided: DataFrame, block_size: int) -> DataFrame:
    merge_factor = max(2, block_size // LANDING_UNITS)
    merged_block_columns = {
        "block": expr(f"block DIV {merge_factor}"),
        "blocks": ceil(col("blocks") / merge_factor),
    }
    decided = []
    while True:
        flight_result = materialize(
            undecided.groupBy("source", "block").applyInArrow(
                _run_flight_phase, undecided.schema
            )
        )
        decided.append(flight_result.filter("chance IN (0, 1)"))
        undecided = flight_result.filter("chance NOT IN (0, 1)").withColumns(
            merged_block_columns
        )
        if undecided.isEmpty():
            return union_all(decided)


def _run_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by("draw")
    rng = np.random.default_rng(
        [block["draw"][0].as_py() % 2**64, block["blocks"][0].as_py()]
    )
    balancing_vars = np.column_stack(
        [block["size"].to_numpy(), block["rows"].to_numpy()]
    )
    sample_fn = fly_and_land if block["blocks"][0].as_py() == 1 else fly
    probs = sample_fn(block["chance"].to_numpy(), balancing_vars, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )
