"""Resource table of expected remaining first-innings runs, by over and wickets lost.

An innings is modelled as a Markov chain over states (format, over, wickets lost). Spark aggregates
all innings into state transition counts. A transition always leads to a later over, so the expected
runs can be computed by backward induction.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from matchlake.clean.flatten import RESULT_DECLARED, TIE
from matchlake.clean.matches import get_latest_matches
from matchlake.clean.tallies import aggregate_over_scores
from matchlake.functions.shipping import register_pickle_by_value
from matchlake.operators.joins import skew_safe_join, union_all
from matchlake.operators.sequences import (
    last_non_null,
    with_running_aggregates,
    split_large_groups,
    running_sum,
)
from matchlake.sources.scratch import materialize
from matchlake.tables import INNINGS_KEY, MATCH_NUMBER

register_pickle_by_value(__name__)

STATE_COLUMNS = ("match_type", "over_no", "wickets_lost")
TRANSITIONS_PER_TASK = 1_000_000

_RESULT_SCHEMA = "match_type string, over_no int, wickets_lost int, visits bigint, expected_runs double"


def expected_runs(
    deliveries: DataFrame,
    match_details: DataFrame,
    moves_per_task: int = TRANSITIONS_PER_TASK,
) -> DataFrame:
    """Return the expected runs per observed state, from the first innings of completed limited-overs matches.

    Real formats have a few thousand distinct transitions regardless of the number of matches. If there are too
    many for one task, they are range-partitioned into bands of overs and solved from the last band to the first.
    """
    transitions = materialize(_count_transitions(deliveries, match_details))
    num_bands = transitions.count() // moves_per_task + 1
    if num_bands == 1:
        return _solve_expected_runs(transitions.withColumn("known_runs", lit(0.0)))

    banded_df = materialize(
        transitions.repartitionByRange(num_bands, "over_no").withColumn(
            "band", spark_partition_id()
        )
    )
    solved_bands = [
        materialize(
            _solve_expected_runs(
                banded_df.where(f"band = {num_bands - 1}").withColumn(
                    "known_runs", lit(0.0)
                )
            )
        )
    ]
    for band in reversed(range(num_bands - 1)):
        solved_states = (
            union_all(solved_bands)
            .drop("visits")
            .toDF("match_type", "next_over", "next_wickets", "known_runs")
        )
        band_df = skew_safe_join(
            banded_df.where(f"band = {band}"), solved_states, solved_states.columns[:-1]
        ).fillna(0.0, "known_runs")
        solved_bands.append(materialize(_solve_expected_runs(band_df)))
    return union_all(solved_bands)


def _count_transitions(deliveries: DataFrame, match_details: DataFrame) -> DataFrame:
    """Return one row per state with its `visits` and `runs`, plus one per transition with its count in `moves`."""
    matches = get_latest_matches(
        match_details, "match_type", "overs", "match_result"
    ).dropna()
    completed_matches = matches.where(
        col("match_result").isin(RESULT_DECLARED, TIE)
    ).select(MATCH_NUMBER, "match_type")
    first_innings = deliveries.where("innings_no = 1")
    overs = with_running_aggregates(
        split_large_groups(
            aggregate_over_scores(first_innings),
            INNINGS_KEY,
            ["over_no"],
            source=first_innings,
        ),
        INNINGS_KEY,
        ["over_no"],
        lost=running_sum(col("wickets")),
        before=last_non_null(struct("over_no", "runs", "wickets")),
    )
    stack_expr = """stack(2, over_no, int(lost), NULL, NULL, 1, runs, 0,
                        before.over_no, int(lost - before.wickets), over_no, int(lost), 0, 0L, 1)
               AS (over_no, wickets_lost, next_over, next_wickets, visits, runs, moves)"""
    return (
        skew_safe_join(overs, completed_matches, [MATCH_NUMBER], "inner")
        .selectExpr("match_type", stack_expr)
        .where("over_no IS NOT NULL")
        .groupBy(*STATE_COLUMNS, "next_over", "next_wickets")
        .agg(*(F.sum(name).alias(name) for name in ("visits", "runs", "moves")))
    )


def _solve_expected_runs(moves: DataFrame) -> DataFrame:
    return moves.groupBy("match_type").applyInPandas(
        _run_backward_induction, _RESULT_SCHEMA
    )


def _run_backward_induction(moves: pd.DataFrame) -> pd.DataFrame:
    """Compute expected runs for one format. `known_runs` holds the expected runs of a next state in a later band."""
    visits: dict[tuple, int] = {}
    total_runs: dict[tuple, float] = {}
    for transition in moves.sort_values(
        ["over_no", "next_over", "next_wickets"], ascending=False
    ).itertuples():
        state, next_state = (transition.over_no, transition.wickets_lost), (
            transition.next_over,
            transition.next_wickets,
        )
        next_state_runs = (
            total_runs[next_state] / visits[next_state]
            if next_state in visits
            else transition.known_runs
        )
        visits[state] = visits.get(state, 0) + transition.visits
        total_runs[state] = (
            total_runs.get(state, 0.0)
            + transition.runs
            + transition.moves * next_state_runs
        )
    match_type = moves["match_type"].iloc[0]
    rows = [
        (match_type, *state, visits[state], total_runs[state] / visits[state])
        for state in visits
    ]
    return pd.DataFrame(rows, columns=[*STATE_COLUMNS, "visits", "expected_runs"])
