"""Bradley-Terry team strengths: a team of strength s beats one of strength t with probability s / (s + t).

As a prior, every team gets one win and one loss against a virtual team of strength 1, which fixes the
scale and keeps unbeaten teams' strengths finite. The fit uses log strengths, where the log-likelihood is concave.

The head-to-head records stay distributed. Each iteration is one Spark pass that collects the gradient and Hessian
diagonal per team, and a coarse Hessian over a bounded number of team groups. These precondition L-BFGS, which
updates the ratings. With no more teams than groups, it converges as fast as Newton's method.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from matchlake.clean.matches import unpivot_teams, get_latest_matches
from matchlake.operators.joins import skew_safe_join
from matchlake.sources.scratch import materialize
from matchlake.tables import SIDE_COLUMNS

_LBFGS_HISTORY_SIZE = 20
_MAX_STEP_SIZE = 30.0

Solver = Callable[[np.ndarray], np.ndarray]


def estimate_team_strengths(
    match_details: DataFrame,
    tolerance: float = 1e-11,
    groups: int = 1024,
    max_passes: int = 300,
) -> DataFrame:
    """Return each team's match count, win count and estimated strength.

    The fit converges when every team's expected wins are within `tolerance` times its match count of its actual
    wins. Raises `ArithmeticError` if it does not converge within `max_passes`.
    """
    decided_matches = get_latest_matches(match_details, "winner", *SIDE_COLUMNS).filter(
        "winner IN (first_team, second_team)"
    )
    head_to_head = materialize(
        unpivot_teams(decided_matches)
        .groupBy("team_name", "opponent")
        .agg(
            count("*").alias("matches"),
            expr("count_if(winner = team_name)").alias("wins"),
        )
    )
    team_totals = head_to_head.groupBy("team_name").agg(
        F.sum("matches").alias("matches"),
        F.sum("wins").alias("wins"),
        expr("least(team_name, min(opponent)) AS circle"),
    )
    # Sort so that teams that play each other tend to be adjacent and fall into the same group.
    teams = (
        team_totals.toArrow()
        .sort_by([("circle", "ascending"), ("team_name", "ascending")])
        .drop_columns("circle")
    )
    ratings = (
        _fit_ratings(head_to_head, teams, tolerance, groups, max_passes)
        if len(teams)
        else np.zeros(0)
    )
    return head_to_head.sparkSession.createDataFrame(
        teams.append_column("strength", pa.array(np.exp(ratings)))
    )


def _fit_ratings(
    head_to_head: DataFrame,
    teams: pa.Table,
    tolerance: float,
    groups: int,
    max_passes: int,
) -> np.ndarray:
    group_ids = np.arange(len(teams)) * min(groups, len(teams)) // len(teams)
    indexed_teams = pa.table(
        {
            "team_name": teams["team_name"],
            "place": np.arange(len(teams)),
            "group": group_ids,
        }
    )
    team_tolerances = tolerance * teams["matches"].to_numpy()
    ratings, step, gradient = (np.zeros(len(teams)) for _ in range(3))
    # The L-BFGS history is only needed to recover the curvature lost by grouping teams.
    history = deque(
        maxlen=min(_LBFGS_HISTORY_SIZE, len(teams) - 1 - int(group_ids[-1]))
    )
    for _ in range(max_passes):
        trial_gradient, solve = _compute_gradient_and_solver(
            head_to_head, indexed_teams, ratings + step
        )
        if np.all(np.abs(trial_gradient) <= team_tolerances):
            return ratings + step
        current_slope = gradient @ step
        trial_slope = trial_gradient @ step
        if trial_slope < -current_slope / 2:
            step = step * max(current_slope / (current_slope - trial_slope), 0.1)
            continue
        if trial_slope < current_slope:
            history.append((step, gradient - trial_gradient))
        ratings, gradient = ratings + step, trial_gradient
        step = _compute_lbfgs_step(gradient, history, solve)
        step *= min(1.0, _MAX_STEP_SIZE / np.abs(step).max())
    raise ArithmeticError(f"The team strengths did not settle in {max_passes} passes")


def _compute_gradient_and_solver(
    head_to_head: DataFrame, indexed_teams: pa.Table, ratings: np.ndarray
) -> tuple[np.ndarray, Solver]:
    """Return the gradient (actual minus expected wins per team) and an approximate Hessian solver at `ratings`."""
    team_ratings = head_to_head.sparkSession.createDataFrame(
        indexed_teams.append_column("rating", pa.array(ratings))
    )
    opponent_ratings = team_ratings.selectExpr(
        "team_name AS opponent", "group AS opposing_group", "rating AS against"
    )
    matchups = skew_safe_join(
        skew_safe_join(head_to_head, team_ratings, ["team_name"], "inner"),
        opponent_ratings,
        ["opponent"],
        "inner",
    )
    derivative_terms = matchups.withColumn(
        "chance", expr("(1 + tanh((rating - against) / 2)) / 2")
    ).selectExpr(
        "wins - matches * chance AS surplus",
        "matches * chance * (1 - chance) AS link",
        "stack(2, place, -1L, group, opposing_group) AS (own, other)",
    )
    sums = derivative_terms.groupBy("own", "other").sum("surplus", "link").toArrow()
    row_idx, col_idx, gradient_sums, hessian_sums = (
        column.to_numpy() for column in sums.columns
    )

    is_team_row = col_idx < 0
    group_ids = indexed_teams["group"].to_numpy()
    prior_win_prob = (1 + np.tanh(ratings / 2)) / 2
    diagonal = (
        np.bincount(row_idx[is_team_row], hessian_sums[is_team_row])
        + 2 * prior_win_prob * (1 - prior_win_prob)
        + 1e-12
    )
    group_diagonal = np.bincount(group_ids, diagonal)
    group_hessian = np.diag(group_diagonal)
    group_hessian[row_idx[~is_team_row], col_idx[~is_team_row]] -= hessian_sums[
        ~is_team_row
    ]

    def solve(rhs: np.ndarray) -> np.ndarray:
        """Solve exactly between groups, and with a diagonal approximation within each group."""
        group_rhs = np.bincount(group_ids, rhs)
        return (
            rhs / diagonal
            + (np.linalg.solve(group_hessian, group_rhs) - group_rhs / group_diagonal)[
                group_ids
            ]
        )

    return (
        np.bincount(row_idx[is_team_row], gradient_sums[is_team_row])
        + 1
        - 2 * prior_win_prob,
        solve,
    )


def _compute_lbfgs_step(
    gradient: np.ndarray, history: deque, solve: Solver
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion (Nocedal, 1980)."""
    alphas = []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_diff))
        gradient = gradient - alphas[-1] * gradient_diff
    direction = solve(gradient)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction
            + (alpha - gradient_diff @ direction / (step @ gradient_diff)) * step
        )
    return direction
