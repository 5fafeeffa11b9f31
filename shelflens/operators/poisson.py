"""Per-group Poisson regression with a fixed effect for each panel (for example, a listing's daily time series).

Given the coefficients, each fixed effect has a closed-form estimate, which leaves the multinomial likelihood of the
panel's counts across its days (Hausman, Hall and Griliches, "Econometric models for count data", 1984). A group
therefore has only a few parameters regardless of its number of panels, and all groups run their Newton iterations
together: tasks compute per-panel derivatives, Spark sums them by group, and each group solves for its own step.
A group's panels are never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from shelflens.functions.columns import named_columns
from shelflens.sources.workspace import materialize

_STATE_SCHEMA = (
    "struct<best: array<double>, merit: double, trial: array<double>, settled: boolean>"
)


def fit_poisson_panels(
    panels: DataFrame,
    group_cols: Sequence[str],
    size: int,
    tolerance: float = 1e-5,
    max_steps: int = 200,
) -> DataFrame:
    """Fit each group's ``coefficients`` by maximising the log-likelihood with an L2 penalty of half their sum of squares.

    Each panel has a ``counts`` array (not all zero) and a flattened ``features`` array with ``size`` values per count.
    A step that lowers the objective is halved. A group converges once its step is below ``tolerance`` and is skipped
    in later iterations. Raises ``RuntimeError`` if any group has not converged after ``max_steps``.
    """

    def to_matrix(list_array: pa.Array) -> np.ndarray:
        return list_array.flatten().to_numpy().reshape(len(list_array), -1)

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    triu_idx = np.triu_indices(size)

    @arrow_udf("array<double>")
    def compute_derivatives(
        counts: pa.Array, features: pa.Array, trial: pa.Array
    ) -> pa.Array:
        """Return each panel's log-likelihood, gradient and the upper triangle of its negative Hessian."""
        panel_idx = pc.list_parent_indices(counts).to_numpy()
        y = counts.flatten().to_numpy()
        x, offsets = features.flatten().to_numpy().reshape(-1, size), np.searchsorted(
            panel_idx, np.arange(len(counts))
        )
        logits = (x * to_matrix(trial)[panel_idx]).sum(axis=1)
        log_probs = logits - np.logaddexp.reduceat(logits, offsets)[panel_idx]
        x = x - np.add.reduceat(np.exp(log_probs)[:, None] * x, offsets)[panel_idx]
        expected = np.exp(log_probs) * np.add.reduceat(y, offsets)[panel_idx]
        neg_hessian = [
            np.add.reduceat(expected * x[:, row] * x[:, column], offsets)
            for row, column in zip(*triu_idx)
        ]
        loglik_and_gradient = np.add.reduceat(
            y[:, None] * np.column_stack([log_probs, x]), offsets
        )
        return to_list_array(np.column_stack([loglik_and_gradient, *neg_hessian]))

    @arrow_udf(_STATE_SCHEMA)
    def update_state(
        best: pa.Array, best_objective: pa.Array, trial: pa.Array, sums: pa.Array
    ) -> pa.Array:
        """Take a Newton step from ``trial`` if it is no worse than ``best``; otherwise backtrack by halving the step."""
        best = to_matrix(best)
        best_objective = best_objective.to_numpy()
        trial = to_matrix(trial)
        sums = to_matrix(sums)
        objective = sums[:, 0] - np.square(trial).sum(axis=1) / 2
        neg_hessian = np.zeros((len(sums), size, size))
        neg_hessian[:, triu_idx[0], triu_idx[1]] = neg_hessian[
            :, triu_idx[1], triu_idx[0]
        ] = sums[:, 1 + size :]
        newton_step = np.linalg.solve(
            neg_hessian + np.eye(size), (sums[:, 1 : 1 + size] - trial)[:, :, None]
        )[:, :, 0]
        accepted = (objective >= best_objective - 1e-12 * abs(objective))[:, None]
        best, step = np.where(accepted, trial, best), np.where(
            accepted, newton_step, (trial - best) / 2
        )
        fields = (
            to_list_array(best),
            np.maximum(objective, best_objective),
            to_list_array(best + step),
            abs(step).max(axis=1) < tolerance,
        )
        return pa.StructArray.from_arrays(fields, ["best", "merit", "trial", "settled"])

    panels = materialize(panels)
    zeros = f"array_repeat(0D, {size})"
    initial_state_cols = named_columns(
        best=zeros, merit="DOUBLE('-infinity')", trial=zeros, settled="false"
    )
    state = materialize(
        panels.select(*group_cols).distinct().select("*", *initial_state_cols)
    )
    elementwise_sum = array(
        [F.sum(col("sums")[i]) for i in range(1 + size + len(triu_idx[0]))]
    ).alias("sums")
    for _ in range(max_steps):
        unconverged = state.filter("NOT settled")
        if unconverged.isEmpty():
            return state.selectExpr(*group_cols, "trial AS coefficients")
        trial_panels = panels.join(
            unconverged.select(*group_cols, "trial"), list(group_cols)
        )
        totals = (
            trial_panels.withColumn(
                "sums", compute_derivatives("counts", "features", "trial")
            )
            .groupBy(*group_cols)
            .agg(elementwise_sum)
        )
        updated = unconverged.join(totals, list(group_cols)).select(
            *group_cols, update_state("best", "merit", "trial", "sums").alias("next")
        )
        state = materialize(
            state.filter("settled")
            .unionByName(updated.select(*group_cols, "next.*"))
            .hint("rebalance")
        )
    raise RuntimeError(f"the fit has not settled after {max_steps} steps")
