"""Solve a sparse linear system ``x = b + M x`` with joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed
from pitwall.operators.rows import union_all
from pitwall.scratch import LoopState, materialize

_STEPS_PER_CYCLE = 8
_MAX_CYCLES = 500
# Minimum fraction of the squared residual that a cycle must remove for extrapolation to be used.
_MIN_PROGRESS = 0.1


def solve_fixed_point(
    constants: DataFrame, edges: DataFrame, node_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Solve for each node's ``value``: its constant plus the weighted sum over incoming edges.

    Plain fixed-point iteration would need over a hundred shuffles. Instead, each cycle propagates
    the residual for several steps in one job, then applies the linear combination of those steps
    that minimises the residual: reduced rank extrapolation (Sidi, 2008). Only a small matrix of
    inner products is collected to the driver.

    Args:
        constants: One row per node, with ``node_cols`` and a ``constant``.
        edges: The source's ``node_cols``, the target's prefixed by ``to_``, and a ``weight``.
            Plain iteration over these edges must converge.
        node_cols: The columns that identify a node.
        tolerance: The maximum absolute residual allowed for any node.
    """
    # Flagged self-loops carry each node's value and earlier residuals through every step.
    self_loops = constants.select(
        *node_cols,
        *(F.col(name).alias(f"to_{name}") for name in node_cols),
        F.lit(True).alias("is_own"),
    )
    all_edges = materialize(
        union_all([edges, self_loops]).fillna({"weight": 0.0}), "links"
    )
    state = constants.selectExpr(*node_cols, "0D AS value", "constant AS r0")

    loop_state = LoopState("cycle")
    for _ in range(_MAX_CYCLES):
        for step in range(_STEPS_PER_CYCLE):
            state = _propagate_residual(state, all_edges, node_cols, step)
        state = loop_state.store(state)
        weights = _solve_residual_weights(state)
        value_update = " + ".join(f"{w!r}D * r{i}" for i, w in enumerate(weights))
        residual_reduction = " + ".join(
            f"{w!r}D * (r{i} - r{i + 1})" for i, w in enumerate(weights)
        )
        state = state.selectExpr(
            *node_cols,
            f"value + {value_update} AS value",
            f"r0 - ({residual_reduction}) AS r0",
        )
        if not state.agg(F.max(F.abs("r0")) > tolerance).first()[0]:
            return state.drop("r0")
    raise ArithmeticError(
        f"No fixed point within {tolerance} after {_MAX_CYCLES} cycles"
    )


def _propagate_residual(
    state: DataFrame, edges: DataFrame, node_cols: Sequence[str], step: int
) -> DataFrame:
    """Add the next residual column, computed as ``M`` times the previous one."""
    passthrough_cols = ["value", *(f"r{i}" for i in range(step + 1))]
    return (
        join_skewed(edges, state, node_cols)
        .groupBy(*(F.col(f"to_{name}").alias(name) for name in node_cols))
        .agg(
            *(
                F.expr(f"max(if(is_own, {name}, NULL)) AS {name}")
                for name in passthrough_cols
            ),
            F.expr(f"sum(weight * r{step}) AS r{step + 1}"),
        )
    )


def _solve_residual_weights(state: DataFrame) -> list[float]:
    """Compute each residual's least-squares weight. All ones is equivalent to plain iteration."""
    # Adding r[i] to the values reduces the residual by r[i] - r[i + 1].
    columns = ["r0", *(f"(r{i} - r{i + 1})" for i in range(_STEPS_PER_CYCLE))]
    upper_indices = np.triu_indices(len(columns))
    sum_exprs = ", ".join(
        f"sum({columns[i]} * {columns[j]})" for i, j in zip(*upper_indices, strict=True)
    )
    inner_products = np.zeros((len(columns), len(columns)))
    inner_products[upper_indices] = [
        total or 0.0 for total in state.selectExpr(f"array({sum_exprs})").first()[0]
    ]
    inner_products += np.triu(inner_products, 1).T

    gram = inner_products[1:, 1:]
    target = inner_products[0, 1:]
    scale = 1 / np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    # Solve for the offset from plain iteration, so singular directions fall back to it.
    scaled_rhs = scale * (target - gram.sum(axis=1))
    correction = np.linalg.lstsq(
        gram * np.outer(scale, scale), scaled_rhs, rcond=1e-13
    )[0]
    weights = 1 + scale * correction
    # Unlike plain iteration, extrapolation can stall while the residual accumulates towards a hub.
    is_stalled = weights @ target < _MIN_PROGRESS * inner_products[0, 0]
    return [1.0] * _STEPS_PER_CYCLE if is_stalled else weights.tolist()
