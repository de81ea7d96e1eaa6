"""Weighted PageRank using iterative joins.

Teleportation is uniform over all nodes, including from dangling nodes. The scores are therefore
proportional to the solution of ``x = 1 + (inflow along edges)``, and each iteration is one join
and one aggregation. After each pass of several iterations, extrapolation cancels the
slowest-decaying error terms, roughly halving the iteration count (Sidi, "Vector extrapolation
methods with applications to solution of large systems of equations and to PageRank
computations", 2008).
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from tierlake.sources.scratch import materialize

ITERATIONS_PER_PASS = 10
_ITERATES = [f"x{step}" for step in range(ITERATIONS_PER_PASS + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the ``score`` of each ``node``, given edges ``(src, dst, weight)`` between them.

    Scores sum to 1, with a total error below ``tolerance``.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = edges.join(out_weights, "src").select(
        col("src").alias("node"),
        "dst",
        (damping * col("weight") / col("out_weight")).alias("chance"),
    )
    # Self-loops with a null probability carry each node's earlier iterates through an iteration.
    self_loops = nodes.select("node", col("node").alias("dst"))
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))

    latest = col(_ITERATES[-1])
    previous = col(_ITERATES[-2])
    iterates = nodes
    initial_score = lit(1 / (1 - damping))
    use_extrapolation, prev_error = True, float("inf")
    while True:
        iterates = materialize(
            _run_power_iterations(
                links, iterates.select("node", initial_score.alias(_ITERATES[0]))
            )
        )
        total, l1_delta = iterates.agg(
            F.sum(latest), F.sum(F.abs(latest - previous))
        ).first()
        error = 2 * (l1_delta or 0) * damping / (1 - damping)
        if error <= tolerance * (total or 0):
            return iterates.select("node", (latest / total).alias("score"))
        # Power iteration always converges, so stop extrapolating if a pass misses its error bound.
        use_extrapolation = (
            use_extrapolation and error <= prev_error * damping**ITERATIONS_PER_PASS
        )
        initial_score = _extrapolate_iterates(iterates) if use_extrapolation else latest
        prev_error = error


def _run_power_iterations(links: DataFrame, iterates: DataFrame) -> DataFrame:
    history_cols: list[Column] = []
    for prev_col, next_col in pairwise(_ITERATES):
        history_cols.append(
            expr(f"sum({prev_col}) filter (where chance is null) as {prev_col}")
        )
        inflow = expr(f"1 + coalesce(sum({prev_col} * chance), 0) as {next_col}")
        iterates = (
            links.join(iterates, "node")
            .groupBy(col("dst").alias("node"))
            .agg(*history_cols, inflow)
        )
    return iterates


def _extrapolate_iterates(iterates: DataFrame) -> Column:
    """Combine a pass's iterates using the weights that minimize their combined residual."""
    residuals = array(
        *(col(next_col) - col(prev_col) for prev_col, next_col in pairwise(_ITERATES))
    )
    inner_products = (
        iterates.select(
            residuals.alias("changes"), posexplode(residuals).alias("step", "change")
        )
        .groupBy("step")
        .agg(
            *(
                F.sum(col("change") * col("changes")[step])
                for step in range(ITERATIONS_PER_PASS)
            )
        )
    )
    gram = np.array([row[1:] for row in sorted(inner_products.collect())])
    regularized_gram = gram + np.diag(1e-13 * gram.diagonal() + 1e-30 * gram.trace())
    weights = np.linalg.solve(regularized_gram, np.ones(ITERATIONS_PER_PASS))
    weights /= weights.sum()
    return sum(
        float(weight) * col(name) for weight, name in zip(weights, _ITERATES[1:])
    )
