"""Community detection on a weighted, undirected graph by greedy modularity optimization.

Based on the Louvain method (Blondel et al., "Fast unfolding of communities in large networks",
2008): nodes move to the neighbouring community with the highest modularity gain, then whole
communities do the same. Here all moves are evaluated in parallel using joins. Simultaneous moves
can cancel out, so a step is accepted only if modularity increases, and is otherwise retried with
fewer nodes.

``edges`` are ``(src, dst, weight)`` with integer weights and every edge in both directions.
``assignments`` are ``(node, community)``. Scores are exact, so results are deterministic.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tierlake.functions.numbers import sum_or_zero
from tierlake.sources.scratch import materialize

# Stop iterating once the combined estimated modularity gain of all moves falls below this.
MIN_MODULARITY_GAIN = Fraction(1, 500)


def modularity(edges: DataFrame, assignments: DataFrame) -> Fraction:
    """Return the fraction of edge weight within communities minus that expected by chance."""
    contracted = _contract_graph(edges, assignments)
    internal_weight = sum_or_zero(when(col("src") == col("dst"), col("weight")))
    communities = contracted.groupBy("src").agg(
        internal_weight.alias("inside"), F.sum("weight").alias("volume")
    )
    total_weight, total_internal, sum_squared_volumes = communities.agg(
        F.sum("volume"), F.sum("inside"), F.sum(_exact_product("volume", "volume"))
    ).first()
    return (
        Fraction(
            total_internal * total_weight - int(sum_squared_volumes), total_weight**2
        )
        if total_weight
        else Fraction(0)
    )


def refine_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Refine the community assignments of nodes with edges, never decreasing modularity."""
    total_weight = edges.agg(sum_or_zero("weight")).first()[0]
    assignments, _ = _move_nodes(edges, assignments, total_weight)
    while True:
        contracted = materialize(_contract_graph(edges, assignments))
        singletons = contracted.select(
            col("src").alias("node"), col("src").alias("community")
        ).distinct()
        merges, improved = _move_nodes(contracted, singletons, total_weight)
        if not improved:
            return assignments
        joined = assignments.join(merges.toDF("community", "union"), "community")
        assignments = materialize(
            joined.select("node", col("union").alias("community"))
        )


def _move_nodes(
    edges: DataFrame, assignments: DataFrame, total_weight: int
) -> tuple[DataFrame, bool]:
    """Run the local moving phase and return the assignments and whether modularity improved."""
    best_moves, score, estimated_gain = _evaluate_moves(
        edges, assignments, total_weight
    )
    initial_score = score
    sample_modulus = 1
    attempt = 0
    while estimated_gain > MIN_MODULARITY_GAIN * total_weight**2 * sample_modulus:
        attempt += 1
        should_move = (col("gain") > 0) & (
            pmod(xxhash64("node", lit(attempt)), lit(sample_modulus)) == 0
        )
        new_community = (
            when(should_move, col("target"))
            .otherwise(col("community"))
            .alias("community")
        )
        candidate = _evaluate_moves(
            edges, best_moves.select("node", new_community), total_weight
        )
        if candidate[1] > score:
            best_moves, score, estimated_gain = candidate
        else:
            sample_modulus *= 2
    return best_moves.select("node", "community"), score > initial_score


def _evaluate_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: int
) -> tuple[DataFrame, int, int]:
    """Return each node's best move, the current modularity and the sum of positive gains.

    Modularity and gains are scaled by ``total_weight`` squared so that they are integers.
    """
    degree = col("degree")
    volume = col("volume")
    current = col("home")
    gain = 2 * (
        _exact_product(col("tie") - current["tie"], lit(total_weight))
        - _exact_product(degree, volume - current["volume"] + degree)
    )
    # Two singletons would swap forever, so a singleton only moves to a greater (volume, id).
    is_allowed = (degree < current["volume"]) | (
        array(volume, col("target")) > array(current["volume"], current["target"])
    )
    best_move = F.max(
        when(~col("at_home") & is_allowed, struct(gain.alias("gain"), "target"))
    )
    contribution = _exact_product(current["tie"], lit(total_weight)) - _exact_product(
        degree, current["volume"]
    )
    moves = materialize(
        _node_community_weights(edges, assignments)
        .groupBy(
            "node", current["target"].alias("community"), contribution.alias("share")
        )
        .agg(best_move["target"].alias("target"), best_move["gain"].alias("gain"))
    )
    score, estimated_gain = moves.agg(
        sum_or_zero("share"), sum_or_zero(greatest("gain", lit(0)))
    ).first()
    return moves, int(score), int(estimated_gain)


def _node_community_weights(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per node and ``target`` community, either adjacent or the node's own.

    ``tie`` is the edge weight between the two, ``degree`` the node's weighted degree and ``volume``
    the community's total degree. ``home`` holds the values for the node's current community.
    """
    neighbours = edges.toDF("node", "dst", "weight").join(
        assignments.toDF("dst", "target"), "dst"
    )
    own_communities = assignments.toDF("node", "target")
    weights = (
        neighbours.unionByName(own_communities, allowMissingColumns=True)
        .groupBy("node", "target")
        .agg(
            sum_or_zero("weight").alias("tie"), bool_or(isnull("dst")).alias("at_home")
        )
        .withColumn("volume", F.sum("tie").over(Window.partitionBy("target")))
    )
    node_window = Window.partitionBy("node")
    current = F.max(when(col("at_home"), struct("target", "tie", "volume")))
    return weights.withColumns(
        {"degree": F.sum("tie").over(node_window), "home": current.over(node_window)}
    )


def _contract_graph(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract each community into a single node, summing the edge weights."""
    return (
        edges.join(assignments.toDF("src", "from"), "src")
        .join(assignments.toDF("dst", "to"), "dst")
        .groupBy(col("from").alias("src"), col("to").alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )


def _exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply integers as decimals so the product stays exact beyond 64 bits."""
    left, right = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (left, right)
    )
    return left.cast("decimal(17,0)") * right.cast("decimal(17,0)")
