"""Connected components by iterative graph contraction.

Each node picks the lowest-hash node among itself and its neighbours as its leader. Merging nodes
by leader yields a smaller graph, and this repeats until no edges remain. Reseeding the hash on
every iteration shrinks the graph by a constant factor each time, so even a long chain converges
in a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tierlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes by component, given undirected edges ``(src, dst)`` without self-loops.

    Returns ``(node, component)``, where the component id is the id of one of its nodes.
    """
    edges = materialize(edges.select("src", "dst"))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_graph(edges, leader_mappings[-1]))

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("leader")
        )
        for endpoint in ("src", "dst")
    ]
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("component"))


def _contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("src", "one"), "src")
        .join(leaders.toDF("dst", "other"), "dst")
        .filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("src"), greatest("one", "other").alias("dst")
        )
        .distinct()
    )
