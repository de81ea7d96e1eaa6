"""Shortest paths between all connected nodes, by relaxing a shrinking frontier over joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from tierlake.functions.times import floor_div
from tierlake.sources.scratch import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """The least ``length``, and the fewest ``hops`` that achieve it, from ``src`` to ``dst``.

    Edges are ``(src, dst, length)``, one per ordered pair of different nodes, with positive whole
    lengths. Each pass extends only the paths that the pass before improved, until there are none.
    """
    # One number orders paths by length and then by hops, which keeps the aggregate a hash
    # aggregate. A shortest path leaves no node twice, so its hops stay below the unit.
    unit = edges.select("src").distinct().count() + 2
    steps = edges.select("src", "dst", (col("length") * unit + 1).alias("cost"))

    paths = frontier = steps
    while not frontier.isEmpty():
        relaxed = materialize(_relax(paths, frontier, steps))
        paths = relaxed.drop("improved")
        frontier = relaxed.filter("improved").drop("improved")
    cost = col("cost")
    return paths.select(
        "src",
        "dst",
        floor_div(cost, unit).alias("length"),
        (cost % unit).cast("int").alias("hops"),
    )


def _relax(paths: DataFrame, frontier: DataFrame, steps: DataFrame) -> DataFrame:
    # The join multiplies rows, so even a small frontier is worth spreading over all cores.
    spread = frontier.repartition(
        frontier.sparkSession.sparkContext.defaultParallelism, "src"
    )
    offers = (
        spread.toDF("src", "via", "so_far")
        .join(steps.toDF("via", "dst", "onward"), "via")
        .filter(col("src") != col("dst"))
        .select("src", "dst", (col("so_far") + col("onward")).alias("offer"))
    )
    known, offered = F.min("cost"), F.min("offer")
    return (
        paths.unionByName(offers, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            least(known, offered).alias("cost"),
            (known.isNull() | (offered < known)).alias("improved"),
        )
    )
