"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

The edge count never increases, and the number of rounds is logarithmic in component size. Minimum neighbours
are computed by aggregation, so adjacency lists are never collected. High-degree nodes are salted to reduce skew.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from profilekit.llm.frames import materialise_step
from profilekit.operators.distribution import salted_left_join
from profilekit.sources.outputs import scratch_tables


def _find_min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    return links.groupBy(col("high").alias(join_key)).agg(
        F.min(links["low"]).alias("smallest")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = salted_left_join(
        links, _find_min_neighbours(links, "high"), "high", "low"
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(new_high.alias("high"), col("smallest").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    joined_df = salted_left_join(
        links, _find_min_neighbours(links, "low"), "low", "high"
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = links.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its component's minimum node, ``root``. Ignores self-loops."""
    oriented_df = edges_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    steps = cycle([_small_star, _large_star])
    with scratch_tables() as retain_table:
        links = materialise_step(oriented_df.filter(col("high") != col("low")), "links")
        while not _is_star_forest(links):
            links = materialise_step(next(steps)(links).distinct(), "links")
        retain_table(links)
    return links.select(
        explode(array("low", "high")).alias("node"), col("low").alias("root")
    ).distinct()
