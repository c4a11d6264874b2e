"""Connected components of a link table, by alternating star contractions."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.sources.tables import materialize


def _lowest(pairs: DataFrame) -> DataFrame:
    """Per node u of ``pairs(u, v)``: the smallest of u and its neighbours."""
    return (pairs.groupBy("u").agg(F.min("v").alias("low"))
            .select(F.col("u").alias("center"), F.least("u", "low").alias("low")))


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``.

    ``component`` is the smallest node id reachable. Each pass hangs every
    node's larger neighbours, then its smaller ones, on the smallest of them;
    the passes needed grow with the logarithm of the longest chain. Every pass
    is written to the shared folder, so a lost executor repeats one pass only.
    Repeated links and links of a node to itself change nothing; an empty
    table gives no rows.
    """
    edges = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        large = (both.filter("v > u").join(_lowest(both), F.col("u") == F.col("center"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = _lowest(large)
        small = (large.join(low, F.col("u") == F.col("center")).select("v", "low")
                 .union(low.select("center", "low")).toDF("u", "v").filter("u <> v").distinct())
        edges = materialize(small, "links")
        last, state = state, _state(edges)
        if state == last:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v")).distinct()
