"""Sent-link histories: the capped alphabetical digest history and the
first-in-first-out alert history with its pending queue.

Both histories are capped state (2,000 links by default), so after the cap
they are small tables whatever the size of the market.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador import config


def greatest_links(history: DataFrame, new_links: DataFrame, cap: int = config.HISTORY_CAP) -> DataFrame:
    """The ``cap`` greatest distinct links of both, in code point order."""
    links = history.select("link").unionByName(new_links.select("link")).where(F.col("link").isNotNull()).distinct()
    return links.orderBy(F.col("link").desc()).limit(cap)


def merge_sorted(history: DataFrame, new_links: DataFrame, committed: DataFrame, cap: int = config.HISTORY_CAP) -> DataFrame:
    """Digest history after one batch: if committed, add its links, keep the
    ``cap`` greatest distinct links in code point order; else its distinct links.

    ``history`` and ``new_links`` hold ``link``; ``committed`` is a one-row
    frame with a boolean ``committed`` (no row means not committed).
    """
    gate = committed.where(F.col("committed")).select(F.lit(1).alias("_gate")).limit(1)
    gated = new_links.select("link", F.lit(1).alias("_gate")).join(gate, "_gate", "left_semi").drop("_gate")
    kept = greatest_links(history, gated, cap).withColumn("_gate", F.lit(1))
    unchanged = history.select("link", F.lit(1).alias("_gate")).where(F.col("link").isNotNull()).distinct()
    return kept.join(gate, "_gate", "left_semi").unionByName(unchanged.join(gate, "_gate", "left_anti")).drop("_gate")


def append_fifo(history: DataFrame, pending: DataFrame, cap: int = config.HISTORY_CAP) -> DataFrame:
    """Alert history after confirming pending alerts.

    ``history`` holds (pos, link) in order; ``pending`` holds (pending_no,
    link). Pending links that are NULL, empty or already in the history are
    skipped, the rest appended in order (a link pending twice once), and only
    the last ``cap`` entries kept. Returns (position, link), 1 = oldest kept.
    """
    start = history.select(F.col("pos").cast("long").alias("seq_pos"), F.lit(0).alias("part"), "link")
    fresh = (
        pending.where(F.col("link").isNotNull() & (F.col("link") != ""))
        .groupBy("link")
        .agg(F.min("pending_no").alias("pending_no"))
        .join(history.select("link").distinct(), "link", "left_anti")
        .select(F.col("pending_no").cast("long").alias("seq_pos"), F.lit(1).alias("part"), "link")
    )
    entries = start.unionByName(fresh)
    kept = entries.orderBy(F.col("part").desc(), F.col("seq_pos").desc()).limit(cap)
    oldest_first = Window.orderBy(F.col("part"), F.col("seq_pos"))
    return kept.select(F.row_number().over(oldest_first).cast("int").alias("position"), "link")
