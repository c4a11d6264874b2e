"""Mix sources to target weights by balanced sampling with the cube method.

A source's target over its size says how often each of its documents is taken:
the whole part for all of them, the fraction as an inclusion probability. The
cube method then moves these probabilities along directions that change neither
the expected words nor the expected number of documents, until each is 0 or 1.
This runs in blocks of bounded size that leave two documents open at most; a
second level of blocks does the same with those. The landing problem that
remains per source is these few and a bounded part of the documents set aside
for it, settled one by one, large ones first, so that the words meet the target.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tasador.sources.tables import materialize, read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_DOCS = 5000
#: The last level, and how many documents a source sets aside for it at most (a tenth of small sources).
LANDING, LANDING_DOCS = 2, 1000
#: Stands for a missing id, as pandas has no whole numbers with gaps.
_NO_ID = -(2**63)
_UNITS = "doc_id long, text_hash long, source_no long, n_docs long, size long, share double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sizes(source, size)``: its size and the words the mix should take.

    Sources in code point order, NULL last, weigh ``weights`` in turn. A target
    stops at ``max_repeats`` times its source; the rest is shared anew by weight.
    """
    by_source = W.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
               .withColumn("source_no", F.row_number().over(by_source).cast("long"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights)).cast("int")))
               .withColumn("most", max_repeats * F.col("source_size")))
    # Sources reach their limit in this order. The level is what a unit of weight
    # gets once all before are at their limit; it rises up to the first that isn't.
    order = W.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, rest = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (sources.withColumn("level", left / F.sum("weight").over(rest))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_no", "source_size", "n_docs", "target"))


def _flight(sizes: np.ndarray, shares: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move shares to 0 or 1, keeping their sum and the expected words; at most two stay open."""
    shares = shares.copy()
    trio: list[int] = []
    for i in range(len(shares)):
        trio.append(i)
        if len(trio) < 3:
            continue
        a, b, c = (float(sizes[u]) for u in trio)
        scale = max(a, b, c) - min(a, b, c)
        direction = ((b - c) / scale, (c - a) / scale, (a - b) / scale) if scale else (1.0, -1.0, 0.0)
        moves = [(shares[u], d) for u, d in zip(trio, direction, strict=True) if d]
        up = min((1 - share) / d if d > 0 else share / -d for share, d in moves)
        down = min(share / d if d > 0 else (1 - share) / -d for share, d in moves)
        step = up if draws[i] * (up + down) < down else -down
        for u, d in zip(trio, direction, strict=True):
            shares[u] += step * d
            if not 1e-9 < shares[u] < 1 - 1e-9:
                shares[u] = round(shares[u])
        trio = [u for u in trio if 0 < shares[u] < 1]
    return shares


def _landing(sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Settle each share so that the words so far stay closest to those expected."""
    surplus, chosen = 0.0, np.zeros(len(shares))
    for i, (size, share) in enumerate(zip(sizes, shares, strict=True)):
        surplus -= share * size
        if abs(surplus + size) < abs(surplus):
            chosen[i] = 1
            surplus += size
    return chosen


def _settle(level: int):
    def settle(key: tuple, units: pd.DataFrame) -> pd.DataFrame:
        units = units.drop(columns="block").sort_values(
            ["size", "doc_id", "text_hash"], ascending=[False, True, True], ignore_index=True)
        sizes, shares = units["size"].to_numpy(), units["share"].to_numpy()
        if level == LANDING:
            return units.assign(share=_landing(sizes, shares))
        order = np.random.default_rng([level, *map(int, key)])
        mixed, draws = order.permutation(len(units)), order.random(len(units))
        shares[mixed] = _flight(sizes[mixed], shares[mixed], draws)
        return units.assign(share=shares)
    return settle


def balanced_sample(units: DataFrame) -> DataFrame:
    """``units`` with ``share`` turned from an inclusion probability into 0 or 1.

    Within each ``source_no`` the chosen words and documents stay close to what
    the probabilities promise. The same rows give the same choice.
    """
    done = units.filter("share <= 0 or share >= 1")
    place = F.pmod(F.xxhash64(F.lit(LANDING), "doc_id", "text_hash"), F.col("n_docs"))
    aside = place < F.least(F.lit(LANDING_DOCS), F.ceil(F.col("n_docs") / 10))
    waiting = units.filter("share > 0 and share < 1")
    set_aside, waiting = waiting.filter(aside), waiting.filter(~aside)
    blocks = F.ceil(F.col("n_docs") / BLOCK_DOCS)
    for level, count in enumerate([blocks, F.ceil(2 * blocks / BLOCK_DOCS), F.lit(1)]):
        if level == LANDING:
            waiting = waiting.union(set_aside)
        block = F.pmod(F.xxhash64(F.lit(level), "doc_id", "text_hash"), count.cast("long"))
        settled = materialize(waiting.withColumn("block", block).groupBy("source_no", "block")
                              .applyInPandas(_settle(level), _UNITS), "mix")
        done = done.union(settled.filter("share <= 0 or share >= 1"))
        waiting = settled.filter("share > 0 and share < 1")
    return done


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often a mix takes each row of ``docs(doc_id, text, source)``.

    Returns ``doc_id``, ``text_hash``, ``size`` (words, NULL has none),
    ``source_size``, ``target`` (the source's, in words), ``copies`` and
    ``taken`` (words, repeats counted). Rows without a source form one source.
    Rows with equal ids are separate rows; sources without words have a target
    of 0. Other columns are ignored; an empty table gives no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = materialize(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                                    F.col("source").cast("string"), words.alias("size")), "sizes")
    sources = materialize(source_targets(sizes, weights, max_repeats), "sources")
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    of_source = sources.select("source_no", "source_size", "target", repeats.alias("repeats"))
    units = sizes.join(sources.withColumn("repeats", repeats), sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "text_hash", "source_no", "n_docs", "size", (F.col("repeats") - F.floor("repeats")).alias("share"))
    copies = (F.floor("repeats") + F.col("share")).cast("long")
    return balanced_sample(units).join(of_source, "source_no").select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text_hash", "size", "source_size", "target", copies.alias("copies"),
        (F.col("size") * copies).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each of the stored ``documents``."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``mix_copies``, the times that each is to be read.

    Exact repeats of a row come as one row that carries their copies. Texts
    without words are left out.
    """
    taken = (mix_sources(docs).groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("mix_copies"), F.sum("taken").alias("words"))
             .filter("words > 0").withColumnRenamed("doc_id", "taken_id"))
    once = docs.dropDuplicates(["doc_id", "text"])
    return once.join(taken, once["doc_id"].eqNullSafe(taken["taken_id"]) & (F.xxhash64(once["text"]) == taken["text_hash"])
                     ).select(*(once[c] for c in docs.columns), taken["mix_copies"])
