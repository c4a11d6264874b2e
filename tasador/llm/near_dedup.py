"""Near-duplicate documents by an inverted index over MinHash signatures.

Every distinct shingle set is posted under each (coordinate, value) pair of its
signature. Two sets that agree in ``MATCHES`` of ``COORDINATES`` coordinates
must share one of the ``COORDINATES - MATCHES + 1`` rarest postings of each, so
only those are merged and the long lists of common values are skipped.

A list is not expanded into pairs. Its members are first compared with its most
central member; what those links join is settled. Only members outside that
component are then compared with the rest of the list, and only where a parity
sketch, which never overstates how far two sets differ, leaves a link possible.
All links are confirmed on the full shingle sets.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.components import connected_components
from tasador.llm.words import SPACED, mixed, ngrams, text_chunks, words_of
from tasador.sources.tables import materialize, read_table

SHINGLE_WORDS = 5
#: Shared shingles, per cent of all of two documents, that link them: when grouping, and when making a training mix.
SIMILARITY_PERCENT, MIX_SIMILARITY_PERCENT = 85, 80
#: Sets that share 85% agree in fewer coordinates about once in 1.8 million pairs, sets that share 80% once in 30,000.
COORDINATES, MATCHES = 32, 16
COORDINATE_BITS = 5
SKETCH_WORDS = 8

_SEEDS = np.random.default_rng(711).integers(1, 2**63, (COORDINATES, 1), dtype=np.uint64)
_SKETCH = [f"sketch{i}" for i in range(SKETCH_WORDS)]


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text: its distinct shingle hashes, sorted."""
    for _, data, offsets in text_chunks(column):
        words = words_of(data, offsets, SPACED)
        grams = ngrams(words.hash, SHINGLE_WORDS)
        for first, end in zip(words.first[:-1], words.first[1:], strict=True):
            if end - first >= SHINGLE_WORDS:
                yield np.unique(grams[first:end - SHINGLE_WORDS + 1])
            else:
                yield ngrams(words.hash[first:end], int(end - first)) if end > first else words.hash[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value under each coordinate's hash, led by the coordinate's number."""
    low = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = (shingles[at:at + 4096] ^ _SEEDS) * np.uint64(0xD6E8FEB86659FD93)
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(low, hashed.min(axis=1), out=low)
    return (low >> np.uint64(COORDINATE_BITS)) | (
        np.arange(COORDINATES, dtype=np.uint64) << np.uint64(64 - COORDINATE_BITS))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles that fall on each of the sketch's bits."""
    counts = np.bincount((shingles >> np.uint64(40)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, signatures, sketches = [], [], [], []
        for shingles in _shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            sums.append((shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)))
            signatures.append(_signature(shingles) if len(shingles) else np.zeros(COORDINATES, np.uint64))
            sketches.append(_sketch(shingles))
        if not sizes:
            continue
        sums = np.array(sums, np.uint64).view(np.int64)
        flat = pa.array(np.concatenate(signatures).view(np.int64))
        lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32), flat)
        sketches = np.stack(sketches)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(sizes, np.int64)), pa.array(sums[:, 0].copy()),
             pa.array(sums[:, 1].copy()), lists, *(pa.array(sketches[:, i].copy()) for i in range(SKETCH_WORDS))],
            ["doc_id", "n_shingles", "sum_a", "sum_b", "signature", *_SKETCH])


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its shingle set's size, identity, MinHash signature and parity sketch."""
    columns = ", ".join(f"{c} long" for c in _SKETCH)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _describe, f"doc_id long, n_shingles long, sum_a long, sum_b long, signature array<long>, {columns}")


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [
            100 * (common := len(np.intersect1d(x, y, assume_unique=True)))
            >= percent * (len(x) + len(y) - common)
            for x, y in zip(_shingle_sets(batch.column("text_a")), _shingle_sets(batch.column("text_b")), strict=True)
        ]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose full shingle sets share ``percent`` or more."""
    text = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        partial(_confirm, percent=percent), "a long, b long")


def _rare_postings(sets: DataFrame) -> DataFrame:
    """Sets that can have a partner, with their rarest postings and how common all of them are."""
    postings = sets.select("node", F.explode("signature").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("length")).filter("length > 1")
    own = postings.join(shared, "posting").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("length", "posting"))).alias("own"), F.sum("length").alias("weight"))
    # postings that no other set has come first; they use up part of the prefix
    prefix = F.size("own") - (MATCHES - 1)
    return own.filter(prefix > 0).select("node", "weight", F.slice("own.posting", 1, prefix).alias("prefix"))


def _differ_at_most(a: str, b: str, percent: int):
    """False only where the sets' sizes or sketches rule out a link."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in _SKETCH), F.lit(0))
    return (apart * (100 + percent) <= (size_a + size_b) * (100 - percent)) & (
        100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))


def similar_links(sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of the sets that are linked with another one."""
    traits = ["n_shingles", *_SKETCH]
    rare = materialize(_rare_postings(sets).join(sets.select("node", "signature", *traits), "node"), "postings")
    texts = materialize(
        docs.select("doc_id", "text").join(rare.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), "texts")
    lists = rare.select("node", "weight", F.explode("prefix").alias("posting"))
    centers = lists.groupBy("posting").agg(
        F.max(F.struct("weight", -F.col("node"))).alias("top"), F.count("*").alias("length")
    ).filter("length > 1").select("posting", (-F.col("top.col2")).alias("center"))

    spokes = lists.join(centers, "posting").filter("node <> center").select("node", "center").distinct()
    x, y = rare.alias("x"), rare.alias("y")
    near = (spokes.join(x, spokes.node == F.col("x.node")).join(y, spokes.center == F.col("y.node"))
            .filter(_differ_at_most("x", "y", percent))
            .filter(F.size(F.array_intersect("x.signature", "y.signature")) >= MATCHES)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    links = materialize(confirmed(near, texts, percent), "links")

    joined = connected_components(links)
    own = rare.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = own.select("node", "component", "prefix", *traits, F.explode("prefix").alias("posting"))
    of_center = centers.join(joined.withColumnRenamed("node", "center"), "center", "left").select(
        "posting", "center", F.coalesce("component", "center").alias("settled"))
    members = materialize(members.join(of_center, "posting").filter("node <> center"), "lists")
    x, y = members.filter("component <> settled").alias("x"), members.alias("y")
    rest = x.join(y, (F.col("x.posting") == F.col("y.posting")) & (F.col("x.component") != F.col("y.component"))
                  & ((F.col("y.component") == F.col("y.settled")) | (F.col("x.node") < F.col("y.node")))
                  & _differ_at_most("x", "y", percent)
                  # of the lists that both are in, one names the pair
                  & (F.array_min(F.array_intersect("x.prefix", "y.prefix")) == F.col("x.posting"))
                  ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    more = confirmed(rest, texts, percent)
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group near-duplicate documents; one row per row of ``docs(doc_id, text)``.

    ``n_shingles`` is the number of distinct five-word shingles (a shorter text
    is one shingle), ``component_id`` the smallest ``doc_id`` reachable over
    links of ``percent`` shared shingles or more, and ``kept`` marks that document.
    Texts without words, and NULL, have no shingles and are linked with
    nothing. Rows that share a ``doc_id`` count as one document with several
    texts. A row without ``doc_id`` is kept, without a component. Other columns
    are ignored; an empty table gives no rows.
    """
    rows = materialize(signatures(docs), "signatures")
    identity = ["n_shingles", "sum_a", "sum_b"]
    sets = materialize(
        rows.filter("doc_id is not null and n_shingles > 0").groupBy(*identity)
        .agg(F.min(F.struct("doc_id", "signature", *_SKETCH)).alias("first"))
        .select(*identity, F.col("first.doc_id").alias("node"), "first.signature", *(f"first.{c}" for c in _SKETCH)),
        "sets")
    groups = similar_links(sets, docs, percent)
    of_set = sets.join(groups, "node", "left").select(*identity, F.coalesce("component", "node").alias("component_id"))
    found = rows.select("doc_id", *identity).join(of_set, identity, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; exact repeats of a row go too."""
    kept = near_duplicates(docs, MIX_SIMILARITY_PERCENT).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
