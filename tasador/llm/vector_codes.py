"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Distances are exact whole numbers. Few of them are computed: every part's
distances to some fixed pivots are stored once, and in each round the pivots'
distances to the entries bound from below how far an entry can be from a part
(LAESA). Entries are tried in order of that bound until it rules out the rest.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.vectors import matrix, with_components
from tasador.sources.tables import materialize, read_table

N_PARTS, N_ENTRIES, ROUNDS, N_PIVOTS = 16, 64, 2, 3
#: Distances are stored as float32; a bound gives way by this share of them, so that rounding never rules out an entry.
ROUNDING = 1e-6
CHUNK_ROWS = 4096


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and ``b``."""
    return np.sqrt(((a[:, None, :] - b) ** 2).sum(2))


def spread_pivots(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the entries, each the farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(1).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each part, ties to the lower one, and its squared distance."""
    a, b = to_pivots[:, None, :], _distances(entries, pivots)
    bounds = (np.abs(a - b) - ROUNDING * (a + b)).max(2)
    order = bounds.argsort(1)
    index, squared = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    open_rows = np.arange(len(parts))
    for step in range(len(entries)):
        entry = order[open_rows, step]
        bound = np.maximum(bounds[open_rows, entry], 0)
        left = bound * bound <= squared[open_rows]
        open_rows, entry = open_rows[left], entry[left]
        if not len(open_rows):
            break
        exact = ((parts[open_rows] - entries[entry]) ** 2).sum(1)
        closer = (exact < squared[open_rows]) | (exact == squared[open_rows]) & (entry < index[open_rows])
        index[open_rows[closer]], squared[open_rows[closer]] = entry[closer], exact[closer]
    return index, squared


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, CHUNK_ROWS) for at in range(0, len(batch), CHUNK_ROWS))


def _with_pivots(pivots: list[np.ndarray], width: int):
    """Add every part's distances to the pivots of its place."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            parts = np.split(matrix(rows["components"], width), len(pivots), axis=1)
            far = np.concatenate([_distances(part, own) for part, own in zip(parts, pivots, strict=True)], axis=1)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * far.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(far.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "to_pivots"])

    return add


def _assigned(rows: pa.RecordBatch, codebooks: list[np.ndarray], pivots: list[np.ndarray], width: int):
    """Per place of a part: the parts, their entries and their squared distances."""
    parts = np.split(matrix(rows["components"], width), len(codebooks), axis=1)
    far = np.split(np.stack(rows["to_pivots"].to_numpy(zero_copy_only=False)).astype(float), len(codebooks), axis=1)
    return [(part, *nearest(part, *of)) for part, *of in zip(parts, far, codebooks, pivots, strict=True)]


def _totals(codebooks: list[np.ndarray], pivots: list[np.ndarray], width: int):
    """Per codebook entry the number and component sums of the parts nearest to it, over all rows of a task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = (np.zeros((len(codebooks), *shape), np.int64) for shape in ((len(codebooks[0]), 1), codebooks[0].shape))
        for rows in _chunks(batches):
            for place, (parts, entry, _) in enumerate(_assigned(rows, codebooks, pivots, width)):
                np.add.at(counts[place], entry, 1)
                np.add.at(sums[place], entry, parts)
        place, entry, position = (axis.ravel() for axis in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (place, entry, position, np.broadcast_to(counts, sums.shape).ravel(), sums.ravel())],
            ["place", "entry", "position", "n", "total"])

    return add_up


def _codes(codebooks: list[np.ndarray], pivots: list[np.ndarray], width: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            _, entries, squared = zip(*_assigned(rows, codebooks, pivots, width), strict=True)
            codes = [row.tobytes() for row in np.stack(entries, 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], rows["label"], pa.array(codes, pa.binary()), pa.array(sum(squared))], ["vec_id", "label", "code", "error"])

    return encode


def compress_vectors(vectors: DataFrame, n_parts: int = N_PARTS, n_entries: int = N_ENTRIES, rounds: int = ROUNDS,
                     n_pivots: int = N_PIVOTS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for ``vectors(vec_id, embedding, label)``, and the codebooks: an array of entries for each part.

    Vectors are cut into ``n_parts`` equal parts. A part's codebook starts as
    that part of the vectors with the ``n_entries`` (at most 256) smallest ids;
    each of ``rounds`` moves every entry to the mean, rounded down, of the
    parts nearest to it. Entries without parts stay; ties go to the first
    entry. The table has ``vec_id``, ``label``, ``code`` (a byte for each part)
    and ``error`` (the squared distances, added up).

    Rows with NULL or non-finite numbers in their vector, or none, are left
    out. Repeated rows are coded and counted each, rows without id come first.
    Missing numbers at the end of a vector count as zero. Other columns are
    ignored; an empty table gives no codes and empty codebooks.
    """
    complete = with_components(vectors).select(F.col("vec_id").cast("long"), "label", "components")
    longest = complete.agg(F.max(F.size("components"))).first()[0] or 0
    width = max(1, ceil(longest / n_parts)) * n_parts
    smallest = complete.orderBy("vec_id", "components").limit(n_entries).select("components").toArrow()
    codebooks = np.split(matrix(smallest["components"], width), n_parts, axis=1)
    if not len(smallest):
        return complete.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), codebooks
    pivots = [spread_pivots(entries, n_pivots) for entries in codebooks]
    label = complete.schema["label"].dataType.simpleString()
    rows = materialize(complete.mapInArrow(
        _with_pivots(pivots, width), f"vec_id long, label {label}, components array<int>, to_pivots array<float>"), "parts")
    for _ in range(rounds):
        # One row for each number in the codebooks, however many vectors there are.
        totals = (rows.mapInArrow(_totals(codebooks, pivots, width), "place long, entry long, position long, n long, total long")
                  .groupBy("place", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow())
        place, entry, position, n, total = (column.to_numpy() for column in totals.columns)
        moved, used = np.stack(codebooks), n > 0
        moved[place[used], entry[used], position[used]] = total[used] // n[used]
        codebooks = list(moved)
    return rows.mapInArrow(_codes(codebooks, pivots, width), f"vec_id long, label {label}, code binary, error long"), codebooks


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the stored ``embeddings`` in hex, with each label's total error and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    numbers = ",".join(map(str, np.stack(codebooks).ravel()))
    coded = materialize(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
