"""Remove byte strings of a given length that occur more than once in a corpus.

Every window of ``SPAN_BYTES`` has an anchor: its smallest gram hash, the
leftmost of equals. Equal windows have equal anchors, so windows need comparing
only where anchors meet. Runs of windows with one anchor are handled together:

- an anchor's gram that occurs once in the corpus clears all windows of its run;
- one that always has the same surroundings marks all of them as repeated;
- only where surroundings differ, as at the ends of shared passages and around
  edits, are these brought together. A run-compressed Burrows-Wheeler transform
  of them, sampled at the ends of its runs, gives each byte's longest match.
"""
from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.words import BASE, INVERSE, mixed, powers
from tasador.sources.tables import materialize, read_table

SPAN_BYTES = 200
GRAM_BYTES = 32
#: Surroundings compared at a time hold so many bytes, unless one anchor has more.
COMPARED_BYTES = 1 << 20

_BYTES = np.random.default_rng(98).integers(1, 2**63, 257, dtype=np.uint64)
#: Bits of a gram's rank that hold its place, so that the leftmost of equal grams is the smallest.
_PLACE_BITS = np.uint64(28)
_ANCHOR = {"gram": pa.int64(), "surroundings": pa.int64(), "first": pa.int32(), "last": pa.int32()}


def _hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the spans data[start:end]."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(BASE, max(1, len(data)))[:len(data)], out=sums[1:])
    inverse = powers(INVERSE, len(data) + 1)
    return lambda start, end: mixed((sums[end] - sums[start]) * inverse[start])


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per anchor of a text: hashes of its gram and of all that its windows cover, and their first and last start."""
    count, reach, width = len(data) - SPAN_BYTES + 1, SPAN_BYTES - GRAM_BYTES + 1, 1
    if count < 1:
        return tuple(np.zeros(0, t.to_pandas_dtype()) for t in _ANCHOR.values())
    span, places = _hasher(data), np.arange(len(data) - GRAM_BYTES + 1)
    grams = span(places, places + GRAM_BYTES)
    low = (grams >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:count], low[reach - width:reach - width + count])
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    last = np.append(first[1:], count) - 1
    anchor = (low[first] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    # Surroundings are the same only with the anchor at the same place in them.
    around = mixed(span(first, last + SPAN_BYTES) ^ mixed((anchor - first).astype(np.uint64)))
    return grams[anchor].view(np.int64), around.view(np.int64), first.astype(np.int32), last.astype(np.int32)


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found, size = [], [], 0
        for row, text in zip(batch.column("row_id").to_pylist(), batch.column("text"), strict=True):
            found.append(anchors(np.frombuffer(text.as_buffer() or b"", np.uint8)))
            rows.append(np.full(len(found[-1][0]), row, np.int64))
            size += len(rows[-1])
            if size > 100_000:
                yield _as_batch(rows, found)
                rows, found, size = [], [], 0
        if size:
            yield _as_batch(rows, found)


def _as_batch(rows: list[np.ndarray], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in (rows, *zip(*found, strict=True))]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row_id", *_ANCHOR])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = [text.as_buffer().to_pybytes()[first:last + SPAN_BYTES] for text, first, last in zip(
            batch.column("text"), batch.column("first").to_pylist(), batch.column("last").to_pylist(), strict=True)]
        columns = ["gram", "surroundings", "times"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(pieces, pa.binary())], [*columns, "piece"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated windows among pieces sorted by gram; whole grams are taken together."""
    waiting: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("gram", "surroundings", "times", "piece")), strict=True):
            if size > COMPARED_BYTES and row[0] != waiting[-1][0]:
                yield _repeated_windows(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[3])
    if waiting:
        yield _repeated_windows(waiting)


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (below 512), sorted: ranks of twice the length follow from pairs of ranks."""
    count, width = len(symbols), 7
    padded, key = np.append(symbols, np.zeros(width, np.int64)), np.zeros(count, np.int64)
    for place in range(width):
        key = key << 9 | padded[place:place + count]
    order = np.argsort(key)
    key, bits = key[order], count.bit_length()
    while True:
        ranks = np.cumsum(np.append(True, key[1:] != key[:-1]))
        if ranks[-1] == count:
            return order
        rank = np.zeros(count + width, np.int64)
        rank[order] = ranks
        key = rank[:count] << bits | rank[width:]
        if 3 * bits < 64:
            # Sorting numbers that carry their place is several times faster than sorting places.
            key = np.sort(key << bits | np.arange(count))
            order, key = key & (1 << bits) - 1, key >> bits
        else:
            order = np.argsort(key)
            key = key[order]
        width *= 2


def match_ends(pieces: list[bytes], least: int = SPAN_BYTES) -> np.ndarray:
    """For each byte of the pieces, each followed by a separator, where the longest string that starts there and also elsewhere ends.

    Strings of under ``least`` bytes may be left out.

    The index is the Burrows-Wheeler transform's runs. Inside a run, the
    neighbour of a suffix in sorted order is the one of the suffix before it in
    the text, moved by a byte, so the match ends where it did. Matches are
    measured at the ends of runs, and where pieces start, and streamed from there.
    """
    lengths = np.array([len(p) + 1 for p in pieces])
    piece_starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    symbols = data.astype(np.int64) + 1
    symbols[piece_starts + lengths - 1] = 0
    order = _suffix_order(symbols)
    before = symbols[order - 1]
    cut = before[1:] != before[:-1]
    sampled = np.zeros(len(order), bool)
    sampled[piece_starts] = True
    sampled = sampled[order]
    span, ends = _hasher(symbols), np.zeros(len(order), np.int64)
    for sample, side in ((np.append(True, cut), -1), (np.append(cut, True), 1)):
        at = np.flatnonzero(sample | sampled)
        # The first and the last suffix have a neighbour on one side only.
        at = at[(at + side >= 0) & (at + side < len(order))]
        here, there = order[at], order[at + side]
        long = np.flatnonzero(np.maximum(here, there) + least <= len(order))
        long = long[span(here[long], here[long] + least) == span(there[long], there[long] + least)]
        same, step = np.zeros(len(at), np.int64), 1 << int(lengths.max()).bit_length()
        same[long] = least
        while step:
            longer = same[long] + step
            one, other = here[long], there[long]
            fits = np.flatnonzero(np.maximum(one, other) + longer <= len(order))
            fits = fits[span(one[fits], one[fits] + longer[fits]) == span(other[fits], other[fits] + longer[fits])]
            same[long[fits]] = longer[fits]
            step >>= 1
        in_text = np.argsort(here)
        here, reach = here[in_text], (here + same)[in_text]
        ends[here[0]:] = np.maximum(ends[here[0]:], np.repeat(reach, np.diff(np.append(here, len(order)))))
    return ends


def _repeated_windows(pieces: list[tuple]) -> pa.RecordBatch:
    lengths = np.array([len(p[3]) for p in pieces])
    windows = lengths - SPAN_BYTES + 1
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(np.cumsum(lengths + 1) - lengths - 1, windows) + offset
    piece = np.repeat(np.arange(len(pieces)), windows)
    again = (match_ends([p[3] for p in pieces])[starts] >= starts + SPAN_BYTES) | (np.array([p[2] for p in pieces]) > 1)[piece]
    # Runs of repeated windows within a piece.
    edge = np.append(True, piece[1:] != piece[:-1])
    begins = np.flatnonzero(again & (edge | ~np.append(False, again[:-1])))
    stops = np.flatnonzero(again & np.append(edge[1:] | ~again[1:], True))
    owner = piece[begins]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array([p[0] for p in pieces], np.int64)[owner]), pa.array(np.array([p[1] for p in pieces], np.int64)[owner]),
         pa.array(offset[begins].astype(np.int32)), pa.array(offset[stops].astype(np.int32))], ["gram", "surroundings", "begin", "stop"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, counts, kept = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data, parts, runs, end = text.as_buffer().to_pybytes() if text.is_valid else b"", [], 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans or []):
                if span[0] > end or not runs:
                    parts.append(data[end:span[0]])
                    runs += 1
                end = max(end, span[1])
            parts.append(data[end:])
            kept.append(b"".join(parts))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            counts.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, counts)), pa.array(kept, pa.binary()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(row_id, start, end)`` of bytes in windows that occur again, for ``texts(row_id, text)``; spans may overlap."""
    found = materialize(texts.select("row_id", "text").filter(F.octet_length("text") >= SPAN_BYTES).mapInArrow(
        _list_anchors, "row_id long, gram long, surroundings long, first int, last int"), "anchors")
    repeated = materialize(
        found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("surroundings") != F.max("surroundings")).alias("differ"))
        .filter("n > 1").drop("n"), "grams")
    found = materialize(found.join(repeated, "gram"), "meetings")
    alike, differing = found.filter("not differ"), found.filter("differ")

    pieces = differing.groupBy("gram", "surroundings").agg(
        F.min(F.struct("row_id", "first", "last")).alias("one"), F.count("*").alias("times")
    ).select("gram", "surroundings", "times", "one.*")
    pieces = pieces.join(texts.select("row_id", "text"), "row_id").select("gram", "surroundings", "times", "first", "last", "text").mapInArrow(
        _cut, "gram long, surroundings long, times long, piece binary")
    windows = materialize(pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _compare, "gram long, surroundings long, begin int, stop int"), "windows")
    partly = differing.join(windows, ["gram", "surroundings"]).select(
        "row_id", (F.col("first") + F.col("begin")).alias("start"), (F.col("first") + F.col("stop") + SPAN_BYTES).alias("end"))
    return alike.select("row_id", F.col("first").alias("start"), (F.col("last") + SPAN_BYTES).alias("end")).union(partly)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` without the bytes of repeated strings.

    A byte goes when any ``SPAN_BYTES`` long string that covers it also starts
    elsewhere, in the same or another text; all copies go. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept``
    (the bytes left; a cut may split a character) and ``kept_sha256``.

    NULL counts as an empty text. Repeated rows are copies of each other. Other
    columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    texts = texts.withColumn("row_id", F.xxhash64("doc_id", "text"))
    spans = materialize(repeated_spans(texts).groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")
    return texts.join(spans, "row_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the stored ``documents`` without repeated strings."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
