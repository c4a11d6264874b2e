"""Find benchmark passages in documents by winnowing.

A passage counts when a whole window of ``WINDOW_WORDS`` item words occurs. Of
each such window, in items and documents alike, the smallest hash of its word
k-grams is the fingerprint. Equal windows have equal fingerprints, so every
shared span of that length is found. A fixed-size filter of the items'
fingerprints goes to all tasks; only windows that pass it are extended to their
full length and joined with the items' windows. Items shorter than a window are
one window of their own length.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.words import ALPHANUMERIC, ngrams, text_chunks, words_of
from tasador.sources.tables import materialize, read_table

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: A document is contaminated when item passages cover one word in so many.
MAX_CLEAN_RATIO = 20
#: Size of the fingerprint filter. More items make it pass more windows, never fewer.
FILTER_BITS = 23


def _fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Per window of ``length`` words: the smallest k-gram hash in it."""
    grams = ngrams(hashes, min(GRAM_WORDS, length))
    count = max(0, len(hashes) - length + 1)
    low = grams[:count].copy()
    for i in range(1, length - min(GRAM_WORDS, length) + 1):
        np.minimum(low, grams[i:i + count], out=low)
    return low


def _places(fingerprints: np.ndarray, length: int) -> np.ndarray:
    """The filter's bit of each fingerprint; windows of other lengths use other bits."""
    return ((fingerprints ^ np.uint64(length * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(
        64 - FILTER_BITS)


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text."""
    for _, data, offsets in text_chunks(column):
        words = words_of(data, offsets, ALPHANUMERIC)
        for first, end in zip(words.first[:-1], words.first[1:], strict=True):
            yield words.hash[first:end]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, hashes in zip(batch.column("item_id"), _texts(batch.column("text")), strict=True):
            length = min(WINDOW_WORDS, len(hashes))
            if length:
                windows, bits = ngrams(hashes, length), _places(_fingerprints(hashes, length), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * len(windows), pa.int64()), pa.array([length] * len(windows), pa.int32()),
                     pa.array(windows.view(np.int64)), pa.array(bits.astype(np.int64))],
                    ["item_id", "length", "window", "bit"])


def _row_id(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id.cast("long"), text.cast("string"))


def _matcher(fingerprint_filter, lengths: list[int]) -> Callable:
    """Lists per document the windows whose fingerprint passes the filter."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(fingerprint_filter.value, np.uint8)).view(bool)
        for batch in batches:
            counts, ends, parts = [], [0], [np.zeros((3, 0), np.int64)]
            for hashes in _texts(batch.column("text")):
                ends.append(ends[-1])
                counts.append(len(hashes))
                for length in lengths:
                    start = np.flatnonzero(known[_places(_fingerprints(hashes, length), length)])
                    if len(start):
                        windows = ngrams(hashes, length)[start].view(np.int64)
                        parts.append(np.stack([np.full(len(start), length), windows, start]))
                        ends[-1] += len(start)
            length, window, start = np.concatenate(parts, axis=1)
            hits = pa.StructArray.from_arrays(
                [pa.array(length.astype(np.int32)), pa.array(window), pa.array(start.astype(np.int32))], ["length", "window", "start"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hits)], ["row_id", "doc_id", "n_words", "hits"])
    return match


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each row of ``docs(doc_id, text)`` repeats passages of ``items(item_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an item's window),
    ``item_ids`` (the items found, sorted as strings) and ``contaminated``:
    one word in ``MAX_CLEAN_RATIO`` or more is hit. Words are runs of ASCII
    letters and digits and non-ASCII characters, without regard to ASCII case.
    NULL, empty and wordless texts have no words, hit nothing and are clean;
    such items are ignored. Rows with equal ids are judged one by one. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    windows = materialize(
        items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_item_windows, "item_id long, length int, window long, bit long").distinct(), "windows")
    known = np.zeros(1 << FILTER_BITS, np.uint8)
    for row in windows.select("bit").distinct().toLocalIterator():
        known[row.bit] = 1
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    fingerprint_filter = spark.sparkContext.broadcast(np.packbits(known).tobytes())

    texts = docs.select(_row_id(F.col("doc_id"), F.col("text")).alias("row_id"), F.col("doc_id").cast("long"),
                        F.col("text").cast("string"))
    matched = texts.mapInArrow(
        _matcher(fingerprint_filter, lengths),
        "row_id long, doc_id long, n_words long, hits array<struct<length int, window long, start int>>")
    hits = matched.select(
        "row_id", "doc_id", "n_words", F.greatest(F.size("hits"), F.lit(1)).alias("parts"), F.explode_outer("hits").alias("hit")
    ).select(
        "row_id", "doc_id", "n_words", "parts", "hit.start", F.coalesce("hit.length", F.lit(0)).alias("length"),
        # Documents without hits get a key of their own, which spreads them over all tasks.
        F.coalesce("hit.window", "row_id").alias("window"))
    of_window = windows.groupBy("length", "window").agg(F.collect_set("item_id").alias("items"))
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["words"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("words")),
        lambda done: done["words"].cast("long"))
    found = F.array_sort(F.transform(F.array_distinct(F.flatten("items")), lambda i: i.cast("string")))
    return (hits.join(of_window, ["length", "window"], "left").groupBy("row_id", "doc_id", "n_words", "parts")
            .agg(F.sort_array(F.collect_set(span)).alias("spans"), F.collect_set("items").alias("items"),
                 # Each repeat of a row brings all its parts once more.
                 (F.count("*") / F.col("parts")).cast("int").alias("repeats"))
            .select("row_id", "doc_id", "n_words", covered.alias("n_hit"), found.alias("item_ids"),
                    F.explode(F.sequence(F.lit(1), "repeats")).alias("repeat")).drop("repeat")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (MAX_CLEAN_RATIO * F.col("n_hit") >= F.col("n_words"))))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of the stored ``documents`` by the stored ``benchmark``."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that the stored ``benchmark`` contaminates."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark")).filter("contaminated")
    return docs.join(found, _row_id(docs["doc_id"], docs["text"]) == found["row_id"], "left_anti")
