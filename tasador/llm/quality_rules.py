"""Quality rules on text statistics and on lines that recur across a site.

A line that many documents of one host hold is template, not content. It counts
as removed in all of them but the first, and a document that loses most of its
words that way is rejected.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.words import SPACED, mixed, ngrams, running_sums, spans_hashed, text_chunks, words_of
from tasador.sources.tables import materialize, read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
#: A line in more documents of a host than this is template; a text needs this share of its words beside it.
MAX_HOST_DOCS, MIN_LEFT_PERCENT = 20, 30

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CASED = np.random.default_rng(433).integers(1, 2**63, 256, dtype=np.uint64)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Per text its counts, in the order of ``_COUNTS``; then text, key and number of words of every line with words."""
    words, n_texts = words_of(data, offsets, SPACED), len(offsets) - 1
    n_words, texts = np.diff(words.first), np.arange(n_texts)
    in_texts = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    first, last = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends)
    full = first < last
    starts, ends, first, last = starts[full], ends[full], first[full], last[full]
    text = np.searchsorted(offsets, starts, "right") - 1
    of_text = lambda hashes, text: mixed(hashes ^ mixed(text.astype(np.uint64)))
    _, earliest = np.unique(of_text(spans_hashed(running_sums(data, _CASED), starts, ends), text), return_index=True)
    n_dup_lines = np.bincount(text, minlength=n_texts) - np.bincount(text[earliest], minlength=n_texts)
    keys = spans_hashed(running_sums(data), words.start[first], words.end[last - 1])

    word_text = np.repeat(texts, n_words)
    at = np.flatnonzero(word_text[:max(0, len(word_text) - REPEAT_WORDS + 1)] == word_text[REPEAT_WORDS - 1:])
    _, group, times = np.unique(of_text(ngrams(words.hash, REPEAT_WORDS)[at], word_text[at]), return_inverse=True, return_counts=True)
    again = at[times[group] > 1]
    steps = np.bincount(again, minlength=len(word_text) + 1) - np.bincount(again + REPEAT_WORDS, minlength=len(word_text) + 1)
    n_repeat_words = np.bincount(word_text, np.cumsum(steps)[:len(word_text)] > 0, n_texts).astype(np.int64)

    word_chars = in_texts(SPACED[data] & ((data & 0xC0) != 0x80))
    return [n_words, word_chars, in_texts(_SYMBOLS[data]), n_dup_lines, n_repeat_words], text, keys, last - first


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, ends, lines = [np.zeros((len(_COUNTS), 0), np.int64)], [np.zeros(1, np.int64)], [np.zeros((2, 0), np.int64)]
        for _, data, offsets in text_chunks(batch.column("text")):
            own, text, keys, sizes = _measure(data, offsets)
            counts.append(np.stack(own).astype(np.int64))
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(text, minlength=len(offsets) - 1)))
            lines.append(np.stack([keys.view(np.int64), sizes]))
        key, size = np.concatenate(lines, axis=1)
        found = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)),
                                         pa.StructArray.from_arrays([pa.array(key), pa.array(size)], ["key", "words"]))
        columns = ["doc_id", "row_id", "host"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), *map(pa.array, np.concatenate(counts, axis=1)), found],
            [*columns, *_COUNTS, "lines"])


def apply_rules(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each row of ``docs(doc_id, text, source)``; ``source`` is the host.

    Words are runs without white space. Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (equal to an earlier line),
    ``n_repeat_words`` (inside eight-word runs found twice or more), ``n_left``
    (words outside template lines), ``base_failed`` and ``kept``.

    NULL and empty texts have no words and fail. Rows without a host share one;
    rows with equal ids count as one document, rows without id as another.
    Repeated rows are judged alike. Other columns are ignored; an empty table
    gives no rows.
    """
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    rows = materialize(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_id"),
                    F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"), F.col("text").cast("string"))
        .mapInArrow(_measure_batches, f"doc_id long, row_id long, host string, {counts}, lines array<struct<key long, words long>>"),
        "measured")
    lines = (rows.dropDuplicates(["row_id"]).select(
        "row_id", "host", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.explode("lines").alias("line"))
        .groupBy("row_id", "host", "id", "line.key").agg(F.sum("line.words").alias("words")))
    template = (lines.select("host", "key", "id").distinct().groupBy("host", "key")
                .agg(F.count("*").alias("n_docs"), F.min("id").alias("first_id"))
                .filter(F.col("n_docs") > MAX_HOST_DOCS).drop("n_docs"))
    lost = (lines.join(template, ["host", "key"]).filter("id <> first_id").groupBy("row_id").agg(F.sum("words").alias("lost")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows.drop("lines").join(lost, "row_id", "left")
            .withColumn("n_left", F.col("n_words") - F.coalesce("lost", F.lit(0)))
            .select("doc_id", *_COUNTS, "n_left", base_failed.alias("base_failed"),
                    (~base_failed & (100 * F.col("n_left") >= MIN_LEFT_PERCENT * F.col("n_words"))).alias("kept")))


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdicts on the stored ``documents``."""
    return apply_rules(read_table(spark, data_dir, "documents"))
