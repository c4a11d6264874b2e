"""Drop lines that recur across documents, with DataFrame functions only."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.lines import key_hashes, line_key, lines_of
from tasador.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3

#: Rows without an id count as one document that comes before all others.
_NO_ID = -(2**63)


def _id() -> Column:
    return F.coalesce(F.col("row.doc_id").cast("long"), F.lit(_NO_ID))


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop the lines of ``docs(doc_id, text)`` that recur across documents.

    A line's key ignores white space at its ends and the case of ASCII
    letters. Keys of ``min_chars`` characters or more that ``min_docs``
    documents hold lose all their lines, except in the largest ``doc_id``
    that holds them; every other line stays in place. Returns per input row:
    ``row`` (the row as it came, with all its columns), ``kept_text``,
    ``n_lines`` before dropping and ``n_dropped``.

    NULL and empty texts have one empty line. Rows that share a ``doc_id``
    count as one document, rows without one as another, the smallest. An empty
    table gives no rows.
    """
    text = F.col("row.text").cast("string")
    texts = docs.select(F.struct("*").alias("row")).withColumns({"id": _id(), "text_hash": F.xxhash64(text)})
    lines = (texts.select("id", "text_hash", F.posexplode(lines_of(text)).alias("at", "line"))
             .select("id", "text_hash", "at", line_key(F.col("line")).alias("key"))
             .filter(F.length("key") >= min_chars))
    first, second = key_hashes(F.col("key"))
    lines = lines.select("id", "text_hash", "at", first.alias("key_a"), second.alias("key_b"))
    recurring = (lines.select("key_a", "key_b", "id").distinct()
                 .groupBy("key_a", "key_b").agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
                 .filter(F.col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (lines.join(recurring, ["key_a", "key_b"]).filter("id <> keeper")
               .groupBy("id", "text_hash").agg(F.collect_set("at").alias("dropped")))

    places = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.transform(F.array_except(places, "dropped"), lambda at: F.get("lines", at))
    return (texts.join(dropped, ["id", "text_hash"], "left").withColumn("lines", lines_of(text))
            .select("row", F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit("")))
                    .otherwise(F.array_join(stay, "\n")).alias("kept_text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of the stored ``documents``, with a digest of the text that stays."""
    kept = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the text that line deduplication leaves, and its length."""
    kept = deduplicate_lines(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
