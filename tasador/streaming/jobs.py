"""Streaming jobs over files that arrive in a folder.

Every job takes the folder the files land in, a checkpoint folder (stream
progress) and a table folder (results), runs until the files present are
processed (``availableNow``) and returns the resulting table. Restarting
with the same checkpoint resumes where the stream stopped.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tasador import schemas
from tasador.operators import clean, commands
from tasador.streaming.changelog import BATCH_COLUMN, ChangeLog

NEW_LISTING_COLUMNS = ("link", "run_date", "ingest_seq", "source", "title", "price", "area_m2", "price_m2")
NEW_LISTINGS = StructType([schemas.CLEAN_LISTINGS[c] for c in NEW_LISTING_COLUMNS])
CHAT_STATE = StructType([
    StructField("chat_id", LongType()), StructField("update_id", LongType()), StructField("command", StringType())
])
REPLIES = StructType([
    StructField("update_id", LongType()), StructField("chat_id", LongType()),
    StructField("reply_kind", StringType()), StructField("text", StringType()),
])


def _run(stream_df: DataFrame, handler, checkpoint: str, mode: str = "append"):
    writer = stream_df.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def clean_table(spark: SparkSession, table: str) -> DataFrame:
    """Current clean table: per (run_date, link) the logged row of smallest ingest_seq."""
    log = ChangeLog(spark, table, schemas.CLEAN_LISTINGS).read()
    return clean.dedup_first(log.drop(BATCH_COLUMN), ("run_date", "link"), "ingest_seq").select(*schemas.CLEAN_COLUMNS)


def stream_clean_listings(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = 1
) -> DataFrame:
    """Clean raw exports as they arrive; the table equals a batch run over them.

    Each micro-batch is cleaned on its own (typed, first row per run_date and
    link) and upserted by key into the clean table: a stored row is replaced
    only by a row with a smaller ingest_seq, which the key-wise minimum over
    the change log resolves. Late rows, repeats and any split into
    micro-batches give the same table.
    """
    log = ChangeLog(spark, table, schemas.CLEAN_LISTINGS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(clean.clean_listings(batch), batch_id)

    _run(_file_stream(spark, source, schemas.RAW_LISTINGS, max_files), upsert, checkpoint)
    return clean_table(spark, table)


def emitted_links(spark: SparkSession, table: str) -> DataFrame:
    """Every link the stream emitted, with the values it was emitted with."""
    return ChangeLog(spark, table, NEW_LISTINGS).read().drop(BATCH_COLUMN)


def stream_new_listings(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = 1
) -> DataFrame:
    """Emit each listing link once, when it first arrives, committing it to history.

    The history is the stream's own state, kept by link in the checkpoint: the
    first-loaded row, and when the link first arrived. A micro-batch emits the
    links that arrived with it, so it looks up its own links only, however many
    came before. A retried batch starts from the state before it and rewrites
    its own folder, so no link is emitted twice.
    """
    log = ChangeLog(spark, table, NEW_LISTINGS)
    # Within a micro-batch the current time stands still, also when the batch is retried.
    now = F.current_timestamp()
    typed = clean.typed_listing(_file_stream(spark, source, schemas.RAW_LISTINGS, max_files)).withColumn("now", now)
    links = typed.groupBy("link").agg(
        F.min(F.struct("ingest_seq", *(c for c in NEW_LISTING_COLUMNS if c not in ("link", "ingest_seq")))).alias("first"), F.min("now").alias("arrived"))
    new = links.where(F.col("arrived") == now).select("link", "first.*").select(*NEW_LISTING_COLUMNS)
    _run(new, log.write, checkpoint, "update")
    return emitted_links(spark, table)


def subscriber_table(spark: SparkSession, table: str) -> DataFrame:
    """Current subscribers from the logged per-chat latest commands."""
    log = ChangeLog(spark, f"{table}/state", CHAT_STATE).read()
    return commands.subscriber_state(log.drop(BATCH_COLUMN))


def reply_table(spark: SparkSession, table: str) -> DataFrame:
    """Every reply the bot stream produced, one per decoded update id."""
    return ChangeLog(spark, f"{table}/replies", REPLIES).read().drop(BATCH_COLUMN)


def subscription_bot_stream(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files: int | None = 1
) -> DataFrame:
    """Answer bot commands and keep the subscriber table from an update stream.

    The stream's state holds the update ids that have arrived, so redelivered
    and replayed updates go no further. Per micro-batch, one reply per decoded
    update and each chat's latest start or stop are logged. The subscriber table
    is the chats whose latest logged command by update id is start, so arrival
    order and restarts do not change it.
    """
    state_log = ChangeLog(spark, f"{table}/state", CHAT_STATE)
    reply_log = ChangeLog(spark, f"{table}/replies", REPLIES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = commands.decode_commands(batch)
        reply_log.write(commands.command_replies(decoded), batch_id)
        decisive = decoded.where(F.col("command").isin("start", "stop"))
        latest = decisive.groupBy("chat_id").agg(F.max(F.struct("update_id", "command")).alias("_l"))
        state_log.write(latest.select("chat_id", "_l.update_id", "_l.command"), batch_id)

    updates = _file_stream(spark, source, schemas.CHAT_UPDATES, max_files).dropDuplicates(["update_id"])
    _run(updates, handle, checkpoint)
    return subscriber_table(spark, table)
