import os

from pyspark.sql import functions as F

from pyspark.sql import Window

from tasador import schemas
from tasador.operators import clean
from tasador.plans import collect
from tasador.sources.tables import read_table
from tasador.streaming import jobs as streams


def _stage(df, folder, parts):
    """Write ``df`` as ``parts`` successive files, in ingest order."""
    ordered = df.withColumn("_b", F.ntile(parts).over(Window.orderBy("ingest_seq")))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_clean_equals_batch_across_restart(spark, data_root, scratch_dir):
    raw = read_table(spark, os.path.join(data_root, "odd"), "raw_listings")
    source = os.path.join(scratch_dir, "source")
    first, rest = raw.where(F.col("ingest_seq") % 2 == 0), raw.where(F.col("ingest_seq") % 2 == 1)
    _stage(first, source, 2)
    ckpt, table = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "table")
    streams.stream_clean_listings(spark, source, ckpt, table, max_files=1)
    _stage(rest, source, 2)  # more files arrive; the job restarts from its checkpoint
    out = streams.stream_clean_listings(spark, source, ckpt, table, max_files=1)
    batch = clean.clean_listings(raw)
    keys = ["run_date", "link", "ingest_seq", "price", "area_m2", "price_m2"]
    assert _rows(out, keys) == _rows(batch, keys)


def test_stream_new_listings_emits_each_link_once(spark, data_root, scratch_dir):
    raw = read_table(spark, os.path.join(data_root, "odd"), "raw_listings")
    source = os.path.join(scratch_dir, "source")
    _stage(raw, source, 3)
    out = streams.stream_new_listings(spark, source, os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "t"))
    assert out.count() == out.select("link").distinct().count() == raw.select("link").distinct().count()
    expected = clean.dedup_first(clean.typed_listing(raw), ("link",), "ingest_seq")
    assert _rows(out, ["link", "ingest_seq"]) == _rows(expected, ["link", "ingest_seq"])


def test_new_listings_across_a_restart(spark, scratch_dir):
    source, ckpt, table = (os.path.join(scratch_dir, name) for name in ("source", "ckpt", "table"))
    load = lambda rows: spark.createDataFrame(rows, "link string, ingest_seq long").select(*(
        F.col(f.name) if f.name in ("link", "ingest_seq") else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_LISTINGS.fields)
    ).coalesce(1).write.mode("append").parquet(source)
    run = lambda: _rows(streams.stream_new_listings(spark, source, ckpt, table), ["link", "ingest_seq"])
    load([("a", 2), ("a", 1), ("b", 3)])
    assert run() == [("a", 1), ("b", 3)]
    load([("a", 4), ("c", 6), ("c", 5), ("b", 3)])
    load([("c", 7), ("d", 8), (" d", 9)])
    assert run() == run() == [(" d", 9), ("a", 1), ("b", 3), ("c", 5), ("d", 8)]


def test_listing_table_merge_is_idempotent(spark, data_root, scratch_dir):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_listings")
    clean_rows = clean.clean_listings(raw)
    table = os.path.join(scratch_dir, "listings")
    days = sorted(r[0] for r in clean_rows.select("run_date").distinct().collect())
    for day in days[:3] + days[:3] + days[3:]:
        out = collect.merge_day(spark, table, clean_rows.where(F.col("run_date") == day))
    expected = collect.merged_listings(clean_rows)
    cols = ["link", "first_run_date", "ingest_seq"]
    assert _rows(out, cols) == _rows(expected, cols)
