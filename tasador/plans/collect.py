"""Collect and clean: stored portal pages to clean listings, and the
cross-day listing table.

``collect_clean_listings`` extracts both portals from the stored pages,
stacks them in ingest order, stores the raw rows per run date and replaces
the clean listing table of each run date. ``merge_day`` upserts one day of
clean listings into the listing table keyed by link.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import schemas
from tasador.operators import clean, extract
from tasador.sources import files


def portal_pages(crawl_pages: DataFrame, search_urls: DataFrame) -> DataFrame:
    """Stored pages whose kind fits their crawl's portal (A: results and
    detail pages; B: embedded pages)."""
    portals = search_urls.select("search_id", "portal")
    pages = crawl_pages.join(portals, "search_id")
    fits = ((F.col("portal") == "portal_a") & F.col("page_kind").isin("results", "detail")) | (
        (F.col("portal") == "portal_b") & (F.col("page_kind") == "embedded")
    )
    return pages.where(fits).drop("portal")


def raw_rows(crawl_pages: DataFrame, search_urls: DataFrame) -> DataFrame:
    """Raw listing rows of both portals with their ingest order."""
    return extract.union_sources(portal_pages(crawl_pages, search_urls), search_urls)


def clean_from_raw(raw: DataFrame) -> DataFrame:
    """Clean listings of extracted raw rows, first in ingest order per (run_date, link)."""
    return clean.clean_listings(raw.withColumnRenamed("ingest_order", "ingest_seq"))


def collect_clean_listings(
    spark: SparkSession,
    crawl_pages: DataFrame,
    search_urls: DataFrame,
    root: str,
) -> DataFrame:
    """Stored pages to clean listings; writes raw rows and clean tables per run date."""
    raw = raw_rows(crawl_pages, search_urls)
    days = extract.crawl_dates(crawl_pages).select("run_date").distinct()
    raw_path = f"{root}/raw_extracted"
    stored_raw = files.publish_days(raw, days, raw_path)
    cleaned = clean_from_raw(stored_raw)
    clean_path = f"{root}/clean_listings"
    return files.publish_days(cleaned, days, clean_path).select(*schemas.CLEAN_COLUMNS)


LISTING_TABLE_COLUMNS = ("first_run_date", *schemas.CLEAN_COLUMNS[1:])


def merged_listings(clean_rows: DataFrame) -> DataFrame:
    """One row per link: its clean row of smallest ingest_seq over all days."""
    first = clean.dedup_first(clean_rows, ("link",), "ingest_seq")
    return first.withColumnRenamed("run_date", "first_run_date").select(*LISTING_TABLE_COLUMNS)


def merge_day(spark: SparkSession, table_path: str, day: DataFrame) -> DataFrame:
    """Upsert one day's clean listings into the listing table at ``table_path``.

    A new link is inserted; a stored link is replaced only by a row with a
    smaller ingest_seq. The table is kept as numbered snapshots
    ``version=<n>``; the greatest is current, so a failed merge leaves the
    previous one intact and merging the same day again yields an identical
    table.
    """
    current, number = latest_snapshot(spark, table_path)
    incoming = day.withColumnRenamed("run_date", "first_run_date").select(*LISTING_TABLE_COLUMNS)
    rows = incoming if current is None else current.unionByName(incoming)
    merged = clean.dedup_first(rows, ("link",), "ingest_seq").select(*LISTING_TABLE_COLUMNS)
    target = f"{table_path.rstrip('/')}/version={number + 1:08d}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def latest_snapshot(spark: SparkSession, table_path: str) -> tuple[DataFrame | None, int]:
    """Rows and number of the greatest complete ``version=`` snapshot (None, 0 if none)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None, 0
    versions = sorted(
        s.getPath().getName() for s in fs.listStatus(root)
        if s.getPath().getName().startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    if not versions:
        return None, 0
    return spark.read.parquet(f"{table_path.rstrip('/')}/{versions[-1]}"), int(versions[-1].split("=", 1)[1])


def merge_clean_listings(spark: SparkSession, clean_rows: DataFrame, table_path: str) -> DataFrame:
    """Merge every run date into the listing table in one upsert.

    Keeping the smallest ingest_seq per link does not depend on the order
    or grouping of the merged days, so all days merge at once.
    """
    return merge_day(spark, table_path, clean_rows)
