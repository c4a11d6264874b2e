"""The scheduled daily chain for one run date.

Collect and clean the day's stored pages, run the flip analysis, stage the
day's alerts and build the digest outbox. Each stage reads what the previous
stage stored for the same run date, and every output is overwritten per run
date, so running a day again leaves identical content.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import config
from tasador.operators import commands, extract
from tasador.plans import collect, digest_run, flip


def latest_run_date(crawl_pages: DataFrame) -> str | None:
    """The most recent run date with a listing page to extract, as ISO text.

    Crawls whose pages all failed, or whose embedded pages lack the results
    marker, hold no listing and are passed over. Days are tried from the latest
    on, so only the pages of the last few are read.
    """
    dates = extract.crawl_dates(crawl_pages)
    has_listings = F.col("html").isNotNull() & (
        (F.col("page_kind") == "results") | ((F.col("page_kind") == "embedded") & F.contains("html", F.lit(config.EMBEDDED_MARKER)))
    )
    for day in sorted((r.run_date for r in dates.select("run_date").distinct().collect()), reverse=True):
        crawls = dates.where(F.col("run_date") == F.lit(day))
        pages = crawl_pages.where((F.col("fetched_at") >= F.lit(day)) & has_listings)
        if not pages.join(crawls, "crawl_id", "left_semi").isEmpty():
            return day.isoformat()
    return None


def scheduled_daily_run(
    spark: SparkSession,
    crawl_pages: DataFrame,
    search_urls: DataFrame,
    sent_links: DataFrame,
    chat_updates: DataFrame,
    root: str,
    run_date: str | None = None,
    fixed_recipient: str | None = None,
) -> DataFrame:
    """Run the daily chain for ``run_date`` (default: the latest crawl date).

    Returns the day's candidates: run_date, link, rank, score, discount,
    price and comp_count.
    """
    day = run_date or latest_run_date(crawl_pages)
    crawls = extract.crawl_dates(crawl_pages).where(F.col("run_date") == F.lit(day).cast("date")).select("crawl_id")
    pages = crawl_pages.join(crawls, "crawl_id", "left_semi")
    clean = collect.collect_clean_listings(spark, pages, search_urls, root)
    candidates = flip.flip_analysis_run(spark, clean, root)
    flip.pending_alerts(spark, candidates, sent_links, clean, root)
    subscribers = commands.subscriber_state(commands.decode_commands(chat_updates))
    digest_run.daily_digest_run(spark, clean, sent_links, subscribers, root, fixed_recipient)
    return candidates.select("run_date", "link", "rank", "score", "discount", "price", "comp_count")
