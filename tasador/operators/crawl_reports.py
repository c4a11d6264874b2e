"""Reports on how well the stored crawls turn into listings."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.operators import extract

REPORTED_FIELDS = ("title", "price", "bedrooms", "bathrooms", "area_m2", "stratum", "admin_fee", "parking", "age_text", "location",
                   "elevator", "exterior", "view", "floor")


def extraction_health_report(clean: DataFrame, crawl_pages: DataFrame, search_urls: DataFrame, fields=REPORTED_FIELDS) -> DataFrame:
    """How many of a day's listings have each field, beside the share on the portal's latest earlier day with listings.

    ``clean`` are the listings collected from these crawls. Each portal crawled
    on a day has one row for each of ``fields``, also where no listing came of
    it: changed markup shows as a share that falls, or as no listings at all.
    Crawls of unknown searches are left out.
    """
    crawls = crawl_pages.select("crawl_id", "search_id").distinct().join(search_urls.select("search_id", "portal"), "search_id")
    crawled = crawls.join(extract.crawl_dates(crawl_pages), "crawl_id").select("run_date", "portal").distinct()
    given = {f: F.col(f).isNotNull() & ~F.col(f).cast("string").rlike(r"(?U)^\s*$") for f in fields}
    counts = clean.groupBy("run_date", F.col("source").alias("portal")).agg(
        F.count("*").alias("listings"), *(F.count_if(filled).alias(f) for f, filled in given.items()))
    every = crawled.join(counts, ["run_date", "portal"], "left").fillna(0)
    rows = every.unpivot(["run_date", "portal", "listings"], list(fields), "field", "filled")
    share = F.try_divide("filled", "listings")
    earlier = Window.partitionBy("portal", "field").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("filled_share", share).select(
        "run_date", "portal", "field", "listings", "filled", "filled_share",
        F.last("filled_share", ignorenulls=True).over(earlier).alias("previous_share"))


def refetch_detail_pages(crawl_pages: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Links found on result pages whose detail page no crawl has ever fetched, with the failed attempts at it.

    A search may show a flat on one day only, so it isn't found again by itself.
    """
    fetches = crawl_pages.where("page_kind = 'detail'").groupBy(F.col("url").alias("link")).agg(
        F.count_if(F.col("html").isNotNull()).alias("fetched"), F.count_if(F.col("html").isNull()).alias("failed_fetches"))
    found = first_seen.select("crawl_id", "link").join(extract.crawl_dates(crawl_pages), "crawl_id").groupBy("link").agg(
        F.count_distinct("crawl_id").alias("crawls"), F.min("run_date").alias("first_found"), F.max("run_date").alias("last_found"))
    return found.join(fetches, "link", "left").where("coalesce(fetched, 0) = 0").select(
        "link", "crawls", "first_found", "last_found", F.coalesce("failed_fetches", F.lit(0)).cast("bigint").alias("failed_fetches"))
