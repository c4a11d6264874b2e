"""A run replaces all its days, also those that now have no rows."""
import datetime as dt
import json
import os
import random

from fixtures import six_listing_market
from pyspark.sql import functions as F
from tasador.operators import extract, history
from tasador.plans import collect, jobs
from tasador.sources.tables import materialize


def test_csv_sink_returns_only_its_own_days(spark, data_root):
    jobs.sink_listings_csv(spark, f"{data_root}/odd").count()
    found = jobs.sink_listings_csv(spark, f"{data_root}/sf0.001")
    assert found.count() == jobs.clean_listings(spark, f"{data_root}/sf0.001").count()


def test_days_collected_apart_number_rows_alike(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/crawl_pages.parquet")
    searches = spark.read.parquet(f"{data_root}/sf0.001/search_urls.parquet")
    together = {(r.crawl_id, r.link): r.ingest_order for r in collect.raw_rows(pages, searches).collect()}
    crawls = extract.crawl_dates(pages)
    days = sorted(r[0] for r in crawls.select("run_date").distinct().collect())[-2:]
    for day in days:
        own = pages.join(crawls.where(F.col("run_date") == day), "crawl_id", "left_semi")
        apart = {(r.crawl_id, r.link): r.ingest_order for r in collect.raw_rows(own, searches).collect()}
        assert apart == {key: together[key] for key in apart}


def test_uncommitted_history_is_not_cut(spark):
    links = lambda *names: spark.createDataFrame([(n,) for n in names], "link string")
    no = spark.createDataFrame([(False,)], "committed boolean")
    assert sorted(r.link for r in history.merge_sorted(links("a", "b", "c", "c"), links("d"), no, cap=2).collect()) == ["a", "b", "c"]


def test_an_aborted_merge_does_not_block_the_next(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/table/version=00000001")
    assert collect.merge_day(spark, f"{scratch_dir}/table", six_listing_market(spark)).count() == 6


def test_a_table_split_by_day_has_one_file_for_each_small_day(spark):
    rows = spark.range(0, 400, numPartitions=8).selectExpr("id", "date_add(date'2026-05-01', cast(id % 5 as int)) AS run_date")
    stored = materialize(rows, "days", "run_date")
    assert stored.count() == 400
    assert len(stored.inputFiles()) == 5
