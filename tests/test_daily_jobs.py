"""Results of the daily jobs over the stored tables equal a plain walk over the same rows."""
import datetime as dt
import json
import os

import pytest
from tasador.operators import extract
from tasador.plans import collect, daily, jobs
from tasador.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def candidates(spark, folder):
    return jobs.flip_opportunities(spark, folder).cache()


def committed_batches(spark, folder):
    sends = {tuple(r) for r in read_table(spark, folder, "delivery_log").collect()}
    return {r[0] for r in sends if r[3]}


def test_pending_alerts(spark, folder, candidates):
    first_sent = {}
    for r in read_table(spark, folder, "sent_links").where("channel = 'alert'").collect():
        first_sent[r.link] = min(r.batch_id, first_sent.get(r.link, r.batch_id))
    expected, numbers = set(), {}
    for r in sorted(candidates.collect(), key=lambda r: (r.run_date, r["rank"])):
        if r.link not in first_sent or first_sent[r.link] >= r.run_date.isoformat():
            numbers[r.run_date] = numbers.get(r.run_date, 0) + 1
            expected.add((r.run_date, r.link, numbers[r.run_date]))
    assert {tuple(r)[:3] for r in jobs.pending_alerts(spark, folder).collect()} == expected


def test_raw_rows_are_in_order(spark, folder):
    pages, searches = read_table(spark, folder, "crawl_pages"), read_table(spark, folder, "search_urls")
    rows = collect.raw_rows(pages, searches).orderBy("ingest_order").collect()
    places = {(r.crawl_id, r.link): (r.page_no, r.pos) for r in extract.first_seen_links(pages).collect()}
    order = [(r.run_date, r.source, r.crawl_id, *(places[r.crawl_id, r.link] if r.source == "portal_a" else ())) for r in rows]
    assert order == sorted(order) and len({r.ingest_order for r in rows}) == len(rows)
