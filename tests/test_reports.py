"""Reports on crawls and deliveries, on rows made for the tests."""
import datetime as dt
import os

from fixtures import listing

from tasador import schemas
from tasador.operators import crawl_reports
from tasador.plans import jobs


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def table(spark, schema, rows):
    """Rows given by name; other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_extraction_health(spark):
    searches = table(spark, schemas.SEARCH_URLS, [{"search_id": 1, "portal": "portal_a"}, {"search_id": 2, "portal": "portal_b"}])
    crawls = [(10, 1, 1), (11, 2, 1), (12, 1, 3), (13, 1, 5), (14, 9, 5), (15, 1, 7)]
    pages = table(spark, schemas.CRAWL_PAGES, [
        {"page_id": 2 * c + late, "crawl_id": c, "search_id": s, "fetched_at": at(d + late, 23), "url": "u"} for c, s, d in crawls for late in (0, 1)])
    day = lambda d: dt.date(2026, 3, d)
    clean = spark.createDataFrame([
        listing("a", 10**8, 50, day=day(1), floor=0, parking=None, location="  "), listing("b", 10**8, 50, day=day(1), floor=3, parking=1, location="x"),
        listing("c", 10**8, 50, day=day(5), floor=None, parking=2), listing("d", 10**8, 50, day=day(5), source="portal_b")], schemas.CLEAN_LISTINGS)
    found = {(r.run_date.day, r.portal, r.field): tuple(r)[3:]
             for r in crawl_reports.extraction_health_report(clean, pages, searches).collect()}
    assert len(found) == 5 * 14
    assert found[1, "portal_a", "floor"] == (2, 2, 1.0, None)
    assert found[1, "portal_a", "parking"] == found[1, "portal_a", "location"] == (2, 1, 0.5, None)
    assert found[3, "portal_a", "parking"] == (0, 0, None, 0.5)
    assert found[5, "portal_a", "parking"] == (1, 1, 1.0, 0.5)
    assert found[7, "portal_a", "floor"] == (0, 0, None, 0.0)
    assert found[1, "portal_b", "title"] == (0, 0, None, None)


def test_every_crawled_day_is_reported(spark, data_root):
    rows = jobs.extraction_health_report(spark, os.path.join(data_root, "sf0.001")).collect()
    days = {}
    for r in rows:
        days.setdefault((r.run_date, r.portal), []).append(r)
    assert all(len(day) == 14 and len({r.listings for r in day}) == 1 and all(r.filled <= r.listings for r in day) for day in days.values())


def test_detail_pages_never_fetched(spark):
    details = [(1, "a", None), (2, "a", ""), (1, "b", None), (2, "b", None), (2, "B", "<p>")]
    rows = [{"crawl_id": c, "page_kind": "detail", "url": url, "html": html, "fetched_at": at(c)} for c, url, html in details]
    rows += [{"crawl_id": c, "page_kind": "results", "url": "c", "html": "x", "fetched_at": at(c, 5)} for c in (1, 2, 3)]
    pages = table(spark, schemas.CRAWL_PAGES, [{"page_id": i, "search_id": 1} | r for i, r in enumerate(rows)])
    seen = spark.createDataFrame([(1, "a"), (1, "b"), (3, "b"), (2, "c")], "crawl_id long, link string")
    found = crawl_reports.refetch_detail_pages(pages, seen).orderBy("link").collect()
    assert [tuple(r) for r in found] == [("b", 2, dt.date(2026, 3, 1), dt.date(2026, 3, 3), 2), ("c", 1, dt.date(2026, 3, 2), dt.date(2026, 3, 2), 0)]
