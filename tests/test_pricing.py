"""Price estimates beat the plain guess on new listings and don't look at the day's own prices."""
import datetime as dt
import os
import statistics

import pytest
from fixtures import DAY, listing
from pyspark.sql import functions as F

from tasador import schemas
from tasador.operators.pricing import price_model_estimates
from tasador.plans import jobs


def in_bounds(r):
    return r.price is not None and r.price > 0 and 25 <= r.area_m2 <= 250 and 2e6 <= r.price / r.area_m2 <= 30e6


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def stored(request, spark, data_root):
    return jobs.clean_listings_of(spark, os.path.join(data_root, request.param))


def test_new_listings_are_estimated_better_than_by_the_median(stored):
    days = sorted(r.run_date for r in stored.select("run_date").distinct().collect())
    first_seen = {r.link: r.day for r in stored.groupBy("link").agg(F.min("run_date").alias("day")).collect()}
    for day in (days[-1], days[len(days) // 2]):
        found = price_model_estimates(stored, day).collect()
        assert len(found) == stored.where((F.col("run_date") == F.lit(day)) & F.col("area_m2").between(25, 250)).count()
        assert all(0 < r.estimated_price < float("inf") for r in found)
        learnt = stored.where(F.col("run_date") < F.lit(day)).select("price", "area_m2", "price_m2").where("area_m2 IS NOT NULL").collect()
        median = statistics.median(r.price_m2 for r in learnt if in_bounds(r))
        new = [r for r in found if in_bounds(r) and first_seen[r.link] == day]
        error = lambda guess: statistics.median(abs(guess(r) / r.price - 1) for r in new)
        assert error(lambda r: r.estimated_price) <= 0.85 * error(lambda r: r.area_m2 * median)


def test_prices_of_the_scored_day_change_nothing(spark):
    later = DAY + dt.timedelta(days=9)
    rows = [listing(f"a{i}", (4_000_000 + 300_000 * (i % 5)) * (40 + i), 40 + i, location=f"Barrio {i % 3}, Suba", seq=i, bedrooms=i % 4) for i in range(40)]
    scored = [listing(f"b{i}", 10**8 * (i + 1), 50 + 60 * i, location="Barrio 1, Suba" if i else "", seq=99, day=later) for i in range(5)]
    table = lambda rows: spark.createDataFrame(rows, schemas.CLEAN_LISTINGS)
    found = {r.link: r for r in price_model_estimates(table(rows + scored)).collect()}
    assert set(found) == {"b0", "b1", "b2", "b3"}
    hidden = table(rows + scored).withColumns({
        c: F.when(F.col("run_date") < F.lit(later), F.col(c)).cast(schemas.CLEAN_LISTINGS[c].dataType) for c in ("price", "price_m2")})
    unpriced = price_model_estimates(hidden).collect()
    assert {r.link: r.estimated_price for r in unpriced} == {k: r.estimated_price for k, r in found.items()}
    assert all(r.price is None for r in unpriced)
    assert [r.estimated_price for r in price_model_estimates(table(scored)).collect()] == [None] * 4
    assert price_model_estimates(table([])).count() == 0
