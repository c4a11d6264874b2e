"""Estimate asking prices from what earlier days' listings asked.

A price per m² is that of the listing's place times what its features add or
take away. Places with few listings lean on the place around them: the
neighbourhood on its district, the district on the whole market. The features'
weights come from a ridge regression on what the places leave unexplained.
"""
from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.text import normalize_columns
from tasador.operators import enrich
from tasador.sources.tables import materialize

#: A place's own listings count in full from about this many on.
PRIOR_LISTINGS = 5
RIDGE = 0.01
NUMBERS = ("stratum", "bedrooms", "bathrooms", "parking", "floor")


def with_place(clean: DataFrame) -> DataFrame:
    """Add ``district`` and ``place`` (district and neighbourhood) from the location, or from the title where it is blank.

    Both texts read "neighbourhood, district, ..."; a missing part is ``""``.
    """
    texts = normalize_columns(clean, {"_location": ("location",), "_title": ("title",), "_age": ("age_text",), "_lift": ("elevator",)})
    title = F.regexp_replace("_title", r"^.* en (?=[^,]*,)", "")
    parts = F.split(F.when(F.col("_location") != "", F.col("_location")).otherwise(title), r"\s*,\s*")
    return (texts.withColumn("district", F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")))
            .withColumn("place", F.concat("district", F.lit(", "), F.coalesce(F.try_element_at(parts, F.lit(1)), F.lit("")))))


def feature_columns() -> dict[str, Column]:
    """Numeric features that don't tell the price; an unknown one is 0 and has its own mark."""
    known = {name: F.least(F.col(name), F.lit(100)).cast("double") for name in NUMBERS}
    known |= {"lift": enrich.tristate(F.col("_lift")).cast("double"), "young": enrich.age_fit_column(F.col("_age")).cast("double")}
    columns = {"log_area": F.ln("area_m2")}
    for name, value in known.items():
        columns |= {f"{name}_value": F.coalesce(value, F.lit(0.0)), f"{name}_known": value.isNotNull().cast("double")}
    return columns


def place_levels(learnt: DataFrame, prior: int = PRIOR_LISTINGS) -> tuple[DataFrame, DataFrame, float]:
    """Typical ``log_price_m2`` of places and districts, and of the market.

    Each is the mean of its own listings and of ``prior`` more that ask what is
    typical around it.
    """
    market = learnt.agg(F.avg("log_price_m2")).first()[0]
    shrunk = lambda around: (F.sum("log_price_m2") + prior * around) / (F.count("*") + prior)
    districts = learnt.groupBy("district").agg(shrunk(F.lit(market)).alias("district_level"))
    places = learnt.join(districts, "district").groupBy("place").agg(shrunk(F.first("district_level")).alias("place_level"))
    return places, districts, market


def price_model_estimates(clean: DataFrame, score_date: dt.date | None = None) -> DataFrame:
    """Estimated price of each listing of ``score_date`` (default: the latest run date), also of those that hide theirs.

    Learns from the listings of earlier run dates within the market's bounds of
    price and area. Returns ``run_date``, ``link``, ``area_m2``, ``price`` as
    listed and ``estimated_price`` in whole pesos, NULL if there is nothing to
    learn from. An estimate stays within the market's bounds of price per m².
    """
    date = F.lit(score_date) if score_date else F.lit(clean.agg(F.max("run_date")).first()[0])
    in_size = clean.where(F.col("area_m2").between(float(config.MIN_AREA_M2), float(config.MAX_AREA_M2)))
    earlier = in_size.where((F.col("run_date") < date) & enrich.in_market_bounds())
    features = feature_columns()
    vector = VectorAssembler(inputCols=list(features), outputCol="features")
    learnt = materialize(
        with_place(earlier).select("district", "place", F.ln("price_m2").alias("log_price_m2"), *(c.alias(n) for n, c in features.items())), "learnt")
    scored = with_place(in_size.where(F.col("run_date") == date)).select(
        "run_date", "link", "area_m2", "price", "district", "place", *(c.alias(n) for n, c in features.items()))
    if learnt.isEmpty():
        return scored.select("run_date", "link", "area_m2", "price", F.lit(None).cast("double").alias("estimated_price"))
    places, districts, market = place_levels(learnt)

    def with_level(rows: DataFrame) -> DataFrame:
        level = F.coalesce("place_level", "district_level", F.lit(market))
        return rows.join(places, "place", "left").join(districts, "district", "left").withColumn("level", level)

    rest = with_level(learnt).withColumn("rest", F.col("log_price_m2") - F.col("level"))
    model = LinearRegression(labelCol="rest", regParam=RIDGE, solver="normal").fit(vector.transform(rest))
    weights = F.array(*(F.lit(float(w)) for w in model.coefficients))
    effect = F.aggregate(F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w), F.lit(float(model.intercept)), lambda a, b: a + b)
    price_m2 = F.least(F.greatest(F.exp(F.col("level") + effect), F.lit(float(config.MIN_PRICE_M2))), F.lit(float(config.MAX_PRICE_M2)))
    return vector.transform(with_level(scored)).select(
        "run_date", "link", "area_m2", "price", F.round(price_m2 * F.col("area_m2")).alias("estimated_price"))
