"""Follow listings and their markets over the run dates: price steps, time on the market, what became of past candidates.

A link has one clean listing a day at most, so its whole story is short
however many listings there are.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.quantiles import exact_quantiles
from tasador.sources.tables import materialize

#: Thresholds that a sweep compares.
SWEPT_DISCOUNTS, SWEPT_SCORES = (0.08, 0.12, 0.16, 0.20), (50, 60, 70, 80)


def price_drop_history(clean: DataFrame) -> DataFrame:
    """Each link's successive prices, the cut at each step and how many cuts came in a row.

    Days without a price are passed over, and equal prices that follow each
    other are one step. ``cut`` is negative for a rise.
    """
    over_days = Window.partitionBy("link").orderBy("run_date")
    priced = clean.where("price IS NOT NULL").select("link", "run_date", "price", F.lag("price").over(over_days).alias("previous_price"))
    steps = priced.where("previous_price IS NULL OR previous_price <> price").withColumn("cut", F.col("previous_price") - F.col("price"))
    # A first price or a rise starts a new run of cuts.
    starts = F.count_if(F.coalesce(F.col("cut") < 0, F.lit(True))).over(over_days)
    in_run = Window.partitionBy("link", "run").orderBy("run_date")
    return steps.withColumn("run", starts).select(
        "link", F.row_number().over(over_days).alias("step"), "run_date", "price", "previous_price", "cut",
        F.try_divide(F.col("cut").cast("double"), F.col("previous_price").cast("double")).alias("cut_ratio"),
        (F.row_number().over(in_run) - 1).alias("falls"))


def flip_backtest(clean: DataFrame, candidates: DataFrame, *groups: str) -> DataFrame:
    """What became of every link that was ever a candidate, from the day it first was.

    With ``groups``, columns of ``candidates``, each group is followed on its own.
    ``left_market`` tells that its source was collected again after the link was
    last seen; a source that wasn't proves nothing.
    """
    as_alerted = F.min_by(F.struct("source", "score", "discount", "price"), "run_date").alias("alerted")
    keys = [*groups, "link"]
    alerts = candidates.groupBy(*keys).agg(F.min("run_date").alias("alert_date"), as_alerted)
    alerts = alerts.select(*keys, "alert_date", "alerted.*")
    sightings = clean.select("link", "run_date", F.col("price").alias("day_price")).join(alerts.select(*keys, "alert_date"), "link")
    since = sightings.where("run_date >= alert_date").groupBy(*keys).agg(
        F.max("run_date").alias("last_seen"),
        F.max_by("day_price", F.when(F.col("day_price").isNotNull(), F.col("run_date"))).alias("last_price"))
    sources = clean.groupBy("source").agg(F.max("run_date").alias("last_collected"))
    change = F.try_divide(F.col("last_price").cast("double"), F.col("price").cast("double")) - 1
    return alerts.join(since, keys).join(sources, "source", "left").select(
        *keys, "alert_date", "source", "score", "discount", "price", "last_seen", F.date_diff("last_seen", "alert_date").alias("days_listed"),
        "last_price", change.alias("price_change"), F.coalesce(F.col("last_collected") > F.col("last_seen"), F.lit(False)).alias("left_market"))


def flip_threshold_sweep(
    clean: DataFrame, candidates: DataFrame, min_discounts: Sequence[float] = SWEPT_DISCOUNTS, min_scores: Sequence[int] = SWEPT_SCORES
) -> DataFrame:
    """How many flats each pair of thresholds would have alerted, and how these fared.

    ``candidates`` are those of the lowest thresholds. ``median_days`` is how
    long the flats that left the market had stayed listed.
    """
    keys = ["min_discount", "min_score"]
    pairs = F.explode(F.array(*(F.struct(F.lit(float(d)).alias("min_discount"), F.lit(s).alias("min_score")) for d in min_discounts for s in min_scores)))
    passing = candidates.withColumn("pair", pairs).select("*", "pair.*").where("discount >= min_discount AND score >= min_score")
    fates = materialize(flip_backtest(clean, passing, *keys).select(*keys, "left_market", "days_listed", "price_change"), "fates")
    counts = fates.groupBy(*keys).agg(
        F.count("*").alias("candidates"), F.count_if("left_market").alias("departed"), F.count_if(F.col("price_change") < 0).alias("price_cuts"))
    days = exact_quantiles(fates.where("left_market"), keys, "days_listed", {"median_days": 0.5}).drop("n")
    every = clean.sparkSession.range(1).select(pairs.alias("pair")).select("pair.*")
    return every.join(counts, keys, "left").join(days, keys, "left").fillna(0, ["candidates", "departed", "price_cuts"]).select(
        *keys, "candidates", "departed", F.try_divide("departed", "candidates").alias("departed_share"),
        F.col("median_days").cast("double"), "price_cuts")


def time_on_market(clean: DataFrame) -> DataFrame:
    """Share of flats still listed after so many days, per ``locality`` of the listings (Kaplan-Meier).

    Flats still listed count as long as they are known to be, so they don't
    bias the estimate. A link's source and locality are those of its first run
    date. Links that their source's first run date already had are left out, as
    their start is unknown, and so are links without a locality.
    """
    links = clean.groupBy("link").agg(
        F.min("run_date").alias("first"), F.max("run_date").alias("last"), F.min_by(F.struct("source", "locality"), "run_date").alias("as_first"))
    sources = clean.groupBy("source").agg(F.min("run_date").alias("source_first"), F.max("run_date").alias("source_last"))
    known = links.select("first", "last", "as_first.*").join(sources, "source").where("locality IS NOT NULL AND first > source_first")
    by_days = known.groupBy("locality", F.date_diff("last", "first").alias("days")).agg(
        F.count("*").alias("n"), F.count_if(F.col("source_last") > F.col("last")).alias("departed"))
    order = Window.partitionBy("locality").orderBy("days")
    at_risk = F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = by_days.withColumn("at_risk", at_risk).where("departed > 0").withColumn("stayed", 1 - F.col("departed") / F.col("at_risk"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return left.select("locality", "days", "at_risk", "departed", F.product("stayed").over(so_far).alias("survival"))


def locality_daily_summary(days: DataFrame, market: DataFrame, candidates: DataFrame, localities: Sequence[str]) -> DataFrame:
    """Market size, quartiles of the price per m² and number of flip candidates, for each of ``days`` and ``localities``.

    Days on which a locality has no market are listed too, so that trends show the gap.
    """
    keys = ["run_date", "locality"]
    every = days.select("run_date").distinct().withColumn("locality", F.explode(F.array(*map(F.lit, localities))))
    quartiles = exact_quantiles(market, keys, "price_m2", {"p25_m2": 0.25, "median_m2": 0.5, "p75_m2": 0.75}, "market_size")
    counts = candidates.groupBy(*keys).agg(F.count("*").alias("candidate_count"))
    return every.join(quartiles, keys, "left").join(counts, keys, "left").fillna(0, ["market_size", "candidate_count"]).select(
        *keys, "market_size", "p25_m2", "median_m2", "p75_m2", "candidate_count")
