"""The daily digest and alert cycle over many days, with histories that carry on.

Each run date starts from the digest and alert histories that the run date
before it wrote. A day's outcome and both histories are one stored row, so a
day is either finished or not there at all: a run that stops anywhere, also
between the two histories, goes on after the last finished day.
"""
from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import config, schemas
from tasador.operators import digest, history
from tasador.sources.files import glob_paths
from tasador.sources.state import latest_list
from tasador.sources.tables import materialize

OUTCOME_COLUMNS = ("run_date", "digest_new", "committed", "digest_history_size", "alert_new", "alert_history_size")


def finished_days(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """Folder of the latest finished attempt at each run date, in date order.

    Spark leaves its success mark when all of a day's files are in place, so
    attempts without one are passed over.
    """
    marks = glob_paths(spark, f"{root}/run_date=*/attempt=*/_SUCCESS")
    found = sorted(re.search(r"run_date=([^/]+)/attempt=(\d+)/", mark).groups() + (mark.rsplit("/", 1)[0],) for mark in marks)
    return {dt.date.fromisoformat(day): folder for day, _, folder in found}


def _one_row(*parts: DataFrame) -> DataFrame:
    """The columns of several one-row frames side by side."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.agg(*(F.any_value(c, F.lit(True)).alias(c) for c in rows.columns))


def day_outcome(
    digest_history: DataFrame, alert_history: DataFrame, priced: DataFrame, candidates: DataFrame, committed: bool,
    cap: int = config.HISTORY_CAP,
) -> DataFrame:
    """One row: what a day's cycle found new, and both histories after it.

    ``digest_history`` holds ``link`` and ``alert_history`` holds ``pos`` and
    ``link``. ``priced`` are the links of the day's listings with a price per
    m², ``candidates`` the day's ``link`` and ``rank``. New listings enter the
    digest history if the day's digest was ``committed``; new candidates count
    as alerted and always enter the alert history.
    """
    new_links = priced.join(digest_history, "link", "left_anti")
    digest_after = history.greatest_links(digest_history, new_links, cap) if committed else digest_history.distinct()
    new_candidates = candidates.join(alert_history, "link", "left_anti")
    alerts_after = history.append_fifo(alert_history, new_candidates.withColumnRenamed("rank", "pending_no"), cap)
    in_order = F.array_sort(F.collect_list(F.struct("position", "link")))
    return _one_row(
        new_links.agg(F.count("*").alias("digest_new")),
        digest_after.agg(F.array_sort(F.collect_list("link")).alias("digest_history")),
        new_candidates.agg(F.count("*").alias("alert_new")),
        alerts_after.agg(in_order["link"].alias("alert_history")),
    ).withColumns({
        "committed": F.lit(committed),
        "digest_history_size": F.size("digest_history").cast("bigint"),
        "alert_history_size": F.size("alert_history").cast("bigint"),
    })


def daily_cycle_backfill(
    spark: SparkSession,
    clean: DataFrame,
    candidates: DataFrame,
    delivery_log: DataFrame,
    state_docs: DataFrame,
    root: str,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
    secret: str | None = config.DEFAULT_SECRET,
    cap: int = config.HISTORY_CAP,
) -> DataFrame:
    """Run the cycle for every run date of ``clean``, in order; one row for each.

    Days that ``root`` already holds are kept up to the first one missing, or up
    to ``first_date`` (to run days again after their listings changed); from
    there on all days run. ``last_date`` stops early. The first day starts from
    the newest histories in ``state_docs``. A digest without deliveries isn't
    committed.
    """
    by_day = {"clean": clean.where("price_m2 IS NOT NULL").select("run_date", "link"), "candidates": candidates.select("run_date", "link", "rank")}
    days = sorted(r.run_date for r in clean.select("run_date").distinct().collect())
    done = finished_days(spark, root)
    missing = [day for day in days if day not in done or first_date and day >= first_date]
    if missing:
        # Each day reads its own folder only.
        stored = {name: materialize(df.where(F.col("run_date") >= missing[0]), f"cycle-{name}", "run_date") for name, df in by_day.items()}
        summary = digest.delivery_summary(delivery_log, secret).where("committed").select("batch_id").collect()
        committed = {r.batch_id for r in summary}
        attempt = len(glob_paths(spark, f"{root}/run_date=*/attempt=*")) + 1
        earlier = [done[day] for day in done if day < missing[0]]
        previous = earlier[-1] if earlier else None
    for day in (d for d in days if missing and d >= missing[0] and (last_date is None or d <= last_date)):
        if previous is None:
            start = {kind: latest_list(state_docs, kind).withColumnRenamed("value", "link") for kind in ("digest_history", "alert_history")}
        else:
            before = spark.read.schema(schemas.CYCLE_DAYS).parquet(previous)
            start = {kind: before.select(F.posexplode(kind).alias("pos", "link")) for kind in ("digest_history", "alert_history")}
        own = {name: df.where(F.col("run_date") == F.lit(day)).drop("run_date") for name, df in stored.items()}
        outcome = day_outcome(start["digest_history"].select("link"), start["alert_history"], own["clean"], own["candidates"],
                              day.isoformat() in committed, cap)
        previous = f"{root}/run_date={day}/attempt={attempt:06d}"
        outcome.withColumn("run_date", F.lit(day)).select(*schemas.CYCLE_DAYS.names).coalesce(1).write.parquet(previous)
    finished = finished_days(spark, root)
    folders = [finished[day] for day in days if day in finished]
    stored_days = spark.read.schema(schemas.CYCLE_DAYS).parquet(*folders) if folders else spark.createDataFrame([], schemas.CYCLE_DAYS)
    return stored_days.select(*OUTCOME_COLUMNS)
