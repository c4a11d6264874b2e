"""Histories carry on from day to day, through stops and repeated days."""
import datetime as dt
import json
import os
import random

import pytest

from tasador import schemas
from tasador.plans import cycle

DAYS = [dt.date(2026, 5, d) for d in (1, 2, 5, 6, 9)]
CAP = 6


def tables(spark, seed):
    """Made-up days of listings, candidates, deliveries and starting histories."""
    rng = random.Random(seed)
    links = [f"https://x/{c}" for c in "abcdefghijklmnopqrst"]
    listed = {day: rng.sample(links, 9) for day in DAYS}
    unpriced = {(day, link) for day in DAYS for link in rng.sample(listed[day], 2)}
    chosen = {day: rng.sample(listed[day], rng.randrange(5)) for day in DAYS}
    committed = {DAYS[0], DAYS[1], DAYS[3]}
    histories = {"digest_history": rng.sample(links, 4) + ["https://y"], "alert_history": rng.sample(links, 8)}
    clean = [(day, link, None if (day, link) in unpriced else 1.5) for day in DAYS for link in listed[day]]
    log = [(day.isoformat(), "7", 1, day in committed, None, dt.datetime(2026, 6, 1)) for day in DAYS[:4]]
    bodies = {"digest_history": {"links": histories["digest_history"]}, "alert_history": histories["alert_history"]}
    return (
        spark.createDataFrame(clean, "run_date date, link string, price_m2 double"),
        spark.createDataFrame([(d, link, n) for d in DAYS for n, link in enumerate(chosen[d], 1)], "run_date date, link string, rank int"),
        spark.createDataFrame(log, schemas.DELIVERY_LOG),
        spark.createDataFrame([(i, kind, dt.datetime(2026, 1, 1), json.dumps(body)) for i, (kind, body) in enumerate(bodies.items())],
                              schemas.STATE_DOCS),
    ), expected(clean, chosen, committed, histories)


def expected(clean, chosen, committed, histories):
    """The same by a walk over the days."""
    sent, alerted, rows = set(histories["digest_history"]), list(histories["alert_history"]), []
    for day in DAYS:
        new = {link for d, link, price_m2 in clean if d == day and price_m2 is not None} - sent
        if day in committed:
            sent = set(sorted(sent | new)[-CAP:])
        alerts = [link for link in chosen[day] if link not in alerted]
        alerted = (alerted + alerts)[-CAP:]
        rows.append((day, len(new), day in committed, len(sent), len(alerts), len(alerted)))
    return rows, sorted(sent), alerted


def outcome(df):
    return [tuple(r) for r in df.orderBy("run_date").collect()]


def last_histories(spark, root):
    row = spark.read.parquet(list(cycle.finished_days(spark, root).values())[-1]).first()
    return row.digest_history, row.alert_history


@pytest.mark.parametrize("seed", [1, 2])
def test_stopped_and_repeated_days_equal_one_run(spark, scratch_dir, seed):
    inputs, (rows, sent, alerted) = tables(spark, seed)
    run = lambda root, **kw: outcome(cycle.daily_cycle_backfill(spark, *inputs, root, cap=CAP, **kw))
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    assert run(whole) == rows
    assert last_histories(spark, whole) == (sent, alerted)
    assert run(parts, last_date=DAYS[1]) == rows[:2]
    # A run that died while it wrote the third day: files, but no success mark.
    inputs[0].selectExpr("1 AS digest_new").write.parquet(f"{parts}/run_date={DAYS[2]}/attempt=000007")
    os.remove(f"{parts}/run_date={DAYS[2]}/attempt=000007/_SUCCESS")
    assert run(parts, last_date=DAYS[2]) == rows[:3]
    assert run(parts) == rows
    assert run(parts) == rows
    assert run(parts, first_date=DAYS[-1]) == rows
    assert last_histories(spark, parts) == (sent, alerted)


def test_a_stop_while_a_day_is_written_loses_nothing(spark, scratch_dir, monkeypatch):
    inputs, (rows, *_) = tables(spark, 3)
    days_run = []

    def stop_on_third(*args, **kwargs):
        days_run.append(1)
        if len(days_run) == 3:
            raise KeyboardInterrupt
        return day_outcome(*args, **kwargs)

    day_outcome = cycle.day_outcome
    monkeypatch.setattr(cycle, "day_outcome", stop_on_third)
    with pytest.raises(KeyboardInterrupt):
        cycle.daily_cycle_backfill(spark, *inputs, scratch_dir, cap=CAP)
    assert list(cycle.finished_days(spark, scratch_dir)) == DAYS[:2]
    assert outcome(cycle.daily_cycle_backfill(spark, *inputs, scratch_dir, cap=CAP)) == rows
    assert len(days_run) == 6


def test_no_listings_give_no_days(spark, scratch_dir):
    inputs, _ = tables(spark, 1)
    assert cycle.daily_cycle_backfill(spark, *(df.limit(0) for df in inputs), scratch_dir).count() == 0
