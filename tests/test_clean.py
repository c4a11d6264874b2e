import datetime as dt

from tasador.operators import clean


def test_rows_are_dealt_out_before_the_first_of_each_link_is_looked_for(spark):
    day = dt.date(2026, 3, 1)
    rows = [(day, f"link-{i % 7}", f"$ {i}00.000", i) for i in range(100)]
    first = clean.dedup_first(spark.createDataFrame(rows, "run_date date, link string, price string, ingest_seq long").coalesce(1))
    assert sorted(first.collect()) == sorted(rows[:7])
    plan = first.where("true")._jdf.queryExecution().executedPlan().toString()
    # The innermost sort reads what was dealt out, not what a task read of a file.
    assert plan.rindex("Exchange") > plan.rindex("Sort [")
