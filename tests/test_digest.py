import datetime as dt
import random

import pytest
from tasador.operators import history


def test_history_sorted_cap(spark):
    hist = spark.createDataFrame([("b",), ("c",), ("d",)], "link string")
    new = spark.createDataFrame([("a",)], "link string")
    yes = spark.createDataFrame([(True,)], "committed boolean")
    no = spark.createDataFrame([(False,)], "committed boolean")
    assert sorted(r[0] for r in history.merge_sorted(hist, new, yes, cap=3).collect()) == ["b", "c", "d"]
    new_e = spark.createDataFrame([("e",)], "link string")
    assert sorted(r[0] for r in history.merge_sorted(hist, new_e, yes, cap=3).collect()) == ["c", "d", "e"]
    assert sorted(r[0] for r in history.merge_sorted(hist, new_e, no, cap=3).collect()) == ["b", "c", "d"]


def test_history_fifo_cap_and_idempotence(spark):
    hist = spark.createDataFrame([(0, "b"), (1, "c"), (2, "d")], "pos int, link string")
    pending = spark.createDataFrame([(1, "a"), (2, "b"), (3, ""), (4, None), (5, "a")], "pending_no int, link string")
    out = history.append_fifo(hist, pending, cap=3).orderBy("position").collect()
    assert [r["link"] for r in out] == ["c", "d", "a"]
    # Confirming the same pending rows again, when nothing was evicted, changes nothing.
    roomy = history.append_fifo(hist, pending, cap=10)
    again = history.append_fifo(roomy.withColumnRenamed("position", "pos"), pending, cap=10)
    assert [r["link"] for r in again.orderBy("position").collect()] == ["b", "c", "d", "a"]
