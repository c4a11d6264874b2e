import math

import pytest
from pyspark.sql import functions as F

from tasador.functions import parse
from tasador.functions.text import normalize_value


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_money_rules(spark):
    values = ["$ 385.000.000", "$ 99.000", "99000", "1.234.567,89", "Consultar", "Incluida", "", None, "385000000",
              "99999999999999999999999"]
    assert _one(spark, parse.money, values) == [
        385000000, 99000, None, 123456789, None, None, None, None, 385000000, None]


@pytest.mark.parametrize("text,expected", [
    ("97.54 m²", 97.54), ("97,54 m²", 97.54), ("1.250 mts2", 1250.0), ("80 MT2", 80.0), ("120 m", 120.0),
    ("1.250,5 m2", 1250.5), ("1,250.5 m2", 1250.5), ("1,250 m2", 1.25), ("46.905 m2", 46905.0),
    ("10 m frente, 85 m2", 85.0), ("0 m2", 0.0), ("120", None), ("120 metros", None), ("1,2,3 m2", None),
    ("Desde 62 m²", 62.0), ("", None), (None, None),
])
def test_area_rules(spark, text, expected):
    got = _one(spark, parse.area, [text])[0]
    assert got == expected


def test_count_rules(spark):
    values = ["3 Habs.", "Piso 12", "Estrato 4", "2.5", "-1", "0", "Sin dato", "PH", None, "", "99999999999"]
    assert _one(spark, parse.count, values) == [3, 12, 4, 2, 1, 0, None, None, None, None, None]


def test_unit_price_half_even_and_zero_area(spark):
    df = spark.createDataFrame([(1, 300000000, 70.0), (2, 5, 0.0), (3, None, 50.0), (4, 1, 8.0)],
                               "i int, p bigint, a double")
    got = [r[0] for r in df.orderBy("i").select(parse.unit_price(F.col("p"), F.col("a"))).collect()]
    assert got[0] == pytest.approx(4285714.29)
    assert got[1] is None and got[2] is None
    assert got[3] == 0.12  # 0.125 rounds half to even


def test_normalize_value():
    assert normalize_value("  Usaquén ") == "usaquen"
    assert normalize_value("USAQUEN") == "usaquen"
    assert normalize_value(None) == ""
    assert normalize_value("84 m²") == "84 m2"
    assert normalize_value("a \tb\nc") == "a b c"
    once = normalize_value("Más de 30 Años")
    assert normalize_value(once) == once


def test_fast_fold_equals_full_rule(spark):
    import random

    from tasador.functions import text

    rnd = random.Random(7)
    alphabet = [chr(c) for c in range(0x20, 0x7F)] + list("\t\n\r\x0b\x0c\x1c\x85\xa0") + list(text._ALLOWED)
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 25))) for _ in range(3000)]
    values += ["  Usaquén ", "SANTA BÁRBARA", "84 m²", "Ñandú  ÇA", "é", "İstanbul", "ﬁ", "½ piso", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = text.normalize_columns(df.withColumn("fast", text.fast_path(F.col("v"))), {"n": ("v",)}).collect()
    for r in rows:
        assert r["n"] == normalize_value(r["v"]), r["v"]
    assert sum(r["fast"] for r in rows) > 2900
