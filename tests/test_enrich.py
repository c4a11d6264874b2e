from pyspark.sql import functions as F

from tasador import schemas
from tasador.operators import enrich
from tests.fixtures import listing


def _clean(spark, **fields):
    rows = []
    for i, values in enumerate(zip(*fields.values())):
        extra = dict(zip(fields.keys(), values))
        rows.append(listing(f"https://example.com/{i}", 350_000_000, 70, seq=i, **extra))
    return spark.createDataFrame(rows, schemas.CLEAN_LISTINGS)


def _col(df, name):
    return [r[name] for r in df.orderBy(F.col("link")).collect()]


def test_locality_list_order_and_substrings(spark):
    df = _clean(spark, location=["Chapinero, cerca de Usaquén", "Subasta en Chapinero", "Kennedy", None],
                title=["", "", "", "Piso en CHAPINERO"])
    assert _col(enrich.tag_locality(df), "locality") == ["usaquen", "suba", None, "chapinero"]


def test_keyword_signals(spark):
    df = _clean(spark, title=["Precio negociable", "Remate por sucesión", "Bonito", "Oportunidad para remodelar"])
    out = enrich.keyword_signals(df)
    assert _col(out, "keyword_score") == [13, 7, 0, 20]
    assert _col(out, "signals") == ["precio negociable, negociable", "remate, sucesion", "",
                                    "para remodelar, remodelar, oportunidad"]


def test_amenity_tristate(spark):
    df = _clean(spark, elevator=["Sí", "1", "NO", "0", "", "1.0", "tiene"])
    assert _col(enrich.amenity_tristate(df), "has_elevator") == [True, True, False, False, None, None, None]


def test_bedroom_fit(spark):
    df = _clean(spark, bedrooms=[3, 2, 2, None], title=["Santa Bárbara", "Santa Barbara", "Cedritos", "x"])
    assert _col(enrich.bedroom_fit(df), "bedrooms_ok") == [True, False, True, None]


def test_age_fit(spark):
    texts = ["Menor a 1 año", "Entre 10 y 20 años", "31 años", "Más de 30 años", "1 a 8 años", "16 a 30 años", ""]
    df = _clean(spark, age_text=texts)
    assert _col(enrich.age_fit(df), "age_ok") == [True, True, True, False, None, None, None]


def test_market_filter_bounds_inclusive(spark):
    rows = [listing("https://example.com/a", 2_000_000 * 25, 25), listing("https://example.com/b", 30_000_000 * 250, 250),
            listing("https://example.com/c", 100, 24), listing("https://example.com/d", 0, 50),
            listing("https://example.com/e", 350_000_000, 70, location="Kennedy", title="Kennedy")]
    out = enrich.market_filter(spark.createDataFrame(rows, schemas.CLEAN_LISTINGS))
    assert sorted(r["link"] for r in out.collect()) == ["https://example.com/a", "https://example.com/b"]


def test_text_columns_mix_fast_and_python_rows(spark):
    from tasador.functions.text import normalize_value

    # Titles made up for the test: one fits the JVM fold, two need Python.
    df = _clean(spark, title=["Apto en Usaquén", "Remate 🏠 İstanbul", "½ precio ﬁnal"],
                location=["Usaquén", "Suba", "Chapinero"])
    rows = enrich.with_text_columns(df).collect()
    assert len(rows) == 3
    for r in rows:
        assert r["_t"] == normalize_value(r["title"])
        assert r["_lt"] == normalize_value(f"{r['location']} {r['title']}")
        assert r["_tl"] == normalize_value(f"{r['title']} {r['location']}")
