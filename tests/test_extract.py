import datetime as dt
import tracemalloc

import pyarrow as pa

from tasador import schemas
from tasador.functions.html import parse_page, parts_of_pages
from tasador.operators import extract

T = dt.datetime(2026, 4, 2, 14, 0)

# Pages below are made up for the test.
RESULTS = """<html><body><div class="listingCard x"><a class="lc-data" href="/inmueble/{a}">A</a></div>
<div class="listingCard"><div><a class="other lc-data" href="/inmueble/{b}">B</a></div></div>
<div class="listingCard"><a class="lc-data">no href</a><a class="lc-data" href="">empty</a></div>
<a class="lc-data" href="/outside">outside a card</a><br></body></html>"""

DETAIL = """<html><head><title>t</title><script>var ascensor = 1;</script></head><body>
<h1>  Apto &amp; terraza </h1><div class="price"><span> </span></div>
<span class="ant-typography"><strong>$ 400.000.000</strong></span>
<div class="property-typology-tag-desktop"><span> 3 Habs. </span><span>2 Baños</span><span> 85 m² </span></div>
<div class="ant-row ant-row-space-between"><span> ÁREA construida </span><span>90 m2</span></div>
<div class="ant-row ant-row-space-between"><span>Estrato</span><span></span></div>
<div class="ant-row ant-row-space-between"><span>estrato</span><span> 4 </span></div>
<div class="ant-row ant-row-space-between"><span>Piso</span><span>7</span><span>*</span></div>
<div class="ant-row ant-row-space-between"><span>Administración</span><span>$ 300.000</span></div>
<p>Edificio sin ascensor. Vista: exterior y Vista Panorámica</p></body></html>"""


def test_parse_page_cards_and_detail():
    page = parse_page(RESULTS.format(a="1", b="2"))
    assert page["card_hrefs"] == ["/inmueble/1", "/inmueble/2"]
    detail = parse_page(DETAIL, (("ascensor",), ("vista exterior", "vista: exterior"), ("vista panoramica", "vista panorámica")))
    assert detail["title"] == "Apto & terraza"
    assert detail["price"] == "$ 400.000.000"
    assert detail["typology"] == ["3 Habs.", "2 Baños", "85 m²"]
    assert [(x["label"], x["value"]) for x in detail["labels"]] == [
        ("área construida", "90 m2"), ("estrato", ""), ("estrato", "4"), ("administración", "$ 300.000")]
    assert detail["text_flags"] == [True, True, True]


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.CRAWL_PAGES)


def test_page_frontier(spark):
    df = spark.createDataFrame([(1, "portal_a", None, "https://x/foo/?a=4", 2), (2, "portal_a", None, "https://x/foo", 1)],
                               schemas.SEARCH_URLS)
    got = sorted((r["search_id"], r["page_no"], r["url"]) for r in extract.page_frontier(df).collect())
    assert got == [(1, 1, "https://x/foo/pagina1?a=4"), (1, 2, "https://x/foo/pagina2?a=4"), (2, 1, "https://x/foo/pagina1")]


def test_first_seen_walk_stops(spark):
    def page(pid, no, links):
        html = None if links is None else "".join(
            f'<div class="listingCard"><a class="lc-data" href="/{x}">x</a></div>' for x in links)
        return (pid, 7, 1, "results", no, f"https://site.example/l/pagina{no}", T, 200, html)

    rows = [page(1, 1, ["a", "b"]), page(2, 2, None), page(3, 3, ["b", "c", "c"]), page(4, 4, ["a"]), page(5, 5, ["d"])]
    got = {r["link"]: (r["page_no"], r["pos"]) for r in extract.first_seen_links(_pages(spark, rows)).collect()}
    assert got == {"https://site.example/a": (1, 0), "https://site.example/b": (1, 1), "https://site.example/c": (3, 1)}


def test_detail_fields_pivot_and_flags(spark):
    link = "https://site.example/inmueble/1"
    rows = [(1, 7, 1, "results", 1, "https://site.example/l/pagina1", T, 200, RESULTS.format(a="1", b="2")),
            (2, 7, 1, "detail", None, link, T, 200, DETAIL)]
    out = extract.portal_a_rows(_pages(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["price"], r["bedrooms"], r["bathrooms"], r["area"]) == ("$ 400.000.000", "3 Habs.", "2 Baños", "85 m²")
    assert (r["stratum"], r["floor"], r["admin_fee"]) == ("4", "", "$ 300.000")
    assert (r["elevator"], r["exterior"], r["view"]) == ("si", "si", "si")


EMBEDDED = (
    '<script>window.__x = {\\"initialResults\\":[{\\"contactPhone\\":\\"1\\",\\"title\\":\\"Primero\\",'
    '\\"link\\":\\"/uno\\",\\"mvalorventa\\":385000000,\\"marea\\":42.31,\\"mareac\\":46.9,'
    '\\"mnrocuartos\\":\\"1\\",\\"mnrobanos\\":\\"2\\",\\"mnrogarajes\\":\\"1\\",\\"mbarrio\\":\\"CHAPINERO CENTRAL\\",'
    '\\"featured\\":\\"ascensor:S,vista:Exterior\\"},'
    '{\\"contactPhone\\":\\"2\\",\\"title\\":\\"Segundo\\",\\"link\\":\\"/dos\\",\\"mvalorventa\\":500000000,'
    '\\"marea\\":108,\\"mareac\\":108,\\"mnrocuartos\\":\\"3\\",\\"mnrobanos\\":\\"3\\",\\"mnrogarajes\\":\\"2\\",'
    '\\"mbarrio\\":\\"OTRO\\"},{\\"contactPhone\\":\\"3\\",\\"title\\":\\"Sin area\\",\\"link\\":\\"/tres\\",'
    '\\"mvalorventa\\":1,\\"marea\\":0}]}</script>'
)


def test_embedded_records(spark):
    url = "https://m2.example/apartamento/venta/bogota/chapinero/?search=form"
    pages = _pages(spark, [(1, 9, 2, "embedded", 1, url, T, 200, EMBEDDED),
                           (2, 9, 2, "embedded", 1, url, T, 200, "<html>no marker</html>")])
    records = extract.embedded_records(pages)
    assert records.count() == 3
    out = {r["title"]: r for r in extract.embedded_listings(records).collect()}
    assert set(out) == {"Primero", "Segundo"}
    first = out["Primero"]
    assert first["link"] == "https://m2.example/uno" and first["area"] == "46.9 m2"
    assert (first["bedrooms"], first["parking"], first["price"]) == ("1", "1", "385000000")
    assert first["location"] == "CHAPINERO CENTRAL, chapinero"
    assert (first["elevator"], first["exterior"]) == ("si", "si")
    assert out["Segundo"]["area"] == "108 m2"


def test_parsing_holds_a_slice_of_the_pages_as_python_objects():
    def peak(pages):
        batch = pa.array([None, *(f"<h1>Flat {i}</h1>" + "<p>text</p>" * 20 + "x" * 5_000 for i in range(pages))])
        tracemalloc.start()
        parts = parts_of_pages(batch)
        held = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert [p and p["title"] for p in parts.to_pylist()] == [None, *(f"Flat {i}" for i in range(pages))]
        return held

    assert len(parts_of_pages(pa.array([], pa.string()))) == 0
    assert peak(4_000) < 2 * peak(500)
