"""Extraction jobs over the table of stored portal pages.

Portal A stores result pages of listing cards and one detail page per
listing; portal B stores one page per zone with escaped JSON records inside
a script. Result and detail pages go through one parse per page
(:mod:`tasador.functions.html`); the embedded records are cut and read with
built-in string and regex functions, never decoded as JSON.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador import config, schemas
from tasador.functions.html import page_parts, spread
from tasador.sources.tables import materialize

# Scheme and authority of a URL, e.g. ``https://host.example``.
SITE_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"
# Phrases of the visible detail-page text: lift, exterior view, panoramic view.
TEXT_PHRASES = (("ascensor",), ("vista exterior", "vista: exterior"), ("vista panoramica", "vista panorámica"))


def site_of(url: Column) -> Column:
    return F.regexp_extract(url, SITE_PATTERN, 1)


def page_frontier(search_urls: DataFrame, suffix: str = config.PAGE_SUFFIX) -> DataFrame:
    """Result-page URLs 1..max_pages of every search.

    ``/paginaN`` goes after the path with its trailing slashes removed and
    before the query string, which is kept unchanged.
    """
    url = F.col("start_url")
    has_query = F.instr(url, "?") > 0
    path = F.when(has_query, F.substring_index(url, "?", 1)).otherwise(url)
    query = F.when(has_query, F.substr(url, F.instr(url, "?") + 1))
    pages = search_urls.where("max_pages > 0").select(
        "search_id", F.explode(F.sequence(F.lit(1), F.col("max_pages"))).alias("page_no"), path.alias("_path"), query.alias("_query")
    )
    base = F.concat(F.regexp_replace(F.col("_path"), "/+$", ""), F.lit(suffix), F.col("page_no").cast("string"))
    full = F.when(F.col("_query").isNotNull(), F.concat(base, F.lit("?"), F.col("_query"))).otherwise(base)
    return pages.select("search_id", F.col("page_no").cast("int"), full.alias("url"))


def card_hrefs(crawl_pages: DataFrame) -> DataFrame:
    """Card hrefs of every fetched result page (one parse per page)."""
    pages = spread(crawl_pages.where((F.col("page_kind") == "results") & F.col("html").isNotNull()))
    return pages.select("page_id", "crawl_id", "page_no", "url", page_parts(F.col("html"))["card_hrefs"].alias("hrefs"))


def cards_of(hrefs: DataFrame) -> DataFrame:
    """One row per card anchor of parsed result pages."""
    return hrefs.select(
        "page_id", "crawl_id", "page_no", "url", F.posexplode("hrefs").alias("pos", "href")
    ).select("page_id", "crawl_id", "page_no", F.col("pos").cast("int"), F.concat(site_of(F.col("url")), F.col("href")).alias("link"))


def extract_card_links(crawl_pages: DataFrame) -> DataFrame:
    """One row per listing-card anchor with an href, in document order."""
    return cards_of(card_hrefs(crawl_pages))


def first_seen_links(crawl_pages: DataFrame, cards: DataFrame | None = None) -> DataFrame:
    """Per crawl, each link's first appearance before the walk stops.

    Pages are walked in page order; failed fetches are skipped. The walk stops
    at the first fetched page with no link or with no link absent from all
    earlier pages; that page and later ones contribute nothing.
    """
    if cards is None:
        # The parsed pages feed both the per-page link counts and the cards:
        # checkpointed so each page is parsed once.
        hrefs = materialize(card_hrefs(crawl_pages), "result_pages")
        cards = cards_of(hrefs)
        links_per_page = hrefs.select("page_id", F.size("hrefs").alias("_links"))
    else:
        links_per_page = cards.groupBy("page_id").agg(F.count(F.lit(1)).alias("_links"))
    fetched = crawl_pages.where((F.col("page_kind") == "results") & F.col("html").isNotNull()).select(
        "crawl_id", "page_id", "page_no"
    )
    walk_key = F.struct("page_no", "page_id")
    first = cards.groupBy("crawl_id", "link").agg(F.min(F.struct("page_no", "page_id", "pos")).alias("_f"))
    new_per_page = first.groupBy("crawl_id", F.col("_f.page_id").alias("page_id")).agg(F.count(F.lit(1)).alias("_new"))
    pages = fetched.join(links_per_page, "page_id", "left").join(new_per_page, ["crawl_id", "page_id"], "left")
    stops = pages.where(F.coalesce(F.col("_links"), F.lit(0)).eqNullSafe(0) | F.coalesce(F.col("_new"), F.lit(0)).eqNullSafe(0))
    stop = stops.groupBy("crawl_id").agg(F.min(walk_key).alias("_stop"))
    kept = first.join(stop, "crawl_id", "left").where(
        F.col("_stop").isNull() | (F.struct(F.col("_f.page_no"), F.col("_f.page_id")) < F.col("_stop"))
    )
    return kept.select("crawl_id", "link", F.col("_f.page_no").alias("page_no"), F.col("_f.pos").alias("pos"))


def parsed_details(crawl_pages: DataFrame, first_seen: DataFrame) -> DataFrame:
    """First-seen links joined to their parsed detail page of the same crawl.

    Pages are parsed before the join, so only the parsed fields take part in it.
    """
    pages = spread(crawl_pages.where((F.col("page_kind") == "detail") & F.col("html").isNotNull()))
    parsed = pages.select("crawl_id", F.col("url").alias("link"), "page_id", page_parts(F.col("html"), TEXT_PHRASES).alias("p"))
    details = parsed.groupBy("crawl_id", "link").agg(F.min_by("p", "page_id").alias("p"))
    joined = first_seen.join(details, ["crawl_id", "link"])
    extra = [c for c in first_seen.columns if c not in ("crawl_id", "link")]
    return joined.select("crawl_id", "link", *extra, "p")


def _extra(df: DataFrame) -> list[str]:
    """Pass-through columns (first-seen page and position) of a detail frame."""
    return [c for c in ("page_no", "pos") if c in df.columns]


def header_fields(parsed: DataFrame) -> DataFrame:
    """Title, price, bedrooms, bathrooms and area text read from the page header."""
    typ = F.col("p.typology")
    enough = F.size(typ) >= 3
    return parsed.select(
        "crawl_id", "link",
        F.col("p.title").alias("title"),
        F.col("p.price").alias("price"),
        *[F.when(enough, typ[i]).otherwise(F.lit("")).alias(name) for i, name in enumerate(("bedrooms", "bathrooms", "area"))],
        *_extra(parsed),
        "p",
    )


def _labelled_as(field: str):
    """Predicate over (field, value) structs: labelled ``field`` with a non-empty value."""

    def test(row: Column) -> Column:
        return (row["f"] == F.lit(field)) & (row["v"] != "")

    return test


def pivot_labels(fields: DataFrame, aliases: dict[str, str] = config.DETAIL_LABELS) -> DataFrame:
    """Fill empty fields from label/value rows through the alias table.

    A field keeps its header value when non-empty, else takes the earliest
    non-empty labelled value; exterior and view start empty.
    """
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    labelled = F.transform(F.col("p.labels"), lambda r: F.struct(F.element_at(alias_map, r["label"]).alias("f"), r["value"].alias("v")))
    df = fields.withColumn("_lab", labelled)
    cols = []
    for name in schemas.RAW_FIELDS[1:]:
        found = F.filter(F.col("_lab"), _labelled_as(name))
        from_label = F.try_element_at(found, F.lit(1))["v"]
        own = F.col(name) if name in fields.columns else F.lit("")
        cols.append(F.when(own != "", own).otherwise(F.coalesce(from_label, F.lit(""))).alias(name))
    return df.select("crawl_id", "link", *cols, *_extra(fields), "p")


def text_flags(pivoted: DataFrame) -> DataFrame:
    """Lift, exterior and panoramic-view flags from the page's visible text."""
    flags = F.col("p.text_flags")
    out = pivoted.withColumn(
        "elevator", F.when((F.col("elevator") == "") & flags[0], F.lit("si")).otherwise(F.col("elevator"))
    ).withColumn("exterior", F.when(flags[1], F.lit("si")).otherwise(F.lit(""))).withColumn(
        "view", F.when(flags[2], F.lit("si")).otherwise(F.lit(""))
    )
    return out.select("crawl_id", *schemas.RAW_FIELDS, *_extra(pivoted))


def extract_detail_fields(crawl_pages: DataFrame, first_seen: DataFrame | None = None) -> DataFrame:
    first_seen = first_seen if first_seen is not None else first_seen_links(crawl_pages)
    return header_fields(parsed_details(crawl_pages, first_seen)).drop("p", "page_no", "pos")


def pivot_detail_attributes(crawl_pages: DataFrame, first_seen: DataFrame | None = None) -> DataFrame:
    first_seen = first_seen if first_seen is not None else first_seen_links(crawl_pages)
    return pivot_labels(header_fields(parsed_details(crawl_pages, first_seen))).drop("p", "page_no", "pos")


def portal_a_rows(crawl_pages: DataFrame, first_seen: DataFrame | None = None) -> DataFrame:
    """Raw listing rows of the card-and-detail portal, one per first-seen link."""
    first_seen = first_seen if first_seen is not None else first_seen_links(crawl_pages)
    rows = text_flags(pivot_labels(header_fields(parsed_details(crawl_pages, first_seen))))
    return rows.drop("page_no", "pos")


def portal_a_ordered(crawl_pages: DataFrame) -> DataFrame:
    """Portal-A raw rows with the page and position where each link was first seen."""
    return text_flags(pivot_labels(header_fields(parsed_details(crawl_pages, first_seen_links(crawl_pages)))))


def embedded_records(
    crawl_pages: DataFrame,
    marker: str = config.EMBEDDED_MARKER,
    delimiter: str = config.EMBEDDED_DELIMITER,
) -> DataFrame:
    """One row per serialized record after the results marker of an embedded page, with the page's URL and number."""
    pages = crawl_pages.where((F.col("page_kind") == "embedded") & F.col("html").isNotNull())
    at = F.instr(F.col("html"), marker)
    chunk = F.substr("html", at)
    zone = F.regexp_extract(F.col("url"), config.ZONE_PATTERN, 1)
    pieces = F.split(chunk, r"\Q" + delimiter + r"\E", -1)
    rows = pages.where(at > 0).select(
        "page_id", "crawl_id", "url", "page_no", F.when(zone != "", zone).otherwise(F.lit(config.DEFAULT_ZONE)).alias("zone"),
        F.posexplode(pieces).alias("pos", "record"),
    )
    return rows.where(F.col("pos") > 0).withColumn("pos", F.col("pos").cast("int"))


def explode_embedded_records(crawl_pages: DataFrame) -> DataFrame:
    """The serialized records of embedded pages with their place and zone."""
    return embedded_records(crawl_pages).select("page_id", "crawl_id", "pos", "zone", "record")


def _string_field(name: str) -> Column:
    return F.regexp_extract(F.col("record"), r'\\"' + name + r'\\":\\"([^"]*)\\"', 1)


def _number_text(name: str) -> Column:
    return F.regexp_extract(F.col("record"), r'\\"' + name + r'\\":(-?\d+(?:\.\d+)?)', 1)


def _number_field(name: str) -> Column:
    text = _number_text(name)
    return F.when(text != "", text.try_cast("double"))


def _featured_field(name: str) -> Column:
    text = F.regexp_extract(F.col("record"), r"(?i)" + name + r':([^"\\,]+)', 1)
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def general_number(value: Column) -> Column:
    """A float in six-significant-digit general form: 46.9, 108, 1250.5."""
    short = F.regexp_replace(F.regexp_replace(F.format_string("%.6g", value), r"(\.\d*?)0+(e|$)", "$1$2"), r"\.(e|$)", "$1")
    whole = (value == F.floor(value)) & (F.abs(value) < 1e6)
    return F.when(whole, value.cast("bigint").cast("string")).otherwise(short)


def embedded_listings(records: DataFrame) -> DataFrame:
    """Raw listing fields of embedded records, preferring built area.

    Records lacking a link, a price, or a positive area give no row.
    ``records`` come from :func:`embedded_records`; their page number is kept.
    """
    built, total = _number_field("mareac"), _number_field("marea")
    area = F.when(built.isNotNull() & (built > 0), built).otherwise(total)
    price = _number_field("mvalorventa")
    stratum = _number_field("estrato")
    elevator = F.lower(_featured_field("ascensor"))
    df = records.select(
        "page_id", "crawl_id", "page_no", "pos", "zone", "url", "record",
        _string_field("link").alias("_link"), price.alias("_price"), area.alias("_area"),
    )
    df = df.where((F.col("_link") != "") & F.col("_price").isNotNull() & F.col("_area").isNotNull() & (F.col("_area") > 0))
    return df.select(
        "page_id", "crawl_id", "page_no", "pos",
        F.concat(site_of(F.col("url")), F.col("_link")).alias("link"),
        _string_field("title").alias("title"),
        F.substring_index(_number_text("mvalorventa"), ".", 1).alias("price"),
        _string_field("mnrocuartos").alias("bedrooms"),
        _string_field("mnrobanos").alias("bathrooms"),
        F.concat(general_number(F.col("_area")), F.lit(" m2")).alias("area"),
        F.when(stratum.isNotNull(), general_number(stratum)).otherwise(F.lit("")).alias("stratum"),
        _string_field("mvaloradministracion").alias("admin_fee"),
        _featured_field("tiempoConstruido").alias("age_text"),
        F.concat(_string_field("mbarrio"), F.lit(", "), F.col("zone")).alias("location"),
        _string_field("mnrogarajes").alias("parking"),
        _featured_field("nroPiso").alias("floor"),
        F.when(elevator == "s", F.lit("si")).when(elevator == "n", F.lit("no")).otherwise(F.lit("")).alias("elevator"),
        F.when(F.lower(_featured_field("vista")) == "exterior", F.lit("si")).otherwise(F.lit("")).alias("exterior"),
        F.when(F.lower(_featured_field("conVistaPanoramica")) == "s", F.lit("si")).otherwise(F.lit("")).alias("view"),
    )


def crawl_dates(crawl_pages: DataFrame) -> DataFrame:
    """Run date of each crawl: the UTC date of its earliest fetch."""
    return crawl_pages.groupBy("crawl_id").agg(
        F.to_date(F.min("fetched_at")).alias("run_date")
    )


def union_sources(crawl_pages: DataFrame, search_urls: DataFrame) -> DataFrame:
    """Both portals' raw rows stacked with a strictly increasing ingest order.

    Order: run_date; all portal-A rows before portal-B rows; portal A by
    crawl, then the page and position where the link was first seen;
    portal B by crawl, then record position. A row's number is made of its
    run date and its place in that day, so it doesn't change when days are
    collected apart or again.
    """
    a = portal_a_ordered(crawl_pages).select(
        "crawl_id", *schemas.RAW_FIELDS,
        F.lit("portal_a").alias("source"), F.lit(0).alias("_src"),
        F.col("page_no").cast("long").alias("_k1"), F.col("pos").cast("long").alias("_k2"),
    )
    b = embedded_listings(embedded_records(crawl_pages)).select(
        "crawl_id", *schemas.RAW_FIELDS,
        F.lit("portal_b").alias("source"), F.lit(1).alias("_src"),
        (F.coalesce(F.col("page_no").cast("long"), F.lit(0)) * F.lit(1 << 31) + F.col("page_id") % F.lit(1 << 31)).alias("_k1"),
        F.col("pos").cast("long").alias("_k2"),
    )
    both = materialize(a.unionByName(b).join(crawl_dates(crawl_pages), "crawl_id"), "raw_rows")
    crawl = ["run_date", "_src", "crawl_id"]
    earlier = Window.partitionBy("run_date").orderBy("_src", "crawl_id").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy(*crawl).agg(F.count(F.lit(1)).alias("_n")).select(*crawl, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*crawl).orderBy("_k1", "_k2"))
    day = F.shiftleft(F.unix_date("run_date").cast("bigint"), 40)
    return both.withColumn("_place", place).join(before, crawl).select(
        "run_date", "source", "crawl_id", *schemas.RAW_FIELDS, (day + F.col("_before") + F.col("_place")).alias("ingest_order"))
