"""Cleaning: first row per link and day, typed fields, unit price.

A raw export row is all text. Cleaning keeps the first-loaded row of every
(run_date, link), types money, area and counts with fixed rules, and adds the
price per square metre. No row is dropped for a bad value; the value becomes
NULL instead.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador import schemas
from tasador.functions import parse

RAW_COLUMNS = tuple(f.name for f in schemas.RAW_LISTINGS.fields)
TEXT_DEFAULT_BLANK = ("age_text", "location", "elevator", "exterior", "view")
COUNT_FIELDS = ("bedrooms", "bathrooms", "stratum", "parking", "floor")


#: Raw columns that a clean column of another name is made from.
_MADE_FROM = {"area_m2": ("area",), "price_m2": ("price", "area")}


def raw_columns_for(columns: Sequence[str]) -> list[str]:
    """The raw columns that some clean columns need, with those that tell rows apart."""
    return list(dict.fromkeys(["run_date", "link", "ingest_seq", *(r for c in columns for r in _MADE_FROM.get(c, (c,)))]))


def _raw(df: DataFrame, name: str) -> Column:
    """A raw text column, or a typed NULL when the export lacks it."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast("string")


def dedup_first(
    df: DataFrame,
    keys: Sequence[str] = ("run_date", "link"),
    order: str = "ingest_seq",
) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    The row is chosen with ``min`` over a struct led by the order column, an
    aggregate with partial (map-side) aggregation: a link repeated in a third
    of all rows is collapsed before the shuffle instead of being sorted in
    one task. Rows sharing the order value are copies, so any of them wins.
    Column order is kept.

    A task sorts its rows for that aggregate. They are dealt out by ``order``
    first, so that no task sorts all that it read of a large file.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    picked = df.hint("rebalance", order).groupBy(*keys).agg(first)
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *others]]).select(
        *df.columns
    )


def dedup_first_by_link(raw: DataFrame) -> DataFrame:
    """First-loaded raw row of each (run_date, link)."""
    out = dedup_first(raw, ("run_date", "link"), "ingest_seq")
    front = ["run_date", "link"]
    return out.select(*front, *[c for c in raw.columns if c not in front])


def money_columns(raw: DataFrame) -> DataFrame:
    """Price and admin fee of each raw row as whole pesos."""
    return raw.select(
        "ingest_seq",
        parse.money(_raw(raw, "price")).alias("price"),
        parse.money(_raw(raw, "admin_fee")).alias("admin_fee"),
    ).dropDuplicates(["ingest_seq"])


def area_column(raw: DataFrame) -> DataFrame:
    """Area of each raw row in square metres."""
    return raw.select("ingest_seq", parse.area(_raw(raw, "area")).alias("area_m2")).dropDuplicates(
        ["ingest_seq"]
    )


def count_columns(raw: DataFrame) -> DataFrame:
    """Bedrooms, bathrooms, stratum, parking and floor as the first run of digits."""
    return raw.select(
        "ingest_seq", *[parse.count(_raw(raw, c)).alias(c) for c in COUNT_FIELDS]
    ).dropDuplicates(["ingest_seq"])


def unit_price_columns(raw: DataFrame) -> DataFrame:
    """Price, area and price per m² of each raw row."""
    price = parse.money(_raw(raw, "price"))
    area_m2 = parse.area(_raw(raw, "area"))
    return (
        raw.select("ingest_seq", price.alias("price"), area_m2.alias("area_m2"))
        .withColumn("price_m2", parse.unit_price(F.col("price"), F.col("area_m2")))
        .dropDuplicates(["ingest_seq"])
    )


def typed_listing(raw: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Type the fields of raw rows.

    Missing optional columns read as NULL; NULL text of the descriptive
    fields becomes ``""`` while the title stays as it is. Area and price are
    parsed once; the unit price is derived from the parsed columns.
    """
    cols = {
        "run_date": F.col("run_date"),
        "link": F.col("link"),
        "title": _raw(raw, "title"),
        "price": parse.money(_raw(raw, "price")),
        "bedrooms": parse.count(_raw(raw, "bedrooms")),
        "bathrooms": parse.count(_raw(raw, "bathrooms")),
        "area_m2": parse.area(_raw(raw, "area")),
        "stratum": parse.count(_raw(raw, "stratum")),
        "admin_fee": parse.money(_raw(raw, "admin_fee")),
        "parking": parse.count(_raw(raw, "parking")),
        "age_text": F.coalesce(_raw(raw, "age_text"), F.lit("")),
        "location": F.coalesce(_raw(raw, "location"), F.lit("")),
        "elevator": F.coalesce(_raw(raw, "elevator"), F.lit("")),
        "exterior": F.coalesce(_raw(raw, "exterior"), F.lit("")),
        "view": F.coalesce(_raw(raw, "view"), F.lit("")),
        "floor": parse.count(_raw(raw, "floor")),
        "source": _raw(raw, "source"),
        "ingest_seq": F.col(order).cast("bigint"),
    }
    typed = raw.select(*[expr.alias(name) for name, expr in cols.items()])
    priced = typed.withColumn("price_m2", parse.unit_price(F.col("price"), F.col("area_m2")))
    return priced.select(*schemas.CLEAN_COLUMNS)


def clean_listings(raw: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Raw export rows to clean listings: one typed row per (run_date, link).

    The first-loaded raw row of each (run_date, link) is picked on the raw
    text (partial aggregation collapses repeated links before the shuffle);
    the surviving rows are typed after the shuffle, spread over all tasks.
    """
    needed = [c for c in (*RAW_COLUMNS, order) if c in raw.columns]
    first = dedup_first(raw.select(*dict.fromkeys(needed)), ("run_date", "link"), order)
    return typed_listing(first, order)
