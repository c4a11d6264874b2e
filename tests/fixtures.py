"""Small listing tables built by the tests."""
from __future__ import annotations

import datetime as dt

from tasador import schemas

DAY = dt.date(2026, 3, 1)


def listing(link, price, area, location="Usaquén", title="Apartamento en venta en Usaquén", seq=0, day=DAY, **extra):
    row = {c: None for c in schemas.CLEAN_COLUMNS}
    row.update(run_date=day, link=link, title=title, price=price, area_m2=float(area),
               price_m2=round(price / area, 2) if area else None, location=location, source="portal_a",
               ingest_seq=seq, age_text="", elevator="", exterior="", view="")
    row.update(extra)
    return tuple(row[c] for c in schemas.CLEAN_COLUMNS)


def six_listing_market(spark, **changes):
    """Five comparable flats at 5.0-5.8 M/m² and one discounted flat, all 70 m²."""
    rows = []
    for i in range(5):
        rows.append(listing(f"https://example.com/comp-{i}", (5_000_000 + 200_000 * i) * 70, 70, seq=i))
    rows.append(listing("https://example.com/oportunidad", 280_000_000, 70,
                        title="Oportunidad para remodelar en Usaquén", seq=5))
    df = spark.createDataFrame(rows, schemas.CLEAN_LISTINGS)
    return df
