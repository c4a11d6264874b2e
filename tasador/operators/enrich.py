"""Enrichment of clean listings: normalised text, locality, phrases, amenities.

Text is normalised once per listing; every rule after that is a built-in column
expression on the normalised text.
"""
from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.text import normalize_columns, normalize_value

NORMALIZED_FIELDS = (
    ("title_norm", "title"),
    ("location_norm", "location"),
    ("age_norm", "age_text"),
    ("elevator_norm", "elevator"),
    ("exterior_norm", "exterior"),
    ("view_norm", "view"),
)

REQUIRED_MARKET_COLUMNS = ("link", "title", "price", "area_m2", "price_m2")


def normalize_text(clean: DataFrame) -> DataFrame:
    """Match-ready forms of a listing's text fields, keyed by (run_date, link)."""
    texts = normalize_columns(clean, {dst: (src,) for dst, src in NORMALIZED_FIELDS})
    return texts.select("run_date", "link", *(dst for dst, _ in NORMALIZED_FIELDS))


def normalized_terms(terms: Iterable[str]) -> tuple[str, ...]:
    """Normalise configured words the same way listing text is normalised."""
    return tuple(normalize_value(t) for t in terms if normalize_value(t))


def _contains_any(text: Column, terms: Sequence[str]) -> Column:
    return F.greatest(*[F.instr(text, t) > 0 for t in terms]) if len(terms) > 1 else F.instr(text, terms[0]) > 0


def locality_of(haystack: Column, localities: Sequence[str]) -> Column:
    """First locality, in list order, found anywhere in the normalised text."""
    return F.coalesce(*[F.when(F.instr(haystack, loc) > 0, F.lit(loc)) for loc in localities], F.lit(None).cast("string"))


def with_locality(clean: DataFrame, localities: Sequence[str] = config.DEFAULT_LOCALITIES) -> DataFrame:
    """Add ``locality`` from ``location + " " + title``."""
    locs = normalized_terms(localities)
    texts = normalize_columns(clean, {"_lt": ("location", "title")})
    return texts.withColumn("locality", locality_of(F.col("_lt"), locs)).drop("_lt")


def tag_locality(clean: DataFrame, localities: Sequence[str] = config.DEFAULT_LOCALITIES) -> DataFrame:
    """(run_date, link, locality) of each clean listing."""
    return with_locality(clean.select("run_date", "link", "location", "title"), localities).select(
        "run_date", "link", "locality"
    )


def keyword_columns(title_location: Column, phrases=config.OPPORTUNITY_PHRASES, cap=config.KEYWORD_SCORE_CAP):
    """(keyword_score, signals) from normalised ``title + " " + location``."""
    found = [(F.instr(title_location, p) > 0, p, w) for p, w in phrases]
    total = sum((F.when(f, F.lit(w)).otherwise(F.lit(0)) for f, _, w in found), F.lit(0))
    score = F.least(F.lit(cap), total).cast("int")
    signals = F.concat_ws(", ", *[F.when(f, F.lit(p)) for f, p, _ in found])
    return score, signals


def keyword_signals(clean: DataFrame) -> DataFrame:
    """Opportunity phrase score (capped) and the phrases found."""
    df = normalize_columns(clean, {"_tl": ("title", "location")})
    score, signals = keyword_columns(F.col("_tl"))
    return df.select("run_date", "link", score.alias("keyword_score"), signals.alias("signals"))


def tristate(normalized: Column, yes=config.YES_WORDS, no=config.NO_WORDS) -> Column:
    """True for a yes word, false for a no word, NULL otherwise (whole match)."""
    return F.when(normalized.isin(*yes), F.lit(True)).when(normalized.isin(*no), F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )


def amenity_tristate(clean: DataFrame) -> DataFrame:
    """Lift, exterior and view as true, false or unknown."""
    amenities = {"has_elevator": "elevator", "is_exterior": "exterior", "has_view": "view"}
    texts = normalize_columns(clean, {flag: (text,) for flag, text in amenities.items()})
    return texts.select("run_date", "link", *(tristate(F.col(flag)).alias(flag) for flag in amenities))


def bedroom_fit_column(bedrooms: Column, title_location: Column, zones=config.THREE_BEDROOM_ZONES) -> Column:
    """Bedrooms equal 3 in the named micro-zones, else 2; NULL if unknown."""
    expected = F.when(_contains_any(title_location, normalized_terms(zones)), F.lit(3)).otherwise(F.lit(2))
    return F.when(bedrooms.isNull(), F.lit(None).cast("boolean")).otherwise(bedrooms == expected)


def bedroom_fit(clean: DataFrame) -> DataFrame:
    """Whether the bedroom count suits the listing's micro-zone."""
    texts = normalize_columns(clean, {"_tl": ("title", "location")})
    return texts.select("run_date", "link", bedroom_fit_column(F.col("bedrooms"), F.col("_tl")).alias("bedrooms_ok"))


def age_fit_column(age_norm: Column, ok_terms=config.AGE_OK_TERMS, bad_terms=config.AGE_BAD_TERMS) -> Column:
    """Suitable, unsuitable or unknown building age from normalised text."""
    return (
        F.when(age_norm == "", F.lit(None).cast("boolean"))
        .when(_contains_any(age_norm, ok_terms), F.lit(True))
        .when(_contains_any(age_norm, bad_terms), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def age_fit(clean: DataFrame) -> DataFrame:
    """Building-age suitability of each clean listing."""
    texts = normalize_columns(clean, {"_age": ("age_text",)})
    return texts.select("run_date", "link", age_fit_column(F.col("_age")).alias("age_ok"))


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_MARKET_COLUMNS) -> None:
    """Raise ``ValueError`` naming every required column the input lacks."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def in_market_bounds(
    min_area: float = config.MIN_AREA_M2,
    max_area: float = config.MAX_AREA_M2,
    min_price_m2: float = config.MIN_PRICE_M2,
    max_price_m2: float = config.MAX_PRICE_M2,
) -> Column:
    """Whether a listing has a price and an area that comparables can have."""
    return (
        F.coalesce(F.col("price") > 0, F.lit(False))
        & F.coalesce(F.col("area_m2").between(float(min_area), float(max_area)), F.lit(False))
        & F.coalesce(F.col("price_m2").between(float(min_price_m2), float(max_price_m2)), F.lit(False))
    )


# Normalised text columns a valuation reads, computed in one pass.
TEXT_COLUMNS = {
    "_t": ("title",),
    "_l": ("location",),
    "_age": ("age_text",),
    "_el": ("elevator",),
    "_ex": ("exterior",),
    "_vw": ("view",),
}
# Columns derived from them: normalising "a b" equals joining the non-empty
# normalised parts with one space.
JOINED_TEXT = {"_lt": ("_l", "_t"), "_tl": ("_t", "_l")}
TEXT_HELPERS = (*TEXT_COLUMNS, *JOINED_TEXT)


def join_normalized(*parts: Column) -> Column:
    return F.concat_ws(" ", *[F.when(p != "", p) for p in parts])


def with_text_columns(clean: DataFrame) -> DataFrame:
    """Add the normalised text columns a valuation reads.

    Rows whose text fits the JVM-side fold never reach Python; the others
    are folded in one Arrow pass. Title and location are folded once and
    joined in both orders. Other texts that ``clean`` lacks are left out.
    """
    out = normalize_columns(clean, {n: cols for n, cols in TEXT_COLUMNS.items() if n in ("_t", "_l") or {*cols} <= {*clean.columns}})
    return out.select("*", *[join_normalized(*[F.col(c) for c in cols]).alias(n) for n, cols in JOINED_TEXT.items()])


def market_filter(clean: DataFrame, localities: Sequence[str] = config.DEFAULT_LOCALITIES) -> DataFrame:
    """Clean listings fit to be comparables, with their locality.

    Rejects an input lacking link, title, price, area_m2 or price_m2.
    """
    require_columns(clean)
    return with_locality(clean.where(in_market_bounds()), localities).where("locality IS NOT NULL")
