"""Typing of scraped listing text: money, area and small counts.

All rules are built-in column expressions, so they run inside whole-stage
codegen on the executors.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A money amount: a digit followed by at least five digits, dots or commas.
MONEY_PATTERN = r"([0-9][0-9.,]{5,})"
# An area with a square-metre unit (m2, m², mt2, mts2 in any case) ...
AREA_WITH_SQUARE = r"(?iU)([\d.,]+)\s*m(?:ts?)?[²2]"
# ... or, only when that occurs nowhere, a bare metre unit ending a word.
AREA_LOOSE = r"(?iU)([\d.,]+)\s*m(?:ts?)?\b"
# The first run of decimal digits.
COUNT_PATTERN = r"([0-9]+)"


def money(text: Column) -> Column:
    """Whole pesos from text such as ``$ 385.000.000``.

    Takes the first run of six or more digits, dots and commas and keeps its
    digits, so cents are glued on (``1.234.567,89`` is 123456789) and a short
    amount such as ``99000`` is NULL. No match, or a value beyond a long, is
    NULL.
    """
    digits = F.regexp_replace(F.regexp_extract(text, MONEY_PATTERN, 1), "[^0-9]", "")
    return digits.try_cast("bigint")


def count(text: Column) -> Column:
    """First run of digits as an int (``3 Habs.`` is 3, ``-1`` is 1)."""
    return F.regexp_extract(text, COUNT_PATTERN, 1).try_cast("int")


def area(text: Column) -> Column:
    """Square metres from text with mixed units and decimal conventions.

    With both separators in the number, the later one is the decimal mark.
    Commas alone are decimal. Dots alone are decimal when at most two
    characters follow the last one, else thousands separators.
    """
    full = F.regexp_extract(text, AREA_WITH_SQUARE, 1)
    # Each pattern is looked for once: what follows reads its result.
    raw = F.transform(F.array(full), lambda found: F.when(found != "", found).otherwise(F.regexp_extract(text, AREA_LOOSE, 1)))
    return F.transform(raw, _area_number)[0]


def _area_number(raw: Column) -> Column:
    rev = F.reverse(raw)
    # 1-based distance of the last dot / comma from the end; 0 when absent.
    dot_from_end = F.instr(rev, ".")
    comma_from_end = F.instr(rev, ",")
    has_dot = dot_from_end > 0
    has_comma = comma_from_end > 0
    normalized = (
        F.when(
            has_dot & has_comma,
            F.when(
                comma_from_end < dot_from_end,
                F.translate(F.translate(raw, ".", ""), ",", "."),
            ).otherwise(F.translate(raw, ",", "")),
        )
        .when(has_comma, F.translate(raw, ",", "."))
        .when(has_dot & (dot_from_end - 1 > 2), F.translate(raw, ".", ""))
        .otherwise(raw)
    )
    return F.when(raw != "", normalized.try_cast("double"))


def unit_price(price: Column, area_m2: Column) -> Column:
    """Price per m² rounded half-even to two places; NULL for a zero area."""
    ratio = F.try_divide(price.cast("double"), area_m2)
    return F.rint(ratio * 100) / 100
