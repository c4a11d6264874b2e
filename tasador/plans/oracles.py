"""SQL statements of what some jobs return, for checking the jobs against
an independent engine over the same stored tables (registered as views named
after the tables).

Each statement lives in a ``.sql`` file beside the module that implements
the job and is named for what it computes. A statement may embed another as
a subquery through a ``{name}`` placeholder.
"""
from __future__ import annotations

from pathlib import Path

_OPERATORS = Path(__file__).resolve().parent.parent / "operators"

# SQL file stem -> query it states.
ORACLE_FILES: dict[str, str] = {
    "money_columns": "clean_money_columns",
    "count_columns": "clean_count_columns",
    "area_column": "clean_area_column",
    "unit_price": "unit_price",
    "first_row_per_link": "dedup_first_by_link",
    "clean_listings": "clean_listings",
    "delivery_summary": "delivery_summary",
    "page_frontier": "page_frontier",
    "embedded_records": "explode_embedded_records",
    "commands": "decode_commands",
    "subscribers": "subscriber_state",
    "market": "market_filter",
    "comparables": "comparables",
    "valuation_metrics": "valuation_metrics",
    "admin_vs_peers": "admin_vs_peers",
    "confidence_tier": "confidence_tier",
    "unsent_listings": "unsent_listings",
    "rank_by_unit_price": "rank_by_unit_price",
    "digest_stats": "digest_stats",
    "resolve_recipients": "resolve_recipients",
    "localities": "tag_locality",
    "keyword_signals": "keyword_signals",
    "amenity_flags": "amenity_tristate",
    "age_fit": "age_fit",
    "bedroom_fit": "bedroom_fit",
    "price_steps": "price_drop_history",
}

# Statements used only as building blocks of others.
HELPER_FILES = ("text_features",)


def _text(stem: str) -> str:
    text = (_OPERATORS / f"{stem}.sql").read_text(encoding="utf-8")
    for other in (*ORACLE_FILES, *HELPER_FILES):
        marker = "{" + other + "}"
        if marker in text:
            text = text.replace(marker, _text(other))
    return text


def oracle_queries() -> dict[str, str]:
    return {query: _text(stem) for stem, query in ORACLE_FILES.items()}
