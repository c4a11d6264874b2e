"""Fixed schemas of the stored tables and of the jobs' outputs.

Types are never inferred from data: raw text stays text until a cleaning
job types it with explicit rules.
"""
from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fifteen listing fields as scraped, all text.
RAW_FIELDS = (
    "link", "title", "price", "bedrooms", "bathrooms", "area", "stratum", "admin_fee",
    "age_text", "location", "parking", "floor", "elevator", "exterior", "view",
)

RAW_LISTINGS = StructType(
    [StructField(name, StringType()) for name in RAW_FIELDS]
    + [
        StructField("source", StringType()),
        StructField("run_date", DateType()),
        StructField("loaded_at", TimestampType()),
        StructField("ingest_seq", LongType()),
    ]
)

# Clean listing columns in their published order (run_date leads).
CLEAN_LISTINGS = StructType([
    StructField("run_date", DateType()),
    StructField("link", StringType()),
    StructField("title", StringType()),
    StructField("price", LongType()),
    StructField("bedrooms", IntegerType()),
    StructField("bathrooms", IntegerType()),
    StructField("area_m2", DoubleType()),
    StructField("stratum", IntegerType()),
    StructField("admin_fee", LongType()),
    StructField("parking", IntegerType()),
    StructField("age_text", StringType()),
    StructField("location", StringType()),
    StructField("elevator", StringType()),
    StructField("exterior", StringType()),
    StructField("view", StringType()),
    StructField("floor", IntegerType()),
    StructField("price_m2", DoubleType()),
    StructField("source", StringType()),
    StructField("ingest_seq", LongType()),
])
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_LISTINGS.fields)

# Columns the valuation adds to a clean listing, in order.
CANDIDATE_EXTRA = StructType([
    StructField("locality", StringType()),
    StructField("comp_median_m2", DoubleType()),
    StructField("comp_count", LongType()),
    StructField("discount", DoubleType()),
    StructField("arv", LongType()),
    StructField("gross_margin", LongType()),
    StructField("margin_ratio", DoubleType()),
    StructField("keyword_score", IntegerType()),
    StructField("signals", StringType()),
    StructField("admin_m2", DoubleType()),
    StructField("admin_median_m2", DoubleType()),
    StructField("admin_low", BooleanType()),
    StructField("bedrooms_ok", BooleanType()),
    StructField("age_ok", BooleanType()),
    StructField("has_elevator", BooleanType()),
    StructField("is_exterior", BooleanType()),
    StructField("has_view", BooleanType()),
    StructField("in_target", BooleanType()),
    StructField("score", IntegerType()),
    StructField("confidence", StringType()),
    StructField("rank", IntegerType()),
])
CANDIDATES = StructType(CLEAN_LISTINGS.fields + CANDIDATE_EXTRA.fields)
CANDIDATE_COLUMNS = tuple(f.name for f in CANDIDATES.fields)

SEARCH_URLS = StructType([
    StructField("search_id", LongType()),
    StructField("portal", StringType()),
    StructField("zone", StringType()),
    StructField("start_url", StringType()),
    StructField("max_pages", IntegerType()),
])

CRAWL_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("crawl_id", LongType()),
    StructField("search_id", LongType()),
    StructField("page_kind", StringType()),
    StructField("page_no", IntegerType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("html", StringType()),
])

CHAT_UPDATES = StructType([
    StructField("update_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

STATE_DOCS = StructType([
    StructField("doc_id", LongType()),
    StructField("kind", StringType()),
    StructField("written_at", TimestampType()),
    StructField("body", StringType()),
])

SENT_LINKS = StructType([
    StructField("link", StringType()),
    StructField("channel", StringType()),
    StructField("batch_id", StringType()),
    StructField("seq", LongType()),
    StructField("sent_at", TimestampType()),
])

DELIVERY_LOG = StructType([
    StructField("batch_id", StringType()),
    StructField("chat_id", StringType()),
    StructField("msg_no", IntegerType()),
    StructField("ok", BooleanType()),
    StructField("error", StringType()),
    StructField("attempted_at", TimestampType()),
])

TABLES = {
    "raw_listings": RAW_LISTINGS,
    "search_urls": SEARCH_URLS,
    "crawl_pages": CRAWL_PAGES,
    "chat_updates": CHAT_UPDATES,
    "state_docs": STATE_DOCS,
    "sent_links": SENT_LINKS,
    "delivery_log": DELIVERY_LOG,
}

PENDING_ALERTS = StructType([
    StructField("link", StringType()),
    StructField("pending_no", IntegerType()),
    StructField("rank", IntegerType()),
    StructField("score", IntegerType()),
    StructField("discount", DoubleType()),
    StructField("gross_margin", LongType()),
    StructField("price", LongType()),
    StructField("run_date", DateType()),
])

DIGEST_MESSAGES = StructType([
    StructField("msg_no", IntegerType()),
    StructField("text", StringType()),
    StructField("cards", IntegerType()),
    StructField("batch_id", StringType()),
])

OUTBOX = StructType([
    StructField("chat_id", StringType()),
    StructField("msg_no", IntegerType()),
    StructField("text", StringType()),
    StructField("batch_id", StringType()),
])

HISTORY_ENTRIES = StructType([
    StructField("position", IntegerType()),
    StructField("link", StringType()),
])

# A finished day of the digest and alert cycle, with the histories it left.
CYCLE_DAYS = StructType([
    StructField("run_date", DateType()),
    StructField("digest_new", LongType()),
    StructField("committed", BooleanType()),
    StructField("digest_history_size", LongType()),
    StructField("alert_new", LongType()),
    StructField("alert_history_size", LongType()),
    StructField("digest_history", ArrayType(StringType())),
    StructField("alert_history", ArrayType(StringType())),
])

# Raw rows extracted from stored pages, as written per run date.
RAW_EXTRACTED = StructType(
    [StructField("source", StringType()), StructField("crawl_id", LongType())]
    + [StructField(name, StringType()) for name in RAW_FIELDS]
    + [StructField("ingest_order", LongType()), StructField("run_date", DateType())]
)
