"""Runnable jobs: each takes a Spark session and the folder of stored tables.

Every function here reads the stored tables it needs from ``data_dir``
(``<data_dir>/<table>.parquet``), runs one job over all of it and returns the
result as a DataFrame. Jobs that also write tables write them under
:func:`tasador.sources.tables.output_root`.
"""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasador import config, schemas
from tasador.operators import clean, commands, crawl_reports, digest, enrich, extract, pricing, tracking, valuation
from tasador.plans import collect, cycle, daily, digest_run, flip
from tasador.sources import files, state
from tasador.sources.tables import job_path, materialize, read_table


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored raw listing exports."""
    return read_table(spark, data_dir, "raw_listings")


def clean_listings_of(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean listings of the stored raw exports, or some of their columns, checkpointed.

    Jobs read the clean table several times (history checks, counts,
    quantiles, the market); the reliable checkpoint computes it once and
    keeps later filters from re-running the field parsers.
    """
    raw = raw_listings(spark, data_dir)
    # Other columns would be sorted and shuffled along with each link.
    rows = clean.clean_listings(raw.select(*clean.raw_columns_for(columns)) if columns else raw)
    return materialize(rows.select(*columns) if columns else rows, "clean_listings")


# Cleaning -------------------------------------------------------------------

def clean_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and admin fee of each raw row as whole pesos."""
    return clean.money_columns(raw_listings(spark, data_dir))


def clean_area_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of each raw row in square metres."""
    return clean.area_column(raw_listings(spark, data_dir))


def clean_count_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedrooms, bathrooms, stratum, parking and floor of each raw row."""
    return clean.count_columns(raw_listings(spark, data_dir))


def dedup_first_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-loaded raw row of each run date and link."""
    return clean.dedup_first_by_link(raw_listings(spark, data_dir))


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, area and price per m² of each raw row."""
    return clean.unit_price_columns(raw_listings(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean listings, one per run date and link."""
    return clean.clean_listings(raw_listings(spark, data_dir))


# Enrichment -----------------------------------------------------------------

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match-ready forms of each clean listing's text fields."""
    return enrich.normalize_text(clean_listings_of(spark, data_dir, "run_date", "link", "title", "location", "age_text", "elevator", "exterior", "view"))


def tag_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality of each clean listing."""
    return enrich.tag_locality(clean_listings_of(spark, data_dir, "run_date", "link", "title", "location"))


def keyword_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity phrase score and phrases of each clean listing."""
    return enrich.keyword_signals(clean_listings_of(spark, data_dir, "run_date", "link", "title", "location"))


def amenity_tristate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift, exterior and view as true, false or unknown."""
    return enrich.amenity_tristate(clean_listings_of(spark, data_dir, "run_date", "link", "elevator", "exterior", "view"))


def bedroom_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listing's bedroom count suits its micro-zone."""
    return enrich.bedroom_fit(clean_listings_of(spark, data_dir, "run_date", "link", "bedrooms", "title", "location"))


def age_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building-age suitability of each clean listing."""
    return enrich.age_fit(clean_listings_of(spark, data_dir, "run_date", "link", "age_text"))


def market_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings fit to serve as comparables."""
    return enrich.market_filter(clean_listings_of(spark, data_dir))


# Valuation ------------------------------------------------------------------

#: What a listing's place in the market is made from; the other columns are not carried along.
MARKET_COLUMNS = ("run_date", "link", "title", "location", "price", "area_m2", "price_m2")


def comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact comparable count and median price per m² of each market listing."""
    return valuation.comparables(valuation.prepare_market(clean_listings_of(spark, data_dir, *MARKET_COLUMNS)))


def comparables_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparables with an approximate median, found once for each area."""
    return valuation.comparables_approx(valuation.prepare_market(clean_listings_of(spark, data_dir, *MARKET_COLUMNS)))


def valuation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount, ARV, gross margin and margin ratio of each market listing."""
    return valuation.valuation_metrics(clean_listings_of(spark, data_dir, *MARKET_COLUMNS))


def admin_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admin fee per m² against its locality's median on the same day."""
    return valuation.admin_vs_peers(valuation.prepare_market(clean_listings_of(spark, data_dir, *MARKET_COLUMNS, "admin_fee")))


def confidence_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable count and confidence tier of each market listing."""
    return valuation.confidence_tier(clean_listings_of(spark, data_dir, *MARKET_COLUMNS))


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 score of each market listing."""
    return valuation.weighted_score(clean_listings_of(spark, data_dir))


def candidate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored market listings meeting every candidate condition."""
    return valuation.candidate_filter(clean_listings_of(spark, data_dir))


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each candidate within its run date."""
    return valuation.rank_candidates(clean_listings_of(spark, data_dir))


def flip_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: ranked resale candidates of every run_date."""
    return valuation.flip_opportunities(clean_listings_of(spark, data_dir))


# Following listings over the days --------------------------------------------------

def price_drop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive prices of each link, with the cuts between them."""
    raw = raw_listings(spark, data_dir).select("run_date", "link", "price", "ingest_seq")
    return tracking.price_drop_history(clean.clean_listings(raw))


def flip_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long past candidates stayed listed and how their prices moved."""
    clean_rows = clean_listings_of(spark, data_dir)
    return tracking.flip_backtest(clean_rows, materialize(valuation.flip_opportunities(clean_rows), "candidates"))


def flip_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flats other alert thresholds would have found, and how these fared."""
    clean_rows = clean_listings_of(spark, data_dir)
    loosest = {"min_discount": min(tracking.SWEPT_DISCOUNTS), "min_score": min(tracking.SWEPT_SCORES)}
    return tracking.flip_threshold_sweep(clean_rows, materialize(valuation.flip_opportunities(clean_rows, **loosest), "candidates"))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long flats stay listed, per locality."""
    clean_rows = clean_listings_of(spark, data_dir, "run_date", "link", "source", "location", "title")
    return tracking.time_on_market(materialize(enrich.with_locality(clean_rows), "localities"))


def locality_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market size, price quartiles and flip candidates of each day and locality."""
    clean_rows = clean_listings_of(spark, data_dir)
    market = valuation.prepare_market(clean_rows)
    return tracking.locality_daily_summary(clean_rows, market, valuation.flip_opportunities(clean_rows, market=market), config.DEFAULT_LOCALITIES)


def price_model_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated prices of the latest run date's listings, learnt from earlier days."""
    return pricing.price_model_estimates(clean_listings_of(spark, data_dir))


# Digest and report -------------------------------------------------------------

def _sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sent_links")


def _subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return commands.subscriber_state(commands.decode_commands(read_table(spark, data_dir, "chat_updates")))


def unsent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's clean listings not sent by the digest before."""
    return digest.unsent_listings(clean_listings_of(spark, data_dir), _sent(spark, data_dir))


def rank_by_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsent listings numbered per batch from the cheapest per m²."""
    ranked = digest.rank_by_unit_price(digest.unsent_listings(clean_listings_of(spark, data_dir), _sent(spark, data_dir)))
    return ranked.select("batch_id", "link", F.col("rank").cast("int"), "price_m2")


def digest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: fresh and skipped counts, exact median and P25, header."""
    return digest.digest_stats(clean_listings_of(spark, data_dir), _sent(spark, data_dir))


def digest_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest statistics with sketch-based quartiles."""
    return digest.digest_stats_approx(clean_listings_of(spark, data_dir), _sent(spark, data_dir))


def digest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML card of each ranked unsent listing."""
    ranked = digest.rank_by_unit_price(digest.unsent_listings(clean_listings_of(spark, data_dir), _sent(spark, data_dir)))
    return digest.digest_cards(ranked).select("batch_id", "link", F.col("rank").cast("int"), "card")


def pack_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's header and cards packed into size-limited messages."""
    _, _, messages = digest_run.digest_tables(clean_listings_of(spark, data_dir, *digest_run.CARD_COLUMNS), _sent(spark, data_dir))
    return messages.select("batch_id", F.col("msg_no").cast("int"), "text", "cards")


def resolve_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest recipients in order."""
    return digest.resolve_recipients(_subscribers(spark, data_dir))


def outbox_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of every batch addressed to every recipient."""
    stats, _, messages = digest_run.digest_tables(clean_listings_of(spark, data_dir, *digest_run.CARD_COLUMNS), _sent(spark, data_dir))
    return digest.outbox_fanout(digest.recipients_of(_subscribers(spark, data_dir)), messages, stats)


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: attempts, failures, status, commit flag, masked errors."""
    return digest.delivery_summary(read_table(spark, data_dir, "delivery_log"))


def resend_missed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that recipients never received although their batch was committed."""
    _, _, messages = digest_run.digest_tables(clean_listings_of(spark, data_dir, *digest_run.CARD_COLUMNS), _sent(spark, data_dir))
    return digest.resend_missed_messages(
        read_table(spark, data_dir, "delivery_log"), messages, digest.recipients_of(_subscribers(spark, data_dir)))


def criteria_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine purchase criteria of each candidate, in long form."""
    return digest.criteria_audit(flip_opportunities(spark, data_dir))


def top_k_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run date's report of its top candidates."""
    clean_rows = clean_listings_of(spark, data_dir)
    candidates = materialize(valuation.flip_opportunities(clean_rows), "candidates")
    return digest.top_k_report(candidates, clean_rows)


# History and state ------------------------------------------------------------

def scan_json_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of every stored state document."""
    return state.scan_json_state(read_table(spark, data_dir, "state_docs"))


def state_snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest usable snapshot of each kind of state."""
    return state.state_snapshot_restore(read_table(spark, data_dir, "state_docs"))


def history_merge_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest history after the latest digest batch."""
    return digest_run.history_merge_sorted(
        read_table(spark, data_dir, "delivery_log"), _sent(spark, data_dir), read_table(spark, data_dir, "state_docs")
    )


def pending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish candidates, then stage those not alerted before."""
    root = job_path(spark, "pending")
    clean_rows = clean_listings_of(spark, data_dir)
    candidates = flip.flip_analysis_run(spark, clean_rows, root)
    return flip.pending_alerts(spark, candidates, _sent(spark, data_dir), clean_rows, root)


def history_append_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm the latest run date's pending alerts into the alert history."""
    root = job_path(spark, "alerts")
    clean_rows = clean_listings_of(spark, data_dir)
    candidates = flip.flip_analysis_run(spark, clean_rows, root)
    pending = flip.pending_alerts(spark, candidates, _sent(spark, data_dir), clean_rows, root)
    return flip.confirm_alerts(spark, read_table(spark, data_dir, "state_docs"), pending, root)


def alert_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert history after replaying every run date in order."""
    return flip.alert_history_replay(flip_opportunities(spark, data_dir), read_table(spark, data_dir, "state_docs"))


def digest_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch fresh count, commit flag and history size over a full replay."""
    return digest_run.digest_history_replay(clean_listings_of(spark, data_dir), read_table(spark, data_dir, "delivery_log"))


def daily_cycle_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and alert cycle of every run date, each from the histories before it."""
    clean_rows = clean_listings_of(spark, data_dir)
    return cycle.daily_cycle_backfill(
        spark, clean_rows, valuation.flip_opportunities(clean_rows), read_table(spark, data_dir, "delivery_log"),
        read_table(spark, data_dir, "state_docs"), job_path(spark, "daily_cycle", uuid.uuid4().hex)
    )


# Bot commands ------------------------------------------------------------------

def decode_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot commands decoded from raw updates."""
    return commands.decode_commands(read_table(spark, data_dir, "chat_updates"))


def subscriber_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bot subscribers."""
    return _subscribers(spark, data_dir)


def command_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reply per decoded bot command."""
    return commands.command_replies(commands.decode_commands(read_table(spark, data_dir, "chat_updates")))


# Extraction and collection ------------------------------------------------------

def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-page URLs of every search."""
    return extract.page_frontier(read_table(spark, data_dir, "search_urls"))


def extract_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-card links of stored result pages."""
    return extract.extract_card_links(read_table(spark, data_dir, "crawl_pages"))


def first_seen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crawl's links at their first appearance before the walk stops."""
    return extract.first_seen_links(read_table(spark, data_dir, "crawl_pages"))


def extract_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of each first-seen link's detail page."""
    return extract.extract_detail_fields(read_table(spark, data_dir, "crawl_pages"))


def pivot_detail_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail-page fields completed from label/value rows."""
    return extract.pivot_detail_attributes(read_table(spark, data_dir, "crawl_pages"))


def amenity_text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows of the card-and-detail portal."""
    return extract.portal_a_rows(read_table(spark, data_dir, "crawl_pages"))


def explode_embedded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialized records of stored embedded pages."""
    return extract.explode_embedded_records(read_table(spark, data_dir, "crawl_pages"))


def embedded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows of the embedded-records portal."""
    pages = read_table(spark, data_dir, "crawl_pages")
    return extract.embedded_listings(extract.embedded_records(pages)).drop("page_no")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both portals' raw rows in ingest order."""
    return collect.raw_rows(read_table(spark, data_dir, "crawl_pages"), read_table(spark, data_dir, "search_urls"))


def collect_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages to clean listings, written per run date."""
    return collect.collect_clean_listings(
        spark, read_table(spark, data_dir, "crawl_pages"), read_table(spark, data_dir, "search_urls"), job_path(spark, "collect")
    )


def extraction_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, portal and field, how many collected listings have it."""
    pages, searches = read_table(spark, data_dir, "crawl_pages"), read_table(spark, data_dir, "search_urls")
    return crawl_reports.extraction_health_report(collect_clean_listings(spark, data_dir), pages, searches)


def refetch_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings found on result pages whose detail page was never fetched."""
    return crawl_reports.refetch_detail_pages(read_table(spark, data_dir, "crawl_pages"), first_seen_links(spark, data_dir))


def merge_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing table keyed by link, first-loaded version kept."""
    table = job_path(spark, "listing_table", uuid.uuid4().hex)
    return collect.merge_clean_listings(spark, clean_listings_of(spark, data_dir), table)


# Runs that publish ----------------------------------------------------------------

def flip_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flip analysis published as table, CSV, JSON Lines and report."""
    return flip.flip_analysis_run(spark, clean_listings_of(spark, data_dir), job_path(spark, "flip"))


def daily_digest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest messages and outbox of every batch, written per batch."""
    return digest_run.daily_digest_run(
        spark, clean_listings_of(spark, data_dir, *digest_run.CARD_COLUMNS), _sent(spark, data_dir), _subscribers(spark, data_dir),
        job_path(spark, "digest")
    )


def digest_commit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery summary per batch, committed links merged into history."""
    return digest_run.digest_commit_run(
        spark,
        read_table(spark, data_dir, "delivery_log"),
        _sent(spark, data_dir),
        read_table(spark, data_dir, "state_docs"),
        job_path(spark, "digest_commit"),
    )


def scheduled_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily chain for the latest run date with listing pages."""
    return daily.scheduled_daily_run(
        spark,
        read_table(spark, data_dir, "crawl_pages"),
        read_table(spark, data_dir, "search_urls"),
        _sent(spark, data_dir),
        read_table(spark, data_dir, "chat_updates"),
        job_path(spark, "daily"),
    )


def sink_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings written as CSV per run date and read back."""
    path = job_path(spark, "clean_listings_csv")
    clean_rows = clean_listings_of(spark, data_dir)
    files.write_listings_csv(clean_rows, path)
    schema = StructType([f for f in schemas.CLEAN_LISTINGS.fields if f.name != "run_date"] + [schemas.CLEAN_LISTINGS["run_date"]])
    return files.read_listings_csv(spark, path, schema).select(*schemas.CLEAN_COLUMNS).join(
        clean_rows.select("run_date").distinct(), "run_date", "left_semi")


def sink_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates written as JSON Lines per run date and read back."""
    root = job_path(spark, "records")
    stored = flip.flip_analysis_run(spark, clean_listings_of(spark, data_dir), root)
    return files.read_records_json(spark, f"{root}/candidates_json", schemas.CANDIDATES).select(*schemas.CANDIDATE_COLUMNS).join(
        stored.select("run_date").distinct(), "run_date", "left_semi"
    )


def sink_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports written as text per run date and read back."""
    root = job_path(spark, "reports")
    clean_rows = clean_listings_of(spark, data_dir)
    flip.flip_analysis_run(spark, clean_rows, root)
    back = files.read_report_text(spark, f"{root}/report").join(clean_rows.select("run_date").distinct(), "run_date", "left_semi")
    return back.select("run_date", (F.col("report") == "").alias("is_empty"), "report")
