"""Batch jobs over the landed desk tables.

Each job takes a session and the folder holding the landed Parquet tables (``trade_reports``,
``trade_report_lines``, ``quote_requests``, ``rfq_messages``, ``counterparty_static``, ``instrument_static``) and
returns a DataFrame. Jobs that publish or land data write under a fresh run folder of the session's checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trade_context.functions.dates import Lookback, utc_day
from trade_context.operators.enrichment import enrich, enrich_as_of
from trade_context.operators.as_reported import enrich_as_reported
from trade_context.operators.curation import judge_reports
from trade_context.operators.follow_up import follow_up_trades
from trade_context.operators.follow_up_score import followed, score_follow_up, train_follow_up
from trade_context.operators.history import (
    most_frequent_key,
    trade_side_flags,
    trades_for_instrument,
    trades_for_pair,
    trades_in_lookback,
)
from trade_context.operators.latest_trades import latest_trades
from trade_context.operators.metrics import PAIR_GROUPS, Metric, MetricGroup, pair_profile, selected_columns
from trade_context.operators.nightly import load_nights
from trade_context.operators.price_bands import daily_price_sketches, price_bands
from trade_context.operators.quality import trade_load_validation
from trade_context.operators.rankings import most_liquid_instruments, number_in_order, top_entities_per_instrument
from trade_context.operators.rollups import (
    approx_distinct_entities,
    approx_price_quantiles,
    entity_activity_summary,
    instrument_daily_volume,
    instrument_liquidity,
    instrument_liquidity_series,
    month_ends,
    pair_daily_rollup,
    pair_monthly_volume,
    pair_profile_month_ends,
)
from trade_context.operators.synthetic import (
    counterparty_instrument_grid,
    dimension_limit,
    first_counterparties,
    first_instruments,
    synthetic_trades,
)
from trade_context.plans.workspace import new_run_folder, read_table
from trade_context.schemas import METRIC_COLUMNS, TRADE_REPORT_FIELDS
from trade_context.sinks.documents import metadata_documents, write_documents
from trade_context.sinks.tables import read_history_table, read_snapshots, write_history_table, write_snapshot
from trade_context.sinks.trade_export import write_trade_reports
from trade_context.sources.requests import accepted_requests, parse_rfq_messages, rejected_messages, side_flags
from trade_context.sources.static import counterparties, instruments
from trade_context.sources.trades import (
    history_from_parsed_lines,
    history_from_reports,
    load_summary,
    parse_trade_lines,
    reported_history,
    read_trade_json_lines,
    trade_line_rejects,
)

# Nightly valuation date of the landed history.
VALUATION_DATE = dt.date(2021, 11, 30)
# First day whose requests get a follow-up score; the model learns from those whose days were over by then.
FIRST_SCORED, FOLLOW_UP_DAYS = dt.date(2021, 7, 1), 7
# Start of the desk's volume-since-start report.
VOLUME_SINCE_START = dt.date(2020, 3, 15)
# First and last day of the landed trade history.
HISTORY_FIRST_DAY = dt.date(2019, 1, 1)
HISTORY_LAST_DAY = dt.date(2021, 12, 31)
# Seed, end time and size of generated trade histories.
SYNTHETIC_SEED = 20211130
SYNTHETIC_END = dt.datetime(2021, 11, 30, 0, 0, 0)
SYNTHETIC_DIMENSION_ROWS = 10
# Masks of the desk's selected-metric reports.
SELECTED_METRICS_MASK = int(MetricGroup.VOLUME | MetricGroup.LIQUIDITY | MetricGroup.BIAS)
SELECTED_DOCUMENT_MASK = int(MetricGroup.LIQUIDITY)
# The desk's custom metric: the largest single trade of the pair over the past month.
MAX_QTY_MONTH = Metric(name="max_qty_month", keys="pair", lookback=Lookback.MONTH, aggregate=F.max, column="qty", default=0, merge=F.max)
# Sums and counts for replays: quantity bought by the pair over the month, trades in the instrument since 1 January.
BUY_QTY_MONTH = Metric(name="buy_qty_month", keys="pair", lookback=Lookback.MONTH, aggregate=F.sum, column="buy_qty", merge=F.sum)
INSTRUMENT_TRADES_YTD = Metric(
    name="instrument_trades_ytd", keys="instrument", lookback=Lookback.YTD, aggregate=F.count, column="trade_date", merge=F.sum
)

HISTORY_OUT = ["trade_report_id", "trader_id", "entity_id", "instrument_id", "qty", "price", "trade_date", "currency", "side"]


def trade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade history read from typed trade capture reports, with report ids."""
    return history_from_reports(read_table(spark, tables_dir, "trade_reports"))


def recent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade history without the years before the longest lookback of the valuation date."""
    since = VALUATION_DATE.replace(year=VALUATION_DATE.year - 1)
    return history_from_reports(read_table(spark, tables_dir, "trade_reports"), since=since)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_requests")


def _request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _requests(spark, tables_dir).select("rfq_id", "entity_id", "instrument_id")


# --- Request enrichment -------------------------------------------------------------------------------------------


def rfq_batch_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged quote request with the twelve trade-history metrics at the valuation date."""
    return enrich(_request_keys(spark, tables_dir), recent_history(spark, tables_dir), as_of=VALUATION_DATE)


def rfq_enrich_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve metrics at the valuation date counting only trades dated on or before it."""
    return enrich(
        _request_keys(spark, tables_dir), recent_history(spark, tables_dir), as_of=VALUATION_DATE, point_in_time=True
    )


def rfq_replay_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past requests replayed at their own UTC request date with only the trades dated by then."""
    return enrich_as_of(_dated_requests(spark, tables_dir), trade_history(spark, tables_dir), "request_date", point_in_time=True)


def rfq_replay_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past requests replayed at their own moment, with only the trades whose reports had come in by then."""
    requests = _requests(spark, tables_dir).select(
        "rfq_id", "entity_id", "instrument_id", utc_day("requested_at").alias("request_date"), "requested_at"
    )
    history = reported_history(read_table(spark, tables_dir, "trade_reports"))
    return enrich_as_reported(requests, history, "requested_at").drop("requested_at")


def _dated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    day = utc_day(F.col("requested_at")).alias("request_date")
    return _requests(spark, tables_dir).select("rfq_id", "entity_id", "instrument_id", day)


def rfq_replay_point_in_time_custom_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past requests replayed at their own date, with the pair's largest trade quantity of the month before it."""
    history = trade_history(spark, tables_dir)
    return enrich_as_of(_dated_requests(spark, tables_dir), history, "request_date", custom=[MAX_QTY_MONTH])


def rfq_replay_additive_custom_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past requests replayed at their own date, with the pair's bought quantity of the month before it and the
    instrument's trades since 1 January."""
    history = trade_history(spark, tables_dir).withColumn("buy_qty", F.when(F.col("side") < 2, F.col("qty")))
    custom = [BUY_QTY_MONTH, INSTRUMENT_TRADES_YTD]
    return enrich_as_of(_dated_requests(spark, tables_dir), history, "request_date", custom=custom)


def rfq_replay_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past requests with the usual traded price range of their instrument over the week, month and year before them."""
    day = utc_day(F.col("requested_at")).alias("request_date")
    requests = _requests(spark, tables_dir).select("rfq_id", "instrument_id", day, "price")
    return price_bands(requests, daily_price_sketches(trade_history(spark, tables_dir)), "request_date")


def rfq_latest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past requests with the five latest trades of their entity in their instrument, one row each."""
    reports = read_table(spark, tables_dir, "trade_reports")
    history = history_from_reports(reports, keep=("trade_report_id", "transact_time"))
    found = latest_trades(_dated_requests(spark, tables_dir), history, "request_date")
    wire_names = {"trade_date": "trade_day", "qty": "last_qty", "price": "last_px"}
    return found.withColumnsRenamed(wire_names).select(
        "rfq_id", "entity_id", "instrument_id", "request_date", "rank", "trade_report_id", "trade_day", "side", "last_qty", "last_px"
    )


def rfq_follow_up_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each recent request was to be followed by a trade within a week, learnt from the requests before them."""
    requests, history = _dated_requests(spark, tables_dir), trade_history(spark, tables_dir)
    learnt_until = FIRST_SCORED - dt.timedelta(days=FOLLOW_UP_DAYS + 1)
    model = train_follow_up(requests.where(F.col("request_date") <= learnt_until), history, days=FOLLOW_UP_DAYS)
    recent = followed(requests.where(F.col("request_date") >= FIRST_SCORED), history, days=FOLLOW_UP_DAYS)
    return score_follow_up(recent, history, model)


def rfq_follow_up_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each past request the first day on which its entity then traded its instrument, and how much."""
    return follow_up_trades(_dated_requests(spark, tables_dir), trade_history(spark, tables_dir))


def rfq_enrich_from_landed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the twelve metrics, read from the trade history landed as a table partitioned by trade
    day. Each profile's lookback filter prunes day partitions, so the enrichment reads about a year of history
    however long the landed history grows; results equal the enrichment from the reports."""
    history = trade_history(spark, tables_dir)
    path = new_run_folder(spark, "rfq_enrich_from_landed_history") + "/history"
    write_history_table(history, path)
    landed = read_history_table(spark, path, history.schema)
    return enrich(_request_keys(spark, tables_dir), landed, as_of=VALUATION_DATE)


def rfq_enrich_selected_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with only the volume, liquidity and bias groups (mask 13); other metrics are absent."""
    return enrich(
        _request_keys(spark, tables_dir),
        recent_history(spark, tables_dir),
        as_of=VALUATION_DATE,
        metrics=SELECTED_METRICS_MASK,
    )


def rfq_enrich_custom_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with the twelve metrics plus the pair's largest trade quantity of the past month."""
    return enrich(
        _request_keys(spark, tables_dir),
        recent_history(spark, tables_dir),
        as_of=VALUATION_DATE,
        custom=[MAX_QTY_MONTH],
    )


def rfq_enrich_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched requests carrying the requesting trader's name and legal entity name from the counterparty master.
    The names come from the request's trader; the metrics use the request's own entity."""
    reqs = _requests(spark, tables_dir).select("rfq_id", "trader_id", "entity_id", "instrument_id")
    enriched = enrich(reqs, recent_history(spark, tables_dir), as_of=VALUATION_DATE)
    names = read_table(spark, tables_dir, "counterparty_static").select(
        F.col("trader_id").alias("_trader"), "trader_name", "legal_entity_name"
    )
    joined = enriched.join(names, enriched["trader_id"] == F.col("_trader"), "left")
    return joined.select(
        "rfq_id", "trader_id", "trader_name", "legal_entity_name", "entity_id", "instrument_id", *METRIC_COLUMNS
    )


def requests_with_master_entity(requests: DataFrame, counterparty_master: DataFrame) -> DataFrame:
    """Add ``resolved_entity_id``: the request's entity when the counterparty master knows it, otherwise the legal
    entity of the request's trader in the master (null when neither is known). The master is joined twice, each
    time by a de-duplicated key, so no request row is repeated."""
    traders = counterparty_master.select(
        F.col("trader_id").alias("_trader"), F.col("legal_entity_id").alias("_trader_entity")
    ).dropDuplicates(["_trader"])
    entities = counterparty_master.select(F.col("legal_entity_id").alias("_known_entity")).distinct()
    joined = requests.join(traders, requests["trader_id"] == F.col("_trader"), "left").join(
        entities, requests["entity_id"] == F.col("_known_entity"), "left"
    )
    resolved = F.when(F.col("_known_entity").isNotNull(), F.col("entity_id")).otherwise(F.col("_trader_entity"))
    return joined.select(*[F.col(c) for c in requests.columns], resolved.alias("resolved_entity_id"))


def rfq_enrich_entity_from_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with the twelve metrics keyed by the resolved entity: the request's own entity when the
    counterparty master knows it, else its trader's legal entity from the master, so a known trader's request with a
    missing or mistyped entity is still valued against its counterparty's history."""
    reqs = _requests(spark, tables_dir).select("rfq_id", "trader_id", "entity_id", "instrument_id")
    resolved = requests_with_master_entity(reqs, read_table(spark, tables_dir, "counterparty_static"))
    keyed = resolved.select(
        "rfq_id", "trader_id", F.col("entity_id").alias("requested_entity_id"),
        F.col("resolved_entity_id").alias("entity_id"), "instrument_id",
    )
    enriched = enrich(keyed, recent_history(spark, tables_dir), as_of=VALUATION_DATE)
    return enriched.select(
        "rfq_id", "trader_id", "requested_entity_id", F.col("entity_id").alias("resolved_entity_id"), "instrument_id",
        *METRIC_COLUMNS,
    )


def instrument_reference_prices(instrument_master: DataFrame) -> DataFrame:
    """One reference price per ISIN: the price when every priced row of the ISIN agrees, else null."""
    return (
        instruments(instrument_master)
        .groupBy("isin")
        .agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
        .select("isin", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("ref_price"))
    )


def rfq_enrich_with_instrument_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with their price, the instrument's reference price and the pair's average traded price of the
    past week side by side."""
    reqs = _requests(spark, tables_dir).select("rfq_id", "entity_id", "instrument_id", "price")
    enriched = enrich(reqs, recent_history(spark, tables_dir), as_of=VALUATION_DATE, metrics=MetricGroup.AVG_PRICE)
    refs = instrument_reference_prices(read_table(spark, tables_dir, "instrument_static"))
    joined = enriched.join(refs, enriched["instrument_id"] == refs["isin"], "left")
    return joined.select("rfq_id", "instrument_id", "price", "ref_price", "avg_price_week")


# --- Pair and instrument metrics ------------------------------------------------------------------------------------


def _pair_metrics(spark: SparkSession, tables_dir: str, groups: MetricGroup, columns: list[str], **kw) -> DataFrame:
    profile = pair_profile(trade_history(spark, tables_dir), as_of=VALUATION_DATE, groups=groups, all_pairs=True, **kw)
    return profile.select("entity_id", "instrument_id", *columns)


def pair_trade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's trade counts today and over the past week, month and year."""
    return _pair_metrics(spark, tables_dir, MetricGroup.TOTAL_TRADES, selected_columns(MetricGroup.TOTAL_TRADES))


def pair_traded_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's gross traded quantity over the past week, month and year."""
    return _pair_metrics(spark, tables_dir, MetricGroup.VOLUME, ["volume_week", "volume_month", "volume_year"])


def pair_volume_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's traded quantity since 1 January of the valuation year."""
    return _pair_metrics(spark, tables_dir, MetricGroup.VOLUME, ["volume_ytd"])


def pair_volume_since_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's traded quantity since a given start date, with no one-year limit."""
    profile = pair_profile(
        trade_history(spark, tables_dir),
        as_of=VALUATION_DATE,
        groups=MetricGroup.VOLUME,
        ytd_start=VOLUME_SINCE_START,
        all_pairs=True,
    )
    return profile.select("entity_id", "instrument_id", F.col("volume_ytd").alias("volume_since"))


def pair_trade_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's percentage of buys over the past week and month, by trade count."""
    return _pair_metrics(spark, tables_dir, MetricGroup.BIAS, selected_columns(MetricGroup.BIAS))


def pair_average_price_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's unweighted mean traded price over the past week, rounded half up."""
    return _pair_metrics(spark, tables_dir, MetricGroup.AVG_PRICE, ["avg_price_week"])


def instrument_liquidity_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity traded in each instrument over the past month across all entities."""
    return instrument_liquidity(trade_history(spark, tables_dir), as_of=VALUATION_DATE)


def pair_profile_snapshot(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Nightly snapshot of the eleven pair metrics for every pair of the history, stored under its valuation date in the
    table at ``path`` (a fresh one by default) and read back. Running a date again replaces that date's rows only."""
    profile = pair_profile(trade_history(spark, tables_dir), as_of=VALUATION_DATE, groups=PAIR_GROUPS, all_pairs=True)
    path = path or new_run_folder(spark, "pair_profile_snapshot") + "/snapshot"
    write_snapshot(profile, path, VALUATION_DATE)
    stored = read_snapshots(spark, path).where(F.col("as_of") == F.lit(VALUATION_DATE))
    return stored.select("as_of", "entity_id", "instrument_id", *selected_columns(PAIR_GROUPS))


def pair_profile_nightly_update(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The profile of each pair after every night whose export files touched it, from day totals stored at ``path`` and
    updated from the new files alone."""
    path = path or new_run_folder(spark, "pair_profile_nightly_update")
    load_nights(spark, read_table(spark, tables_dir, "trade_report_lines"), f"{path}/totals", f"{path}/profiles")
    profiles = read_snapshots(spark, f"{path}/profiles")
    return profiles.select("as_of", "entity_id", "instrument_id", *selected_columns(PAIR_GROUPS))


def pair_metrics_without_resent_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven pair metrics as reported, and again (``*_once``) with each resent trade report counted once."""
    history, cols = trade_history(spark, tables_dir), selected_columns(PAIR_GROUPS)
    every = pair_profile(history, as_of=VALUATION_DATE, all_pairs=True)
    once = pair_profile(history.dropDuplicates(["trade_report_id"]), as_of=VALUATION_DATE, all_pairs=True)
    once = once.withColumnsRenamed({c: f"{c}_once" for c in cols})
    return every.join(once, ["entity_id", "instrument_id"]).select(
        "entity_id", "instrument_id", *cols, *[f"{c}_once" for c in cols]
    )


def pair_profile_month_ends_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time month and year pair metrics at every month end of the history, for back-testing."""
    ends = month_ends(HISTORY_FIRST_DAY, HISTORY_LAST_DAY)
    return pair_profile_month_ends(trade_history(spark, tables_dir), first=ends[0], last=ends[-1])


def instrument_liquidity_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument's trailing one-month traded quantity on every day of the history."""
    return instrument_liquidity_series(trade_history(spark, tables_dir), first=HISTORY_FIRST_DAY, last=HISTORY_LAST_DAY)


def entity_activity_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legal entity, trade counts, volume and distinct instruments over the past week, month and year."""
    return entity_activity_summary(trade_history(spark, tables_dir), as_of=VALUATION_DATE)


def pair_daily_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rolled up per entity, instrument and trade day."""
    return pair_daily_rollup(trade_history(spark, tables_dir))


def instrument_daily_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quantity, trade count and distinct entities per instrument."""
    return instrument_daily_volume(trade_history(spark, tables_dir))


def pair_monthly_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month trade count, gross and bought quantity per pair."""
    return pair_monthly_volume(trade_history(spark, tables_dir))


def most_liquid_instruments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most traded instruments of the past month."""
    return most_liquid_instruments(trade_history(spark, tables_dir), as_of=VALUATION_DATE, k=20)


def top_entities_per_instrument_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each instrument, the three entities that traded the most of it over the past year."""
    return top_entities_per_instrument(trade_history(spark, tables_dir), as_of=VALUATION_DATE, k=3)


def approx_distinct_entities_per_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct entities that traded each instrument over the whole history."""
    return approx_distinct_entities(trade_history(spark, tables_dir))


def approx_price_quantiles_per_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile traded price per instrument over the past year."""
    return approx_price_quantiles(trade_history(spark, tables_dir), as_of=VALUATION_DATE, lookback=Lookback.YEAR)


# --- Selections and flags ---------------------------------------------------------------------------------------


def trades_for_busiest_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade of the pair with the most trade reports (ties to the smaller entity, then instrument)."""
    reports = read_table(spark, tables_dir, "trade_reports")
    key = most_frequent_key(reports, ["entity_id", "security_id"])
    return trades_for_pair(trade_history(spark, tables_dir), key["entity_id"], key["security_id"]).select(*HISTORY_OUT)


def trades_for_busiest_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade in the instrument with the most trade reports, across all entities."""
    reports = read_table(spark, tables_dir, "trade_reports")
    key = most_frequent_key(reports, ["security_id"])
    return trades_for_instrument(trade_history(spark, tables_dir), key["security_id"]).select(*HISTORY_OUT)


def trades_in_month_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades inside the month lookback of the valuation date, with no upper bound."""
    return trades_in_lookback(recent_history(spark, tables_dir), Lookback.MONTH, as_of=VALUATION_DATE).select(*HISTORY_OUT)


def trade_side_flags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade report marked as buy (side < 2) or sell (side > 1)."""
    reports = read_table(spark, tables_dir, "trade_reports").select("trade_report_id", "side")
    return trade_side_flags(reports)


def rfq_side_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote request marked as buy ('B') or sell ('S'), case and blanks significant."""
    return side_flags(_requests(spark, tables_dir).select("rfq_id", "side"))


# --- Loading, parsing and quality -------------------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_report_lines")


def trade_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load trade export lines into the history: one row per line that is one JSON object. The history lands as a
    Parquet table and unreadable lines in a quarantine table; the landed history is returned."""
    parsed = parse_trade_lines(_lines(spark, tables_dir))
    run = new_run_folder(spark, "trade_history_load")
    history_from_parsed_lines(parsed, keep=("line_id",)).write.parquet(f"{run}/history")
    parsed.where(F.col("load_status") == "rejected").select("line_id", "file_name", "line").write.parquet(f"{run}/rejects")
    return spark.read.parquet(f"{run}/history")


def trade_line_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade export lines that are neither blank nor one JSON object."""
    return trade_line_rejects(_lines(spark, tables_dir))


def trade_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records loaded, lines rejected and the schema of a trade history load."""
    return load_summary(_lines(spark, tables_dir))


def trade_history_from_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trade reports landed as the history table partitioned by trade day (no-day rows included), read
    back."""
    history = trade_history(spark, tables_dir)
    path = new_run_folder(spark, "trade_history_from_reports") + "/history"
    write_history_table(history, path)
    schema = history.schema
    return read_history_table(spark, path, schema).select(*HISTORY_OUT)


def trade_history_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean trade history: resent copies removed and instrument ids matched to the master. All reports land in one
    table by verdict, so those that cannot be used are quarantined beside the clean ones, with the reason."""
    judged = judge_reports(read_table(spark, tables_dir, "trade_reports"), read_table(spark, tables_dir, "instrument_static"))
    path = new_run_folder(spark, "trade_history_curated") + "/reports"
    judged.write.partitionBy("verdict").parquet(path)
    clean = spark.read.schema(judged.schema).parquet(path).where(F.col("verdict") == "clean")
    renamed = clean.drop("trade_date").withColumnsRenamed({"day": "trade_date", "last_qty": "qty", "last_px": "price"})
    return renamed.select(*HISTORY_OUT)


def trade_load_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the trade report load, one row per check."""
    return trade_load_validation(
        read_table(spark, tables_dir, "trade_reports"),
        read_table(spark, tables_dir, "counterparty_static"),
        read_table(spark, tables_dir, "instrument_static"),
    )


def rfq_message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request feed messages read leniently into typed requests."""
    parsed = parse_rfq_messages(read_table(spark, tables_dir, "rfq_messages"))
    return accepted_requests(parsed, keep=("seq_no",))


def rfq_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request feed messages that cannot be read as a typed request."""
    return rejected_messages(parse_rfq_messages(read_table(spark, tables_dir, "rfq_messages")))


def counterparty_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty master as trader and legal entity id pairs."""
    return counterparties(read_table(spark, tables_dir, "counterparty_static"))


def instrument_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument master as ISIN and reference price, rows whose price starts with a digit."""
    return instruments(read_table(spark, tables_dir, "instrument_static"))


# --- Publishing and export -----------------------------------------------------------------------------------------


def _published(spark: SparkSession, enriched: DataFrame, job: str) -> DataFrame:
    docs = metadata_documents(enriched, id_col="rfq_id")
    path = new_run_folder(spark, job) + "/documents"
    write_documents(docs, path)
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.id").alias("rfq_id"), F.col("value").alias("document"))


def metadata_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched request published as one JSON document under the wire names, written to a JSON-lines sink
    and read back."""
    enriched = enrich(_request_keys(spark, tables_dir), recent_history(spark, tables_dir), as_of=VALUATION_DATE)
    return _published(spark, enriched, "metadata_json_documents")


def metadata_json_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request documents carrying only the liquidity group (mask 4)."""
    enriched = enrich(
        _request_keys(spark, tables_dir),
        recent_history(spark, tables_dir),
        as_of=VALUATION_DATE,
        metrics=SELECTED_DOCUMENT_MASK,
    )
    return _published(spark, enriched, "metadata_json_selected")


def _export(spark: SparkSession, tables_dir: str, job: str) -> str:
    path = new_run_folder(spark, job) + "/trade_reports"
    write_trade_reports(read_table(spark, tables_dir, "trade_reports"), path, compression="gzip")
    return path


def trade_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade reports written as gzipped JSON lines with the fifteen wire fields, read back as text."""
    path = _export(spark, tables_dir, "trade_report_export")
    text = spark.read.text(path)
    return text.select(
        F.get_json_object("value", "$.TradeReportId").cast("bigint").alias("trade_report_id"),
        F.col("value").alias("line"),
    )


def trade_report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade reports exported as JSON lines and loaded back with the trade line loader."""
    path = _export(spark, tables_dir, "trade_report_roundtrip")
    parsed = parse_trade_lines(read_trade_json_lines(spark, path))
    return history_from_parsed_lines(parsed, keep=("trade_report_id",)).select(*HISTORY_OUT)


def trades_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade reports numbered by transaction time, then report id."""
    reports = read_table(spark, tables_dir, "trade_reports").select("trade_report_id", "transact_time")
    return number_in_order(reports, ["transact_time", "trade_report_id"]).select(
        "position", "trade_report_id", "transact_time"
    )


# --- Dimensions and generated data ----------------------------------------------------------------------------------


def _masters(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        counterparties(read_table(spark, tables_dir, "counterparty_static")),
        instruments(read_table(spark, tables_dir, "instrument_static")),
    )


def dimension_limit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten counterparties by trader id and the first ten valid instruments by ISIN, then price."""
    cp, inst = _masters(spark, tables_dir)
    return dimension_limit(cp, inst, SYNTHETIC_DIMENSION_ROWS)


def counterparty_instrument_grid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counterparty paired with every valid instrument."""
    cp, inst = _masters(spark, tables_dir)
    return counterparty_instrument_grid(cp, inst)


REPORT_COLUMNS = [c for _, c, _ in TRADE_REPORT_FIELDS]


def synthetic_trade_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded trade history for the first ten counterparties and instruments, written as JSON lines in
    transaction-time order and read back through the trade line loader's parser."""
    cp, inst = _masters(spark, tables_dir)
    trades = synthetic_trades(
        first_counterparties(cp, SYNTHETIC_DIMENSION_ROWS),
        first_instruments(inst, SYNTHETIC_DIMENSION_ROWS),
        seed=SYNTHETIC_SEED,
        end=SYNTHETIC_END,
        priced_only=False,
    )
    path = new_run_folder(spark, "synthetic_trade_generation") + "/trades"
    write_trade_reports(trades, path)
    parsed = parse_trade_lines(read_trade_json_lines(spark, path))
    return parsed.where(F.col("load_status") == "loaded").select(*REPORT_COLUMNS)


def synthetic_trades_from_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded, reproducible synthetic trade history for the whole counterparty-instrument grid."""
    cp, inst = _masters(spark, tables_dir)
    return synthetic_trades(cp, inst, seed=SYNTHETIC_SEED, end=SYNTHETIC_END, min_trades=1, max_trades=15).select(
        *REPORT_COLUMNS
    )

