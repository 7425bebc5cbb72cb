"""trade_context: trade-history context for requests for quote, as Spark DataFrame jobs.

Given requests for quote and a history of trade capture reports, it appends how often, how much, at what price and
in which direction each counterparty has traded each instrument lately, and how liquid the instrument is, at one
valuation date or at each request's own date, for tables and for streams.
"""

from trade_context.operators.enrichment import enrich, enrich_as_of
from trade_context.operators.metrics import Metric, MetricGroup

__all__ = ["Metric", "MetricGroup", "enrich", "enrich_as_of"]
