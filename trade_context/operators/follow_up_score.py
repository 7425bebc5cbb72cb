"""How likely a request is to be followed by a trade: logistic regression on what its trade history said at the time.

The features of a request are its twelve metrics over the trades dated up to its own day, so a later trade can change no
score. The model is fitted by Spark to all past requests whose outcome is known, and is a dozen numbers in the end, so
requests are scored by a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trade_context.operators.enrichment import enrich_as_of
from trade_context.operators.metrics import PAIR_KEYS
from trade_context.schemas import METRIC_COLUMNS

DAYS = 7
PENALTY, ROUNDS = 1e-4, 100
#: Metrics that can be negative or are shares stay as they are; counts and quantities are taken by their logarithm.
PLAIN = ("buy_pct_week", "buy_pct_month")


def followed(requests: DataFrame, history: DataFrame, date_col: str = "request_date", *, days: int = DAYS) -> DataFrame:
    """Add ``followed``: whether the request's entity traded its instrument 1 to ``days`` days after ``date_col``.

    Null keys and dates never are. The days after each request are looked up among the trading days of its key, so requests
    meet no single trades, and a long history is not multiplied.
    """
    keys = list(PAIR_KEYS)
    traded = history.select(*keys, "trade_date").dropna().distinct()
    after = F.explode(F.sequence(F.date_add(date_col, 1), F.date_add(date_col, days))).alias("trade_date")
    asked = requests.select(*keys, date_col).dropna().distinct().select(*keys, date_col, after)
    marked = asked.join(traded, [*keys, "trade_date"]).select(*keys, date_col).distinct().withColumn("followed", F.lit(True))
    found = requests.join(marked, [*keys, date_col], "left")
    return found.select(*[F.col(c) for c in requests.columns], F.coalesce("followed", F.lit(False)).alias("followed"))


SCALED = tuple(c for c in METRIC_COLUMNS if c not in PLAIN)
FEATURES = (*PLAIN, *SCALED, "rate_week_to_year")


def _features() -> Column:
    """The FEATURES of an enriched request as an array. Its functions keep the code that Spark makes for a row short."""
    plain, scaled = (F.array(*[F.col(c).cast("double") for c in names]) for names in (PLAIN, SCALED))
    rate = F.log1p(52.0 * F.col("trades_week")) - F.log1p(F.col("trades_year").cast("double"))
    return F.concat(plain, F.transform(scaled, lambda x: F.signum(x) * F.log1p(F.abs(x))), F.array(rate))


@dataclass(frozen=True)
class FollowUpModel:
    """The weight of each feature, and the log-odds of a request whose features are all 0."""

    weights: dict[str, float]
    start: float

    def score(self) -> Column:
        """The chance that an enriched request is followed, 0 to 1."""
        weights = F.array(*[F.lit(float(self.weights.get(name, 0.0))) for name in FEATURES])
        parts = F.zip_with(_features(), weights, lambda feature, weight: feature * weight)
        total = F.aggregate(parts, F.lit(float(self.start)), lambda so_far, part: so_far + part)
        return 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))


def train_follow_up(requests: DataFrame, history: DataFrame, date_col: str = "request_date", *, days: int = DAYS) -> FollowUpModel:
    """Fit the model to past requests. They must be old enough for their ``days`` days to be over.

    Requests without a date are left out. Without any request left every one scores 0.5, and where all or none were
    followed all score near 1 or 0.
    """
    known = followed(requests.where(F.col(date_col).isNotNull()), history, date_col, days=days)
    known = enrich_as_of(known, history, date_col)
    rows = known.select(F.col("followed").cast("double").alias("label"), _features().alias("features")).persist()
    try:
        total, positive = rows.agg(F.count("*"), F.sum("label")).first()
        if not total:
            return FollowUpModel({}, 0.0)
        if positive in (0, total):
            return FollowUpModel({}, 30.0 if positive else -30.0)
        vectors = rows.select("label", array_to_vector("features").alias("features"))
        fitted = LogisticRegression(regParam=PENALTY, maxIter=ROUNDS).fit(vectors)
        return FollowUpModel(dict(zip(FEATURES, map(float, fitted.coefficients), strict=True)), float(fitted.intercept))
    finally:
        rows.unpersist()


def score_follow_up(requests: DataFrame, history: DataFrame, model: FollowUpModel, date_col: str = "request_date") -> DataFrame:
    """Add ``score``, how likely each request is to be followed, from the trades dated up to ``date_col`` alone."""
    return enrich_as_of(requests, history, date_col).select(*requests.columns, model.score().alias("score"))
