"""One made-up diary of trades, and helpers that write trades as the feed's single-quoted JSON lines.

The diary is laid around 31 March 2022: most rows lie on the first day of a lookback that ends then, or one day before it.
Every quantity is another prime number, so that a sum shows which trades are in it.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trade_context.sources.trades import load_trade_lines, read_trade_json_lines

ENTITY, OTHER_ENTITY, TRADER = 71, 72, 905
INSTRUMENT, OTHER_INSTRUMENT = "ZZ00000BOND1", "ZZ00000BOND2"
DIARY_DAY = dt.date(2022, 3, 31)

# (entity, instrument, day as written, quantity, price, side)
DIARY = [
    (ENTITY, INSTRUMENT, "2022-04-02", 43, 12.0, 1),  # after the day
    (ENTITY, INSTRUMENT, "2022-03-31", 7, 10.5, 1),
    (ENTITY, INSTRUMENT, "2022-3-28", 3, 20.0, 2),
    (ENTITY, INSTRUMENT, "2022-03-25", 5, 8.25, 0),
    (ENTITY, INSTRUMENT, "2022-03-24", 11, 11.5, 2),  # first day of the week
    (ENTITY, INSTRUMENT, "2022-03-23", 13, 99.0, 2),
    (ENTITY, INSTRUMENT, "2022-2-28", 17, 1.0, 1),  # first day of the month, which February cuts short
    (ENTITY, INSTRUMENT, "2022-02-27", 19, 1.0, 2),
    (ENTITY, INSTRUMENT, "2021-12-31", 23, 1.0, 1),  # before the calendar year
    (ENTITY, INSTRUMENT, "2021-03-31", 29, 1.0, 1),  # first day of the twelve months
    (ENTITY, INSTRUMENT, "2021-03-30", 31, 1.0, 1),
    (ENTITY, INSTRUMENT, "31/03/2022", 61, 1.0, 1),  # no day
    (OTHER_ENTITY, INSTRUMENT, "2022-03-01", 37, 6.0, 2),
    (ENTITY, OTHER_INSTRUMENT, "2022-02-30", 41, 4.0, 1),  # two days past the end of February
]


def report_line(
    *,
    trader=TRADER,
    entity=ENTITY,
    instrument=INSTRUMENT,
    qty=90,
    price=7.5,
    date="2021-07-30",
    side=1,
    report_id=1,
    instrument_key="SecurityID",
) -> str:
    """One trade report; a field that is None is null, and the fields that the loader ignores are left out."""
    fields = {
        "TraderId": trader, "EntityId": entity, "TradeReportId": report_id, instrument_key: instrument, "LastQty": qty,
        "LastPx": price, "TradeDate": date, "Side": side, "Currency": "CHF",
    }
    written = (f"'{k}': {'null' if v is None else repr(v)}" for k, v in fields.items())
    return "{" + ", ".join(written) + "}"


def diary_lines() -> list[str]:
    return [report_line(entity=e, instrument=i, date=d, qty=q, price=p, side=s) for e, i, d, q, p, s in DIARY]


def history_from_lines(spark: SparkSession, folder: str, lines: list[str]) -> DataFrame:
    """Write the lines to a JSON-lines file and load them through the trade line loader."""
    path = Path(folder) / f"trades-{abs(hash(tuple(lines)))}.json"
    path.write_text("\n".join(lines) + "\n")
    raw = read_trade_json_lines(spark, str(path))
    return load_trade_lines(raw, keep=())


def request(spark: SparkSession, entity=ENTITY, instrument=INSTRUMENT, rfq_id="r1", n: int = 1) -> DataFrame:
    return spark.createDataFrame([(rfq_id, entity, instrument)] * n, "rfq_id string, entity_id long, instrument_id string")
