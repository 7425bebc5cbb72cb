"""Requests take their trader's legal entity from the counterparty master when their own entity is missing or
unknown."""

from __future__ import annotations

from trade_context.plans.batch import requests_with_master_entity


def test_entity_resolution_rules(spark):
    # Made-up counterparty master and requests for the test.
    master = spark.createDataFrame(
        [(10, "Ann", 100, "Bank A"), (11, "Bo", 100, "Bank A"), (12, "Cy", 200, "Fund B")],
        "trader_id long, trader_name string, legal_entity_id long, legal_entity_name string",
    )
    requests = spark.createDataFrame(
        [
            ("known", 10, 200),
            ("null-entity", 11, None),
            ("unknown-entity", 12, 999),
            ("unknown-trader", 77, 999),
            ("nothing", None, None),
            ("known", 10, 200),
        ],
        "rfq_id string, trader_id long, entity_id long",
    )
    rows = requests_with_master_entity(requests, master).collect()
    assert [r.rfq_id for r in rows].count("known") == 2
    got = {r.rfq_id: r.resolved_entity_id for r in rows}
    assert got == {"known": 200, "null-entity": 100, "unknown-entity": 200, "unknown-trader": None, "nothing": None}
