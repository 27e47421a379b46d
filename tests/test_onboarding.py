"""A new source taken in by its contract. The events are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from feedkeeper.functions.scalars import instant
from feedkeeper.jobs.onboarding import LOADED_AT, WEB_EVENTS, web_deliveries
from feedkeeper.plans import silver as sv
from feedkeeper.plans.onboarding import shadow_load

COLUMNS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
NOON = datetime(2024, 1, 4, 12, 0, 0, 5)

EVENTS = [
    (1, NOON, 9, "view", 1.005, "{}"),
    (1, NOON, 10, "view", 7.0, "{}"),  # ties with the row above up to the user, and 10 is the greater id
    (2, NOON, None, "click", float("nan"), None),
    (3, NOON, 5, "click", -2.345, None),
    (4, NOON, 5, "click", 1e300, None),
    (5, None, 5, "click", 1.0, None),
    (6, NOON, 5, None, 1.0, None),
]


def test_the_contract_alone_gives_silver_quarantine_and_totals(spark, workdir):
    rows = web_deliveries(spark.createDataFrame(EVENTS, COLUMNS))
    for _ in range(2):
        totals = {r["side"]: tuple(r)[1:] for r in shadow_load(spark, rows, WEB_EVENTS, workdir, "value", LOADED_AT).collect()}
        silver = sv.read_silver(spark, f"{workdir}/silver/web_events", WEB_EVENTS)
        assert silver.columns == [
            "event_id", "event_time", "ingested_at", "event_type", "user_id", "value",
            "event_date", "source_system", "contract_version", "processed_at",
        ]
        hashed = {n: sha256(str(n).encode()).hexdigest() for n in (5, 10)}
        assert {r["event_id"]: (r["user_id"], r["value"]) for r in silver.collect()} == {
            1: (hashed[10], Decimal("7.00")),
            2: (None, None),
            3: (hashed[5], Decimal("-2.35")),
            4: (hashed[5], None),
        }
        assert {(r["event_time"], r["event_date"]) for r in silver.collect()} == {(NOON, date(2024, 1, 4))}
        refused = sv.read_quarantine(spark, f"{workdir}/quarantine/web_events", WEB_EVENTS).collect()
        assert {(r["event_id"], *r["dq_errors"]) for r in refused} == {
            (5, "event_time:required", "ingested_at:required"),
            (6, "event_type:required"),
        }
        assert len(refused) == 2 and {r["user_id"] for r in refused} == {hashed[5]}
        assert totals["source"][:2] == (7, 6) and totals["valid"][:2] == (5, 4)
        assert totals["loaded"] == (4, 4, Decimal("4.65"))


def test_times_without_a_zone_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = web_deliveries(spark.createDataFrame(EVENTS[:1], COLUMNS)).selectExpr("unix_micros(event_time)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == 1_704_369_600_000_005


@pytest.mark.parametrize("first, second, kept", [("b@x.example", "a@x.example", "b@x.example"), ("a", None, "a")])
def test_ties_compare_personal_fields_as_they_came(spark, first, second, kept):
    rows = [(1, NOON, NOON, mail) for mail in (first, second)]
    fields = (*WEB_EVENTS.fields[:3], sv.FieldSpec("mail", "string", pii_action="sha256"))
    contract = sv.FeedContract("mails", 1, "s", "event_id", "event_time", ("event_id",), ("event_date",), fields)
    frame = spark.createDataFrame(rows, "event_id long, event_time timestamp, ingested_at timestamp, mail string")
    best = sv.valid_winners(frame, contract, instant(LOADED_AT), keep=()).collect()
    assert [r["mail"] for r in best] == [sha256(kept.encode()).hexdigest()]
