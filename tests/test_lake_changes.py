"""What can change while a lake runs: lost marts, new models and contracts, withdrawn days. All deliveries are made up."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedkeeper import tables
from feedkeeper.plans import silver as sv
from feedkeeper.plans.withdraw import withdraw_day
from feedkeeper.sources import json_scan
from feedkeeper.sources.bronze import landed_files
from tests.support import data_root
from tests.test_stored_lake import MAY_1, MAY_9, MAY_10, feeds, paid

__all__ = []

BUILT = datetime(2026, 5, 10)


def test_withdrawing_a_day_leaves_what_the_others_give(spark, workdir):
    contract = tables.contract(spark, data_root("sf0.001"), "orders:v1")
    again = paid("both", MAY_9, MAY_10, "99.00")
    landed = [
        paid("kept", MAY_1, MAY_1, "11.00"),
        paid("only", MAY_10, MAY_10, "12.00"),
        paid("both", MAY_9, MAY_9, "13.00"),
        again,
        paid("bad", MAY_9, MAY_10, "1.00") | {"currency": "???"},
        paid("bad", MAY_9, MAY_9, "1.00") | {"currency": "???"},
    ]
    bronze = feeds(spark, landed)["orders"]
    paths = f"{workdir}/silver", f"{workdir}/quarantine"
    sv.publish(spark, bronze, contract, *paths)

    def state():
        silver = sorted(map(tuple, sv.read_silver(spark, paths[0], contract).collect()))
        return silver, [r["batch_id"] for r in sv.read_quarantine(spark, paths[1], contract).orderBy("batch_id").collect()]

    before = state()
    assert {row[0]: row[9] for row in before[0]} == {"kept": Decimal("11.00"), "only": Decimal("12.00"), "both": Decimal("99.00")}
    for day in (MAY_10, MAY_10, date(2030, 1, 1)):
        withdraw_day(spark, bronze, *paths, contract, day)
        silver, quarantined = state()
        assert {row[0]: row[9] for row in silver} == {"kept": Decimal("11.00"), "both": Decimal("13.00")}
        assert silver == sorted(map(tuple, sv.silver_frame(bronze.where(bronze.bronze_date != MAY_10), contract).collect()))
        assert quarantined == ["2026-05-09"]
    sv.publish(spark, bronze.where(bronze.bronze_date == MAY_10), contract, *paths)
    assert state() == before


def test_quarantined_rows_of_landed_files_name_their_file(spark, workdir):
    contract = tables.contract(spark, data_root("sf0.001"), "returns:v1")
    made_up = '{"event_id": "%s", "event_time": "2026-05-09T10:00:00Z", "ingested_at": "2026-05-09T10:00:05Z", "return_id": "r", "order_id": "o", "sku": "s", "return_status": "REQUESTED", "reason_code": "x", "quantity": 1}'
    lines = [("returns", MAY_9, 7, made_up % "evt-a"), ("returns", MAY_9, 8, "{broken"), ("returns", MAY_9, 8, made_up % "evt-a"), ("orders", MAY_9, 8, "{}")]
    files = spark.createDataFrame(lines, "dataset string, bronze_date date, bronze_hour int, value string")
    files.write.partitionBy("dataset", "bronze_date", "bronze_hour").text(f"{workdir}/files")
    rows = json_scan.parse_lines(landed_files(spark, f"{workdir}/files", "returns"), contract, keep=("bronze_date", "source_file"))
    sv.publish(spark, rows, contract, f"{workdir}/silver", f"{workdir}/quarantine", trace=("bronze_date", "source_file"))
    assert [r["event_id"] for r in sv.read_silver(spark, f"{workdir}/silver", contract).collect()] == ["evt-a"]
    held = spark.read.parquet(f"{workdir}/quarantine")
    bad = held.collect()
    assert len(bad) == 1 and "bronze_hour=8" in bad[0]["source_file"] and bad[0]["bronze_date"] == MAY_9
    assert held.where(F.concat_ws("|", *[F.col(c).cast("string") for c in held.columns if c != "dq_errors"]).contains("broken")).isEmpty()
