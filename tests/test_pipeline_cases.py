"""Hand-built cases for the silver path, the quality rules and the marts.

All rows here are made up for the tests: invented order, customer and
e-mail values, including deliberately broken ones.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper import storage
from feedkeeper.contracts import FeedContract, FieldSpec
from feedkeeper.functions.scalars import minute_boundaries, pii_hash
from feedkeeper.operators.quality import assess
from feedkeeper.plans import marts as m
from feedkeeper.plans import silver as sv
from feedkeeper.sources import json_scan

ORDERS_V1 = FeedContract(
    dataset="orders",
    version=1,
    source_system="order-service",
    event_id_field="event_id",
    event_time_field="event_time",
    business_keys=("order_id",),
    partition_by=("event_date",),
    fields=(
        FieldSpec("event_id", "string", True),
        FieldSpec("event_time", "timestamp", True),
        FieldSpec("ingested_at", "timestamp", True),
        FieldSpec("order_id", "string", True),
        FieldSpec("customer_id", "string", True),
        FieldSpec("customer_email", "string", False, pii_action="sha256"),
        FieldSpec("store_id", "string", True),
        FieldSpec("order_status", "string", True, ("CREATED", "PAID", "FULFILLED", "CANCELLED", "RETURNED")),
        FieldSpec("currency", "string", True, ("INR", "USD", "GBP", "EUR")),
        FieldSpec("gross_amount", "decimal(18,2)", True, minimum=0.0),
        FieldSpec("discount_amount", "decimal(18,2)", True, minimum=0.0),
    ),
).validate()

FEED_SCHEMA = T.StructType(
    [T.StructField(f.name, f.spark_type) for f in ORDERS_V1.fields]
    + [T.StructField("bronze_date", T.DateType()), T.StructField("bronze_hour", T.IntegerType())]
)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def order(eid, et, ing, oid, cid, email, store, status, gross, disc, day=date(2026, 8, 10), currency="INR"):
    return (
        eid,
        ts(et),
        ts(ing),
        oid,
        cid,
        email,
        store,
        status,
        currency,
        Decimal(gross) if gross is not None else None,
        Decimal(disc),
        day,
        8,
    )


# One evening's batch: a paid order, a web order delivered three times as its status
# changes (the last delivery first), and an order in a currency nobody accepts.
EVENING = [
    order("evt-paid", "2026-08-10 17:20:00", "2026-08-10 17:20:09", "ord-77", "cus-4", " Mira@Post.example ", "PUN-07", "PAID", "80.50", "0.50"),
    order("evt-web", "2026-08-10 18:00:00", "2026-08-10 18:09:00", "ord-78", "cus-5", None, "WEB-0001", "CANCELLED", "12.00", "0.00"),
    order("evt-web", "2026-08-10 18:00:00", "2026-08-10 18:00:03", "ord-78", "cus-5", None, "WEB-0001", "CREATED", "12.00", "0.00"),
    order("evt-web", "2026-08-10 18:00:00", "2026-08-10 18:04:00", "ord-78", "cus-5", None, "WEB-0001", "PAID", "12.00", "0.00"),
    order("evt-coin", "2026-08-10 18:30:00", "2026-08-10 18:30:01", "ord-79", "cus-6", None, "PUN-07", "PAID", "3.00", "0.00", currency="XYZ"),
]


@pytest.fixture()
def evening(spark):
    return spark.createDataFrame(EVENING, FEED_SCHEMA)


def test_batch_metrics_and_outputs(spark, evening, workdir):
    rows = sv.publish(spark, evening, ORDERS_V1, f"{workdir}/silver", f"{workdir}/quarantine")
    assert len(rows) == 1
    r = rows[0]
    assert (r["input_rows"], r["valid_rows_before_deduplication"], r["published_rows"]) == (5, 4, 2)
    assert (r["duplicate_rows"], r["quarantined_rows"], r["reconciled"]) == (2, 1, True)

    silver = sv.read_silver(spark, f"{workdir}/silver", ORDERS_V1)
    got = {x["event_id"]: x for x in silver.collect()}
    assert set(got) == {"evt-paid", "evt-web"}
    assert got["evt-web"]["order_status"] == "CANCELLED"
    assert got["evt-paid"]["customer_email"] == "3646f22dd23b473a52d5774fcb3304d6f62630673e5e3b5d4e5198a967bc8fdb"

    quarantine = sv.read_quarantine(spark, f"{workdir}/quarantine", ORDERS_V1).collect()
    assert [list(q["dq_errors"]) for q in quarantine] == [["currency:unsupported_value"]]

    sales = m.fct_daily_sales(m.stg_orders(silver), "2026-08-11T00:00:00Z").collect()
    assert [(s["order_date"], s["store_id"], s["currency"], s["order_count"], s["gross_sales"], s["net_sales"]) for s in sales] == [
        (date(2026, 8, 10), "PUN-07", "INR", 1, Decimal("80.50"), Decimal("80.00"))
    ]


def test_rerun_of_a_batch_changes_nothing(spark, evening, workdir):
    args = (f"{workdir}/silver", f"{workdir}/quarantine")
    sv.publish(spark, evening, ORDERS_V1, *args)
    first_s = sorted(map(tuple, sv.read_silver(spark, args[0], ORDERS_V1).collect()))
    first_q = sorted(map(str, sv.read_quarantine(spark, args[1], ORDERS_V1).collect()))
    sv.publish(spark, evening, ORDERS_V1, *args)
    assert sorted(map(tuple, sv.read_silver(spark, args[0], ORDERS_V1).collect())) == first_s
    assert sorted(map(str, sv.read_quarantine(spark, args[1], ORDERS_V1).collect())) == first_q


def test_errors_are_listed_in_field_order(spark):
    rows = [order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:01", "o1", None, None, "S", "paid", "-1.00", "0.00")]
    assessed = assess(spark.createDataFrame(rows, FEED_SCHEMA), ORDERS_V1, F.lit(datetime(2026, 1, 2)))
    r = assessed.first()
    assert list(r["dq_errors"]) == ["customer_id:required", "order_status:unsupported_value", "gross_amount:below_minimum"]
    assert r["dq_status"] == "QUARANTINED"
    assert r["customer_email"] is None


def test_email_hash_trims_spaces_only_and_lowercases(spark):
    df = spark.createDataFrame([(" Buyer@Example.com ",), ("buyer@example.com",), (" buyer@example.com",), ("",), (None,)], "e string")
    got = [r[0] for r in df.select(pii_hash(F.col("e"))).collect()]
    digest = "6a6c26195c3682faa816966af789717c3bfa834eee6c599d667d2b3429c27cfd"
    assert got[0] == got[1] == digest
    assert got[2] != digest
    assert got[3] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[4] is None


def test_valid_row_is_not_displaced_by_a_later_invalid_retry(spark, workdir):
    rows = [
        order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:01", "o1", "c1", "a@b", "S", "PAID", "10.00", "0.00"),
        order("e1", "2026-01-01 10:00:00", "2026-01-01 11:00:01", "o1", "c1", "a@b", "S", "BROKEN", "10.00", "0.00"),
    ]
    sv.publish(spark, spark.createDataFrame(rows, FEED_SCHEMA), ORDERS_V1, f"{workdir}/s", f"{workdir}/q")
    assert [r["order_status"] for r in sv.read_silver(spark, f"{workdir}/s", ORDERS_V1).collect()] == ["PAID"]


def test_upsert_ignores_older_and_takes_equal_and_newer(spark, workdir):
    base = order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:05", "o1", "c1", "a@b", "S", "PAID", "10.00", "0.00", day=date(2026, 1, 1))
    older = order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:01", "o1", "c1", "a@b", "S", "CREATED", "10.00", "0.00", day=date(2026, 1, 2))
    equal = order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:05", "o1", "c1", "a@b", "S", "RETURNED", "10.00", "0.00", day=date(2026, 1, 3))
    newer = order("e1", "2026-01-02 09:00:00", "2026-01-02 10:00:09", "o1", "c1", "a@b", "S", "FULFILLED", "10.00", "0.00", day=date(2026, 1, 4))
    paths = (f"{workdir}/s", f"{workdir}/q")

    def status():
        rows = sv.read_silver(spark, paths[0], ORDERS_V1).collect()
        assert len(rows) == 1
        return rows[0]["order_status"], rows[0]["event_date"]

    for row, expected in [
        (base, ("PAID", date(2026, 1, 1))),
        (older, ("PAID", date(2026, 1, 1))),
        (equal, ("RETURNED", date(2026, 1, 1))),
        (newer, ("FULFILLED", date(2026, 1, 2))),
    ]:
        sv.publish(spark, spark.createDataFrame([row], FEED_SCHEMA), ORDERS_V1, *paths)
        assert status() == expected


def test_multi_batch_pass_equals_batches_one_by_one(spark, workdir):
    rows = [
        order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:05", "o1", "c1", "a@b", "S", "PAID", "10.00", "0.00", day=date(2026, 1, 1)),
        order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:05", "o1", "c1", "x@b", "S", "PAID", "10.00", "0.00", day=date(2026, 1, 3)),
        order("e1", "2026-01-01 10:00:00", "2026-01-01 10:00:01", "o1", "c1", "a@b", "S", "CREATED", "10.00", "0.00", day=date(2026, 1, 4)),
        order("e2", "2026-01-02 10:00:00", "2026-01-02 10:00:01", "o2", "c2", None, "S", "PAID", "5.00", "1.00", day=date(2026, 1, 2)),
        order("e2", "2026-01-02 10:00:00", "2026-01-02 10:00:01", "o2", "c2", None, "S", "PAID", "5.00", "1.00", day=date(2026, 1, 2)),
    ]
    frame = spark.createDataFrame(rows, FEED_SCHEMA)
    sv.publish(spark, frame, ORDERS_V1, f"{workdir}/all/s", f"{workdir}/all/q")
    for day in sorted({r[11] for r in rows}):
        sv.publish(spark, frame.filter(F.col("bronze_date") == F.lit(day)), ORDERS_V1, f"{workdir}/one/s", f"{workdir}/one/q")
    one_pass = sorted(map(tuple, sv.read_silver(spark, f"{workdir}/all/s", ORDERS_V1).collect()))
    stepwise = sorted(map(tuple, sv.read_silver(spark, f"{workdir}/one/s", ORDERS_V1).collect()))
    assert one_pass == stepwise
    assert [r[-1] for r in one_pass] == [datetime(2026, 1, 4), datetime(2026, 1, 3)]


def test_json_scan_is_permissive_and_typed(spark):
    lines = spark.createDataFrame(
        [
            (1, '{"event_id":"a","event_time":"2026-01-01T23:30:00-02:00","gross_amount":1.005,"zz":{"k":1}}'),
            (2, "not json at all"),
            (3, "   "),
            (4, '[{"event_id":"b"},{"event_id":"c","gross_amount":"abc"}]'),
            (5, '{"event_id":"d","event_time":"2026-01-01 10:00:00","ingested_at":"yesterday"}'),
        ],
        "record_id long, payload string",
    )
    rows = {r["record_id"]: r for r in json_scan.parse_lines(lines, ORDERS_V1, keep=("record_id",)).collect()}
    assert rows[1]["event_time"] == datetime(2026, 1, 2, 1, 30)
    assert rows[1]["gross_amount"] == Decimal("1.01")
    assert all(rows[2][f.name] is None for f in ORDERS_V1.fields)
    assert 3 not in rows
    parsed = json_scan.parse_lines(lines.filter("record_id = 4"), ORDERS_V1).collect()
    assert [(r["event_id"], r["gross_amount"]) for r in parsed] == [("b", None), ("c", None)]
    assert rows[5]["event_time"] is None and rows[5]["ingested_at"] is None


def test_unparsable_line_is_quarantined_with_required_errors(spark):
    lines = spark.createDataFrame([(1, "{broken")], "record_id long, payload string")
    parsed = json_scan.parse_lines(lines, ORDERS_V1)
    r = assess(parsed, ORDERS_V1, F.lit(datetime(2026, 1, 2))).first()
    required = [f"{f.name}:required" for f in ORDERS_V1.fields if f.required]
    assert list(r["dq_errors"]) == required
    assert r["event_date"] is None


def test_malformed_detection(spark):
    lines = spark.createDataFrame(
        [
            (1, '{"a":1}'),
            (2, '  [{"a":1},{"b":2}] '),
            (3, '{"a":'),
            (4, "plain text"),
            (5, "[1, 2]"),
            (6, '{"a":1} trailing'),
            (7, "   "),
            (8, '{"a":1}{"b":2}'),
            (9, '{"a":1},'),
            (10, '[{"a":1},null]'),
            (11, '[{"a":1}][{"a":1}]'),
            (12, '{"a":1,"a":2}'),
            (13, "{'a':1}"),
            (14, '{"a":1}],[{"a":1}'),
        ],
        "record_id long, payload string",
    ).select(
        "record_id",
        F.lit("orders").alias("dataset"),
        F.lit("f").alias("source_file"),
        F.lit(1).alias("line_no"),
        F.lit(date(2026, 1, 1)).alias("bronze_date"),
        "payload",
    )
    assert sorted(r["record_id"] for r in json_scan.malformed_lines(lines).collect()) == [3, 4, 5, 6, 8, 9, 10, 11, 13, 14]


def test_fulfillment_minutes_count_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2026-01-01 08:00:59"), ts("2026-01-01 08:01:00")), (ts("2026-01-01 08:01:00"), ts("2026-01-01 08:00:59")), (ts("2026-01-01 08:00:00"), None)],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(minute_boundaries(F.col("a"), F.col("b"))).collect()] == [1, -1, None]


def test_two_revenue_events_count_once_in_orders_twice_in_sums(spark):
    stg = spark.createDataFrame(
        [
            ("o1", "S", "INR", "PAID", Decimal("100.00"), Decimal("0.00"), Decimal("100.00"), date(2026, 1, 1)),
            ("o1", "S", "INR", "FULFILLED", Decimal("100.00"), Decimal("0.00"), Decimal("100.00"), date(2026, 1, 1)),
            ("o2", "S", "INR", "CANCELLED", Decimal("7.00"), Decimal("0.00"), Decimal("7.00"), date(2026, 1, 1)),
        ],
        "order_id string, store_id string, currency string, order_status string, gross_amount decimal(18,2), "
        "discount_amount decimal(18,2), net_amount decimal(19,2), order_date date",
    )
    r = m.fct_daily_sales(stg, "2026-01-02T00:00:00Z").first()
    assert (r["order_count"], r["gross_sales"]) == (1, Decimal("200.00"))


def test_order_without_children_gets_zero_amounts(spark):
    orders = spark.createDataFrame(
        [("o1", "S", "PAID", Decimal("5.00"), ts("2026-01-01 10:00:00"), date(2026, 1, 1))],
        "order_id string, store_id string, order_status string, net_amount decimal(19,2), order_timestamp timestamp, "
        "order_date date",
    )
    payments = spark.createDataFrame([], "order_id string, payment_status string, amount decimal(18,2)")
    shipments = spark.createDataFrame(
        [],
        "order_id string, shipment_id string, carrier string, shipment_status string, promised_date date, "
        "delivered_at timestamp, shipment_created_at timestamp, processed_at timestamp",
    )
    returns = spark.createDataFrame([], "order_id string, return_status string, refund_amount decimal(18,2)")
    r = m.fct_order_fulfillment(orders, payments, shipments, returns, "2026-01-02T00:00:00Z").first()
    assert (r["captured_amount"], r["refund_amount"], r["carrier"], r["fulfillment_minutes"]) == (Decimal("0.00"), Decimal("0.00"), None, None)


def test_lookback_keeps_three_days_before_as_of(spark):
    df = spark.createDataFrame([(date(2026, 1, 28),), (date(2026, 1, 27),), (date(2026, 2, 3),)], "order_date date")
    kept = [r[0] for r in df.filter(m.on_or_after_date("order_date", "2026-01-31T00:00:00Z")).collect()]
    assert sorted(kept) == [date(2026, 1, 28), date(2026, 2, 3)]


def test_dropped_required_field_is_checked_then_removed(spark):
    contract = FeedContract(
        dataset="flags",
        version=1,
        source_system="flag-service",
        event_id_field="event_id",
        event_time_field="event_time",
        business_keys=("event_id",),
        partition_by=("event_date",),
        fields=(
            FieldSpec("event_id", "string", True),
            FieldSpec("event_time", "timestamp", True),
            FieldSpec("ingested_at", "timestamp", True),
            FieldSpec("enabled", "boolean", True),
            FieldSpec("counter", "long", False, minimum=0.0),
            FieldSpec("device", "string", True, pii_action="drop"),
        ),
    ).validate()
    df = spark.createDataFrame(
        [("e1", ts("2026-01-01 10:00:00"), ts("2026-01-01 10:00:01"), True, -3, None)],
        "event_id string, event_time timestamp, ingested_at timestamp, enabled boolean, counter long, device string",
    )
    r = assess(df, contract, F.lit(datetime(2026, 1, 2))).first()
    assert list(r["dq_errors"]) == ["counter:below_minimum", "device:required"]
    assert "device" not in r.asDict()


def test_split_keeps_every_row_once(spark, evening):
    from feedkeeper.operators.quality import split

    assessed = assess(evening, ORDERS_V1, F.lit(datetime(2026, 8, 11)))
    valid, quarantined = split(assessed)
    assert valid.count() + quarantined.count() == evening.count()
    assert "dq_errors" not in valid.columns and "dq_errors" in quarantined.columns


def test_delete_insert_replaces_keys_null_safely(spark):
    from feedkeeper.operators.merge import delete_insert

    old = spark.createDataFrame([("a", None, 1), ("a", "x", 2), ("b", "y", 3)], "k1 string, k2 string, v int")
    new = spark.createDataFrame([("a", None, 10, "n")], "k1 string, k2 string, v int, extra string")
    got = sorted((tuple(r) for r in delete_insert(old, new, ["k1", "k2"]).collect()), key=repr)
    assert got == sorted([("a", "x", 2, None), ("b", "y", 3, None), ("a", None, 10, "n")], key=repr)


def test_json_numbers_and_text_must_fit_their_field_kinds(spark):
    lines = spark.createDataFrame(
        [
            (1, '{"event_id":"a","event_time":1775000000,"gross_amount":"12.50","discount_amount":12.345}'),
            (2, '[{"event_id":"b","ingested_at":"2026-04-01T01:18:12.5+05:30","gross_amount":7}]'),
        ],
        "record_id long, payload string",
    )
    rows = {r["record_id"]: r for r in json_scan.parse_lines(lines, ORDERS_V1, keep=("record_id",)).collect()}
    assert rows[1]["event_time"] is None and rows[1]["gross_amount"] is None
    assert rows[1]["discount_amount"] == Decimal("12.35")
    assert rows[2]["ingested_at"] == datetime(2026, 3, 31, 19, 48, 12, 500000)
    assert rows[2]["gross_amount"] == Decimal("7.00")


def test_json_files_read_like_landed_lines(spark, workdir):
    import os

    folder = workdir.replace("file:", "") + "/json"
    os.makedirs(folder, exist_ok=True)
    with open(folder + "/part.json", "w") as out:
        out.write('{"event_id":"a","gross_amount":1.005}\n\n[{"event_id":"b"},{"event_id":"c"}]\nnot json\n')
    got = sorted((r["event_id"] or "-", r["gross_amount"]) for r in json_scan.read_json_files(spark, folder, ORDERS_V1).collect())
    assert got == [("-", None), ("a", Decimal("1.01")), ("b", None), ("c", None)]


def test_two_objects_on_a_line_are_quarantined_not_cut(spark):
    line = '{"event_id":"e1","order_id":"o1"}'
    lines = spark.createDataFrame([(line,), (line + line,), (line + " x",)], "payload string")
    assert [r["event_id"] for r in json_scan.parse_lines(lines, ORDERS_V1).collect()] == ["e1", None, None]
    ids = lines.select(json_scan.top_level_event_id(F.col("payload")).alias("id")).collect()
    assert [r["id"] for r in ids] == ["e1", None, None]


def test_a_long_array_parses_in_one_go(spark):
    line = "[" + ",".join(f'{{"event_id":"e{k}","gross_amount":{k}}}' for k in range(20_000)) + "]"
    lines = spark.createDataFrame([(line,)], "payload string")
    found = json_scan.parse_lines(lines, ORDERS_V1).agg(F.count("event_id"), F.sum("gross_amount")).first()
    assert tuple(found) == (20_000, sum(range(20_000)))


def test_a_batch_that_loses_a_row_fails_before_any_write(spark, evening, workdir, monkeypatch):
    assess_all = sv.assess_batches

    def lossy(*args, **options):
        status = F.when(F.col("event_id") != "evt-coin", F.col("dq_status"))
        return assess_all(*args, **options).withColumn("dq_status", status)

    monkeypatch.setattr(sv, "assess_batches", lossy)
    with pytest.raises(sv.ReconciliationError):
        sv.publish(spark, evening, ORDERS_V1, f"{workdir}/silver", f"{workdir}/quarantine")
    assert not storage.exists(spark, f"{workdir}/silver") and not storage.exists(spark, f"{workdir}/quarantine")


def test_a_repaired_batch_leaves_no_quarantine_rows(spark, evening, workdir):
    args = (ORDERS_V1, f"{workdir}/silver", f"{workdir}/quarantine")
    sv.publish(spark, evening, *args)
    assert sv.read_quarantine(spark, args[2], ORDERS_V1).count() == 1
    sv.publish(spark, evening.withColumn("currency", F.lit("INR")), *args)
    assert sv.read_quarantine(spark, args[2], ORDERS_V1).count() == 0


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrite_replaces_the_whole_silver_path(spark, evening, workdir, session_mode):
    args = (ORDERS_V1, f"{workdir}/silver", f"{workdir}/quarantine")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", session_mode)
    try:
        earlier = evening.withColumn("event_time", F.expr("event_time - interval 3 days"))
        sv.publish(spark, earlier, *args, sink="overwrite")
        sv.publish(spark, evening.where("event_id = 'evt-paid'"), *args, sink="overwrite")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [r["event_id"] for r in sv.read_silver(spark, args[1], ORDERS_V1).collect()] == ["evt-paid"]
