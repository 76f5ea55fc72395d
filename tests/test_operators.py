"""Generic operators and column functions on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from citydesk.functions import date_key, hours_between, surrogate_key, weekend_flag
from citydesk.functions.casts import lenient_double, lenient_timestamp, strict_double, strict_timestamp
from citydesk.operators import guards
from citydesk.operators.dedup import latest_per_key
from citydesk.plans import star
from citydesk.plans.staging import stg_requests
from citydesk.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame([("1", "NYPD", "Noise", "Loud Music", "Heat", None)], "a string, b string, c string, d string, e string, f string")
    r = df.select(
        surrogate_key("a").alias("k1"), surrogate_key("b").alias("k2"), surrogate_key("c", "d").alias("k3"),
        surrogate_key("e", "f").alias("k4"), surrogate_key(F.lit("BROOKLYN"), F.lit("11201"), F.lit("1 MAIN ST")).alias("k5"),
    ).first()
    assert r.k1 == "c4ca4238a0b923820dcc509a6f75849b"
    assert r.k2 == "fb97381a58b27f5f9d36a041c00c22e5"
    assert r.k3 == "ae8f7e63442816805458992b0a543894"
    assert r.k4 == "0eaa490d4dd9f1591c5e64890723e4d7"
    assert r.k5 == "6977deb4ce26f0a99b03397ae77d1380"


@pytest.mark.parametrize(
    "start,end,hours",
    [
        ("10:59:00", "11:01:00", 0),
        ("10:00:00", "11:59:59", 1),
        ("10:00:00.900", "11:00:00.100", 0),
        ("10:30:00", "10:00:00", 0),
        ("11:30:00", "10:00:00", -1),
    ],
)
def test_hours_truncate_toward_zero(spark, start, end, hours):
    df = spark.createDataFrame([(f"2026-03-12 {start}", f"2026-03-12 {end}")], "s string, e string")
    got = df.select(hours_between(F.col("s").cast("timestamp"), F.col("e").cast("timestamp")).alias("h")).first().h
    assert got == hours


def test_calendar(spark):
    d = star.dim_date(spark)
    assert d.count() == 7305
    assert d.where("is_weekend").count() == 2088
    assert d.agg(F.max("full_date")).first()[0] == dt.date(2029, 12, 31)
    r = d.where("full_date = DATE'2026-03-14'").first()
    assert (r.date_key, r.year, r.quarter, r.month, r.month_name, r.day_of_week, r.is_weekend) == (
        20260314, 2026, 1, 3, "March", "Saturday", True,
    )
    one = spark.createDataFrame([(dt.date(2026, 3, 14),)], "d date")
    assert one.select(date_key("d").alias("k"), weekend_flag("d").alias("w")).first() == Row(k=20260314, w=True)


def _raw(spark, rows):
    full = []
    for r in rows:
        values = {c: None for c in RAW_SCHEMA.fieldNames()}
        values.update(r)
        full.append(tuple(values[c] for c in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_latest_version_is_independent_of_partitioning(spark):
    t = dt.datetime(2026, 3, 13, 6, 0)
    rows = [{"unique_key": "1", "_loaded_at": t, "status": s, "agency": a} for s, a in [("Open", "B"), ("Closed", "A"), (None, "A")]]
    rows.append({"unique_key": "1", "_loaded_at": t - dt.timedelta(days=1), "status": "Old"})
    raw = _raw(spark, rows)
    winners = {latest_per_key(raw.repartition(n), ["unique_key"], "_loaded_at", RAW_TEXT_COLUMNS[1:]).first().status for n in (1, 3, 7)}
    assert winners == {"Closed"}  # agency 'A' first, then status ascending with NULL last


def test_strict_staging_fails_on_bad_values(spark):
    t = dt.datetime(2026, 3, 13, 6, 0)
    for bad in ("abc", ""):
        raw = _raw(spark, [{"unique_key": "1", "_loaded_at": t, "latitude": bad}])
        with pytest.raises(Exception):
            stg_requests(raw).collect()
    # a losing row may hold anything
    raw = _raw(spark, [
        {"unique_key": "1", "_loaded_at": t, "latitude": "40.5", "created_date": "2026-03-12T10:59:00.000"},
        {"unique_key": "1", "_loaded_at": t - dt.timedelta(hours=1), "latitude": "abc"},
    ])
    r = stg_requests(raw).first()
    assert r.latitude == 40.5 and r.created_at == dt.datetime(2026, 3, 12, 10, 59)


def test_lenient_staging_lists_rejects(spark):
    from citydesk.plans.staging import stg_requests_lenient

    t = dt.datetime(2026, 3, 13, 6, 0)
    raw = _raw(spark, [{"unique_key": "1", "_loaded_at": t, "latitude": "abc", "created_date": "2026-03-12T10:59:00.000", "due_date": ""}])
    stg, rejected = stg_requests_lenient(raw)
    r = stg.first()
    assert r.latitude is None and r.due_at is None and r.created_at == dt.datetime(2026, 3, 12, 10, 59)
    assert {(x.column_name, x.raw_value) for x in rejected.collect()} == {("latitude", "abc"), ("due_date", "")}


def test_guards(spark):
    df = spark.createDataFrame([("1", "2026-03-11T23:59:59.000"), ("2", "2026-03-12T00:00:00.000"), (None, "2026-03-13T00:00:00.000")], "k string, c string")
    assert [r.k for r in guards.since_filter(df, "c", dt.date(2026, 3, 12)).collect()] == ["2", None]
    assert guards.lookback_filter(df, "c", dt.datetime(2026, 3, 13, 6, 0)).count() == 2
    with pytest.raises(Exception):
        guards.require_columns(df, ["k"]).collect()
    with pytest.raises(guards.EmptyBatch):
        guards.require_non_empty(df.where("false"))
    stamped = guards.stamp_load(df, dt.datetime(2026, 3, 13, 6, 0))
    assert stamped.select("_loaded_at").distinct().count() == 1


@pytest.mark.parametrize("text", ["1.5d", "2f", "0x1p3", " 1.5", "1.5 ", "", "1,5", "1.5\n"])
def test_only_plain_numbers_are_numbers(spark, text):
    df = spark.createDataFrame([(text,), ("-1.50",), ("1e-3",), (None,)], "t string")
    assert [r[0] for r in df.select(lenient_double("t")).collect()] == [None, -1.5, 0.001, None]
    with pytest.raises(Exception, match="unexpected text"):
        df.select(strict_double("t")).collect()


@pytest.mark.parametrize("text", ["2026-03-01T10:59:00.0", "2026-03-01 10:59:00.000", "2026-03-01T10:59:00", "2026-03-01", "", "2026-03-01T10:59:00.0000"])
def test_only_full_timestamps_are_timestamps(spark, text):
    df = spark.createDataFrame([(text,), ("2026-03-01T10:59:00.120",), ("2026-02-30T10:59:00.120",)], "t string")
    assert [r[0] is None for r in df.select(lenient_timestamp("t")).collect()] == [True, False, True]
    with pytest.raises(Exception, match="unexpected text"):
        df.where("t NOT LIKE '2026-02-30%'").select(strict_timestamp("t")).collect()
