"""Reading the recorded API, loading from it and comparing with it, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citydesk import jobs
from citydesk.operators.compare import bag_difference, row_digest
from citydesk.operators.guards import EmptyBatch
from citydesk.plans.reconcile import api_reconciliation
from citydesk.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS
from citydesk.sources.paged_api import PageError
from citydesk.sources.recorded_api import paged_api_read
from citydesk.sources.tables import read_raw, read_table
from tests.compare import spark_rows
from tests.conftest import data_root

SCHEMA = (
    "response_id long, feed_id long, created_from string, created_before string, page_limit int, page_offset long, "
    "attempt int, answered_at timestamp, http_status int, body string"
)
AT = dt.datetime(2026, 10, 1)


def read_slices(answers):
    """(key, response_id) of every record, by asking for one page after another."""
    slices, found = defaultdict(dict), []
    for r in sorted(answers, key=lambda r: -r["response_id"]):
        slices[r["feed_id"], r["created_from"], r["created_before"], r["page_limit"]][r["page_offset"], r["attempt"]] = r
    for (*_, limit), recorded in slices.items():
        offset, full = 0, True
        while full:
            tries = [recorded[offset, 1]]
            while tries[-1]["http_status"] != 200:
                tries.append(recorded[offset, len(tries) + 1])
            records = json.loads(tries[-1]["body"])
            found += [(r["unique_key"], tries[-1]["response_id"]) for r in records]
            offset, full = offset + limit, len(records) >= limit
    return Counter(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_equals_asking_page_by_page(spark, folder):
    path = f"{data_root()}/{folder}"
    rows = jobs.paged_api_read(spark, path).collect()
    assert Counter((r["unique_key"], r["response_id"]) for r in rows) == read_slices(read_table(spark, path, "api_responses").collect())


def answer(n, offset, attempt, body, status=200, day=1, limit=2):
    """A made-up answer of the API."""
    return (n, 0, f"2026-08-0{day}T00:00:00", f"2026-08-0{day + 1}T00:00:00", limit, offset, attempt, AT, status, body)


def records(*keys):
    return json.dumps([{"unique_key": k, "created_date": "2026-08-01T10:00:00.000", "latitude": 1.5} for k in keys])


GOOD = [
    answer(1, 0, 1, "busy", 503), answer(2, 0, 2, records("a", "b")), answer(3, 0, 3, records("never asked for")),
    answer(4, 2, 1, records("b", "c")), answer(5, 4, 1, "[]"), answer(6, 1, 1, "off the grid"), answer(7, 6, 1, "past the end"),
    answer(9, 0, 1, records("y"), day=2), answer(8, 0, 1, records("x"), day=2),
]


def test_retries_and_ends(spark):
    got = paged_api_read(spark.createDataFrame(GOOD, SCHEMA)).select("unique_key", "response_id", "latitude").collect()
    assert sorted(map(tuple, got)) == [("a", 2, "1.5"), ("b", 2, "1.5"), ("b", 4, "1.5"), ("c", 4, "1.5"), ("x", 8, "1.5")]


@pytest.mark.parametrize(
    "answers, why",
    [
        ([answer(1, 0, n, "busy", 500) for n in (1, 2, 3)], "three tries"),
        ([answer(1, 0, 1, "busy", 500), answer(2, 0, 3, records("a"))], "no answer"),
        ([answer(1, 2, 1, records("a"))], "no answer"),
        ([answer(1, 0, 1, records("a", "b"))], "not recorded"),
        ([answer(1, 0, 1, records("a", "b")), answer(2, 4, 1, "[]")], "not recorded"),
        ([answer(1, 0, 1, "<html>")], "JSON array"),
        ([answer(1, 0, 1, '[{"city": "x"}]')], "unique_key"),
    ],
)
def test_what_fails_a_read(spark, answers, why):
    with pytest.raises(PageError, match=why):
        paged_api_read(spark.createDataFrame(GOOD[:5] + [(*a[:2], "2026-09-01T00:00:00", *a[3:]) for a in answers], SCHEMA))


def raw(spark, *rows):
    """Made-up raw rows: key, status, closing date, creation date."""
    values = [{"unique_key": k, "status": s, "closed_date": c, "created_date": d} for k, s, c, d in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in RAW_TEXT_COLUMNS) + (AT,) for v in values], RAW_SCHEMA)


def test_load_keeps_the_raw_table(spark, sf_dir):
    got = jobs.api_raw_load(spark, sf_dir)
    read = jobs.paged_api_read(spark, sf_dir).drop("response_id")
    assert spark_rows(got) == spark_rows(read_raw(spark, sf_dir).unionByName(read))


def test_reconciliation(spark):
    day = "2026-08-01T10:00:00.000"
    warehouse = raw(spark, ("same", "Open", None, day), ("status", "Open", None, day), ("closed", None, "x", day), ("gone", "Open", None, day),
                    ("older", "Open", None, "2026-07-31T10:00:00.000"), ("later", "Open", None, "2026-08-03T00:00:00"), ("undated", "Open", None, None))
    api = raw(spark, ("same", "Open", None, day), ("status", None, None, day), ("closed", None, "y", day), ("new", "Open", "z", day))
    got = api_reconciliation(api, warehouse, spark.createDataFrame(GOOD, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("closed", "outdated", None, None, "x", "y"),
        ("gone", "withdrawn", "Open", None, None, None),
        ("new", "missing", None, "Open", None, "z"),
        ("status", "outdated", "Open", None, None, None),
    ]


def test_bags(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, None), ("c", 1)], "k string, n int")
    after = spark.createDataFrame([("a", 1), ("b", None), ("b", None), (None, None), ("c", 2)], "k string, n int")
    assert tuple(bag_difference(before, after).first()) == (5, 5, 2, 2)
    assert tuple(bag_difference(before, after.limit(0)).first()) == (5, 0, 0, 5)
    assert tuple(bag_difference(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)


def test_digests_tell_rows_apart(spark):
    rows = [("a", "bc", 0.0), ("ab", "c", 0.0), ("-", None, 0.0), (None, "-", 0.0), ("", None, 0.0), (None, "", 0.0), (None, None, None)]
    df = spark.createDataFrame([*rows, ("a", "bc", -0.0)], "x string, y string, z double")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert len(set(digests)) == len(rows) and digests[0] == digests[-1]


def test_build_diff(spark, small_dir):
    rows = {r["model"]: r for r in jobs.star_build_diff(spark, small_dir).collect()}
    assert len(rows) == 6 and all(r["rows_before"] + r["rows_added"] - r["rows_removed"] == r["rows_after"] for r in rows.values())
    assert rows["stg_requests"]["rows_before"] == jobs.stg_requests(spark, small_dir).count()
    assert rows["stg_requests"]["rows_added"] > 0 and tuple(rows["dim_date"])[3:] == (0, 0)


def test_inventory(spark, small_dir):
    rows = jobs.raw_batch_inventory(spark, small_dir).orderBy("run_id", "version").collect()
    backfills = {r["run_id"] for r in read_table(spark, small_dir, "refresh_runs").where("outcome IS NULL AND kind = 'backfill'").collect()}
    landed = jobs.land_api_pages(spark, small_dir).join(read_table(spark, small_dir, "api_pages").select("page_id", "run_id"), "page_id")
    counts = {r["run_id"]: (r["n"], r["k"]) for r in landed.groupBy("run_id").agg(F.count("*").alias("n"), F.count_distinct("unique_key").alias("k")).collect()}
    assert (rows[0]["run_id"], rows[0]["version"], rows[0]["rows"], rows[0]["current"]) == (None, 1, read_raw(spark, small_dir).count(), True)
    assert [(r["run_id"], r["version"], r["current"]) for r in rows[1:]] == [
        (run, v, v == 1 + (run in backfills)) for run in sorted(counts) for v in range(1, 2 + (run in backfills))
    ]
    assert all((r["rows"], r["distinct_keys"]) == counts[r["run_id"]] for r in rows[1:])
