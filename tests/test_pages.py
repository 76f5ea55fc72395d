"""API page landing against a plain-Python brute force, on the test tables and on
hand-made pages covering retries, short, empty, truncated and unkeyed pages."""

from __future__ import annotations

import datetime as dt
import os
import weakref

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citydesk import jobs
from citydesk.session import configure
from citydesk.sources import page_body
from citydesk.sources.page_body import page_records
from tests import pages_brute_force as ref
from tests.compare import rows_of, spark_rows


def _pages_of(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, 'api_pages.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


def test_land_api_pages(spark, folder):
    landed, _, _ = ref.scan(_pages_of(folder))
    assert spark_rows(jobs.land_api_pages(spark, folder)) == rows_of(landed)


def test_paged_api_scan(spark, folder):
    _, report, _ = ref.scan(_pages_of(folder))
    assert spark_rows(jobs.paged_api_scan(spark, folder)) == rows_of(report)


def test_quarantine(spark, folder):
    _, _, quarantine = ref.scan(_pages_of(folder))
    assert spark_rows(jobs.quarantine_bad_pages(spark, folder)) == rows_of(quarantine)


def test_json_landing(spark, folder):
    assert spark_rows(jobs.json_landing(spark, folder)) == rows_of(ref.json_landing(_pages_of(folder)))


def test_schema_drift(spark, folder):
    assert spark_rows(jobs.schema_drift_report(spark, folder)) == rows_of(ref.schema_drift(_pages_of(folder)))


def _page(pid, offset, attempt, status, body, limit=3, slice_id=0, run=1):
    t = dt.datetime(2026, 9, 1, 6, 0) + dt.timedelta(seconds=pid)
    return (pid, run, slice_id, "2026-08-31T00:00:00", offset, limit, attempt, t, status, "application/json", body)


def _obj(k, lat="38.5"):
    return '{"unique_key":"%s","created_date":"2026-08-31T01:00:00.000","latitude":%s}' % (k, lat)


@pytest.mark.parametrize(
    "body, latitude",
    [
        ('[{"latitude":1.50}]', "1.50"),
        ('[{"latitude":-1e-3, "unique_key":"a"}]', "-1e-3"),
        ('[ {"x":[{"latitude":2}],"latitude": {"latitude":1.50, "b" : "\\u00e9 }]\\"" } } ]', '{"latitude":1.50, "b" : "\\u00e9 }]\\"" }'),
        ('\n[{"latitude":[ 1.0,\n2 ] , "y":{}},{"latitude":"z"}]\t', "[ 1.0,\n2 ]"),
        ('[{"latitude":true,"Latitude":"b"}]', "true"),
        ('[{"latitude":"a\\n\\"b\\" é\\u00e9"}]', 'a\n"b" éé'),
        ('[{"latitude":"a","latitude":null}]', None),
        ('[{"latitude":"\\ud800"}]', "?"),
    ],
)
def test_values_keep_their_text(body, latitude):
    # made-up bodies
    assert page_records(body)[0]["latitude"] == latitude


@pytest.mark.parametrize(
    "body",
    [None, "", "{}", "[1]", "[{}", "[{}] x ]", "[{}][{}]", "[{},]", "[{'a':1}]", '[{"city":NaN}]', "[null]", "[" * 100_000, '[{"city":01}]'],
)
def test_bodies_that_are_no_array_of_objects(body):
    # made-up bodies
    assert page_records(body) is None


def test_python_gets_few_long_bodies_at_once(spark):
    configure(spark)
    together = F.arrow_udf(lambda bodies: pa.array([len(bodies)] * len(bodies), pa.int64()), "long")
    bodies = spark.range(40, numPartitions=1).select(F.repeat(F.lit("[]  "), 250_000).alias("body"), "id")
    assert bodies.select(together(F.concat("body", F.col("id").cast("string"))).alias("n")).agg(F.max("n")).first()[0] <= 10


def test_objects_of_few_bodies_exist_at_once():
    read, alive = page_body._each, []

    class Counted(dict):
        def __init__(self):
            super().__init__(records=1, keyed=True)
            alive.append(len(living))
            living.add(self)

        __hash__ = object.__hash__

    living = weakref.WeakSet()
    assert len(read(pa.array(["x"] * 100), lambda body: Counted(), page_body._ARROW_FACTS)) == 100
    assert max(alive) <= 2 * page_body.AT_ONCE


def test_python_gets_few_bodies_at_once(spark):
    configure(spark)

    @F.arrow_udf("long")
    def batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([bodies.nbytes] * len(bodies), pa.int64())

    bodies = spark.range(40, numPartitions=1).select(F.repeat(F.lit("x"), 200_000).alias("body"))
    assert bodies.select(batch_bytes("body").alias("n")).agg(F.max("n")).first()[0] < 2_000_000
