"""Raw audits and staging analytics against independent SQL, plus the bounds of the
approximate reports."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from citydesk import jobs
from citydesk.plans import analytics
from tests.compare import duck_rows


def test_approx_distinct_within_five_percent(spark, sf_dir, duck):
    from citydesk.plans.staging import STAGING_CTES_SQL

    _, exact = duck_rows(duck, STAGING_CTES_SQL + " SELECT borough, count(*), count(DISTINCT incident_address) FROM stg GROUP BY borough")
    want = {r[0]: (r[1], r[2]) for r in exact}
    for r in jobs.approx_distinct_addresses_by_borough(spark, sf_dir).collect():
        n, d = want[r.borough]
        assert r.requests == n
        assert abs(r.approx_addresses - d) <= 0.05 * d


def test_approx_quantiles_rank_bound(spark, sf_dir):
    view = jobs.dashboard_view(spark, sf_dir)
    hours = view.select("unique_key", "complaint_type", "resolution_time_hours").distinct().where(
        F.col("resolution_time_hours").isNotNull()
    )
    per_type = {}
    for r in hours.collect():
        per_type.setdefault(r.complaint_type, []).append(r.resolution_time_hours)
    for r in jobs.approx_resolution_quantiles(spark, sf_dir).collect():
        values = sorted(per_type[r.complaint_type])
        n = len(values)
        assert r.requests == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} not among the hours"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_top_addresses_bounds(spark, sf_dir):
    stg = jobs.stg_requests(spark, sf_dir).where(F.col("incident_address").isNotNull())
    counts = {(r.borough, r.incident_address): r["count"] for r in stg.groupBy("borough", "incident_address").count().collect()}
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    got = {(r.borough, r.incident_address): r.approx_requests for r in jobs.approx_top_addresses(spark, sf_dir).collect()}
    assert len(got) <= 20
    for pair, c in got.items():
        assert abs(c - counts[pair]) <= 0.001 * n
        assert counts[pair] >= kth - 0.002 * n
    for pair, c in counts.items():
        if c > kth + 0.002 * n:
            assert pair in got


def test_period_address_counts(spark, sf_dir, tmp_path):
    stg = jobs.stg_requests(spark, sf_dir).cache()
    rows = [(r.day, r.incident_address) for r in stg.selectExpr("to_date(created_at) AS day", "incident_address").where("day IS NOT NULL").collect()]
    asked = [(dt.date(2026, 5, 20), dt.date(2026, 6, 3)), (dt.date(2026, 6, 1), dt.date(2026, 6, 1)), (dt.date(1990, 1, 1), dt.date(1990, 1, 2))]
    for periods in (None, asked * 2):
        found = jobs.period_address_counts(spark, sf_dir, periods).collect()
        assert len({(r.first_day, r.last_day) for r in found}) == len(found)
        for r in found:
            within = [a for day, a in rows if r.first_day <= day <= r.last_day]
            exact = len({a for a in within if a is not None})
            assert r.requests == len(within) and abs(r.approx_addresses - exact) <= 0.05 * exact
    assert len(found) == 3
    months = {day.replace(day=1) for day, _ in rows}
    assert months <= {r.first_day for r in jobs.period_address_counts(spark, sf_dir).collect()}


def test_pages_far_back(spark, sf_dir):
    whole = [r.unique_key for r in jobs.stg_requests(spark, sf_dir).orderBy(F.col("created_at").asc_nulls_last(), "unique_key").collect()]
    page = jobs.ordered_page(spark, sf_dir, 100, len(whole) - 50).orderBy("position").collect()
    assert [r.unique_key for r in page] == whole[-50:] and page[0].position == len(whole) - 49
