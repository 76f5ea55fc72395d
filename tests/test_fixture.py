"""The whole model on a small hand-made raw table (13 rows, three loads), with
results worked out by hand; plus the properties that hold on any input."""

from __future__ import annotations

import datetime as dt

import pytest
from citydesk.plans import  kpis, star
from citydesk.plans.staging import stg_requests
from citydesk.schema import RAW_SCHEMA
from tests.compare import spark_rows

LOADS = {n: dt.datetime(2026, 3, 12 + n, 6, 0) for n in (1, 2, 3)}
A = dict(agency="NYPD", agency_name="Police", complaint_type="Noise", descriptor="Loud Music",
         borough="BROOKLYN", incident_zip="11201", incident_address="1 MAIN ST")
B = dict(agency="HPD", agency_name="Housing", complaint_type="Heat", descriptor="No Heat",
         borough="BRONX", incident_zip="10451", incident_address="2 OAK AVE")


def _t(clock, day="2026-03-12"):
    return None if clock is None else (clock if "T" in clock else f"{day}T{clock}:00.000")


# (key, load, profile, created, closed, lat, lon, status), all invented for the test
ROWS = [
    ("1", 1, A, "10:59", None, "40.70", "-73.99", "Open"),
    ("1", 2, A, "10:59", "2026-03-13T11:01:00.000", "40.70", "-73.99", "Closed"),
    ("2", 1, A, "10:59", "11:01", "40.71", "-73.98", "Closed"),
    ("2", 2, A, "10:59", "11:01", "40.71", "-73.98", "Closed"),
    ("3", 1, B, "11:30", "10:00", None, None, "Closed"),
    ("4", 1, B, "12:00", None, "40.82", "-73.92", "Open"),
    ("4", 2, B, "12:00", None, "40.82", "-73.92", "In Progress"),
    ("4", 3, B, "12:00", None, "40.82", "-73.92", "Open"),
    ("5", 1, {**B, "descriptor": None}, "13:00", None, None, None, "Open"),
    ("6", 1, {**B, "incident_address": None}, "14:00", None, None, None, "Open"),
    ("7", 1, A, "2009-12-31T23:59:00.000", None, None, None, "Open"),
    ("8", 1, A, "15:00", None, None, None, None),
    ("8", 2, A, "15:00", None, None, None, "Closed"),
]


def raw_table(spark, rows=ROWS):
    out = []
    for key, load, prof, created, closed, lat, lon, status in rows:
        v = {c: None for c in RAW_SCHEMA.fieldNames()}
        v.update(prof)
        v.update(unique_key=key, created_date=_t(created), closed_date=_t(closed), latitude=lat,
                 longitude=lon, status=status, _loaded_at=LOADS[load])
        out.append(tuple(v[c] for c in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(out, RAW_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    raw = raw_table(spark)
    stg = stg_requests(raw)
    s = star.build_star(spark, stg)
    return raw, stg, s


def test_counts(model):
    raw, stg, s = model
    assert raw.count() == 13
    assert stg.count() == 8
    assert s.dim_agency.count() == 2
    assert s.dim_complaint_type.count() == 3
    assert s.dim_location.count() == 3


def test_fact_keys_and_hours(model, spark):
    _, stg, s = model
    got = {r.unique_key: r.resolution_time_hours for r in s.fact.collect()}
    assert got == {"1": 24, "2": 0, "3": -1, "4": None, "8": None}
    safe = star.fct_service_requests(stg, s.dim_agency, null_safe=True)
    assert {r.unique_key for r in safe.collect()} == {"1", "2", "3", "4", "5", "6", "8"}
    dropped = {r.unique_key: r.reason for r in star.fact_dropped_requests(stg, s.dim_agency).collect()}
    assert dropped == {"5": "complaint_type", "6": "location", "7": "date"}


def test_figures(model):
    _, _, s = model
    view = s.dashboard()
    means = {r.borough: r.mean_hours for r in kpis.kpi_resolution_by_borough(view).collect()}
    assert means == {"BROOKLYN": 12.0, "BRONX": -1.0}
    split = {r.is_resolved: r.requests for r in kpis.kpi_open_vs_resolved(view).collect()}
    assert split == {True: 3, False: 2}


def test_location_representative(model):
    _, _, s = model
    rows = {r.incident_address: (r.latitude, r.longitude) for r in s.dim_location.collect()}
    assert rows["2 OAK AVE"] == (40.82, -73.92)  # key 3's NULL latitude loses


def test_repartitioning_changes_nothing(spark, sf_dir):
    from citydesk.sources.tables import read_raw

    raw = read_raw(spark, sf_dir)
    base = spark_rows(stg_requests(raw))
    for n in (1, 5, 23):
        assert spark_rows(stg_requests(raw.repartition(n))) == base


def test_staging_is_fact_keys_plus_dropped(spark, sf_dir):
    from citydesk.sources.tables import read_raw

    stg = stg_requests(read_raw(spark, sf_dir))
    agency = star.dim_agency(stg)
    fact_keys = star.fct_service_requests(stg, agency).select("unique_key").distinct().count()
    dropped = star.fact_dropped_requests(stg, agency).count()
    assert stg.count() == fact_keys + dropped
