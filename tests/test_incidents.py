"""Incidents against comparing all pairs of made-up requests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from citydesk import jobs

COLUMNS = "unique_key string, complaint_type string, created_at timestamp, latitude double, longitude double"


def all_pairs(rows):
    rows = [r for r in rows if None not in r and abs(r[3]) < 1e300 and abs(r[4]) < 1e300]
    root = {r[0]: r[0] for r in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(rows):
        for b in rows[:i]:
            near = all(abs(round(Decimal(repr(a[n])), 8) - round(Decimal(repr(b[n])), 8)) <= Decimal("0.01") for n in (3, 4))
            if a[1] == b[1] and near and abs(a[2] - b[2]) <= dt.timedelta(hours=1):
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    names = {k: find(k) for k in root}
    sizes = list(names.values())
    return {(k, n, sizes.count(n)) for k, n in names.items()}


def test_every_located_request_is_in_an_incident(spark, small_dir):
    found = jobs.incident_clusters(spark, small_dir).collect()
    located = jobs.stg_requests(spark, small_dir).where("complaint_type IS NOT NULL AND created_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    assert sorted(r["unique_key"] for r in found) == sorted(r["unique_key"] for r in located.collect())
