"""The parallel API reader through a file-backed transport (no network)."""

from __future__ import annotations

import pytest

from citydesk.sources.paged_api import paged_api_scan
from tests.file_transport import write_pages

TRANSPORT = "tests.file_transport:serve"


def _objs(day, n, start=0):
    # invented request records for the test
    return [{"unique_key": f"{day}-{i}", "created_date": f"{day}T0{i % 10}:00:00.000", "latitude": 38.5, "bbl": "x"}
            for i in range(start, start + n)]


def _scan(spark, folder):
    return paged_api_scan(spark, f"file://{folder}", "2026-03-12", "2026-03-14", page_size=3,
                          transport=TRANSPORT, backoff_scale="0")


@pytest.fixture
def pages_dir(tmp_path):
    return str(tmp_path)


def test_short_and_exactly_full_slices(spark, pages_dir):
    # 7 rows on the first day (pages 3, 3, 1); 6 on the second (3, 3, then empty)
    write_pages(pages_dir, "2026-03-12", {0: _objs("2026-03-12", 3), 3: _objs("2026-03-12", 3, 3), 6: _objs("2026-03-12", 1, 6)})
    write_pages(pages_dir, "2026-03-13", {0: _objs("2026-03-13", 3), 3: _objs("2026-03-13", 3, 3)})
    df = _scan(spark, pages_dir)
    rows = df.collect()
    assert len(rows) == 13
    assert df.rdd.getNumPartitions() == 2
    assert {r.latitude for r in rows} == {"38.5"}
    assert all(r._loaded_at is not None for r in rows)


def test_retries_then_succeeds(spark, pages_dir):
    write_pages(pages_dir, "2026-03-12", {0: _objs("2026-03-12", 2)}, fails={0: 2})
    write_pages(pages_dir, "2026-03-13", {0: _objs("2026-03-13", 1)})
    assert _scan(spark, pages_dir).count() == 3


def test_three_failures_raise(spark, pages_dir):
    write_pages(pages_dir, "2026-03-12", {0: _objs("2026-03-12", 2)}, fails={0: 3})
    with pytest.raises(Exception):
        _scan(spark, pages_dir).collect()


def test_html_body_raises(spark, pages_dir):
    write_pages(pages_dir, "2026-03-12", {0: "<html>maintenance</html>"})
    with pytest.raises(Exception):
        _scan(spark, pages_dir).collect()
