"""A parallel reader for the paged request API.

The API serves requests filtered on ``created_date`` and ordered by
``created_date, unique_key``, ``page_size`` objects at a time by limit and
offset.  The reader splits ``[since, until)`` into creation-date slices, one
input partition each, so slices are fetched by executors in parallel while every
slice is paged in order.  Each page is tried up to three times, waiting 1 s
then 2 s; a page that still fails, or whose body is not a JSON array of
objects, fails the task (and Spark's task retry tries the slice again).  A page
shorter than ``page_size`` -- an empty one included -- ends a slice.

Numbers and nested values keep their literal text, unknown fields are dropped and missing
fields are NULL.  Each page's rows are stamped with one ``_loaded_at``.

The HTTP call is a *transport*: ``"module:function"`` naming a callable
``(url, params, headers, timeout) -> (status, body)``.  The default uses the
standard library; tests inject a file-backed one.
"""

from __future__ import annotations

import datetime as dt
import importlib
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from citydesk.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS
from citydesk.sources.page_body import page_records

FORMAT = "city_requests_api"
ATTEMPTS = 3
BACKOFF_SECONDS = (1.0, 2.0)


class PageError(RuntimeError):
    """A page could not be fetched or decoded."""


def http_transport(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params``; returns (status, body text)."""
    import urllib.error
    import urllib.parse
    import urllib.request

    full = f"{url}?{urllib.parse.urlencode(params)}"
    req = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _load_transport(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def decode_page(body: str) -> list[dict[str, str | None]]:
    """The raw fields of a page's objects, as text."""
    records = page_records(body)
    if records is None:
        raise PageError(f"page body is not a JSON array of objects: {body[:80]!r}")
    return records


class SlicePartition(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start = start
        self.end = end


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        since = dt.date.fromisoformat(self.options["since"])
        until = dt.date.fromisoformat(self.options["until"])
        step = dt.timedelta(days=int(self.options.get("slice_days", "1")))
        out, day = [], since
        while day < until:
            nxt = min(day + step, until)
            out.append(SlicePartition(day.isoformat(), nxt.isoformat()))
            day = nxt
        return out

    def _fetch(self, transport, params: dict) -> str:
        headers = {"X-App-Token": self.options["token"]} if self.options.get("token") else {}
        timeout = float(self.options.get("timeout", "30"))
        last = None
        for attempt in range(ATTEMPTS):
            try:
                status, body = transport(self.options["endpoint"], params, headers, timeout)
                if status == 200:
                    return body
                last = PageError(f"HTTP {status}")
            except OSError as err:
                last = PageError(str(err))
            if attempt < len(BACKOFF_SECONDS):
                time.sleep(BACKOFF_SECONDS[attempt] * float(self.options.get("backoff_scale", "1")))
        raise last

    def read(self, partition: SlicePartition) -> Iterator[tuple]:
        transport = _load_transport(self.options.get("transport", f"{__name__}:http_transport"))
        size = int(self.options.get("page_size", "3000"))
        where = f"created_date >= '{partition.start}T00:00:00' AND created_date < '{partition.end}T00:00:00'"
        offset = 0
        while True:
            params = {"$where": where, "$order": "created_date, unique_key", "$limit": size, "$offset": offset}
            objects = decode_page(self._fetch(transport, params))
            stamp = dt.datetime.now(dt.timezone.utc)
            for o in objects:
                yield tuple(o[c] for c in RAW_TEXT_COLUMNS) + (stamp,)
            if len(objects) < size:
                return
            offset += size


class RequestApiDataSource(DataSource):
    """``spark.read.format("city_requests_api")`` over the paged request API."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return RAW_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        for required in ("endpoint", "since", "until"):
            if required not in self.options:
                raise ValueError(f"option {required!r} is required")
        return _Reader(dict(self.options))


def paged_api_scan(
    spark: SparkSession,
    endpoint: str,
    since: str,
    until: str,
    page_size: int = 3000,
    transport: str | None = None,
    **options: str,
) -> DataFrame:
    """Raw request rows created in ``[since, until)``, read slice by slice in parallel."""
    spark.dataSource.register(RequestApiDataSource)
    reader = (
        spark.read.format(FORMAT)
        .option("endpoint", endpoint)
        .option("since", since)
        .option("until", until)
        .option("page_size", str(page_size))
    )
    if transport:
        reader = reader.option("transport", transport)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
