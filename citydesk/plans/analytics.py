"""Analytics and data-quality reports over staging and the dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions import fractional_hours, hours_between
from citydesk.operators.intervals import sessionize
from citydesk.schema import KEY, LOADED_AT
from citydesk.plans.staging import STAGING_CTES_SQL
from citydesk.plans.star import STAR_CTES_SQL

CLOSED = "Closed"


def sla_breach_by_agency(stg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per agency, requests with a due time closed after it or still open past it
    at ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    due = stg.where(F.col("due_at").isNotNull())
    out = due.groupBy("agency").agg(
        F.count(F.lit(1)).alias("with_due"),
        F.count_if(F.col("closed_at") > F.col("due_at")).cast("long").alias("closed_late"),
        F.count_if(F.col("closed_at").isNull() & (F.col("due_at") < t)).cast("long").alias("open_overdue"),
    )
    return out.withColumn("breach_rate", (F.col("closed_late") + F.col("open_overdue")) / F.col("with_due"))


def open_share_curve(stg: DataFrame) -> DataFrame:
    """Per agency, the share of requests still open after so many hours (Kaplan-Meier).

    Open requests count for as long as they were seen open, so slow agencies don't look
    fast just because their hard cases have no closing time yet.  One row per length, in
    whole hours, at which a request closed.  The windows run over one row per agency and
    length, not over requests.
    """
    length = F.greatest(hours_between("created_at", F.coalesce("closed_at", LOADED_AT)), F.lit(0).cast("long"))
    ended = stg.where(F.col("agency").isNotNull() & F.col("created_at").isNotNull()).groupBy("agency", length.alias("hours")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("closed_at").alias("closed")
    )
    lengths = Window.partitionBy("agency").orderBy("hours")
    longer = lengths.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = lengths.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = ended.withColumn("at_risk", F.sum("ended").over(longer)).where("closed > 0")
    stay = 1 - F.col("closed") / F.col("at_risk")
    return at_risk.select("agency", "hours", "at_risk", "closed", F.product(stay).over(so_far).alias("open_share"))


def duplicate_complaint_suspects(stg: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Pairs of requests with the same address and complaint type created at most
    ``window_minutes`` apart.

    A range self-join made an equi-join: creation times fall into buckets of the
    window's width, and each request meets only the requests of its own and the
    two neighbouring buckets, so candidate pairs stay proportional to the pairs
    returned, however busy an address is.
    """
    width = window_minutes * 60 * 1_000_000
    base = stg.where(
        F.col("incident_address").isNotNull() & F.col("complaint_type").isNotNull() & F.col("created_at").isNotNull()
    ).select(
        KEY, "incident_address", "complaint_type", "created_at",
        F.floor(F.unix_micros("created_at") / F.lit(width)).alias("__bucket"),
    )
    left = base.select(
        F.col(KEY).alias("key_a"), "incident_address", "complaint_type",
        F.col("created_at").alias("__ta"), "__bucket",
    )
    right = base.select(
        F.col(KEY).alias("key_b"), "incident_address", "complaint_type",
        F.col("created_at").alias("__tb"),
        F.explode(F.array(F.col("__bucket") - 1, F.col("__bucket"), F.col("__bucket") + 1)).alias("__bucket"),
    )
    pairs = left.join(right, ["incident_address", "complaint_type", "__bucket"])
    apart = F.abs(F.unix_micros("__ta") - F.unix_micros("__tb")).cast("double") / F.lit(60_000_000.0)
    out = pairs.where((F.col("key_a") < F.col("key_b"))).select(
        "key_a", "key_b", "incident_address", "complaint_type", apart.alias("minutes_apart")
    )
    return out.where(F.col("minutes_apart") <= window_minutes)


def repeat_address_hotspots(stg: DataFrame, min_requests: int = 20) -> DataFrame:
    """Addresses with at least ``min_requests`` requests, their variety of
    complaint types and active span."""
    rows = stg.where(F.col("incident_address").isNotNull())
    out = rows.groupBy("borough", "incident_address").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("complaint_type").alias("complaint_types"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return out.where(F.col("requests") >= min_requests)


def complaint_bursts(stg: DataFrame, max_gap: dt.timedelta = dt.timedelta(hours=2), min_requests: int = 3) -> DataFrame:
    """Runs of the same complaint at the same address with gaps of at most
    ``max_gap``, holding at least ``min_requests`` requests."""
    rows = stg.where(
        F.col("incident_address").isNotNull() & F.col("complaint_type").isNotNull() & F.col("created_at").isNotNull()
    )
    s = sessionize(rows, ["incident_address", "complaint_type"], "created_at", max_gap, min_requests)
    return s.select(
        "incident_address", "complaint_type",
        F.col("session_start").alias("burst_start"), F.col("session_end").alias("burst_end"),
        F.col("rows").alias("requests"),
    )


def community_board_workload(stg: DataFrame) -> DataFrame:
    """Per community board and creation month: new requests, those still open and
    mean hours to close."""
    rows = stg.where(F.col("created_at").isNotNull())
    hours = F.when(F.col("closed_at").isNotNull(), fractional_hours("created_at", "closed_at"))
    return rows.groupBy("community_board", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("closed_at").isNull()).cast("long").alias("still_open"),
        F.avg(hours).alias("mean_hours"),
    )


def agency_name_conflicts(stg: DataFrame) -> DataFrame:
    """Agency codes seen with two or more distinct names."""
    rows = stg.where(F.col("agency").isNotNull())
    out = rows.groupBy("agency").agg(
        F.array_sort(F.collect_set("agency_name")).alias("names"),
        F.count(F.lit(1)).alias("requests"),
    )
    return out.where(F.size("names") >= 2).select("agency", "names", "requests")


def surrogate_key_collisions(agency: DataFrame, complaint_type: DataFrame, location: DataFrame) -> DataFrame:
    """Hashed keys shared by different natural keys (NULL equal to NULL)."""

    def collisions(dim: DataFrame, model: str, key: str, natural: list[str]) -> DataFrame:
        members = dim.select(key, F.struct(*natural).alias("__nk")).distinct()
        grouped = members.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
        return grouped.where(F.col("members") >= 2).select(
            F.lit(model).alias("model"), F.col(key).alias("key_value"), "members"
        )

    return (
        collisions(agency, "dim_agency", "agency_key", ["agency"])
        .unionByName(collisions(complaint_type, "dim_complaint_type", "complaint_type_key", ["complaint_type", "descriptor"]))
        .unionByName(collisions(location, "dim_location", "location_key", ["borough", "incident_zip", "incident_address"]))
    )


def closed_status_mismatch(stg: DataFrame) -> DataFrame:
    """Requests whose status and closing time disagree."""
    is_closed = F.coalesce(F.col("status") == CLOSED, F.lit(False))
    kind = F.when(is_closed & F.col("closed_at").isNull(), F.lit("closed_without_time")).when(
        ~is_closed & F.col("closed_at").isNotNull(), F.lit("time_without_closed")
    )
    return stg.select(KEY, kind.alias("kind"), "status", "closed_at").where(F.col("kind").isNotNull())


def zip_borough_conflicts(stg: DataFrame) -> DataFrame:
    """Zip codes recorded under two or more boroughs, ignoring case and edge spaces."""
    norm = F.upper(F.trim(F.col("borough")))
    rows = stg.where(F.col("incident_zip").isNotNull() & F.col("borough").isNotNull()).select(
        "incident_zip", norm.alias("__borough")
    ).where(F.col("__borough") != "UNSPECIFIED")
    out = rows.groupBy("incident_zip").agg(
        F.array_sort(F.collect_set("__borough")).alias("boroughs"), F.count(F.lit(1)).alias("requests")
    )
    return out.where(F.size("boroughs") >= 2)


def coordinate_outliers(stg: DataFrame, min_lat: float, max_lat: float, min_lon: float, max_lon: float) -> DataFrame:
    """Requests with half-missing, NaN, or out-of-area coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    half = lat.isNull() != lon.isNull()
    nan = F.coalesce(F.isnan(lat), F.lit(False)) | F.coalesce(F.isnan(lon), F.lit(False))
    outside = (lat < min_lat) | (lat > max_lat) | (lon < min_lon) | (lon > max_lon)
    problem = (
        F.when(half, F.lit("half_missing"))
        .when(nan, F.lit("not_a_number"))
        .when(lat.isNotNull() & lon.isNotNull() & outside, F.lit("outside_area"))
    )
    return stg.select(KEY, problem.alias("problem"), "latitude", "longitude").where(F.col("problem").isNotNull())


#: Text columns of staging that form dimension keys.
KEY_TEXT_COLUMNS = [
    "agency", "agency_name", "complaint_type", "descriptor", "borough", "incident_zip", "incident_address", "city",
]


def standardize_case(stg: DataFrame, cols: list[str] = KEY_TEXT_COLUMNS) -> DataFrame:
    """Trim edge spaces and upper-case the given text columns; idempotent."""
    return stg.select(*[F.upper(F.trim(F.col(c))).alias(c) if c in cols else F.col(c) for c in stg.columns])


def hotspot_grid_counts(stg: DataFrame, cell: float = 0.005) -> DataFrame:
    """Requests per coordinate grid cell with the cell's most common complaint type
    (ties to the smallest type)."""
    ok = (
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    cells = stg.where(ok).select(
        F.floor(F.col("latitude") / F.lit(cell)).cast("long").alias("lat_cell"),
        F.floor(F.col("longitude") / F.lit(cell)).cast("long").alias("lon_cell"),
        "complaint_type",
    )
    per_type = cells.groupBy("lat_cell", "lon_cell", "complaint_type").agg(F.count(F.lit(1)).alias("__n"))
    totals = per_type.groupBy("lat_cell", "lon_cell").agg(F.sum("__n").cast("long").alias("requests"))
    w = Window.partitionBy("lat_cell", "lon_cell").orderBy(F.col("__n").desc(), F.col("complaint_type").asc())
    top = (
        per_type.where(F.col("complaint_type").isNotNull())
        .withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .select("lat_cell", "lon_cell", F.col("complaint_type").alias("top_complaint_type"))
    )
    return totals.join(top, ["lat_cell", "lon_cell"], "left")


def approx_distinct_addresses_by_borough(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and a HyperLogLog++ estimate of distinct addresses per borough."""
    return stg.groupBy("borough").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("incident_address", rsd).cast("double").alias("approx_addresses"),
    )


def approx_resolution_quantiles(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of resolution hours per complaint
    type (rank error at most ``1/accuracy`` of the count), with exact counts."""
    rows = view.where(
        F.col("resolution_time_hours").isNotNull()
    )
    q = F.percentile_approx("resolution_time_hours", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("requests"), q.alias("__q"))
    return out.select(
        "complaint_type", "requests",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
    )


def approx_top_addresses(stg: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (borough, address) pairs with their request counts.

    Counts are exact (a partial/final hash aggregate), which satisfies any error
    bound; the top-k is taken without a global sort.
    """
    counts = stg.where(F.col("incident_address").isNotNull()).groupBy("borough", "incident_address").agg(
        F.count(F.lit(1)).alias("approx_requests")
    )
    return counts.orderBy(
        F.col("approx_requests").desc(), F.col("borough").asc_nulls_last(), F.col("incident_address").asc()
    ).limit(k)


# -- independent SQL (DuckDB) ------------------------------------------------------------------


SLA_BREACH_BY_AGENCY_SQL = STAGING_CTES_SQL + """
SELECT agency, count(*) AS with_due,
  count(*) FILTER (WHERE closed_at > due_at) AS closed_late,
  count(*) FILTER (WHERE closed_at IS NULL AND due_at < TIMESTAMPTZ '2026-09-01 00:00:00+00') AS open_overdue,
  (count(*) FILTER (WHERE closed_at > due_at)
   + count(*) FILTER (WHERE closed_at IS NULL AND due_at < TIMESTAMPTZ '2026-09-01 00:00:00+00')) / count(*) AS breach_rate
FROM stg WHERE due_at IS NOT NULL GROUP BY agency"""

OPEN_SHARE_CURVE_SQL = STAGING_CTES_SQL + """,
s AS (SELECT agency, closed_at,
        greatest((epoch_us(coalesce(closed_at, _loaded_at)) - epoch_us(created_at)) // 3600000000, 0) AS hours
      FROM stg WHERE agency IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT agency, hours, count(*) AS closed FROM s WHERE closed_at IS NOT NULL GROUP BY agency, hours),
r AS (SELECT c.agency, c.hours, count(*) AS at_risk, any_value(c.closed) AS closed
      FROM c JOIN s ON s.agency = c.agency AND s.hours >= c.hours GROUP BY c.agency, c.hours)
SELECT agency, hours, at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY hours) AS open_share
FROM r"""

DUPLICATE_COMPLAINT_SUSPECTS_SQL = STAGING_CTES_SQL + """,
s AS (SELECT * FROM stg WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL AND created_at IS NOT NULL)
SELECT a.unique_key AS key_a, b.unique_key AS key_b, a.incident_address, a.complaint_type,
  abs(epoch_us(a.created_at) - epoch_us(b.created_at)) / 60000000.0 AS minutes_apart
FROM s a JOIN s b ON a.incident_address = b.incident_address AND a.complaint_type = b.complaint_type
  AND a.unique_key < b.unique_key
WHERE abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 3600000000"""

REPEAT_ADDRESS_HOTSPOTS_SQL = STAGING_CTES_SQL + """
SELECT borough, incident_address, count(*) AS requests, count(DISTINCT complaint_type) AS complaint_types,
  min(created_at) AS first_created, max(created_at) AS last_created
FROM stg WHERE incident_address IS NOT NULL GROUP BY borough, incident_address HAVING count(*) >= 20"""

COMPLAINT_BURSTS_SQL = STAGING_CTES_SQL + """,
s AS (SELECT * FROM stg WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                      OR created_at - lag(created_at) OVER w > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS starts
      FROM s WINDOW w AS (PARTITION BY incident_address, complaint_type ORDER BY created_at)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY incident_address, complaint_type ORDER BY created_at
                                  ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT incident_address, complaint_type, min(created_at) AS burst_start, max(created_at) AS burst_end,
  count(*) AS requests
FROM b GROUP BY incident_address, complaint_type, burst HAVING count(*) >= 3"""

COMMUNITY_BOARD_WORKLOAD_SQL = STAGING_CTES_SQL + """
SELECT community_board, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
  count(*) AS requests, count(*) FILTER (WHERE closed_at IS NULL) AS still_open,
  avg((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0) AS mean_hours
FROM stg WHERE created_at IS NOT NULL GROUP BY ALL"""

AGENCY_NAME_CONFLICTS_SQL = STAGING_CTES_SQL + """
SELECT agency, list_sort(list_distinct(list(agency_name))) AS names, count(*) AS requests
FROM stg WHERE agency IS NOT NULL GROUP BY agency
HAVING count(DISTINCT agency_name) >= 2"""

SURROGATE_KEY_COLLISIONS_SQL = STAR_CTES_SQL + """
SELECT 'dim_agency' AS model, agency_key AS key_value, count(DISTINCT [agency]) AS members
FROM dim_agency GROUP BY agency_key HAVING count(DISTINCT [agency]) >= 2
UNION ALL
SELECT 'dim_complaint_type', complaint_type_key, count(DISTINCT [complaint_type, descriptor])
FROM dim_complaint_type GROUP BY complaint_type_key HAVING count(DISTINCT [complaint_type, descriptor]) >= 2
UNION ALL
SELECT 'dim_location', location_key, count(DISTINCT [borough, incident_zip, incident_address])
FROM dim_location GROUP BY location_key HAVING count(DISTINCT [borough, incident_zip, incident_address]) >= 2"""

CLOSED_STATUS_MISMATCH_SQL = STAGING_CTES_SQL + """
SELECT unique_key,
  CASE WHEN status = 'Closed' AND closed_at IS NULL THEN 'closed_without_time' ELSE 'time_without_closed' END AS kind,
  status, closed_at
FROM stg
WHERE (status = 'Closed' AND closed_at IS NULL)
   OR (closed_at IS NOT NULL AND (status IS NULL OR status <> 'Closed'))"""

ZIP_BOROUGH_CONFLICTS_SQL = STAGING_CTES_SQL + """,
s AS (SELECT incident_zip, upper(trim(borough)) AS b FROM stg
      WHERE incident_zip IS NOT NULL AND borough IS NOT NULL AND upper(trim(borough)) <> 'UNSPECIFIED')
SELECT incident_zip, list_sort(list_distinct(list(b))) AS boroughs, count(*) AS requests
FROM s GROUP BY incident_zip HAVING count(DISTINCT b) >= 2"""

COORDINATE_OUTLIERS_SQL = STAGING_CTES_SQL + """
SELECT * FROM (
  SELECT unique_key,
    CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'half_missing'
         WHEN isnan(latitude) OR isnan(longitude) THEN 'not_a_number'
         WHEN latitude IS NOT NULL AND longitude IS NOT NULL
          AND (latitude < 38.4 OR latitude > 38.7 OR longitude < -77.9 OR longitude > -77.5) THEN 'outside_area'
    END AS problem, latitude, longitude
  FROM stg) WHERE problem IS NOT NULL"""

STANDARDIZE_CASE_SQL = STAGING_CTES_SQL + """
SELECT unique_key, upper(trim(agency)) AS agency, upper(trim(agency_name)) AS agency_name,
  upper(trim(complaint_type)) AS complaint_type, upper(trim(descriptor)) AS descriptor,
  upper(trim(borough)) AS borough, upper(trim(incident_zip)) AS incident_zip,
  upper(trim(incident_address)) AS incident_address, upper(trim(city)) AS city,
  community_board, council_district, status, latitude, longitude, created_at, closed_at, due_at, _loaded_at
FROM stg"""

HOTSPOT_GRID_COUNTS_SQL = STAGING_CTES_SQL + """,
c AS (SELECT CAST(floor(latitude / 0.005) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.005) AS BIGINT) AS lon_cell,
        complaint_type
      FROM stg WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
t AS (SELECT lat_cell, lon_cell, complaint_type, count(*) AS n FROM c WHERE complaint_type IS NOT NULL GROUP BY ALL),
top AS (SELECT lat_cell, lon_cell, complaint_type FROM t
        QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY n DESC, complaint_type ASC) = 1)
SELECT c.lat_cell, c.lon_cell, count(*) AS requests, any_value(top.complaint_type) AS top_complaint_type
FROM c LEFT JOIN top ON c.lat_cell = top.lat_cell AND c.lon_cell = top.lon_cell
GROUP BY c.lat_cell, c.lon_cell"""
