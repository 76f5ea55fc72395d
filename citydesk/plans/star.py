"""The star schema: four dimensions and the service-request fact.

Dimensions are rebuilt from staging on every build.  The fact resolves each
staging request to the four dimension keys with *plain* equality, so a NULL in
any lookup column, or a creation date off the calendar, drops the request
(``fact_dropped_requests`` lists them); ``null_safe=True`` keeps them.

When a dimension is the one built from the same staging, its lookup is a key
derivation rather than a join: complaint type, location and date dimensions
hold exactly one row per natural key by construction, so matching a staging row
to them is the same as filtering out NULL parts (plain equality) and hashing
the parts.  Only the agency lookup must join, because one code can carry two
names and then doubles its fact rows.  Passing explicit dimensions (for
example ones edited by hand) always joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions import (
    date_key,
    date_names,
    date_parts,
    hours_between,
    surrogate_key,
    weekend_flag,
)
from citydesk.operators.dedup import best_row_per_key, distinct_members, nan_as_null
from citydesk.operators.lookup import lookup_key
from citydesk.schema import FACT_COLUMNS, KEY
from citydesk.sources.calendar import CALENDAR_END, CALENDAR_START, date_spine
from citydesk.plans.staging import STAGING_CTES_SQL

AGENCY_COLS = ["agency"]
COMPLAINT_COLS = ["complaint_type", "descriptor"]
LOCATION_COLS = ["borough", "incident_zip", "incident_address"]


def dim_agency(stg: DataFrame) -> DataFrame:
    """Distinct (agency, agency_name) pairs, keyed by a hash of the code alone."""
    return distinct_members(stg, ["agency", "agency_name"]).select(
        surrogate_key("agency").alias("agency_key"), "agency", "agency_name"
    )


def dim_complaint_type(stg: DataFrame) -> DataFrame:
    """Distinct (complaint_type, descriptor) pairs, keyed by a hash of both."""
    return distinct_members(stg, COMPLAINT_COLS).select(
        surrogate_key(*COMPLAINT_COLS).alias("complaint_type_key"), *COMPLAINT_COLS
    )


def dim_location(stg: DataFrame) -> DataFrame:
    """One row per (borough, zip, address) with city and coordinates taken together
    from the request with the greatest latitude (NULL or NaN last), then greater
    longitude (NULL last), then smaller city (NULL last)."""
    order = [
        nan_as_null("latitude").desc_nulls_last(),
        F.col("longitude").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
    ]
    best = best_row_per_key(
        stg.select(*LOCATION_COLS, "city", "latitude", "longitude"), LOCATION_COLS, order
    )
    return best.select(
        surrogate_key(*LOCATION_COLS).alias("location_key"),
        *LOCATION_COLS,
        "city",
        "latitude",
        "longitude",
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Eight-column calendar, one row per day, ``end`` exclusive."""
    d = F.col("date_day")
    parts = date_parts(d)
    names = date_names(d)
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        parts["month"].alias("month"),
        names["month_name"].alias("month_name"),
        names["day_of_week"].alias("day_of_week"),
        weekend_flag(d).alias("is_weekend"),
    )


def _natural_key_lookup(df: DataFrame, cols: list[str], key: str, null_safe: bool) -> DataFrame:
    """Lookup into a dimension built from the same staging: derive the key."""
    if not null_safe:
        for c in cols:
            df = df.where(F.col(c).isNotNull())
    return df.withColumn(key, surrogate_key(*cols))


def fct_service_requests(
    stg: DataFrame,
    agency: DataFrame,
    complaint_type: DataFrame | None = None,
    location: DataFrame | None = None,
    date: DataFrame | None = None,
    null_safe: bool = False,
    calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """The fact: one row per staging request and matching dimension rows.

    ``agency`` is always joined (a code with two names yields two identical rows).
    ``complaint_type``, ``location`` and ``date`` are joined when given; when
    ``None`` they are taken to be the dimensions built from ``stg`` and the calendar
    ``calendar``, and their keys are derived without a join.
    """
    df = stg.select(
        KEY, "agency", *COMPLAINT_COLS, *LOCATION_COLS, "created_at", "closed_at"
    ).withColumn("__created_date", F.to_date("created_at"))

    df = lookup_key(df, agency, ["agency"], "agency_key", null_safe)

    if location is None:
        df = _natural_key_lookup(df, LOCATION_COLS, "location_key", null_safe)
    else:
        df = lookup_key(df, location, LOCATION_COLS, "location_key", null_safe)

    if date is None:
        start, end = calendar
        df = df.where(
            (F.col("__created_date") >= F.lit(start).cast("date"))
            & (F.col("__created_date") < F.lit(end).cast("date"))
        ).withColumn("date_key", date_key("__created_date"))
    else:
        df = lookup_key(df, date, [("__created_date", "full_date")], "date_key")

    if complaint_type is None:
        df = _natural_key_lookup(df, COMPLAINT_COLS, "complaint_type_key", null_safe)
    else:
        df = lookup_key(df, complaint_type, COMPLAINT_COLS, "complaint_type_key", null_safe)

    return df.select(
        surrogate_key(KEY).alias("service_request_key"),
        KEY,
        "date_key",
        "agency_key",
        "complaint_type_key",
        "location_key",
        hours_between("created_at", "closed_at").alias("resolution_time_hours"),
        F.col("closed_at").isNotNull().alias("is_resolved"),
    )


def fact_dropped_requests(
    stg: DataFrame,
    agency: DataFrame,
    complaint_type: DataFrame | None = None,
    location: DataFrame | None = None,
    calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """Staging requests the plain-equality fact drops, with the first lookup that
    loses each: 'agency', 'location', 'date', then 'complaint_type'.

    Each lookup becomes a flag through a left join against the dimension's
    distinct natural keys; staging is scanned once.
    """

    def has_match(df: DataFrame, dim: DataFrame | None, cols: list[str], flag: str) -> DataFrame:
        not_null = F.lit(True)
        for c in cols:
            not_null = not_null & F.col(c).isNotNull()
        if dim is None:
            return df.withColumn(flag, not_null)
        keys = dim.select(*cols).where(not_null).distinct().withColumn(flag, F.lit(True))
        joined = df.join(keys, cols, "left")
        return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

    start, end = calendar
    df = stg.select(KEY, "agency", *COMPLAINT_COLS, *LOCATION_COLS, "created_at")
    df = has_match(df, agency, ["agency"], "__agency_ok")
    df = has_match(df, location, LOCATION_COLS, "__location_ok")
    df = has_match(df, complaint_type, COMPLAINT_COLS, "__complaint_ok")
    created = F.to_date("created_at")
    date_ok = created.isNotNull() & (created >= F.lit(start).cast("date")) & (created < F.lit(end).cast("date"))
    reason = (
        F.when(~F.col("__agency_ok"), F.lit("agency"))
        .when(~F.col("__location_ok"), F.lit("location"))
        .when(~date_ok, F.lit("date"))
        .when(~F.col("__complaint_ok"), F.lit("complaint_type"))
    )
    return df.select(KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def in_fact(calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END)) -> Column:
    """Whether a staging request is in the fact built from the same staging: every lookup column
    is set and the creation date is on the calendar."""
    start, end = (F.lit(day).cast("date") for day in calendar)
    created = F.to_date("created_at")
    on_calendar = F.coalesce((created >= start) & (created < end), F.lit(False))
    return reduce(and_, (F.col(c).isNotNull() for c in [*AGENCY_COLS, *COMPLAINT_COLS, *LOCATION_COLS]), on_calendar)


def request_view(stg: DataFrame) -> DataFrame:
    """The fact's requests, each once, with the attributes that staging has for them.

    It equals the fact joined with its date, agency, complaint-type and location dimensions, for
    all columns that are part of a dimension's key.  (Where two members share a hashed key, which
    ``surrogate_key_collisions`` reports, the joined form would show a request under both.)
    """
    day = F.to_date("created_at")
    parts, names = date_parts(day), date_names(day)
    return stg.where(in_fact()).select(
        KEY,
        day.alias("full_date"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        names["month_name"].alias("month_name"),
        names["day_of_week"].alias("day_of_week"),
        weekend_flag(day).alias("is_weekend"),
        "agency",
        *COMPLAINT_COLS,
        *LOCATION_COLS,
        hours_between("created_at", "closed_at").alias("resolution_time_hours"),
        F.col("closed_at").isNotNull().alias("is_resolved"),
    )


def dashboard_view(stg: DataFrame) -> DataFrame:
    """The fact flattened with its dimensions.

    Only agency names and each location's city and coordinates are joined.  A code with n names
    has n rows in the fact for each request and n dimension rows for each of those, so its
    requests appear n times under each name.
    """
    names = dim_agency(stg).groupBy("agency").agg(F.collect_list(F.struct("agency_name")).alias("names"))
    places = dim_location(stg).select(*LOCATION_COLS, "city", "latitude", "longitude")
    view = request_view(stg).join(names, "agency").join(places, LOCATION_COLS)
    view = view.withColumn("name", F.explode(F.flatten(F.array_repeat("names", F.size("names")))))
    return view.select(
        surrogate_key(KEY).alias("service_request_key"),
        KEY,
        "full_date",
        "year",
        "month",
        "month_name",
        "day_of_week",
        "is_weekend",
        "agency",
        "name.agency_name",
        *COMPLAINT_COLS,
        *LOCATION_COLS,
        "city",
        "latitude",
        "longitude",
        "resolution_time_hours",
        "is_resolved",
    )


def with_request_count(fact: DataFrame) -> DataFrame:
    """The fact plus a constant additive ``request_count`` of 1."""
    return fact.withColumn("request_count", F.lit(1).cast("long"))


@dataclass
class Star:
    """Staging, the four dimensions and the fact of one build."""

    staging: DataFrame
    dim_agency: DataFrame
    dim_complaint_type: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "stg_requests": self.staging,
            "dim_agency": self.dim_agency,
            "dim_complaint_type": self.dim_complaint_type,
            "dim_location": self.dim_location,
            "dim_date": self.dim_date,
            "fct_service_requests": self.fact,
        }

    def dashboard(self) -> DataFrame:
        return dashboard_view(self.staging)


def build_star(spark: SparkSession, stg: DataFrame, null_safe: bool = False) -> Star:
    """Lazily build the dimensions and the fact over one staging DataFrame."""
    agency = dim_agency(stg)
    star = Star(
        staging=stg,
        dim_agency=agency,
        dim_complaint_type=dim_complaint_type(stg),
        dim_location=dim_location(stg),
        dim_date=dim_date(spark),
        fact=fct_service_requests(stg, agency, null_safe=null_safe),
    )
    return star


# -- independent SQL (DuckDB) ------------------------------------------------------------------


#: Surrogate-key expression: MD5 of parts, NULL token, '-' separator.
_NULL = "'_dbt_utils_surrogate_key_null_'"


def _sk(*cols: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), {_NULL})" for c in cols) + "))"


#: ``WITH`` prefix adding the four dimensions and the fact to staging.
STAR_CTES_SQL = (
    STAGING_CTES_SQL
    + f""",
dim_agency AS (
  SELECT {_sk('agency')} AS agency_key, agency, agency_name
  FROM (SELECT DISTINCT agency, agency_name FROM stg)
),
dim_complaint_type AS (
  SELECT {_sk('complaint_type', 'descriptor')} AS complaint_type_key, complaint_type, descriptor
  FROM (SELECT DISTINCT complaint_type, descriptor FROM stg)
),
dim_location AS (
  SELECT {_sk('borough', 'incident_zip', 'incident_address')} AS location_key,
    borough, incident_zip, incident_address, city, latitude, longitude
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY borough, incident_zip, incident_address
      ORDER BY CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST,
        longitude DESC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM stg
  ) WHERE rn = 1
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter,
    CAST(month(d) AS BIGINT) AS month, strftime(d, '%B') AS month_name,
    strftime(d, '%A') AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
  FROM generate_series(DATE '2010-01-01', DATE '2029-12-31', INTERVAL 1 DAY) AS t(d)
),
fct AS (
  SELECT md5(s.unique_key) AS service_request_key, s.unique_key, dd.date_key, a.agency_key,
    ct.complaint_type_key, l.location_key,
    CAST(trunc((epoch_us(s.closed_at) - epoch_us(s.created_at)) / 3600000000) AS BIGINT) AS resolution_time_hours,
    s.closed_at IS NOT NULL AS is_resolved
  FROM stg s
  JOIN dim_agency a ON s.agency = a.agency
  JOIN dim_location l ON s.borough = l.borough AND s.incident_zip = l.incident_zip
    AND s.incident_address = l.incident_address
  JOIN dim_date dd ON CAST(s.created_at AT TIME ZONE 'UTC' AS DATE) = dd.full_date
  JOIN dim_complaint_type ct ON s.complaint_type = ct.complaint_type AND s.descriptor = ct.descriptor
),
dashboard AS (
  SELECT f.service_request_key, f.unique_key, dd.full_date, dd.year, dd.month, dd.month_name,
    dd.day_of_week, dd.is_weekend, a.agency, a.agency_name, ct.complaint_type, ct.descriptor,
    l.borough, l.incident_zip, l.incident_address, l.city, l.latitude, l.longitude,
    f.resolution_time_hours, f.is_resolved
  FROM fct f
  JOIN dim_date dd ON f.date_key = dd.date_key
  JOIN dim_agency a ON f.agency_key = a.agency_key
  JOIN dim_complaint_type ct ON f.complaint_type_key = ct.complaint_type_key
  JOIN dim_location l ON f.location_key = l.location_key
)"""
)

DIM_AGENCY_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_agency"
DIM_COMPLAINT_TYPE_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_complaint_type"
DIM_LOCATION_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_location"
DIM_DATE_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_date"
FCT_SERVICE_REQUESTS_SQL = STAR_CTES_SQL + "\nSELECT * FROM fct"
DASHBOARD_VIEW_SQL = STAR_CTES_SQL + "\nSELECT * FROM dashboard"
FACT_REQUEST_COUNT_SQL = STAR_CTES_SQL + "\nSELECT *, CAST(1 AS BIGINT) AS request_count FROM fct"

FCT_SERVICE_REQUESTS_NULL_SAFE_SQL = (
    STAR_CTES_SQL
    + """
SELECT md5(s.unique_key) AS service_request_key, s.unique_key, dd.date_key, a.agency_key,
  ct.complaint_type_key, l.location_key,
  CAST(trunc((epoch_us(s.closed_at) - epoch_us(s.created_at)) / 3600000000) AS BIGINT) AS resolution_time_hours,
  s.closed_at IS NOT NULL AS is_resolved
FROM stg s
JOIN dim_agency a ON s.agency IS NOT DISTINCT FROM a.agency
JOIN dim_location l ON s.borough IS NOT DISTINCT FROM l.borough
  AND s.incident_zip IS NOT DISTINCT FROM l.incident_zip
  AND s.incident_address IS NOT DISTINCT FROM l.incident_address
JOIN dim_date dd ON CAST(s.created_at AT TIME ZONE 'UTC' AS DATE) = dd.full_date
JOIN dim_complaint_type ct ON s.complaint_type IS NOT DISTINCT FROM ct.complaint_type
  AND s.descriptor IS NOT DISTINCT FROM ct.descriptor
"""
)

FACT_DROPPED_REQUESTS_SQL = (
    STAR_CTES_SQL
    + """
SELECT unique_key,
  CASE
    WHEN agency IS NULL OR agency NOT IN (SELECT agency FROM dim_agency WHERE agency IS NOT NULL) THEN 'agency'
    WHEN borough IS NULL OR incident_zip IS NULL OR incident_address IS NULL THEN 'location'
    WHEN created_at IS NULL OR CAST(created_at AT TIME ZONE 'UTC' AS DATE) NOT BETWEEN DATE '2010-01-01' AND DATE '2029-12-31' THEN 'date'
    WHEN complaint_type IS NULL OR descriptor IS NULL THEN 'complaint_type'
  END AS reason
FROM stg
WHERE unique_key NOT IN (SELECT unique_key FROM fct)
"""
)

COMPLAINT_CATEGORY_SQL = STAR_CTES_SQL + """
SELECT d.complaint_type_key, d.complaint_type, d.descriptor, coalesce(c.category, 'Other') AS category
FROM dim_complaint_type d LEFT JOIN complaint_categories c ON d.complaint_type = c.complaint_type"""
