"""Dashboard figures over requests as the fact holds them.

The input, :func:`citydesk.plans.star.request_view`, has one row per request of the fact with its
date, agency, complaint-type and location attributes, so every figure is one aggregate over one
scan, with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions import hours_between
from citydesk.operators.dedup import nan_as_null
from citydesk.plans.staging import STAGING_CTES_SQL
from citydesk.plans.star import LOCATION_COLS, STAR_CTES_SQL, in_fact

HOURS = "resolution_time_hours"


def _resolution_aggs():
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_resolved")).cast("long").alias("resolved"),
        F.avg(HOURS).alias("mean_hours"),
    ]


def kpi_daily_volume(view: DataFrame) -> DataFrame:
    """Requests per creation day; days without requests are absent."""
    return view.groupBy("full_date").agg(F.count(F.lit(1)).alias("requests"))


def kpi_top_complaints(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent complaint types, ties by type ascending."""
    counts = view.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc(), F.col("complaint_type").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)  # top-k: each task keeps k rows
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "complaint_type", "requests")


def kpi_top_complaints_by_agency(view: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent complaint types within each agency code."""
    counts = view.groupBy("agency", "complaint_type").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("agency").orderBy(F.col("requests").desc(), F.col("complaint_type").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("agency", "rank", "complaint_type", "requests")


def kpi_resolution_by_borough(view: DataFrame) -> DataFrame:
    """Requests, resolved requests, summed and mean resolution hours per borough.
    Open requests are left out of the mean; negative hours count."""
    return view.groupBy("borough").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_resolved")).cast("long").alias("resolved"),
        F.sum(HOURS).cast("long").alias("sum_hours"),
        F.avg(HOURS).alias("mean_hours"),
    )


def kpi_open_vs_resolved(view: DataFrame) -> DataFrame:
    """Requests per ``is_resolved`` value."""
    return view.groupBy("is_resolved").agg(F.count(F.lit(1)).alias("requests"))


def kpi_scorecards(view: DataFrame) -> DataFrame:
    """One row: total requests, mean resolution hours, number of agency codes."""
    return view.agg(
        F.count(F.lit(1)).alias("total_requests"), F.avg(HOURS).alias("mean_hours"), F.count_distinct("agency").alias("agencies")
    )


def kpi_map_points(stg: DataFrame) -> DataFrame:
    """Requests per (latitude, longitude) of the location dimension; NULL or NaN
    coordinates are left out.

    A location's coordinates are those of its northernmost request in staging, so
    one aggregate gives both them and its number of requests in the fact.
    """
    place = F.max(F.struct(nan_as_null("latitude").alias("latitude"), "longitude"))
    locations = stg.groupBy(*LOCATION_COLS).agg(place.alias("place"), F.count_if(in_fact()).alias("requests"))
    points = locations.select("place.*", "requests").where("latitude IS NOT NULL AND NOT isnan(longitude) AND requests > 0")
    return points.groupBy("latitude", "longitude").agg(F.sum("requests").alias("requests"))


def kpi_monthly_volume_by_agency(view: DataFrame) -> DataFrame:
    """Requests, resolved requests and mean hours per (year, month, agency code)."""
    return view.groupBy("year", "month", "agency").agg(*_resolution_aggs())


def weekend_weekday_resolution(view: DataFrame) -> DataFrame:
    """Requests, resolved requests and mean hours for weekend and weekday creation days."""
    return view.groupBy("is_weekend").agg(*_resolution_aggs())


def kpi_resolution_by_category(view: DataFrame, categories: DataFrame) -> DataFrame:
    """Requests, resolved share and mean hours per (borough, complaint category);
    unmapped complaint types fall in 'Other'."""
    from citydesk.plans.categories import categorize

    return categorize(view, categories).groupBy("borough", "category").agg(*_resolution_aggs())


def daily_counts(view: DataFrame, group: str) -> DataFrame:
    """Requests per (group, creation day) of the view, each request once."""
    return view.groupBy(group, F.col("full_date").alias("day")).agg(F.count(F.lit(1)).alias("requests"))


def fill_days(counts: DataFrame, group: str) -> DataFrame:
    """Add a zero row for every day between each group's first and last day.

    A counted day is followed by those without requests up to the next counted
    one; their number is bounded by the calendar span, whatever the data volume.
    """
    after = F.lead("day").over(Window.partitionBy(group).orderBy("day"))
    last = counts.withColumn("last", F.coalesce(F.date_sub(after, 1), "day"))
    spread = last.select(group, F.posexplode(F.sequence("day", "last")).alias("at", "day"), "requests")
    return spread.select(group, "day", F.when(F.col("at") == 0, F.col("requests")).otherwise(0).alias("requests"))


def rolling_7day_volume_by_borough(view: DataFrame) -> DataFrame:
    """Per borough and day (gaps filled with 0), that day's requests and the sum
    over it and the six days before."""
    filled = fill_days(daily_counts(view, "borough"), "borough")
    w = Window.partitionBy("borough").orderBy("day").rowsBetween(-6, 0)
    return filled.select("borough", "day", "requests", F.sum("requests").over(w).cast("long").alias("rolling_7d"))


def volume_anomaly_days(view: DataFrame, window_days: int = 28, sigmas: float = 3.0, min_requests: int = 5) -> DataFrame:
    """Days when a complaint type's volume exceeds the mean of its previous
    ``window_days`` days by more than ``sigmas`` population standard deviations
    (and is at least ``min_requests``).  Only days with a full baseline count."""
    filled = fill_days(daily_counts(view, "complaint_type"), "complaint_type")
    order = Window.partitionBy("complaint_type").orderBy("day")
    base = order.rowsBetween(-window_days, -1)
    scored = filled.select(
        "complaint_type",
        "day",
        "requests",
        F.row_number().over(order).alias("__idx"),
        F.avg("requests").over(base).alias("baseline_mean"),
        F.stddev_pop("requests").over(base).alias("baseline_stddev"),
    )
    flagged = scored.where(
        (F.col("__idx") > window_days)
        & (F.col("requests") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev"))
        & (F.col("requests") >= min_requests)
    )
    return flagged.select("complaint_type", "day", "requests", "baseline_mean", "baseline_stddev")


def kpi_subtotals(stg: DataFrame) -> DataFrame:
    """Volume and resolution figures per borough and agency, per borough, per agency and in total.

    A NULL borough or agency is a group of its own; ``level`` tells it from a column that the row
    sums over.  Requests are first counted per borough and agency, so that only those few rows
    take part in the subtotals.
    """
    hours = hours_between("created_at", "closed_at")
    pairs = stg.groupBy("borough", "agency").agg(
        F.count(F.lit(1)).alias("n"), F.count("closed_at").alias("closed"), F.sum(hours).alias("hours"), F.count(hours).alias("timed")
    )
    levels = F.element_at(F.array(*map(F.lit, ["borough_agency", "borough", "agency", "total"])), (F.grouping_id() + 1).cast("int"))
    return pairs.cube("borough", "agency").agg(
        levels.alias("level"),
        F.sum("n").alias("requests"),
        F.sum("closed").alias("resolved"),
        F.coalesce(F.sum("hours"), F.lit(0)).cast("long").alias("sum_hours"),
        F.try_divide(F.sum("hours"), F.sum("timed")).alias("mean_hours"),
    ).select("level", "borough", "agency", "requests", "resolved", "sum_hours", "mean_hours")


# -- independent SQL (DuckDB) ------------------------------------------------------------------


_RES = """count(*) AS requests, count(*) FILTER (WHERE is_resolved) AS resolved,
  avg(resolution_time_hours) AS mean_hours"""

KPI_DAILY_VOLUME_SQL = STAR_CTES_SQL + """
SELECT full_date, count(*) AS requests FROM (SELECT DISTINCT unique_key, full_date FROM dashboard)
GROUP BY full_date"""

KPI_TOP_COMPLAINTS_SQL = STAR_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, complaint_type ASC) AS INTEGER) AS rank,
  complaint_type, requests
FROM (SELECT complaint_type, count(*) AS requests
      FROM (SELECT DISTINCT unique_key, complaint_type FROM dashboard) GROUP BY complaint_type)
QUALIFY rank <= 10"""

KPI_TOP_COMPLAINTS_BY_AGENCY_SQL = STAR_CTES_SQL + """
SELECT agency, CAST(row_number() OVER (PARTITION BY agency ORDER BY requests DESC, complaint_type ASC) AS INTEGER) AS rank,
  complaint_type, requests
FROM (SELECT agency, complaint_type, count(*) AS requests
      FROM (SELECT DISTINCT unique_key, agency, complaint_type FROM dashboard) GROUP BY agency, complaint_type)
QUALIFY rank <= 3"""

KPI_RESOLUTION_BY_BOROUGH_SQL = STAR_CTES_SQL + """
SELECT borough, count(*) AS requests, count(*) FILTER (WHERE is_resolved) AS resolved,
  CAST(sum(resolution_time_hours) AS BIGINT) AS sum_hours, avg(resolution_time_hours) AS mean_hours
FROM (SELECT DISTINCT unique_key, borough, is_resolved, resolution_time_hours FROM dashboard)
GROUP BY borough"""

KPI_OPEN_VS_RESOLVED_SQL = STAR_CTES_SQL + """
SELECT is_resolved, count(*) AS requests FROM (SELECT DISTINCT unique_key, is_resolved FROM dashboard)
GROUP BY is_resolved"""

KPI_SCORECARDS_SQL = STAR_CTES_SQL + """
SELECT (SELECT count(DISTINCT unique_key) FROM dashboard) AS total_requests,
  (SELECT avg(resolution_time_hours) FROM (SELECT DISTINCT unique_key, resolution_time_hours FROM dashboard)) AS mean_hours,
  (SELECT count(DISTINCT agency) FROM dashboard) AS agencies"""

KPI_MAP_POINTS_SQL = STAR_CTES_SQL + """
SELECT latitude, longitude, count(*) AS requests
FROM (SELECT DISTINCT unique_key, latitude, longitude FROM dashboard
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))
GROUP BY latitude, longitude"""

KPI_MONTHLY_VOLUME_BY_AGENCY_SQL = STAR_CTES_SQL + f"""
SELECT year, month, agency, {_RES}
FROM (SELECT DISTINCT unique_key, year, month, agency, is_resolved, resolution_time_hours FROM dashboard)
GROUP BY year, month, agency"""

WEEKEND_WEEKDAY_RESOLUTION_SQL = STAR_CTES_SQL + f"""
SELECT is_weekend, {_RES}
FROM (SELECT DISTINCT unique_key, is_weekend, is_resolved, resolution_time_hours FROM dashboard)
GROUP BY is_weekend"""

KPI_RESOLUTION_BY_CATEGORY_SQL = STAR_CTES_SQL + f"""
SELECT borough, coalesce(c.category, 'Other') AS category, {_RES}
FROM (SELECT DISTINCT unique_key, borough, complaint_type, is_resolved, resolution_time_hours FROM dashboard) d
LEFT JOIN complaint_categories c ON d.complaint_type = c.complaint_type
GROUP BY borough, coalesce(c.category, 'Other')"""

ROLLING_7DAY_VOLUME_BY_BOROUGH_SQL = STAR_CTES_SQL + """,
daily AS (SELECT borough, full_date AS day, count(*) AS requests
          FROM (SELECT DISTINCT unique_key, borough, full_date FROM dashboard) GROUP BY borough, full_date),
bounds AS (SELECT borough, min(day) AS lo, max(day) AS hi FROM daily GROUP BY borough),
days AS (SELECT borough, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
filled AS (SELECT d.borough, d.day, CAST(coalesce(x.requests, 0) AS BIGINT) AS requests
           FROM days d LEFT JOIN daily x ON d.borough IS NOT DISTINCT FROM x.borough AND d.day = x.day)
SELECT borough, day, requests,
  CAST(sum(requests) OVER (PARTITION BY borough ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM filled"""

VOLUME_ANOMALY_DAYS_SQL = STAR_CTES_SQL + """,
daily AS (SELECT complaint_type, full_date AS day, count(*) AS requests
          FROM (SELECT DISTINCT unique_key, complaint_type, full_date FROM dashboard) GROUP BY complaint_type, full_date),
bounds AS (SELECT complaint_type, min(day) AS lo, max(day) AS hi FROM daily GROUP BY complaint_type),
days AS (SELECT complaint_type, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
filled AS (SELECT d.complaint_type, d.day, CAST(coalesce(x.requests, 0) AS BIGINT) AS requests
           FROM days d LEFT JOIN daily x ON d.complaint_type IS NOT DISTINCT FROM x.complaint_type AND d.day = x.day),
scored AS (
  SELECT complaint_type, day, requests,
    row_number() OVER (PARTITION BY complaint_type ORDER BY day) AS idx,
    avg(requests) OVER (PARTITION BY complaint_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
    stddev_pop(requests) OVER (PARTITION BY complaint_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_stddev
  FROM filled)
SELECT complaint_type, day, requests, baseline_mean, baseline_stddev FROM scored
WHERE idx > 28 AND requests > baseline_mean + 3 * baseline_stddev AND requests >= 5"""

KPI_SUBTOTALS_SQL = STAGING_CTES_SQL + """
, timed AS (
  SELECT borough, agency, closed_at,
    CAST(trunc((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000) AS BIGINT) AS hours
  FROM stg)
SELECT CASE grouping(borough, agency) WHEN 0 THEN 'borough_agency' WHEN 1 THEN 'borough' WHEN 2 THEN 'agency' ELSE 'total' END AS level,
  borough, agency, count(*) AS requests, count(closed_at) AS resolved,
  CAST(coalesce(sum(hours), 0) AS BIGINT) AS sum_hours, avg(hours) AS mean_hours
FROM timed GROUP BY GROUPING SETS ((borough, agency), (borough), (agency), ())"""
