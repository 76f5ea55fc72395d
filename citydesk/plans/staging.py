"""Staging: the latest loaded version of each request, projected and typed.

The winner per ``unique_key`` is the row with the greatest ``_loaded_at``; rows tied
on it (a page loaded twice, paging drift) are ordered by the other 24 raw columns
in feed order, ascending by code point with NULLs last, so the winner does not
depend on partitioning.  Deduplication runs on the raw text, before any cast, so
an unparsable value in a losing row never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions import lenient_double, lenient_timestamp, strict_double, strict_timestamp
from citydesk.operators.dedup import latest_per_key
from citydesk.operators.ordering import with_position
from citydesk.schema import KEY, LOADED_AT, RAW_TEXT_COLUMNS, STAGING_COLUMNS, TYPED_COLUMNS

#: Tie order among versions loaded at the same instant: every other raw column.
TIE_ORDER = [c for c in RAW_TEXT_COLUMNS if c != KEY]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One raw row per request: the most recently loaded version (text, untyped)."""
    return latest_per_key(raw, [KEY], LOADED_AT, TIE_ORDER)


def _typed(c: str, strict: bool) -> Column:
    name, kind = TYPED_COLUMNS[c]
    if kind == "double":
        expr = strict_double(c) if strict else lenient_double(c)
    else:
        expr = strict_timestamp(c) if strict else lenient_timestamp(c)
    return expr.alias(name)


def project_staging(latest: DataFrame, strict: bool = True) -> DataFrame:
    """Keep the 18 staging columns, typing coordinates and timestamps."""
    typed = {name: raw for raw, (name, _) in TYPED_COLUMNS.items()}
    cols = []
    for c in STAGING_COLUMNS:
        cols.append(_typed(typed[c], strict) if c in typed else F.col(c))
    return latest.select(*cols)


def stg_requests(raw: DataFrame) -> DataFrame:
    """Staging over the raw table, with strict casts: a winning row holding an
    unparsable coordinate or timestamp (the empty string included) fails the job."""
    return project_staging(latest_versions(raw), strict=True)


def stg_requests_lenient(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staging that turns unparsable values into NULL.

    Returns ``(staging, rejected)`` where ``rejected`` lists
    ``unique_key, column_name, raw_value`` for every value that was turned NULL.
    Both come from one deduplicated input; persist it when both are used.
    """
    latest = latest_versions(raw)
    staging = project_staging(latest, strict=False)
    checks = []
    for raw_col in TYPED_COLUMNS:
        typed = _typed(raw_col, strict=False)
        checks.append(
            F.when(F.col(raw_col).isNotNull() & typed.isNull(), F.struct(
                F.lit(raw_col).alias("column_name"), F.col(raw_col).alias("raw_value")
            ))
        )
    rejected = (
        latest.select(KEY, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("r"))
        .select(KEY, "r.column_name", "r.raw_value")
    )
    return staging, rejected


def ordered_page(staging: DataFrame, page_limit: int = 3000, page_offset: int = 0) -> DataFrame:
    """One page of staging in ascending creation order (NULL last), then
    ``unique_key``, with its 1-based ``position``.

    Rows are sorted across the cluster and numbered where they lie, so no task
    holds the rows before the page, however far back it is.
    """
    placed = with_position(staging, "position", F.col("created_at").asc_nulls_last(), F.col(KEY).asc())
    return placed.where(F.col("position").between(page_offset + 1, page_offset + page_limit)).select("position", *STAGING_COLUMNS)


# -- independent SQL (DuckDB), an independent statement of the same rules ------------------

#: Latest version per request, in the tie order above (a CTE body).
LATEST_VERSIONS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unique_key
    ORDER BY _loaded_at DESC,
      created_date ASC NULLS LAST, closed_date ASC NULLS LAST, agency ASC NULLS LAST,
      agency_name ASC NULLS LAST, complaint_type ASC NULLS LAST, descriptor ASC NULLS LAST,
      address_type ASC NULLS LAST, intersection_street_1 ASC NULLS LAST,
      intersection_street_2 ASC NULLS LAST, location_type ASC NULLS LAST,
      incident_zip ASC NULLS LAST, incident_address ASC NULLS LAST, landmark ASC NULLS LAST,
      city ASC NULLS LAST, status ASC NULLS LAST, due_date ASC NULLS LAST,
      resolution_description ASC NULLS LAST, resolution_action_updated_date ASC NULLS LAST,
      community_board ASC NULLS LAST, council_district ASC NULLS LAST, borough ASC NULLS LAST,
      latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM request_loads
) WHERE rn = 1
"""

#: Staging columns typed strictly (a CTE body over ``latest``).
STAGING_SELECT_SQL = """
SELECT unique_key, agency, agency_name, complaint_type, descriptor, borough, incident_zip,
  incident_address, city, community_board, council_district, status,
  CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
  strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g') AT TIME ZONE 'UTC' AS created_at,
  strptime(closed_date, '%Y-%m-%dT%H:%M:%S.%g') AT TIME ZONE 'UTC' AS closed_at,
  strptime(due_date, '%Y-%m-%dT%H:%M:%S.%g') AT TIME ZONE 'UTC' AS due_at,
  _loaded_at
FROM latest
"""

#: ``WITH`` prefix defining ``latest`` and ``stg`` for queries built on staging.
STAGING_CTES_SQL = f"WITH latest AS ({LATEST_VERSIONS_SQL}), stg AS ({STAGING_SELECT_SQL})"

STG_REQUESTS_SQL = STAGING_CTES_SQL + "\nSELECT * FROM stg"

ORDERED_PAGE_SQL = (
    STAGING_CTES_SQL
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at ASC NULLS LAST, unique_key ASC) AS BIGINT) AS position, *
  FROM stg
) WHERE position BETWEEN 1 AND 3000
"""
)

#: Values the lenient staging turns NULL: non-NULL text of a typed column that does not parse.
STG_REQUESTS_LENIENT_REJECTS_SQL = (
    f"WITH latest AS ({LATEST_VERSIONS_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT unique_key, '{c}' AS column_name, {c} AS raw_value FROM latest "
        f"WHERE {c} IS NOT NULL AND {test}"
        for c, test in [
            ("created_date", "try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g') IS NULL"),
            ("closed_date", "try_strptime(closed_date, '%Y-%m-%dT%H:%M:%S.%g') IS NULL"),
            ("due_date", "try_strptime(due_date, '%Y-%m-%dT%H:%M:%S.%g') IS NULL"),
            ("latitude", "TRY_CAST(latitude AS DOUBLE) IS NULL"),
            ("longitude", "TRY_CAST(longitude AS DOUBLE) IS NULL"),
        ]
    )
)

STG_REQUESTS_LENIENT_SQL = (
    f"WITH latest AS ({LATEST_VERSIONS_SQL})\n"
    + """SELECT unique_key, agency, agency_name, complaint_type, descriptor, borough, incident_zip,
  incident_address, city, community_board, council_district, status,
  TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
  try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g') AT TIME ZONE 'UTC' AS created_at,
  try_strptime(closed_date, '%Y-%m-%dT%H:%M:%S.%g') AT TIME ZONE 'UTC' AS closed_at,
  try_strptime(due_date, '%Y-%m-%dT%H:%M:%S.%g') AT TIME ZONE 'UTC' AS due_at,
  _loaded_at
FROM latest"""
)
