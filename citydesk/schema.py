"""Fixed schemas of the raw feed and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: The 24 text fields of a service request, in the feed's order.
RAW_TEXT_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "address_type",
    "intersection_street_1",
    "intersection_street_2",
    "location_type",
    "incident_zip",
    "incident_address",
    "landmark",
    "city",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "council_district",
    "borough",
    "latitude",
    "longitude",
]

LOADED_AT = "_loaded_at"
KEY = "unique_key"

#: Raw table: 24 strings then the load stamp.  Never inferred.
RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), c != KEY) for c in RAW_TEXT_COLUMNS]
    + [T.StructField(LOADED_AT, T.TimestampType(), False)]
)

#: Raw rows as landed from API pages carry the page they came from.
LANDED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("page_id", T.LongType(), True)])

#: Staging columns, in order.
STAGING_COLUMNS = [
    "unique_key",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "incident_address",
    "city",
    "community_board",
    "council_district",
    "status",
    "latitude",
    "longitude",
    "created_at",
    "closed_at",
    "due_at",
    "_loaded_at",
]

#: Raw text columns typed by staging: raw name -> (staging name, kind).
TYPED_COLUMNS = {
    "latitude": ("latitude", "double"),
    "longitude": ("longitude", "double"),
    "created_date": ("created_at", "timestamp"),
    "closed_date": ("closed_at", "timestamp"),
    "due_date": ("due_at", "timestamp"),
}

#: Columns of the Type 2 status history.
HISTORY_COLUMNS = [
    "unique_key",
    "status",
    "created_at",
    "_loaded_at",
    "scd_id",
    "updated_at",
    "valid_from",
    "valid_to",
]

FACT_COLUMNS = [
    "service_request_key",
    "unique_key",
    "date_key",
    "agency_key",
    "complaint_type_key",
    "location_key",
    "resolution_time_hours",
    "is_resolved",
]

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("slice_id", T.LongType()),
        T.StructField("request_since", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
