"""Raw and derived tables on Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citydesk.schema import API_PAGES_SCHEMA, LOADED_AT, RAW_SCHEMA

#: The raw table is partitioned by the UTC date of ``_loaded_at``.
LOAD_DATE = T.StructField("_load_date", T.DateType())


def with_load_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LOAD_DATE.name, F.to_date(LOADED_AT))


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (one Parquet dataset per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def raw_scan(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of the raw request table with its fixed schema (never inferred).
    A load-date partition column, when present, is dropped from the result."""
    df = spark.read.schema(RAW_SCHEMA).parquet(path)
    return df.select(*RAW_SCHEMA.fieldNames())


def read_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table ``request_loads`` of a source folder."""
    return raw_scan(spark, table_path(source_dir, "request_loads"))


def read_api_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw HTTP responses of the request API."""
    return spark.read.schema(API_PAGES_SCHEMA).parquet(table_path(source_dir, "api_pages"))
