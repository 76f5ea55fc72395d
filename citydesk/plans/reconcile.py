"""What a load would change: in the built tables, and between the API and the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.operators.compare import bag_difference
from citydesk.plans.build import MODELS
from citydesk.plans.staging import latest_versions, stg_requests
from citydesk.plans.star import build_star
from citydesk.schema import KEY, RAW_SCHEMA
from citydesk.sources.store import TableStore


def _written(spark: SparkSession, raw: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """The six models over ``raw``, written but not published."""
    staging = store.read_version(store.write_version("stg_requests", stg_requests(raw)))
    tables = build_star(spark, staging).tables()
    return {"stg_requests": staging} | {
        model: store.read_version(store.write_version(model, tables[model])) for model, _ in MODELS if model != "stg_requests"
    }


def star_build_diff(spark: SparkSession, raw: DataFrame, landed: DataFrame, store: TableStore) -> DataFrame:
    """Per model, how its rows change when ``landed`` rows join ``raw``.

    Both builds are written to versions that nothing publishes, whatever their tests say, so the
    tables in use stay as they are.
    """
    columns = RAW_SCHEMA.fieldNames()
    before = _written(spark, raw, store)
    after = _written(spark, raw.select(*columns).unionByName(landed.select(*columns)), store)
    changes = [bag_difference(before[m], after[m]).select(F.lit(m).alias("model"), "*") for m, _ in MODELS]
    return reduce(DataFrame.unionByName, changes)


def api_reconciliation(api_rows: DataFrame, raw: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests whose state in the API differs from that in the warehouse.

    ``missing`` requests are only in the API.  ``withdrawn`` ones are only in the warehouse, though
    created in the period that ``responses`` cover.  ``outdated`` ones differ in status or closing
    date.  Each side counts with the latest version of a request.
    """
    state = F.struct("status", "closed_date", "created_date")
    side = lambda rows, name: latest_versions(rows.select(*RAW_SCHEMA.fieldNames())).select(KEY, state.alias(name))
    both = side(raw, "warehouse").join(side(api_rows, "api"), KEY, "full_outer")
    period = responses.agg(F.min("created_from").alias("start"), F.max("created_before").alias("end")).first()
    created = F.col("warehouse.created_date")
    covered = (created >= F.lit(period["start"])) & (created < F.lit(period["end"]))
    same = F.col("warehouse.status").eqNullSafe(F.col("api.status")) & F.col("warehouse.closed_date").eqNullSafe(F.col("api.closed_date"))
    difference = (
        F.when(F.col("warehouse").isNull(), "missing").when(F.col("api").isNull(), F.when(covered, "withdrawn")).when(~same, "outdated")
    )
    return both.withColumn("difference", difference).where("difference IS NOT NULL").select(
        KEY,
        "difference",
        *(F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in ("status", "closed_date") for s in ("warehouse", "api")),
    )
