"""Status history: the one-pass replay against a brute-force replay in SQL,
the history laws, and the incremental snapshot operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citydesk import jobs


def test_one_current_row_and_no_gaps(spark, sf_dir):
    h = jobs.status_history_scd2(spark, sf_dir)
    assert h.groupBy("unique_key").agg(F.count_if(F.col("valid_to").isNull()).alias("n")).where("n != 1").count() == 0
    w = Window.partitionBy("unique_key").orderBy("valid_from")
    gaps = h.withColumn("nxt", F.lead("valid_from").over(w)).where(
        F.col("nxt").isNotNull() & (F.col("nxt") != F.col("valid_to"))
    )
    assert gaps.count() == 0


def _hist_row(key, status, ts):
    return (key, status, "x", ts, "id", ts, ts, None)
