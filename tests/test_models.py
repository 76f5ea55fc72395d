"""Predictive reports scored on held-out data: later requests for resolution
hours, later weeks for volume."""

from __future__ import annotations

from pyspark.sql import functions as F

from citydesk import jobs
from citydesk.plans import categories, models
from citydesk.sources.tables import read_table


def test_resolution_model_beats_the_median(spark, sf_dir):
    s = jobs._star(spark, sf_dir)
    ex = models.resolution_examples(s.fact, s.staging)
    train = ex.where("created_at < '2026-07-01'")
    test = ex.where("created_at >= '2026-07-01'")
    med = train.agg(F.percentile_approx("resolution_time_hours", 0.5, 10000)).first()[0]
    base = test.agg(F.avg(F.abs(F.log1p(F.lit(float(med))) - F.col("y")))).first()[0]
    pred = jobs.resolution_time_model(spark, sf_dir)
    assert pred.count() == test.count()
    assert pred.where(F.col("predicted_hours") < 0).count() == 0
    err = pred.join(test, "unique_key").agg(F.avg(F.abs(F.log1p("predicted_hours") - F.col("y")))).first()[0]
    assert err <= 0.75 * base


def test_model_never_sees_test_labels(spark, sf_dir):
    s = jobs._star(spark, sf_dir)
    stg = s.staging
    # changing every label of the test period leaves the predictions unchanged
    test_keys = stg.where("created_at >= '2026-07-01'").select("unique_key")
    perturbed = s.fact.join(test_keys.withColumn("__t", F.lit(True)), "unique_key", "left").withColumn(
        "resolution_time_hours",
        F.when(F.col("__t"), F.col("resolution_time_hours") * 3 + 7).otherwise(F.col("resolution_time_hours")),
    ).drop("__t")
    a = {r.unique_key: r.predicted_hours for r in models.resolution_time_model(s.fact, stg).collect()}
    b = {r.unique_key: r.predicted_hours for r in models.resolution_time_model(perturbed, stg).collect()}
    common = set(a) & set(b)
    assert common and all(abs(a[k] - b[k]) < 1e-9 for k in common)


def test_forecast_beats_repeating_the_last_week(spark, sf_dir):
    view = jobs.dashboard_view(spark, sf_dir)
    cats = read_table(spark, sf_dir, "complaint_categories")
    fc = jobs.weekly_volume_forecast(spark, sf_dir)
    assert fc.where(F.col("forecast") < 0).count() == 0
    weeks = sorted({r.week_start.isoformat() for r in fc.collect()})
    assert weeks == ["2026-08-03", "2026-08-10", "2026-08-17", "2026-08-24"]
    per = categories.categorize(view.select("unique_key", "complaint_type", "full_date").distinct(), cats)
    actual = per.groupBy("category", F.date_trunc("week", "full_date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("actual")
    )
    last = actual.where("week_start = '2026-07-27'").select("category", F.col("actual").alias("naive"))
    j = fc.join(actual, ["category", "week_start"], "left").fillna(0, ["actual"]).join(last, "category", "left").fillna(
        0, ["naive"]
    )
    r = j.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("naive") - F.col("actual")))).first()
    assert r[0] <= r[1]
