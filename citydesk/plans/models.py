"""Predictive reports: resolution hours per request and weekly volume per category.

Both are fitted with grouped aggregations, so training is a distributed
group-by and scoring is a join against small per-group tables.

* Resolution hours are scored by the absolute error of ``ln(1 + hours)``; the
  constant minimising that error within a group is the group's median of
  ``ln(1 + hours)``.  The model starts from the overall median and moves towards
  the median of each more specific group, the further the more training requests
  the group has, with an hour-of-day and weekday correction of the residual.
* Weekly volume per category is forecast as a weighted mean over all training
  weeks, in which a week counts less the longer it is past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.plans.categories import categorize
from citydesk.schema import KEY

#: Groups of requests, most specific first.
LEVELS = [
    ["complaint_type", "descriptor", "agency", "borough"],
    ["complaint_type", "descriptor", "agency"],
    ["complaint_type", "descriptor"],
    ["complaint_type"],
    ["agency"],
]

#: Training requests with which a group's own median counts as much as what wider groups say.
HALFWAY = 15
ACCURACY = 10_000


def resolution_examples(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per resolved request with non-negative hours: its features and label."""
    resolved = fact.where(F.col("is_resolved") & (F.col("resolution_time_hours") >= 0)).select(
        KEY, "resolution_time_hours"
    ).distinct()
    feats = staging.select(
        KEY, "agency", "complaint_type", "descriptor", "borough", "created_at",
        F.hour("created_at").alias("hour"), F.dayofweek("created_at").alias("weekday"),
    )
    return resolved.join(feats, KEY).withColumn("y", F.log1p(F.col("resolution_time_hours").cast("double")))


def _median(col: str):
    return F.percentile_approx(col, 0.5, ACCURACY)


def _trust(requests: str) -> Column:
    """How much a median over so many requests counts, from 0 to 1; 0 for a group never seen."""
    return F.coalesce(F.col(requests) / (F.col(requests) + HALFWAY), F.lit(0.0))


def fit_resolution_model(train: DataFrame) -> tuple[list[DataFrame], float, DataFrame, DataFrame]:
    """Group medians per level, the overall median, and residual corrections by
    hour of day and weekday."""
    overall = train.agg(_median("y").alias("m")).first()["m"]
    tables = []
    for i, cols in enumerate(LEVELS):
        t = train.groupBy(*cols).agg(F.count(F.lit(1)).alias(f"__n{i}"), _median("y").alias(f"__m{i}"))
        tables.append(t)
    base = _base_prediction(train, tables, overall)
    resid = base.withColumn("__r", F.col("y") - F.col("__base"))
    by_hour = resid.groupBy("hour").agg(_median("__r").alias("__dh"), F.count(F.lit(1)).alias("__nh"))
    by_day = resid.groupBy("weekday").agg(_median("__r").alias("__dw"), F.count(F.lit(1)).alias("__nw"))
    return tables, overall, by_hour, by_day


def _base_prediction(rows: DataFrame, tables: list[DataFrame], overall: float) -> DataFrame:
    out = rows
    for i, (cols, t) in enumerate(zip(LEVELS, tables)):
        keyed = t.select(*[F.col(c).alias(f"__g{i}_{c}") for c in cols], f"__n{i}", f"__m{i}")
        cond = None
        for c in cols:
            term = F.col(c).eqNullSafe(F.col(f"__g{i}_{c}"))
            cond = term if cond is None else cond & term
        # one row per group of the training data
        out = out.join(keyed, cond, "left").drop(*[f"__g{i}_{c}" for c in cols])
    out = out.withColumn("__base", F.lit(overall))
    for i in reversed(range(len(LEVELS))):
        toward = _trust(f"__n{i}") * (F.coalesce(f"__m{i}", "__base") - F.col("__base"))
        out = out.withColumn("__base", F.col("__base") + toward)
    return out.drop(*[f"__{part}{i}" for part in "nm" for i in range(len(LEVELS))])


def resolution_time_model(fact: DataFrame, staging: DataFrame, split: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Predicted hours for every resolved request created on or after ``split``,
    learned from the requests created before it (their labels only)."""
    ex = resolution_examples(fact, staging)
    cut = F.lit(split).cast("timestamp")
    train = ex.where(F.col("created_at") < cut)
    test = ex.where(F.col("created_at") >= cut).drop("y", "resolution_time_hours")
    tables, overall, by_hour, by_day = fit_resolution_model(train)
    scored = _base_prediction(test, tables, overall)
    # at most 24 hours and 7 weekdays
    scored = scored.join(F.broadcast(by_hour), "hour", "left").join(F.broadcast(by_day), "weekday", "left")
    # the corrections are shrunk by half: they are medians of residuals of a coarse fit
    by_time = _trust("__nh") * F.coalesce("__dh", F.lit(0.0)) + _trust("__nw") * F.coalesce("__dw", F.lit(0.0))
    z = F.col("__base") + 0.5 * by_time
    pred = F.greatest(F.expm1(z), F.lit(0.0))
    return scored.select(KEY, pred.alias("predicted_hours"))


def weekly_volume_forecast(
    view: DataFrame,
    categories: DataFrame,
    first_forecast_week: dt.date = dt.date(2026, 8, 3),
    horizon_weeks: int = 4,
    fading: float = 0.85,
) -> DataFrame:
    """Forecast requests per category for ``horizon_weeks`` Monday-starting weeks
    from ``first_forecast_week``, trained on all weeks ending before it.

    Each week counts ``fading`` times as much as the one after it.  Weeks without
    requests count as 0, from the first training week of any category.
    """
    per_request = categorize(view.select("complaint_type", "full_date"), categories)
    weeks = per_request.groupBy(
        "category", F.date_trunc("week", F.col("full_date")).cast("date").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("requests"))
    start = F.lit(first_forecast_week)
    age = F.datediff(start, F.col("week_start")) / 7
    known = F.col("week_start") < start
    weighted = weeks.groupBy("category").agg(
        F.coalesce(F.sum(F.when(known, F.col("requests") * F.pow(F.lit(fading), age))), F.lit(0.0)).alias("__sum")
    )
    oldest = weeks.where(known).agg(F.max(age).alias("age")).first()["age"] or 1
    total = sum(fading**week for week in range(1, int(oldest) + 1))
    horizon = F.sequence(start, F.date_add(start, 7 * (horizon_weeks - 1)), F.expr("INTERVAL 7 DAYS"))
    return weighted.select(
        "category", F.explode(horizon).alias("week_start"), (F.col("__sum") / total).alias("forecast")
    )
