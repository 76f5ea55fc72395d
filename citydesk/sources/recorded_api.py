"""Reading raw request rows from a recording of the paged request API.

The recording has one row per answer.  A slice -- a feed, a range of creation dates and a page
size -- is read from offset 0 on, page after page, until a page isn't full.  A page is the first
answer with status 200 of at most three tries.  Which answers make the pages is decided from slim
rows without bodies, by windows within each slice; only the chosen bodies are then read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.schema import LOADED_AT, RAW_TEXT_COLUMNS
from citydesk.session import work_root
from citydesk.sources.page_body import body_facts, parsed_records
from citydesk.sources.paged_api import ATTEMPTS, PageError

SLICE = ["feed_id", "created_from", "created_before", "page_limit"]


def pages_read(responses: DataFrame) -> DataFrame:
    """``response_id`` of every page that reading all slices takes, and its number of ``records``.

    Raises :class:`PageError` when a page has three failed tries, when an answer is missing from
    the recording, or when a page is no JSON array of objects that all have a ``unique_key``.
    """
    work_root(responses.sparkSession)
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    answers = responses.where(F.col("attempt").between(1, ATTEMPTS)).select(
        *SLICE, "page_offset", "attempt", "response_id", ok.alias("ok"), body_facts(F.when(ok, F.col("body"))).alias("facts")
    )
    # one answer per try: the one with the lowest id
    answer = F.struct("response_id", "ok", "facts")
    tries = [F.min(F.when(F.col("attempt") == n, answer)).alias(f"try{n}") for n in range(1, ATTEMPTS + 1)]
    page, problem = F.lit(None), F.lit("three tries failed")
    for n in range(ATTEMPTS, 0, -1):
        this = F.col(f"try{n}")
        page = F.when(this["ok"], this).when(this.isNotNull(), page)
        problem = F.when(this.isNull(), F.lit("no answer is recorded")).when(~this["ok"], problem)
    pages = responses.select(*SLICE).distinct().withColumn("page_offset", F.lit(0).cast("long"))
    pages = pages.join(answers.groupBy(*SLICE, "page_offset").agg(*tries), [*SLICE, "page_offset"], "full_outer")
    pages = pages.where("page_offset >= 0 AND page_offset % page_limit = 0").withColumns({"page": page, "problem": problem})
    facts = F.col("page.facts")
    pages = pages.withColumn(
        "problem",
        F.coalesce(
            "problem",
            F.when(facts.isNull(), F.lit("the page is not a JSON array of objects")),
            F.when(~facts["keyed"], F.lit("a record has no unique_key")),
        ),
    )
    in_order = Window.partitionBy(*SLICE).orderBy("page_offset")
    full = F.col("problem").isNull() & (facts["records"] >= F.col("page_limit"))
    pages = pages.withColumn("full", full).withColumn("next", F.lead("page_offset").over(in_order))
    gap = F.col("full") & ~F.col("next").eqNullSafe(F.col("page_offset") + F.col("page_limit"))
    pages = pages.withColumn("problem", F.coalesce("problem", F.when(gap, F.lit("the page after it is not recorded"))))
    ended = F.max(~F.col("full")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    read = pages.withColumn("ended", F.coalesce(ended, F.lit(False))).where("NOT ended").select(
        *SLICE, "page_offset", "problem", F.col("page.response_id").alias("response_id"), facts["records"].alias("records")
    ).checkpoint()
    failed = read.where("problem IS NOT NULL").first()
    if failed:
        raise PageError(f"{failed['problem']}: {failed.asDict()}")
    return read.select("response_id", "records")


def paged_api_read(responses: DataFrame) -> DataFrame:
    """One raw row per record of the pages read, repeats included, stamped with the time of the
    page's answer, and with its ``response_id``."""
    pages = responses.join(pages_read(responses).select("response_id"), "response_id", "left_semi")
    records = pages.select("response_id", F.col("answered_at").alias(LOADED_AT), F.explode(parsed_records("body")).alias("r"))
    return records.select(*[F.col(f"r.{c}").alias(c) for c in RAW_TEXT_COLUMNS], LOADED_AT, "response_id")
