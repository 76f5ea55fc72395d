"""Published queries.  Each takes ``(spark, source_dir)``, reads the tables it needs
from ``source_dir`` (one Parquet dataset per table) and returns a DataFrame.

The functions only wire tables to the plans in ``citydesk.plans``; all data work
happens there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from citydesk.plans import addresses as _addresses
from citydesk.plans import analytics as _analytics
from citydesk.plans import audit as _audit
from citydesk.plans import build as _build
from citydesk.plans import checks as _suite
from citydesk.plans import history as _history
from citydesk.plans import ingest as _ingest
from citydesk.plans import kpis, staging, star
from citydesk.plans import reconcile as _reconcile
from citydesk.plans import refresh as _refresh
from citydesk.plans.categories import complaint_category as _complaint_category
from citydesk.plans.incidents import incident_clusters as _incident_clusters
from citydesk.session import configure, scratch_path, work_root
from citydesk.sources import api_pages as _api
from citydesk.sources import recorded_api as _recorded
from citydesk.sources.store import TableStore
from citydesk.sources.tables import read_api_pages, read_raw, read_table, table_path
from citydesk.streaming.keyed import RawLoadState
from citydesk.streaming.landing import PageLandingStream
from citydesk.plans import models as _models


def _staging(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return staging.stg_requests(read_raw(spark, source_dir))


def _star(spark: SparkSession, source_dir: str, null_safe: bool = False, materialize: bool = False) -> star.Star:
    """The star over staging.  With ``materialize``, staging is computed once and
    checkpointed into the shared checkpoint folder, for queries that read it
    through several tables (dimensions, fact, checks)."""
    stg = _staging(spark, source_dir)
    if materialize:
        work_root(spark)
        stg = stg.checkpoint(eager=True)
    return star.build_star(spark, stg, null_safe=null_safe)


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's requests with their attributes, for the figures on them."""
    return star.request_view(_staging(spark, source_dir))


# -- staging and the star ---------------------------------------------------------------


def stg_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest loaded version of each request, typed strictly."""
    return _staging(spark, source_dir)


def stg_requests_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging with unparsable values turned NULL."""
    configure(spark)
    stg, _ = staging.stg_requests_lenient(read_raw(spark, source_dir))
    return stg


def stg_requests_lenient_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values the lenient staging turned NULL: unique_key, column_name, raw_value."""
    configure(spark)
    _, rejected = staging.stg_requests_lenient(read_raw(spark, source_dir))
    return rejected


def ordered_page(spark: SparkSession, source_dir: str, page_limit: int = 3000, page_offset: int = 0) -> DataFrame:
    """One page of staging in creation order."""
    return staging.ordered_page(_staging(spark, source_dir), page_limit, page_offset)


def dim_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_agency(_staging(spark, source_dir))


def dim_complaint_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_complaint_type(_staging(spark, source_dir))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_location(_staging(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return star.dim_date(spark)


def fct_service_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact


def fct_service_requests_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir, null_safe=True).fact


def fact_dropped_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = _staging(spark, source_dir)
    return star.fact_dropped_requests(stg, star.dim_agency(stg))


def fact_request_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.with_request_count(_star(spark, source_dir).fact)


def dashboard_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's table, written and published in a fresh folder."""
    store = TableStore(spark, scratch_path(spark, "dashboard"))
    work_root(spark)
    view = star.dashboard_view(_staging(spark, source_dir).checkpoint())
    store.publish("dashboard_view", store.write_version("dashboard_view", view))
    return store.read("dashboard_view")


def complaint_category(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = _staging(spark, source_dir)
    return _complaint_category(star.dim_complaint_type(stg), read_table(spark, source_dir, "complaint_categories"))


# -- dashboard figures --------------------------------------------------------------------


def kpi_resolution_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_resolution_by_borough(_requests(spark, source_dir))


def kpi_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_daily_volume(_requests(spark, source_dir))


def kpi_top_complaints(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return kpis.kpi_top_complaints(_requests(spark, source_dir), k)


def kpi_top_complaints_by_agency(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return kpis.kpi_top_complaints_by_agency(_requests(spark, source_dir), k)


def kpi_open_vs_resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_open_vs_resolved(_requests(spark, source_dir))


def kpi_scorecards(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_scorecards(_requests(spark, source_dir))


def kpi_map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_map_points(_staging(spark, source_dir))


def kpi_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_subtotals(_staging(spark, source_dir))


def kpi_monthly_volume_by_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_monthly_volume_by_agency(_requests(spark, source_dir))


def weekend_weekday_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.weekend_weekday_resolution(_requests(spark, source_dir))


def kpi_resolution_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_resolution_by_category(_requests(spark, source_dir), read_table(spark, source_dir, "complaint_categories"))


def rolling_7day_volume_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.rolling_7day_volume_by_borough(_requests(spark, source_dir))


def volume_anomaly_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.volume_anomaly_days(_requests(spark, source_dir))


# -- status history -----------------------------------------------------------------------


def _status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    runs = _history.succeeded_runs(read_table(spark, source_dir, "refresh_runs"))
    return _history.status_history(spark, read_raw(spark, source_dir), runs)


def status_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return _status_history(spark, source_dir)


def status_history_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history.status_history_view(_status_history(spark, source_dir))


def status_as_of(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    import datetime as dt

    when = as_of or dt.datetime(2026, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
    return _history.status_as_of(_status_history(spark, source_dir), when)


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history.status_transition_counts(_status_history(spark, source_dir))


def status_dwell_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history.status_dwell_hours(_status_history(spark, source_dir))


def reopened_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history.reopened_requests(_status_history(spark, source_dir))


def open_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history.open_backlog_daily(_status_history(spark, source_dir))


def current_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history.current_status_counts(_status_history(spark, source_dir))


def stale_open_requests(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    return _history.stale_open_requests(_status_history(spark, source_dir), days)


# -- raw-table audits ---------------------------------------------------------------------


#: Defaults of the parameterised reports.
DEFAULT_AS_OF = _dt.datetime(2026, 9, 1, 0, 0, tzinfo=_dt.timezone.utc)
DEFAULT_MAX_AGE_HOURS = 26.0
DEFAULT_SINCE = _dt.date(2026, 8, 1)
#: Service-area box of the feed's city.
DEFAULT_AREA = {"min_lat": 38.4, "max_lat": 38.7, "min_lon": -77.9, "max_lon": -77.5}


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return read_raw(spark, source_dir)


def raw_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit.raw_load_audit(_raw(spark, source_dir))


def raw_repeat_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit.raw_repeat_groups(_raw(spark, source_dir))


def request_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit.request_version_counts(_raw(spark, source_dir))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit.column_null_profile(_raw(spark, source_dir))


def raw_freshness_check(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, max_age_hours: float = DEFAULT_MAX_AGE_HOURS
) -> DataFrame:
    return _audit.raw_freshness_check(_raw(spark, source_dir), as_of, max_age_hours)


def load_latency_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _audit.load_latency_hours(raw, staging.stg_requests(raw))


def run_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return _audit.run_coverage_gaps(read_table(spark, source_dir, "refresh_runs"))


# -- analytics over staging ---------------------------------------------------------------


def sla_breach_by_agency(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _analytics.sla_breach_by_agency(_staging(spark, source_dir), as_of)


def open_share_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.open_share_curve(_staging(spark, source_dir))


def duplicate_complaint_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.duplicate_complaint_suspects(_staging(spark, source_dir))


def incident_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incident_clusters(_staging(spark, source_dir))


def address_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _addresses.address_variants(_staging(spark, source_dir))


def period_address_counts(spark: SparkSession, source_dir: str, periods: list[tuple[_dt.date, _dt.date]] | None = None) -> DataFrame:
    """Store daily summaries in a fresh folder and answer the periods from them."""
    store = TableStore(spark, scratch_path(spark, "address-summaries"))
    _addresses.store_daily_addresses(_staging(spark, source_dir), store)
    return _addresses.period_address_counts(spark, store, periods)


def repeat_address_hotspots(spark: SparkSession, source_dir: str, min_requests: int = 20) -> DataFrame:
    return _analytics.repeat_address_hotspots(_staging(spark, source_dir), min_requests)


def complaint_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.complaint_bursts(_staging(spark, source_dir))


def community_board_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.community_board_workload(_staging(spark, source_dir))


def agency_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.agency_name_conflicts(_staging(spark, source_dir))


def surrogate_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir, materialize=True)
    return _analytics.surrogate_key_collisions(s.dim_agency, s.dim_complaint_type, s.dim_location)


def closed_status_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.closed_status_mismatch(_staging(spark, source_dir))


def zip_borough_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.zip_borough_conflicts(_staging(spark, source_dir))


def coordinate_outliers(spark: SparkSession, source_dir: str, area: dict | None = None) -> DataFrame:
    return _analytics.coordinate_outliers(_staging(spark, source_dir), **(area or DEFAULT_AREA))


def standardize_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.standardize_case(_staging(spark, source_dir))


def hotspot_grid_counts(spark: SparkSession, source_dir: str, cell: float = 0.005) -> DataFrame:
    return _analytics.hotspot_grid_counts(_staging(spark, source_dir), cell)


def approx_distinct_addresses_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.approx_distinct_addresses_by_borough(_staging(spark, source_dir))


def approx_resolution_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _analytics.approx_resolution_quantiles(_requests(spark, source_dir))


def approx_top_addresses(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return _analytics.approx_top_addresses(_staging(spark, source_dir), k)


# -- landing API pages --------------------------------------------------------------------


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return read_api_pages(spark, source_dir)


def land_api_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _api.land_api_pages(_pages(spark, source_dir))


def paged_api_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _api.paged_api_scan(_pages(spark, source_dir))


def quarantine_bad_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _api.quarantine_bad_pages(_pages(spark, source_dir))


def json_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return _api.json_landing(_pages(spark, source_dir))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _api.schema_drift_report(_pages(spark, source_dir))


# -- loader jobs and the tested build -----------------------------------------------------


def _runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "refresh_runs")


def daily_raw_load(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    """Land one pending run (the first one by default) into a fresh raw folder."""
    pages = _pages(spark, source_dir)
    rid = run_id if run_id is not None else _ingest.pending_run_ids(_runs(spark, source_dir))[0]
    root = scratch_path(spark, "daily-raw-load")
    return _ingest.daily_raw_load(spark, pages, rid, f"{root}/raw", f"{root}/quarantine")


def backfill_raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "backfill")
    return _ingest.backfill_raw_load(
        spark, _raw(spark, source_dir), _pages(spark, source_dir), _runs(spark, source_dir),
        f"{root}/raw", f"{root}/quarantine",
    )


def paged_api_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows read from the recorded request API, slice by slice, with retries."""
    configure(spark)
    return _recorded.paged_api_read(read_table(spark, source_dir, "api_responses"))


def api_raw_load(spark: SparkSession, source_dir: str, since: _dt.date = DEFAULT_SINCE) -> DataFrame:
    """The raw table after loading all requests created since a date from the recorded API."""
    responses = read_table(spark, source_dir, "api_responses")
    return _ingest.api_raw_load(spark, _raw(spark, source_dir), responses, f"{scratch_path(spark, 'api-load')}/raw", since)


def raw_batch_inventory(spark: SparkSession, source_dir: str, replays: list[int] | None = None) -> DataFrame:
    """The batches of the raw table after landing all pending runs, and some of them twice."""
    return _ingest.raw_batch_inventory(
        spark, _raw(spark, source_dir), _pages(spark, source_dir), _runs(spark, source_dir),
        f"{scratch_path(spark, 'inventory')}/raw", replays,
    )


def api_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that the recorded API and the warehouse disagree on."""
    raw, responses = _raw(spark, source_dir), read_table(spark, source_dir, "api_responses")
    landed = _api.land_api_pages(_pages(spark, source_dir)).drop("page_id")
    return _reconcile.api_reconciliation(_recorded.paged_api_read(responses), raw.unionByName(landed), responses)


def star_build_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """How landing all pending runs would change each model."""
    pages = _ingest.pages_of_runs(_pages(spark, source_dir), _ingest.pending_run_ids(_runs(spark, source_dir)))
    store = TableStore(spark, scratch_path(spark, "build-diff"))
    return _reconcile.star_build_diff(spark, _raw(spark, source_dir), _api.land_api_pages(pages), store)


def data_tests_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir, materialize=True)
    return _suite.data_tests_suite(s.tables())


def check_non_negative_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return _suite.check_non_negative_resolution(_star(spark, source_dir).fact)


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, test and publish the star into a fresh folder; one row per model."""
    raw = _raw(spark, source_dir)
    store = TableStore(spark, scratch_path(spark, "star"))
    return _build.build_star_schema(spark, raw, store).as_dataframe(spark)


def star_schema_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star into a fresh folder and report every data test next to its model's status.
    The report is stored with the build, also when tests fail."""
    store = TableStore(spark, scratch_path(spark, "star"))
    result = _build.build_star_schema(spark, _raw(spark, source_dir), store)
    path = store.write_version("checks", _build.check_report(spark, result))
    store.publish("checks", path)
    return store.read("checks")


# -- streams ------------------------------------------------------------------------------


def stream_land_api_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the API pages into landed raw rows; returns the rows landed."""
    configure(spark)
    s = PageLandingStream(spark, scratch_path(spark, "stream-pages"))
    s.run(table_path(source_dir, "api_pages"))
    return s.landed()


def _raw_state(spark: SparkSession, source_dir: str, track_versions: bool) -> RawLoadState:
    configure(spark)
    state = RawLoadState(spark, scratch_path(spark, "stream-raw"))
    state.run(table_path(source_dir, "request_loads"), track_versions)
    return state


def stream_latest_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw_state(spark, source_dir, False).staging()


def stream_kpi_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw_state(spark, source_dir, False).daily_volume()


def stream_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw_state(spark, source_dir, True).status_changes()


def stream_overdue_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw_state(spark, source_dir, True).overdue_alerts()


# -- refresh jobs -------------------------------------------------------------------------


def upsert_latest_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return _refresh.upsert_latest_requests(
        spark, _raw(spark, source_dir), _pages(spark, source_dir), _runs(spark, source_dir),
        scratch_path(spark, "upsert"),
    )


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return _refresh.daily_refresh(
        spark, _raw(spark, source_dir), _pages(spark, source_dir), _runs(spark, source_dir),
        scratch_path(spark, "daily-refresh"),
    )


def daily_refresh_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each pending run of the daily job landed, built and failed."""
    return _refresh.daily_refresh_report(
        spark, _raw(spark, source_dir), _pages(spark, source_dir), _runs(spark, source_dir),
        scratch_path(spark, "daily-report"),
    )


def incremental_fact_refresh(spark: SparkSession, source_dir: str, run_id: int | None = None) -> DataFrame:
    configure(spark)
    runs = _runs(spark, source_dir)
    rid = run_id if run_id is not None else _ingest.pending_run_ids(runs)[0]
    return _refresh.incremental_fact_refresh(
        spark, _raw(spark, source_dir), _pages(spark, source_dir), rid, scratch_path(spark, "incremental-fact")
    )


# -- predictive reports -------------------------------------------------------------------


def resolution_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir, materialize=True)
    return _models.resolution_time_model(s.fact, s.staging)


def weekly_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models.weekly_volume_forecast(_requests(spark, source_dir), read_table(spark, source_dir, "complaint_categories"))
