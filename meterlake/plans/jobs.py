"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (`taxi_trips`, `landing_files`, `load_requests` as Parquet) and returns a
DataFrame.

The history jobs read an existing warehouse instead when its `root` is given.

Read-only reports run as one lazy plan over `TripLayers`. Jobs that load, refresh,
publish or stream write into a fresh run folder under the session's shared
checkpoint folder (`spark.checkpoint.dir`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.calendar import file_name_for_month
from meterlake.operators import aggregates, audit, circulation, cleaning, cleanup, demand, history, quality
from meterlake.operators.conform import time_features
from meterlake.operators.requests import month_argument_check as _month_argument_check
from meterlake.plans import loads, publish
from meterlake.plans.layers import TripLayers
from meterlake.schemas import BRONZE_TABLE, SILVER_TABLE
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse, fresh_root, stored

# ---------------------------------------------------------------- row layers


def silver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All loaded raw trips cleaned and conformed to the silver schema."""
    return TripLayers(spark, tables_dir).silver


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips of loaded files that pass the four cleaning rules, unchanged."""
    return TripLayers(spark, tables_dir).valid


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw trips that cleaning drops to a quarantine table, with the rules each fails."""
    return stored(cleaning.cleaning_rejects(TripLayers(spark, tables_dir).bronze), "rejected-trips")


def fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write trips with an unusual fare per mile for their hour to a review table."""
    return stored(aggregates.fare_outliers(TripLayers(spark, tables_dir).silver), "fare-outliers")


def trip_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration, pickup hour, weekday and date of every valid trip."""
    return time_features(TripLayers(spark, tables_dir).valid)


# ---------------------------------------------------------------- per-file audits


def out_of_month_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.out_of_month_trips(TripLayers(spark, tables_dir).bronze)


def decoded_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.decoded_labels(TripLayers(spark, tables_dir).valid)


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.load_metrics(TripLayers(spark, tables_dir).bronze)


def cleaning_rule_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_rule_profile(TripLayers(spark, tables_dir).bronze)


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_trip_rows(TripLayers(spark, tables_dir).bronze)


def unmapped_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unmapped_code_counts(TripLayers(spark, tables_dir).bronze)


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = TripLayers(spark, tables_dir)
    return audit.redelivery_report(layers.trips, landing_src.delivery_decisions(layers.landing))


def month_argument_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _month_argument_check(landing_src.read_requests(spark, tables_dir))


def landing_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    decided = landing_src.delivery_decisions(landing_src.read_landing(spark, tables_dir))
    return decided.select(
        "arrival_id", "file_name", "extra_columns", "missing_columns", "conforms", "decision"
    )


def warehouse_cleanup(spark: SparkSession, tables_dir: str, as_of: str = cleanup.AS_OF) -> DataFrame:
    """Folders that finished runs left in the shared folder, from its listing, with age and size."""
    return cleanup.run_folders(landing_src.read_table(spark, tables_dir, "shared_files", landing_src.SHARED_FILES), as_of)


def monthly_drift(spark: SparkSession, tables_dir: str, alert: float = 0.1) -> DataFrame:
    """Store a profile of every loaded file, then compare each with all files loaded before it."""
    from meterlake.operators import drift

    layers = TripLayers(spark, tables_dir)
    profiles = stored(drift.file_profiles(layers.bronze), "file-profiles")
    accepted = landing_src.accepted_deliveries(layers.landing).orderBy(*landing_src.arrival_order()).collect()
    order = [(r["file_name"], i) for i, r in enumerate(accepted)]  # one row per file
    return drift.drift(profiles, spark.createDataFrame(order, "_source_file string, load_id bigint"), alert)


# ---------------------------------------------------------------- silver aggregates


def _silver_agg(build):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return build(TripLayers(spark, tables_dir).silver)

    job.__doc__ = build.__doc__
    job.__name__ = build.__name__
    return job


trips_by_hour = _silver_agg(aggregates.trips_by_hour)
trips_by_payment = _silver_agg(aggregates.trips_by_payment)
vendor_summary = _silver_agg(aggregates.vendor_summary)
daily_summary = _silver_agg(aggregates.daily_summary)
trips_by_time_period = _silver_agg(aggregates.trips_by_time_period)
trips_by_weekday_hour = _silver_agg(aggregates.trips_by_weekday_hour)
monthly_summary = _silver_agg(aggregates.monthly_summary)
trips_by_pickup_zone = _silver_agg(aggregates.trips_by_pickup_zone)
approx_fare_quantiles_by_hour = _silver_agg(aggregates.approx_fare_quantiles_by_hour)
approx_distinct_zones_by_day = _silver_agg(aggregates.approx_distinct_zones_by_day)
next_pickup_wait = _silver_agg(demand.next_pickup_wait)
zone_demand_forecast = _silver_agg(demand.zone_demand_forecast)
zone_cab_shares = _silver_agg(circulation.zone_cab_shares)


# ---------------------------------------------------------------- staging and marts


def stg_trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripLayers(spark, tables_dir).staging("stg_trips_by_hour")


def stg_trips_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripLayers(spark, tables_dir).staging("stg_trips_by_payment")


def stg_vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripLayers(spark, tables_dir).staging("stg_vendor_summary")


def stg_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripLayers(spark, tables_dir).staging("stg_daily_summary")


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hours: hourly demand, share of all trips and time-of-day band."""
    return TripLayers(spark, tables_dir).mart("peak_hours")


def revenue_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripLayers(spark, tables_dir).mart("revenue_by_payment")


def vendor_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripLayers(spark, tables_dir).mart("vendor_comparison")


def weekly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripLayers(spark, tables_dir).mart("weekly_trends")


# ---------------------------------------------------------------- data tests


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in each declared column of the report views, over stored gold tables: the trips are
    scanned once per gold table, however many views and tests read it."""
    wh, _ = _refreshed(spark, tables_dir, "not-null")
    return quality.check_not_null(publish.build_reports(wh))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values in each declared key column of the report views, over stored gold tables."""
    wh, _ = _refreshed(spark, tables_dir, "unique")
    return quality.check_unique(publish.build_reports(wh))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(TripLayers(spark, tables_dir).views())


# ---------------------------------------------------------------- loading jobs
#
# These run the real loads into a fresh warehouse under the shared checkpoint
# folder, then read back what was committed.



def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_root(spark, label))


def _loaded(
    spark: SparkSession, tables_dir: str, label: str, silver: bool = True, per_month: bool = False
) -> Warehouse:
    """A fresh warehouse with every delivery loaded to bronze and, optionally,
    silver (month by month, or all outstanding months in one job: the ledger and
    rows are the same either way)."""
    wh = _warehouse(spark, label)
    trips = landing_src.read_trips(spark, tables_dir)
    landing = landing_src.read_landing(spark, tables_dir)
    if silver:
        loads.load_all(wh, trips, landing, per_month_silver=per_month)
    else:
        loads.load_bronze(wh, trips, landing)
    return wh


def _refreshed(spark: SparkSession, tables_dir: str, label: str):
    """A fresh warehouse whose gold tables are refreshed from all of silver.

    Silver is the lazy silver plan over the landing tables (the same rows the
    loads would commit), so the refresh is one scan per gold table and no
    bronze or silver files are written first.
    """
    wh = _warehouse(spark, label)
    return wh, loads.refresh_gold(wh, silver=TripLayers(spark, tables_dir, wh.clock).silver)


def bronze_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery once into bronze, in arrival order; return bronze."""
    return _loaded(spark, tables_dir, "bronze", silver=False).read_bronze()


def silver_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bronze, then silver one month at a time in bronze load order; return silver."""
    return _loaded(spark, tables_dir, "silver", per_month=True).read_silver()


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then overwrite the four gold tables; one row per written table."""
    _, results = _refreshed(spark, tables_dir, "gold")
    return loads.gold_refresh_frame(spark, results)


def gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a refresh, each stored gold table's trip total against stored silver."""
    wh = _loaded(spark, tables_dir, "reconcile")
    loads.refresh_gold(wh)
    return loads.reconcile_gold(wh)


def reports_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging and mart views over gold; one row per view with its row count."""
    wh, _ = _refreshed(spark, tables_dir, "reports")
    views = publish.build_reports(wh)
    return spark.createDataFrame(publish.view_row_counts(views), "view_name string, row_count bigint")


def data_checks_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the views, then run every declared data test on them."""
    wh, _ = _refreshed(spark, tables_dir, "checks")
    return publish.run_checks(publish.build_reports(wh))


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after loading every delivery and one gold refresh."""
    wh = _loaded(spark, tables_dir, "ledger")
    loads.refresh_gold(wh)
    return wh.ledger()


def load_history(
    spark: SparkSession, tables_dir: str, table_name: str = SILVER_TABLE, root: str | None = None
) -> DataFrame:
    wh = Warehouse(spark, root) if root else _loaded(spark, tables_dir, "history")
    return history.load_history(wh.ledger(), table_name)


def growth_summary(
    spark: SparkSession, tables_dir: str, table_name: str = BRONZE_TABLE, root: str | None = None
) -> DataFrame:
    wh = Warehouse(spark, root) if root else _loaded(spark, tables_dir, "growth", silver=False)
    return history.growth_summary(wh.ledger(), table_name)


def version_status(
    spark: SparkSession, tables_dir: str, table_name: str = SILVER_TABLE, current_load_id: int = 1, root: str | None = None
) -> DataFrame:
    wh = Warehouse(spark, root) if root else _loaded(spark, tables_dir, "status")
    return history.version_status(wh.ledger(), table_name, current_load_id)


def read_as_of(
    spark: SparkSession, tables_dir: str, table: str = "silver", load_id: int = 1, root: str | None = None
) -> DataFrame:
    """A layer exactly as it was right after its n-th commit."""
    wh = Warehouse(spark, root) if root else _loaded(spark, tables_dir, "asof", silver=(table == "silver"))
    return wh.read_layer(SILVER_TABLE if table == "silver" else BRONZE_TABLE, load_id)


def gold_as_of_load(spark: SparkSession, tables_dir: str, load_id: int = 5) -> DataFrame:
    """Daily summary recomputed from silver as of a past load."""
    wh = _loaded(spark, tables_dir, "gold-asof")
    return aggregates.daily_summary(wh.read_silver(load_id))


def peak_hours_as_of_load(spark: SparkSession, tables_dir: str, load_id: int = 3) -> DataFrame:
    """Busiest-hours report recomputed from silver as of a past load."""
    wh = _loaded(spark, tables_dir, "peak-asof")
    layers = TripLayers(spark, tables_dir, wh.clock)
    return layers.mart("peak_hours", silver=wh.read_silver(load_id))


def lineage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _loaded(spark, tables_dir, "lineage")
    return audit.lineage_audit(wh.read_bronze(), wh.read_silver())


def loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file name: in bronze, in silver (ledger, 0 rows allowed) and
    the delivery that was loaded."""
    wh = _loaded(spark, tables_dir, "loaded")
    names = landing_src.read_landing(spark, tables_dir).select("file_name").distinct()
    in_bronze = wh.read_bronze().select(F.col("_source_file").alias("file_name")).distinct()
    in_silver = (
        wh.ledger().where(F.col("table_name") == SILVER_TABLE).select(F.col("source_file").alias("file_name")).distinct()
    )
    return (
        names.join(in_bronze.withColumn("in_bronze", F.lit(True)), "file_name", "left")
        .join(in_silver.withColumn("in_silver", F.lit(True)), "file_name", "left")
        .join(wh.deliveries(), "file_name", "left")
        .select(
            "file_name",
            F.coalesce("in_bronze", F.lit(False)).alias("in_bronze"),
            F.coalesce("in_silver", F.lit(False)).alias("in_silver"),
            F.when(F.col("in_bronze"), F.col("arrival_id")).alias("arrival_id"),
        )
    )


def load_restart_recovery(spark: SparkSession, tables_dir: str, month: str = "2024-01") -> DataFrame:
    """Load every delivery, but stop one month's load between writing its rows and
    recording it, then rerun every load; per file, rows on disk and ledger rows."""
    wh = _warehouse(spark, "recovery")
    trips = landing_src.read_trips(spark, tables_dir)
    landing = landing_src.read_landing(spark, tables_dir)
    stopped = F.col("file_name") == file_name_for_month(month)
    loads.load_bronze(wh, trips, landing.where(~stopped))
    loads.load_bronze(wh, trips, landing, month, commit=False)
    if not wh.read_bronze().where(F.col("_source_file") == file_name_for_month(month)).isEmpty():
        raise AssertionError("rows of an unrecorded load are visible to readers")
    loads.load_bronze(wh, trips, landing)
    ledger = (
        wh.ledger()
        .where(F.col("table_name") == BRONZE_TABLE)
        .groupBy(F.col("source_file").alias("_source_file"))
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    )
    on_disk = wh.read_uncommitted_scan(BRONZE_TABLE).groupBy("_source_file").agg(F.count(F.lit(1)).alias("rows"))
    return on_disk.join(ledger, "_source_file", "left").select(
        "_source_file", "rows", F.coalesce("ledger_rows", F.lit(0)).cast("long").alias("ledger_rows")
    )


def month_range_backfill(
    spark: SparkSession, tables_dir: str, first: str = "2024-01", last: str = "2024-10", reports: bool = True
) -> DataFrame:
    """Load a month range through bronze, silver and gold, then reports and checks;
    return the resulting silver rows."""
    wh = _warehouse(spark, "backfill")
    trips = landing_src.read_trips(spark, tables_dir)
    landing = landing_src.read_landing(spark, tables_dir)
    loads.backfill(wh, trips, landing, first, last, reports)
    return wh.read_silver()


def scheduled_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the scheduler's requested task runs in order; one outcome per request."""
    from meterlake.plans.scheduler import replay_frame, replay_requests

    wh = _warehouse(spark, "requests")
    rows = replay_requests(
        wh,
        landing_src.read_trips(spark, tables_dir),
        landing_src.read_landing(spark, tables_dir),
        landing_src.read_requests(spark, tables_dir),
    )
    return replay_frame(spark, rows)


def monthly_runs(spark: SparkSession, tables_dir: str, first: str = "2024-01", last: str = "2024-10") -> DataFrame:
    """Run the monthly schedule from empty tables; one row per run with what it published."""
    from meterlake.plans.scheduler import run_months

    trips, landing = landing_src.read_trips(spark, tables_dir), landing_src.read_landing(spark, tables_dir)
    return run_months(_warehouse(spark, "monthly-runs"), trips, landing, first, last)


def month_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything, replace months by their corrected deliveries, and return the days
    whose trips or revenue changed."""
    from meterlake.plans.restatement import daily_changes, restate

    wh = _loaded(spark, tables_dir, "restatement")
    loads.refresh_gold(wh)
    before = wh.read_gold("daily_summary")
    restate(wh, landing_src.read_trips(spark, tables_dir), landing_src.read_landing(spark, tables_dir))
    return daily_changes(before, wh.read_gold("daily_summary"))


def warehouse_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The versions of bronze and silver in an existing warehouse, each checked against the
    stored rows. Without a `root`, two other sessions load a warehouse first."""
    if root is None:
        root = fresh_root(spark, "kept")
        for part in _split_by_arrival(landing_src.read_landing(spark, tables_dir)):
            session = spark.newSession()
            arrived = F.col("arrival_id").isin([row["arrival_id"] for row in part])
            landing = landing_src.read_landing(session, tables_dir).where(arrived)
            loads.load_all(Warehouse(session, root), landing_src.read_trips(session, tables_dir), landing)
    wh = Warehouse(spark, root)
    rows = [row for table in (BRONZE_TABLE, SILVER_TABLE) for row in history.recorded_and_stored(wh, table)]
    return spark.createDataFrame(rows, history.VERSIONS)


def verified_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the deliveries that match the sender's control records; the decision on every delivery."""
    from meterlake.plans.verified import load_verified

    controls = landing_src.read_table(spark, tables_dir, "delivery_controls", landing_src.CONTROLS)
    trips, landing = landing_src.read_trips(spark, tables_dir), landing_src.read_landing(spark, tables_dir)
    rows = load_verified(_warehouse(spark, "verified"), trips, landing, controls)
    return spark.createDataFrame(
        rows,
        "arrival_id bigint, file_name string, declared_rows bigint, found_rows bigint, declared_cents bigint, "
        "found_cents bigint, decision string",
    )


def version_changes(
    spark: SparkSession,
    tables_dir: str,
    table: str = "silver",
    old: int | None = None,
    new: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Rows that one version of a layer gained or lost against another, with the change in copies.
    Without a `root`, everything is loaded and restated first. By default the last change is shown."""
    from meterlake.plans import restatement, rollback

    name = SILVER_TABLE if table == "silver" else BRONZE_TABLE
    if root is None:
        wh = _loaded(spark, tables_dir, "changes")
        old = len(wh.ledger_rows(name)) if old is None else old
        restatement.restate(wh, landing_src.read_trips(spark, tables_dir), landing_src.read_landing(spark, tables_dir))
    else:
        wh = Warehouse(spark, root)
    newest = len(wh.ledger_rows(name))
    new = newest if new is None else new
    return rollback.version_changes(wh, name, max(newest - 1, 0) if old is None else old, new)


def load_rollback(
    spark: SparkSession, tables_dir: str, source_file: str = "yellow_tripdata_2024-06.parquet"
) -> DataFrame:
    """Load everything, then undo a file's load and all later ones; every table's rows before and after."""
    from meterlake.plans.maintenance import TABLES
    from meterlake.plans.rollback import undo_load

    wh = _loaded(spark, tables_dir, "rollback")
    loads.refresh_gold(wh)

    def rows() -> list[int]:
        return [commits[-1]["total_rows"] if (commits := wh.ledger_rows(name)) else 0 for name in TABLES]

    before = rows()
    undo_load(wh, source_file)
    return spark.createDataFrame(
        list(zip(TABLES, before, rows())), "table_name string, rows_before bigint, rows_after bigint"
    )


def warehouse_maintenance(
    spark: SparkSession, tables_dir: str, keep: int = 3, target_bytes: int = 128 << 20
) -> DataFrame:
    """Load delivery by delivery with a gold refresh after each, then expire old versions and merge
    small files; one row per table."""
    from meterlake.plans.maintenance import UPKEEP_RESULT, maintain

    wh = _warehouse(spark, "maintenance")
    trips = landing_src.read_trips(spark, tables_dir)
    landing = landing_src.read_landing(spark, tables_dir)
    accepted = landing_src.accepted_deliveries(landing).orderBy(*landing_src.arrival_order()).collect()
    for delivery in accepted:
        loads.load_bronze(wh, trips, landing.where(F.col("arrival_id") == delivery["arrival_id"]))
        loads.load_silver(wh)
        loads.refresh_gold(wh)
    return spark.createDataFrame(maintain(wh, keep, target_bytes), UPKEEP_RESULT)


# ---------------------------------------------------------------- streams


def streaming_silver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver kept current by a stream over bronze commits, with a stop and restart
    midway: deliveries are loaded to bronze in two runs (in arrival order), and
    the stream catches up after each from its checkpoint."""
    from meterlake.streaming.silver_stream import silver_from_bronze_commits

    wh = _warehouse(spark, "silver-stream")
    trips = landing_src.read_trips(spark, tables_dir)
    landing = landing_src.read_landing(spark, tables_dir)
    first, second = _split_by_arrival(landing)
    for part in (first, second):
        ids = [row["arrival_id"] for row in part]
        loads.load_bronze(wh, trips, landing.where(F.col("arrival_id").isin(ids)))
        silver_from_bronze_commits(wh)
    return wh.read_silver()


def landing_catch_up_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the delivered rows as files, then pick each delivery up once as a stream; a
    second run over the same folder adds nothing. Returns bronze."""
    from meterlake.streaming.catch_up import ingest_landed

    wh = _warehouse(spark, "landing-stream")
    landing_dir = f"{wh.root}/landing"
    landing_src.land_deliveries(landing_src.read_trips(spark, tables_dir), landing_dir)
    manifest = landing_src.read_landing(spark, tables_dir)
    for _ in range(2):
        ingest_landed(wh, landing_dir, manifest)
    return wh.read_bronze()


def zone_demand_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly demand per zone from a stream over silver commits, stopped and restarted midway."""
    from meterlake.streaming.demand_stream import demand_from_silver_commits, zone_demand

    wh = _warehouse(spark, "demand-stream")
    trips = landing_src.read_trips(spark, tables_dir)
    landing = landing_src.read_landing(spark, tables_dir)
    for part in _split_by_arrival(landing):
        loads.load_bronze(wh, trips, landing.where(F.col("arrival_id").isin([row["arrival_id"] for row in part])))
        loads.load_silver(wh)
        demand_from_silver_commits(wh)
    return zone_demand(wh)


def incremental_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary maintained from silver commits by a stream with per-date state."""
    from meterlake.streaming.gold_stream import DailyGoldState, daily_gold_from_silver_commits

    wh = _warehouse(spark, "gold-stream")
    trips = landing_src.read_trips(spark, tables_dir)
    landing = landing_src.read_landing(spark, tables_dir)
    state = DailyGoldState(wh)
    loads.load_bronze(wh, trips, landing)
    bronze_files = wh.committed_files(BRONZE_TABLE)
    half = len(bronze_files) // 2
    for chunk in (bronze_files[:half], bronze_files[half:]):
        for f in chunk:
            loads.load_silver_files(wh, [f])
        # Each run folds every commit made since the previous run into one batch.
        daily_gold_from_silver_commits(wh, state, max_files_per_trigger=None)
    return state.summary()


def _split_by_arrival(landing: DataFrame):
    # One row per delivery (the manifest), in arrival order.
    rows = landing.orderBy(*landing_src.arrival_order()).select("arrival_id").collect()
    half = len(rows) // 2
    return rows[:half], rows[half:]


# ---------------------------------------------------------------- model


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare model trained before October 2024, scored on October."""
    from meterlake.operators.fare_model import fare_estimate_model as fit_and_score

    return fit_and_score(TripLayers(spark, tables_dir).silver)


def trips_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand and fares per (pickup zone, dropoff zone) route over all of silver."""
    return aggregates.trips_by_route(TripLayers(spark, tables_dir).silver)


def daily_vendor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's share of every day's trips over all of silver."""
    return aggregates.daily_vendor_share(TripLayers(spark, tables_dir).silver)


def revenue_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month, vendor and payment label with all subtotals over all of silver."""
    return aggregates.revenue_with_subtotals(TripLayers(spark, tables_dir).silver)


def busiest_routes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent routes of each pickup hour over all of silver."""
    return aggregates.busiest_routes_by_hour(TripLayers(spark, tables_dir).silver)
