"""Streams: restart from the checkpoint, no file processed twice, and results
independent of how commits fall into micro-batches."""

from __future__ import annotations

import uuid


from meterlake.operators import aggregates
from meterlake.plans import loads
from meterlake.schemas import SILVER_TABLE
from meterlake.sources import landing as landing_src
from meterlake.sources.warehouse import Warehouse, fresh_root
from meterlake.streaming.gold_stream import DailyGoldState, daily_gold_from_silver_commits
from meterlake.streaming.silver_stream import silver_from_bronze_commits

AUDIT = ("_ingested_at", "_transformed_at")


def _fresh(spark):
    return Warehouse(spark, fresh_root(spark, f"stream-{uuid.uuid4().hex[:6]}"))


def test_silver_stream_restarts_and_never_cleans_twice(spark, small):
    trips, landing = landing_src.read_trips(spark, small), landing_src.read_landing(spark, small)
    wh = _fresh(spark)
    loads.load_bronze(wh, trips, landing, "2024-01")
    silver_from_bronze_commits(wh)
    loads.load_bronze(wh, trips, landing, "2024-02")
    loads.load_bronze(wh, trips, landing, "2024-03")
    silver_from_bronze_commits(wh)
    silver_from_bronze_commits(wh)
    files = wh.committed_files(SILVER_TABLE)
    assert files == [f"yellow_tripdata_2024-0{m}.parquet" for m in (1, 2, 3)]

    batch = _fresh(spark)
    for m in ("2024-01", "2024-02", "2024-03"):
        loads.load_bronze(batch, trips, landing, m)
    loads.load_silver(batch)
    cols = [c for c in batch.read_silver().columns if c not in AUDIT]
    ours, theirs = wh.read_silver().select(*cols), batch.read_silver().select(*cols)
    assert ours.exceptAll(theirs).count() == 0 and theirs.exceptAll(ours).count() == 0


def test_incremental_daily_gold_matches_full_recompute_for_any_batching(spark, small):
    trips, landing = landing_src.read_trips(spark, small), landing_src.read_landing(spark, small)
    wh = _fresh(spark)
    loads.load_bronze(wh, trips, landing)
    expected = None
    for per_trigger in (1, None):
        state = DailyGoldState(wh, f"{wh.root}/state-{per_trigger}")
        checkpoint = f"{wh.root}/_checkpoints/gold-{per_trigger}"
        if expected is None:
            # Files arrive one by one; the stream runs after every second file.
            for i, f in enumerate(wh.committed_files("bronze.yellow_taxi_raw")):
                loads.load_silver_files(wh, [f])
                if i % 2:
                    daily_gold_from_silver_commits(wh, state, checkpoint, per_trigger)
            daily_gold_from_silver_commits(wh, state, checkpoint, per_trigger)
            expected = aggregates.daily_summary(wh.read_silver())
        else:
            daily_gold_from_silver_commits(wh, state, checkpoint, per_trigger)
        got = state.summary()
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
        # A replayed file leaves the state unchanged.
        before = state.read().count()
        state.apply_files(wh.committed_files(SILVER_TABLE)[:2])
        assert state.read().count() == before
        assert state.summary().exceptAll(expected).count() == 0
