"""Export streams: exactly-once loading across restarts and retraction of
edited sign-ups.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.sources.tables import BIRTH_YEAR_OVERRIDES, REGISTRATIONS
from pitchside.streaming import ingest, registration_state
from tests.builders import registration


def _land(spark, rows, folder):
    spark.createDataFrame(rows, REGISTRATIONS).coalesce(1).write.parquet(folder)


def test_ingest_loads_each_row_once_across_restarts(spark, scratch):
    a = registration(1, "Ann", "Lee", "F", "3/7/2012")
    b = registration(2, "Bo", "Ray", "M", "3/7/2013")
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _land(spark, [a, b, a], f"{landing}/w1")
    ingest.ingest_exports(spark, f"{landing}/*", table, ckpt)
    _land(spark, [b, a], f"{landing}/w2")
    ingest.ingest_exports(spark, f"{landing}/*", table, ckpt)
    ingest.ingest_exports(spark, f"{landing}/*", table, ckpt)
    got = ingest.read_ingested(spark, table)
    assert got.count() == 2
    assert sorted(r.registration_id for r in got.collect()) == [1001, 1002]


def test_no_python_in_the_merge(spark):
    rows = spark.createDataFrame([registration(1, "Ann", "Lee", "F", "3/7/2012")], REGISTRATIONS).withColumn("league", F.lit("x"))
    first = registration_state.changed_registrations(rows, None).drop("old").withColumn("batch", F.lit(0))
    again = registration_state.changed_registrations(rows, first)
    assert again.isEmpty()
    plan = again._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_a_repeated_batch_counts_once(spark, scratch):
    """The second batch stops after its first log and is run again."""
    overrides = spark.createDataFrame([], BIRTH_YEAR_OVERRIDES)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    track = lambda: registration_state.track_registrations(spark, f"{landing}/*", overrides, out, ckpt)
    _land(spark, [registration(i, f"P{i}", "Lee", "F", "3/7/2012") for i in range(3)], f"{landing}/w1")
    track()
    moved = dict(updated_at=dt.datetime(2021, 7, 20), exported_at=dt.datetime(2021, 8, 9, 6))
    _land(spark, [registration(i, f"P{i}", "Lee", "M", "3/7/2012", **moved) for i in range(1, 5)], f"{landing}/w2")
    write, done = registration_state.write_batch, []

    def stops(df, path, batch_id):
        write(df, path, batch_id)
        done.append(path)
        if len(done) == 1:
            raise RuntimeError("stopped")

    registration_state.write_batch = stops
    try:
        with pytest.raises(Exception, match="stopped"):
            track()
        track()
    finally:
        registration_state.write_batch = write
    assert len(done) == 4
    counts = {r.league: r.players for r in registration_state.live_league_counts(spark, out).collect()}
    assert counts == {"Girls_10U": 1, "Boys_10U": 4}
    assert sum(r.new_registrations for r in registration_state.registration_daily_counts(spark, out).collect()) == 5


@pytest.mark.parametrize("compacted", [False, True])
def test_live_counts_retract_moved_registrations(spark, scratch, compacted):
    _check_retractions(spark, scratch, compacted)


def _check_retractions(spark, scratch, compacted=False):
    first = registration(1, "Ann", "Lee", "F", "3/7/2012")
    edited = registration(
        1, "Ann", "Lee", "M", "3/7/2012", src_order=5,
        updated_at=dt.datetime(2021, 7, 20), exported_at=dt.datetime(2021, 8, 9, 6),
        export_file="C1/signups_2021-08-09_a.csv",
    )
    late = registration(
        2, "Bo", "Ray", "M", "3/7/2013", registered_at=dt.datetime(2021, 6, 1),
        updated_at=dt.datetime(2021, 6, 1),
    )
    bad = registration(3, "Cy", "Day", "M", "2/30/2012")
    overrides = spark.createDataFrame([], BIRTH_YEAR_OVERRIDES)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, [first, late, bad], f"{landing}/w1")
    registration_state.track_registrations(spark, f"{landing}/*", overrides, out, ckpt)
    counts = {r.league: r.players for r in registration_state.live_league_counts(spark, out).collect()}
    assert counts == {"Girls_10U": 1, "Boys_10U": 1}
    if compacted:
        registration_state.compact_logs(spark, out)
    _land(spark, [edited], f"{landing}/w2")
    registration_state.track_registrations(spark, f"{landing}/*", overrides, out, ckpt)
    counts = {r.league: r.players for r in registration_state.live_league_counts(spark, out).collect()}
    assert counts == {"Boys_10U": 2}
    days = registration_state.registration_daily_counts(spark, out).collect()
    assert sorted((r.day, r.new_registrations, r.late_registrations) for r in days) == [
        (dt.date(2021, 6, 1), 1, 1), (dt.date(2021, 7, 1), 2, 2)]
    late_rows = registration_state.late_registration_arrivals(spark, out).collect()
    assert sorted((r.registration_id, r.delay_days) for r in late_rows) == [
        (1001, 32), (1002, 62), (1003, 32)]
    if compacted:
        registration_state.compact_logs(spark, out)
        again = registration_state.live_league_counts(spark, out).collect()
        assert {r.league: r.players for r in again} == {"Boys_10U": 2}
        late_again = registration_state.late_registration_arrivals(spark, out).collect()
        assert len(late_again) == 3
