"""Per-registration state over the export stream, with retractions.

Each sign-up can arrive many times: edited versions, re-loaded exports, late
exports.  The state holds, per registration, its current version (greatest
updated_at, exported_at, src_order) and the smallest registered_at and exported_at
seen.  Each micro-batch first reduces its rows to one per registration, joins the
state of just those, and keeps what changed:

* registrations    -> the new state of every changed registration and, in ``old``,
                      its former one
* league changes   -> live placeable players per (club, season_year, league)
* day changes      -> sign-ups per (club, season_year, registration day)

A change takes the former state out of its league and day and puts the new one in.
All three are logs with one folder per batch.  A batch only reads the state of
earlier batches and replaces its own folders, so one that is repeated after a stop
gives the same result, and sums over a log count every sign-up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.config import APP_CONFIG, DraftConfig
from pitchside.functions.dates import parse_birth_date, season_as_of
from pitchside.functions.leagues import bracket, league
from pitchside.functions.text import player_key
from pitchside.operators.overrides import latest_overrides
from pitchside.operators.versions import VERSION_ORDER
from pitchside.sources.tables import REGISTRATIONS
from pitchside.streaming.sinks import BATCH_COLUMN, compact, read_batches, write_batch

LATE_AFTER = "7 days"
STATE = ("version", "club", "season_year", "league", "registered_at", "first_exported_at")


def placeable_league(rows: DataFrame, overrides: DataFrame, cfg: DraftConfig = APP_CONFIG):
    """The league a row would be drafted in, or null when its birth date is not usable."""
    as_of = season_as_of(F.col("season_year"), cfg.as_of)
    born = parse_birth_date(F.col("birth_date"), cfg.date_rule)
    keyed = rows.withColumn(
        "player_key", player_key(F.col("player_first_name"), F.col("player_last_name"))
    ).withColumn("born", F.when(born <= as_of, born))
    joined = keyed.join(latest_overrides(overrides), ["club", "season_year", "player_key"], "left")
    year = F.coalesce(F.col("override_birth_year"), F.year("born"))
    placed = league(bracket(year, F.col("season_year")), F.col("gender"))
    return joined.withColumn("league", F.when(F.col("born").isNotNull(), placed))


def changed_registrations(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """The registrations that ``rows`` change: their new state and, in ``old``, that of
    ``known`` (null for new ones).  Repeated and outdated rows change nothing."""
    version = F.struct(*VERSION_ORDER)
    place = F.struct(version.alias("version"), "club", "season_year", "league")
    fresh = rows.groupBy("registration_id").agg(
        F.max_by(place, version).alias("now"), F.min("registered_at").alias("registered_at"), F.min("exported_at").alias("first_exported_at"))
    fresh = fresh.select("registration_id", F.struct("now.*", "registered_at", "first_exported_at").alias("new"))
    if known is None:
        return fresh.select("registration_id", "new.*", F.lit(None).cast(fresh.schema["new"].dataType).alias("old"))
    touched = known.join(fresh.select("registration_id"), "registration_id", "left_semi")
    old = touched.groupBy("registration_id").agg(F.max_by(F.struct(*STATE), BATCH_COLUMN).alias("old"))
    latest = F.when(F.col("old").isNull() | (F.col("new.version") > F.col("old.version")), F.col("new")).otherwise(F.col("old"))
    merged = fresh.join(old, "registration_id", "left").select(
        "registration_id", "old", latest.alias("latest"),
        *[F.least(f"new.{c}", f"old.{c}").alias(c) for c in ("registered_at", "first_exported_at")])
    state = F.struct("latest.version", "latest.club", "latest.season_year", "latest.league", "registered_at", "first_exported_at")
    merged = merged.select("registration_id", state.alias("state"), "old")
    return merged.where(~F.col("state").eqNullSafe(F.col("old"))).select("registration_id", "state.*", "old")


def _late() -> F.Column:
    return F.col("first_exported_at") > F.col("registered_at") + F.expr(f"INTERVAL {LATE_AFTER}")


def track_registrations(
    spark: SparkSession,
    landing: str,
    overrides: DataFrame,
    out: str,
    checkpoint: str,
    cfg: DraftConfig = APP_CONFIG,
    max_files_per_trigger: int = 8,
) -> None:
    """Process every export now in ``landing`` into the logs under ``out``."""
    stream = (
        spark.readStream.schema(REGISTRATIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    registrations = f"{out}/registrations"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = read_batches(session, registrations, before=batch_id)
        write_batch(changed_registrations(placeable_league(batch, overrides, cfg), known), registrations, batch_id)
        changed = session.read.parquet(f"{registrations}/{BATCH_COLUMN}={batch_id}")
        old = changed.where("old is not null").select(F.lit(-1).alias("sign"), "old.*")
        signed = changed.select(F.lit(1).alias("sign"), *STATE).union(old)
        write_batch(
            signed.where(F.col("league").isNotNull())
            .groupBy("club", "season_year", "league")
            .agg(F.sum("sign").cast("long").alias("players")),
            f"{out}/league_changes",
            batch_id,
        )
        write_batch(
            signed.groupBy("club", "season_year", F.to_date("registered_at").alias("day")).agg(
                F.sum("sign").cast("long").alias("new_registrations"),
                F.sum(F.when(_late(), F.col("sign")).otherwise(0)).cast("long").alias("late_registrations"),
            ),
            f"{out}/day_changes",
            batch_id,
        )

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def live_league_counts(spark: SparkSession, out: str) -> DataFrame:
    sums = read_batches(spark, f"{out}/league_changes").groupBy(
        "club", "season_year", "league"
    ).agg(F.sum("players").alias("players"))
    return sums.where(F.col("players") > 0)


def registration_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    sums = read_batches(spark, f"{out}/day_changes").groupBy("club", "season_year", "day").agg(
        F.sum("new_registrations").alias("new_registrations"),
        F.sum("late_registrations").alias("late_registrations"),
    )
    return sums.where(F.col("new_registrations") > 0)


def _latest(rows: DataFrame) -> DataFrame:
    """The last state of every registration, with the batch that it is from."""
    last = F.max_by(F.struct(*STATE, BATCH_COLUMN), BATCH_COLUMN).alias("s")
    return rows.groupBy("registration_id").agg(last).select("registration_id", "s.*")


def late_registration_arrivals(spark: SparkSession, out: str) -> DataFrame:
    micros = F.timestamp_diff("MICROSECOND", F.col("registered_at"), F.col("first_exported_at"))
    delay = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return _latest(read_batches(spark, f"{out}/registrations")).where(_late()).select(
        "registration_id", "club", "season_year", "registered_at", "first_exported_at",
        delay.alias("delay_days"),
    )


def compact_logs(spark: SparkSession, out: str) -> None:
    """Fold the three logs so that readers and later batches skip the batches folded so far."""
    compact(
        spark,
        f"{out}/league_changes",
        lambda rows: rows.groupBy("club", "season_year", "league").agg(
            F.sum("players").alias("players"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        ),
    )
    compact(
        spark,
        f"{out}/day_changes",
        lambda rows: rows.groupBy("club", "season_year", "day").agg(
            F.sum("new_registrations").alias("new_registrations"),
            F.sum("late_registrations").alias("late_registrations"),
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
        ),
    )
    compact(spark, f"{out}/registrations", _latest)
