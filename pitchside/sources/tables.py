"""Declared schemas of the input tables and a validating Parquet reader."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRATIONS = T.StructType(
    [
        T.StructField("registration_id", T.LongType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("src_order", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("club", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("registered_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("player_first_name", T.StringType()),
        T.StructField("player_last_name", T.StringType()),
        T.StructField("account_first_name", T.StringType()),
        T.StructField("account_last_name", T.StringType()),
        T.StructField("account_email", T.StringType()),
        T.StructField("account_phone", T.StringType()),
        T.StructField("birth_date", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("volunteer_head_coach", T.StringType()),
        T.StructField("practice_conflict", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("medical_release", T.StringType()),
    ]
)

EVALUATIONS = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("club", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("evaluator", T.StringType()),
        T.StructField("player_first_name", T.StringType()),
        T.StructField("player_last_name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("comments", T.StringType()),
    ]
)

LEAGUE_TARGETS = T.StructType(
    [
        T.StructField("league", T.StringType()),
        T.StructField("preset", T.StringType()),
        T.StructField("target", T.IntegerType()),
    ]
)

BIRTH_YEAR_OVERRIDES = T.StructType(
    [
        T.StructField("override_id", T.LongType()),
        T.StructField("club", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("player_first_name", T.StringType()),
        T.StructField("player_last_name", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("set_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS = {
    "registrations": REGISTRATIONS,
    "evaluations": EVALUATIONS,
    "league_targets": LEAGUE_TARGETS,
    "birth_year_overrides": BIRTH_YEAR_OVERRIDES,
}


class MissingColumnsError(ValueError):
    """An input lacks columns the job needs."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail fast, before any Spark job runs, when required columns are absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check the columns against a declared schema and cast to its types."""
    require_columns(df, schema.fieldNames(), what)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read a Parquet table, validating its columns against the declared schema."""
    return conform(spark.read.parquet(path), schema, what)


@dataclass(frozen=True)
class DraftInputs:
    registrations: DataFrame
    evaluations: DataFrame
    league_targets: DataFrame
    birth_year_overrides: DataFrame


def load_inputs(
    spark: SparkSession,
    registrations: str,
    evaluations: str,
    league_targets: str,
    birth_year_overrides: str,
    lazy_sources: tuple[str, str] = ("parquet", "parquet"),
) -> DraftInputs:
    """Read the four draft inputs from Parquet locations.

    ``lazy_sources`` names the formats of registrations and evaluations; a
    location in another format is left for the caller to read (None here).
    """
    regs_format, evals_format = lazy_sources
    return DraftInputs(
        read_table(spark, registrations, REGISTRATIONS, "registrations")
        if regs_format == "parquet" else None,
        read_table(spark, evaluations, EVALUATIONS, "evaluations")
        if evals_format == "parquet" else None,
        read_table(spark, league_targets, LEAGUE_TARGETS, "league_targets"),
        read_table(spark, birth_year_overrides, BIRTH_YEAR_OVERRIDES, "birth_year_overrides"),
    )


def load_folder(spark: SparkSession, folder: str) -> DraftInputs:
    """Read the inputs from ``{folder}/{table}.parquet``."""
    return load_inputs(
        spark,
        f"{folder}/registrations.parquet",
        f"{folder}/evaluations.parquet",
        f"{folder}/league_targets.parquet",
        f"{folder}/birth_year_overrides.parquet",
    )
