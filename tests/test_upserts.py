"""Keyed upserts: order of exports and repeats do not change the result."""

from pyspark.sql import functions as F

from pitchside.plans.evaluations import evaluation_ingest
from pitchside.plans.registrations import registration_latest
from pitchside.plans.upserts import upsert_current_registrations, upsert_evaluations
from pitchside.sources.tables import load_folder


def _ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, v) for v in t])


def test_current_registrations_upsert_in_any_order(spark, data_dir, scratch):
    inputs = load_folder(spark, f"{data_dir}/odd")
    regs = inputs.registrations
    late = F.col("exported_at") > F.lit("2020-09-01").cast("timestamp_ntz")
    table = f"{scratch}/current"
    upsert_current_registrations(spark, regs.where(late), table, buckets=8)
    upsert_current_registrations(spark, regs.where(~late), table, buckets=8)
    got = upsert_current_registrations(spark, regs.where(late), table, buckets=8)
    assert _ordered(got) == _ordered(registration_latest(inputs))


def test_evaluations_upsert_keeps_each_sheet_row_once(spark, data_dir, scratch):
    inputs = load_folder(spark, f"{data_dir}/odd")
    table = f"{scratch}/evals"
    upsert_evaluations(spark, inputs.evaluations, table, buckets=4)
    got = upsert_evaluations(spark, inputs.evaluations, table, buckets=4)
    assert got.count() == inputs.evaluations.dropDuplicates(["workbook", "sheet", "sheet_row"]).count()
    assert got.count() == evaluation_ingest(inputs).count()


def test_another_number_of_buckets_keeps_one_row_per_registration(spark, data_dir, scratch):
    inputs = load_folder(spark, f"{data_dir}/odd")
    table = f"{scratch}/resized"
    upsert_current_registrations(spark, inputs.registrations, table, buckets=4)
    got = upsert_current_registrations(spark, inputs.registrations.limit(20), table, buckets=8)
    assert _ordered(got) == _ordered(registration_latest(inputs))
