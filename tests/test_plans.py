"""Plan shape: the draft stays in the JVM and never numbers players in one task."""

from pitchside.plans.draft import build_draft
from pitchside.sources.tables import load_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_draft_has_no_python_and_no_global_window(spark, data_dir):
    d = build_draft(load_folder(spark, f"{data_dir}/sf0.001"))
    plan = _plan(d.teams)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, data_dir):
    from pitchside.plans.registrations import player_keys

    plan = player_keys(load_folder(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "practice_conflict" not in plan and "address" not in plan
