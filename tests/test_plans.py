"""Physical-plan checks: work stays in the JVM, scans read only what is needed."""

import re

from cadence.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "AggregateInPandas", "FlatMapCoGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_metric_and_current_pick_plans(spark, sf001):
    for name in ("user_interactions", "artist_preferences", "track_popularity", "location_counts",
                 "user_play_counts", "seen_tracks", "user_profiles", "recommend_current",
                 "running_user_count", "tumbling_level_counts", "pick_store_compaction"):
        plan = _plan(getattr(batch, name)(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(batch.location_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("key:" not in s and "timestamp:" not in s for s in schemas)
    plan = _plan(batch.catalog_snapshot(spark, sf001))
    assert all("name" not in s or "title" not in s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan))


def test_offset_replay_filters_reach_the_scan(spark, sf001):
    plan = _plan(batch.offset_replay_job(spark, sf001, "listen_log", 2, 10))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "EqualTo(partition,2)" in pushed and "GreaterThanOrEqual(offset,10)" in pushed


def test_history_fold_is_the_only_python_step(spark, sf001):
    plan = _plan(batch.recommend_history(spark, sf001))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan


def test_the_chart_does_not_parse_the_log_again(spark, sf001):
    assert "FileScan" not in _plan(batch.weekly_song_chart(spark, sf001))
