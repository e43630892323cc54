"""Physical-plan properties that matter at scale, checked on every batch job."""

import inspect
import re

import pytest

from posturelab import jobs
from posturelab.plans.ingest import stage_decoded_records
from posturelab.sources.archive import read_messages

# Jobs that write tables or run streams when called; their plans are checked elsewhere.
RUNS_WHEN_CALLED = {
    "posture_event_ingest", "sink_push_outbox", "sink_mqtt_outbox", "sink_notification_log", "posture_alert_backfill",
    "source_message_stream", "posture_alert_stream", "stream_batch_summary", "stream_posture_counts", "stream_fan_out",
    "stream_current_posture", "stream_alert_counts_daily", "sink_history_upsert", "stream_rejections",
    "stream_late_readings", "stream_window_summary", "stream_sitting_sessions", "posture_classifier_fit",
    "posture_classifier_apply", "reading_clusters", "user_threshold_calibration", "reading_durations",
    "time_in_posture",
}
BATCH_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in RUNS_WHEN_CALLED
)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pairwise_joins_and_one_parse(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert plan.count("from_json") <= 1


def test_window_summary_aggregates_before_its_shuffle(spark, small_dir):
    plan = physical_plan(jobs.window_summary(spark, small_dir))
    assert "partial_count" in plan and "partial_min" in plan
    assert re.search(r"hashpartitioning\([^)]*kafka_offset", plan)  # copies removed on rows that hold the record id
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_copies_are_dropped_by_a_hash_aggregate(spark, small_dir):
    staged = stage_decoded_records(read_messages(spark, f"{small_dir}/chair_messages.parquet"))
    assert "SortAggregate" not in physical_plan(staged)


def test_follow_up_uses_a_running_frame(spark, small_dir):
    assert "unboundedfollowing" not in physical_plan(jobs.alert_follow_up(spark, small_dir)).lower()
