"""Messages made up to break a job: extreme exponents, the smallest time, tables stored as many files."""
import pytest

from helpers import BASE_MS, TEMPLATES, bag, messages, reading
from posturelab import jobs
from posturelab.operators import events as E
from posturelab.operators import sequences as S
from posturelab.workspace import require_shared_folder

LOWEST = -(2**63)


def test_extreme_exponents_are_read_or_rejected(spark):
    bodies = ['{"angle": "1e-999999999"}', '{"angle": "1e-30000000"}', '{"angle": "1e999999999"}', '{"angle": "-0.9"}', '{"angle": "0.5d"}']
    rows = messages(spark, [dict(value=b) for b in bodies])
    decoded = E.decode_messages(rows).select("kafka_offset", "angle", "reason").collect()
    assert {r["kafka_offset"]: r["reason"] for r in decoded} == {0: None, 1: None, 2: "bad_value", 3: None, 4: "bad_value"}
    assert all(r["angle"] == 0 for r in decoded if r["reason"] is None)


def test_smallest_time_keeps_its_event(spark):
    rows = messages(spark, [dict(value=reading(TEMPLATES[2], t)) for t in (LOWEST, LOWEST + 5, BASE_MS)])
    assert E.posture_events(rows).count() == 3
    durations = {r["time_ms"]: r["duration_ms"] for r in S.reading_durations(E.event_core(rows)).collect()}
    assert durations[LOWEST] == 5 and durations[BASE_MS] is None and len(durations) == 3


@pytest.mark.parametrize("job", ["source_message_stream", "stream_batch_summary", "stream_rejections"])
def test_streams_read_a_table_stored_as_many_files(spark, small_dir, work_dir, job):
    spark.read.parquet(f"{small_dir}/chair_messages.parquet").repartition(3).write.parquet(f"{work_dir}/chair_messages.parquet")
    one, many = (bag(getattr(jobs, job)(spark, d).collect()) for d in (small_dir, work_dir))
    assert one and one == many


def test_a_cluster_needs_a_shared_folder():
    require_shared_folder("local[4]")
    for master in ("local-cluster[3,2,1000]", "yarn", None):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            require_shared_folder(master)
