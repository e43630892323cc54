"""Window votes, spans, counts and previews."""

import pytest

from helpers import BASE_MS, bag, posture_messages
from posturelab.operators import events as E
from posturelab.operators import summary as W

# (readings as (posture_id, seconds), winner, (first second, last second), alerts)
VOTES = [
    ([(2, 0), (2, 10), (2, 20), (4, 30)], 2, (0, 30), False),
    ([(4, 50), (1, 90), (4, 40), (2, 5)], 4, (5, 90), True),
    ([(7, 0), (7, 10), (2, 20), (2, 119)], 2, (0, 119), False),
    ([(8, 0), (3, 10)], 3, (0, 10), True),
    ([(1, 0), (1, 1), (1, 2), (3, 3), (3, 4), (4, 5), (4, 6), (5, 7), (5, 8)], 1, (0, 8), False),
    ([(8, 0), (8, 10), (5, 20)], 8, (0, 20), False),
    ([(5, 7)], 5, (7, 7), True),
]


@pytest.mark.parametrize("readings,winner,span,alerts", VOTES)
def test_vote(spark, readings, winner, span, alerts):
    events = E.event_core(posture_messages(spark, readings))
    rows = W.window_summary(events).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.window_start_ms == BASE_MS
    assert r.posture_id == winner
    assert (r.start_time, r.end_time) == (BASE_MS + span[0] * 1000, BASE_MS + span[1] * 1000)
    assert W.alert_filter(W.window_summary(events)).count() == (1 if alerts else 0)
    dom = W.dominant_posture(events).collect()[0]
    assert (dom.posture_id, dom.n) == (winner, sum(1 for pid, _ in readings if pid == winner))


def test_empty_input_gives_no_rows(spark):
    events = E.event_core(posture_messages(spark, [(1, 0)])).limit(0)
    assert W.window_summary(events).count() == 0
    assert W.posture_counts(events).count() == 0


def test_counts_sum_to_events_and_preview_ranks(spark):
    readings = [(1, 0), (1, 1), (3, 2), (3, 3), (4, 4), (5, 5), (8, 6), (8, 7), (8, 8), (2, 200)]
    events = E.event_core(posture_messages(spark, readings))
    counts = W.posture_counts(events).collect()
    assert sum(r.n for r in counts) == len(readings)
    first = {r.posture_id: r.n for r in counts if r.window_start_ms == BASE_MS}
    assert first == {1: 2, 3: 2, 4: 1, 5: 1, 8: 3}
    preview = W.counts_preview(events, k=3).where(f"window_start_ms = {BASE_MS}").orderBy("rank").collect()
    assert [(r.rank, r.posture_id, r.n) for r in preview] == [(1, 8, 3), (2, 1, 2), (3, 3, 2)]
    assert W.counts_preview(events, k=10).count() == len(counts)


def test_negative_times_round_down(spark):
    events = E.event_core(posture_messages(spark, [(1, 0)])).selectExpr(
        "topic", "kafka_partition", "kafka_offset", "user_id", "chair_id", "-1 as time_ms", "posture_id", "arrival_ms"
    )
    assert W.window_summary(events).collect()[0].window_start_ms == -120000


def test_order_and_partitioning_do_not_matter(spark, odd_dir):
    from posturelab.sources.archive import read_messages

    m = read_messages(spark, f"{odd_dir}/chair_messages.parquet")
    a = bag(W.window_summary(E.event_core(m)).collect())
    b = bag(W.window_summary(E.event_core(m.repartition(13).orderBy("value"))).collect())
    assert a == b


def test_arrival_batches_keep_late_readings(spark):
    # Two readings of one arrival batch; the second was read ten minutes earlier.
    df = posture_messages(spark, [(4, 600), (4, 0)], arrival_offset_ms=0)
    from pyspark.sql import functions as F

    df = df.withColumn("kafka_ts", F.timestamp_millis(F.lit(BASE_MS + 600_000)))
    rows = W.arrival_batch_summary(E.event_core(df)).collect()
    assert len(rows) == 1
    assert (rows[0].start_time, rows[0].end_time) == (BASE_MS, BASE_MS + 600_000)


def test_week_start_is_monday(spark):
    from pyspark.sql import functions as F

    from posturelab.operators.habits import week_start

    import datetime

    days = ["2026-03-02", "2026-03-08", "2026-03-09", "1970-01-01", "1969-12-29", "1969-12-28"]
    ms = [int(datetime.datetime.fromisoformat(d).replace(tzinfo=datetime.timezone.utc).timestamp() * 1000) + 3_600_000 for d in days]
    got = [r.w.isoformat() for r in spark.createDataFrame([(m,) for m in ms], "ms bigint").select(week_start(F.col("ms")).alias("w")).collect()]
    assert got == ["2026-03-02", "2026-03-02", "2026-03-09", "1969-12-29", "1969-12-29", "1969-12-22"]
