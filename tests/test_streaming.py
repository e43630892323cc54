"""Streaming jobs: arrival batches independent of cutting, restarts, watermarked windows."""

from pyspark.sql import functions as F

from helpers import BASE_MS, TEMPLATES, bag, messages, posture_messages, reading
from posturelab.operators import events as E
from posturelab.operators import summary as W
from posturelab.sources.archive import read_messages
from posturelab.streaming import alerts as T


def _write_parts(df, folder, parts=3):
    for i in range(parts):
        df.where(F.pmod(F.col("kafka_offset"), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_batch_summary_does_not_depend_on_cutting(spark, small_dir, work_dir):
    m = read_messages(spark, f"{small_dir}/chair_messages.parquet")
    _write_parts(m, f"{work_dir}/source")
    tables = T.alert_stream_tables(spark, f"{work_dir}/job")
    T.run_alert_stream(spark, T.message_stream(spark, f"{work_dir}/source", max_files_per_trigger=1), tables)
    expected = W.arrival_batch_summary(E.event_core(m))
    assert bag(T.batch_summaries(tables).collect()) == bag(expected.collect())
    rejected = spark.read.parquet(tables.quarantine_path).drop("kafka_ts")
    assert bag(rejected.collect()) == bag(E.reject_invalid_readings(m).collect())


def test_restarts_deliver_each_alert_once(spark, small_dir, work_dir):
    m = read_messages(spark, f"{small_dir}/chair_messages.parquet")
    tables = T.alert_stream_tables(spark, f"{work_dir}/job")
    for i in range(3):
        m.where(F.pmod(F.col("kafka_offset"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(f"{work_dir}/source")
        T.run_alert_stream(spark, T.message_stream(spark, f"{work_dir}/source"), tables, quarantine=False)
    T.run_alert_stream(spark, T.message_stream(spark, f"{work_dir}/source"), tables, quarantine=False)
    from posturelab.operators import alerts as A

    expected = A.notification_record(W.arrival_batch_summary(E.event_core(m)), id_parts=["batch_start_ms"])
    log = T.notification_log(tables)
    assert bag(log.select(*expected.columns).collect()) == bag(expected.collect())
    assert T.outbox(tables).count() == 2 * log.count()
    summaries = bag(T.batch_summaries(tables).collect())
    T.compact_tables(tables)
    assert bag(T.batch_summaries(tables).collect()) == summaries
    assert bag(T.notification_log(tables).select(*expected.columns).collect()) == bag(expected.collect())


def test_window_stream_emits_closed_windows_and_drops_late(spark, work_dir):
    # Readings as (posture, seconds); each run adds one file and restarts from the checkpoint.
    runs = [
        [(7, 0), (7, 10), (2, 20), (2, 119), (4, 120)],
        [(1, 250)],
        [(7, 30), (4, 130), (1, 9000)],
    ]
    tables, source = T.window_tables(spark, f"{work_dir}/job"), f"{work_dir}/source"
    offset = 0
    seen = []
    for readings in runs:
        df = posture_messages(spark, readings).withColumn("kafka_offset", F.col("kafka_offset") + offset)
        offset += len(readings)
        df.coalesce(1).write.mode("append").parquet(source)
        T.run_window_summary_stream(T.message_stream(spark, source), tables).awaitTermination()
        rows = T.window_summaries(tables).collect()
        seen.append(sorted((r.window_start_ms - BASE_MS, r.posture_id, r.start_time - BASE_MS, r.end_time - BASE_MS) for r in rows))
    assert seen[0] == []
    assert seen[1] == [(0, 2, 0, 119_000)]
    assert seen[2] == [(0, 2, 0, 119_000), (120_000, 4, 120_000, 130_000), (240_000, 1, 250_000, 250_000)]
    left_out = spark.read.parquet(tables.left_out_path).collect()
    assert [(r.time_ms - BASE_MS, r.reason) for r in left_out] == [(30_000, "late")]
    still_open = T.window_summaries(tables, with_open=True).where(F.col("window_start_ms") > BASE_MS + 240_000).collect()
    assert [(r.start_time - BASE_MS, r.readings) for r in still_open] == [(9_000_000, 1)]


def test_window_stream_accounts_for_every_reading(spark, small_dir, work_dir):
    m = read_messages(spark, f"{small_dir}/chair_messages.parquet")
    _write_parts(m, f"{work_dir}/source", 2)
    tables = T.window_tables(spark, f"{work_dir}/job")
    T.run_window_summary_stream(T.message_stream(spark, f"{work_dir}/source", max_files_per_trigger=1), tables).awaitTermination()
    left_out = spark.read.parquet(tables.left_out_path)
    in_windows = T.window_summaries(tables, with_open=True).agg(F.sum("readings")).first()[0]
    assert {r.reason for r in left_out.select("reason").distinct().collect()} == {"ahead", "late"}
    assert in_windows + left_out.count() == E.event_core(m).count()


def test_session_stream_joins_over_triggers_and_drops_late(spark, work_dir):
    # Readings as (posture, seconds): a pause of exactly the gap, a longer one, and a reading behind the watermark.
    runs = [[(7, 0), (7, 100)], [(7, 400), (8, 500)], [(4, 701), (7, 50)], [(1, 5000)], [(7, 60), (1, 9000)]]
    out, source, offset = f"{work_dir}/out", f"{work_dir}/source", 0
    for readings in runs:
        df = posture_messages(spark, readings).withColumn("kafka_offset", F.col("kafka_offset") + offset)
        offset += len(readings)
        df.coalesce(1).write.mode("append").parquet(source)
        T.run_sitting_session_stream(T.message_stream(spark, source), out, f"{work_dir}/ckpt").awaitTermination()
    rows = spark.read.parquet(out).collect()
    seen = sorted(((r.session_start_ms - BASE_MS) // 1000, (r.session_end_ms - BASE_MS) // 1000, r.readings, r.posture_id) for r in rows)
    assert seen == [(0, 400, 4, 7), (701, 701, 1, 4), (5000, 5000, 1, 1)]


def test_readings_timed_ahead_are_set_aside(spark, small_dir, work_dir):
    events = E.event_core(read_messages(spark, f"{small_dir}/chair_messages.parquet"))
    T.run_set_aside_stream(T.message_stream(spark, small_dir, glob="chair_messages.parquet"),
                           f"{work_dir}/aside", f"{work_dir}/ckpt").awaitTermination()
    aside = spark.read.parquet(f"{work_dir}/aside")
    expected = events.where("time_ms > arrival_ms + 60000").select("kafka_partition", "kafka_offset", "time_ms")
    assert aside.count() > 0
    assert bag(aside.select(*expected.columns).collect()) == bag(expected.collect())


def test_late_reading_stream_matches_batch_rule(spark, small_dir, work_dir):
    m = read_messages(spark, f"{small_dir}/chair_messages.parquet")
    from posturelab.operators.quality import late_readings

    T.run_late_reading_stream(T.message_stream(spark, small_dir, glob="chair_messages.parquet"),
                              f"{work_dir}/late", f"{work_dir}/ckpt").awaitTermination()
    assert bag(spark.read.parquet(f"{work_dir}/late").collect()) == bag(late_readings(E.event_core(m)).collect())


def test_stream_counts_preview(spark, small_dir, work_dir):
    m = read_messages(spark, f"{small_dir}/chair_messages.parquet")
    tables = T.alert_stream_tables(spark, f"{work_dir}/job")
    T.run_alert_stream(spark, T.message_stream(spark, small_dir, glob="chair_messages.parquet"), tables,
                       quarantine=False, preview_k=3)
    stats = W.arrival_batch_stats(E.event_core(m))
    expected = W.preview_from_stats(stats, 3, "batch_start_ms")
    assert bag(T.counts_preview(tables).collect()) == bag(expected.collect())
    assert T.counts_preview(tables).where("rank > 3").count() == 0


def test_bounded_state_mode_gives_the_same_summaries_in_order(spark, small_dir, work_dir):
    # Records replayed in arrival order: a watermark on arrival loses nothing.
    m = read_messages(spark, f"{small_dir}/chair_messages.parquet")
    m.orderBy("kafka_ts").coalesce(1).write.parquet(f"{work_dir}/source")
    tables = T.alert_stream_tables(spark, f"{work_dir}/job")
    T.run_alert_stream(spark, T.message_stream(spark, f"{work_dir}/source"), tables, quarantine=False,
                       arrival_delay="10 minutes")
    expected = W.arrival_batch_summary(E.event_core(m))
    assert bag(T.batch_summaries(tables).collect()) == bag(expected.collect())


def test_history_is_right_after_every_step(spark, work_dir):
    # Made-up readings of one user, as (posture, seconds of arrival, seconds of reading time).
    steps = [[(3, 10, 10), (4, 130, 130)], [(3, 20, 5), (4, 140, 135), (1, 250, 5)], [(2, 260, 200), (2, 270, 210)]]
    expected = [
        [(10, 10, "3"), (130, 130, "4")],
        [(5, 5, "1"), (130, 135, "4")],  # two batches now begin at 5 seconds; the later one counts
        [(5, 210, "2"), (130, 135, "4")],
    ]
    changes = [
        {(10, "added"), (130, "added")}, {(5, "added"), (10, "removed"), (130, "changed")}, {(5, "changed")},
    ]
    tables = T.alert_stream_tables(spark, f"{work_dir}/job")
    for step, readings in enumerate(steps):
        rows = [
            dict(value=reading(TEMPLATES[pid], BASE_MS + 1000 * sec), offset=10 * step + i, arrival_ms=BASE_MS + 1000 * arrival)
            for i, (pid, arrival, sec) in enumerate(readings)
        ]
        messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{work_dir}/source")
        for _ in range(2):  # the second run finds nothing new
            T.run_alert_stream(spark, T.message_stream(spark, f"{work_dir}/source"), tables, quarantine=False)
        kept = [((r.start_time - BASE_MS) // 1000, (r.end_time - BASE_MS) // 1000, r.posture_id) for r in T.history(tables).collect()]
        assert sorted(kept) == expected[step]
        feed = T.history_changes(tables).where(F.col("step") == step + 1).collect()
        assert {((r.start_time - BASE_MS) // 1000, r.change) for r in feed} == changes[step]
    assert T.history_changes(tables).count() == sum(map(len, changes))
