"""The live job on the broker topic, and the cool-down between alerts."""

from collections import defaultdict

from pyspark.sql import functions as F

from helpers import BASE_MS, TEMPLATES, bag, messages, posture_messages, reading
from posturelab import jobs
from posturelab.operators import alerts as A
from posturelab.operators import events as E
from posturelab.operators import summary as W
from posturelab.sources.archive import HISTORY_SCHEMA, TOPIC_SCHEMA, topic_messages
from posturelab.streaming import live as V


def _expected(messages):
    return A.notification_record(W.arrival_batch_summary(E.event_core(messages)), id_parts=["batch_start_ms"])


def test_live_alerts_equal_those_of_the_finished_batches(spark, small_dir):
    records = spark.read.schema(TOPIC_SCHEMA).parquet(f"{small_dir}/broker_records.parquet")
    expected = _expected(topic_messages(records))
    got = jobs.live_topic_alerts(spark, small_dir)
    assert bag(got.select(*expected.columns).collect()) == bag(expected.collect())


def test_a_batch_over_two_triggers_raises_one_alert(spark, work_dir, monkeypatch):
    # Made-up topic: two bad batches of which the first is cut by a restart, and a third that stays open at first.
    messages = posture_messages(spark, [(7, 0), (3, 50), (3, 100), (4, 130), (1, 400)])
    headers = F.array(F.struct(F.lit("user-id").alias("key"), F.lit("5").alias("value")))
    records = messages.withColumn("headers", headers).drop("user_id", "chair_id")
    source, out = f"{work_dir}/source", f"{work_dir}/job"
    records.limit(0).write.parquet(source)
    monkeypatch.setattr(V, "kafka_message_stream", lambda *args, **kwargs: V.topic_replay(spark, source))
    tables = V.live_tables(spark, out)
    logged = []
    for part in ("kafka_offset = 0", "kafka_offset in (1, 2, 3)", "kafka_offset = 4"):
        records.where(part).coalesce(1).write.mode("append").parquet(source)
        V.main(["broker:9092", "seat-telemetry", out, "--once"])
        logged.append(sorted((r.batch_start_ms - BASE_MS, r.posture_id) for r in V.notification_log(tables).collect()))
    assert logged == [[], [], [(0, "3"), (120_000, "4")]]
    written = spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/history/batch=*")
    assert sorted((r.user_id, r.start_time - BASE_MS) for r in written.collect()) == [(5, 0), (5, 130_000)]
    assert spark.read.parquet(f"{out}/outbox/batch=*").count() == 4
    assert spark.read.parquet(tables.archive_path).count() == 5


def _topic(spark, placed):
    """Made-up broker records from (partition, user, posture, seconds)."""
    rows = [
        dict(value=reading(TEMPLATES[posture], BASE_MS + 1000 * sec), partition=part, offset=i, arrival_ms=BASE_MS + 1000 * sec, user_id=user)
        for i, (part, user, posture, sec) in enumerate(placed)
    ]
    header = F.array(F.struct(F.lit("user-id").alias("key"), F.col("user_id").cast("string").alias("value")))
    return messages(spark, rows).withColumn("headers", header).drop("user_id", "chair_id")


def _run(spark, source, tables, **options):
    for query in V.run_alerts(spark, V.topic_replay(spark, source, max_files_per_trigger=1), tables, **options):
        query.awaitTermination()


def test_a_backlog_in_ten_triggers_raises_every_alert_once(spark, work_dir):
    # Users 1 to 3 sit badly at times; their readings come over all three partitions, each read at its own pace.
    placed = [((sec + user) % 3, user, (3, 4, 1)[(sec // 700 + user) % 3], sec) for user in (1, 2, 3) for sec in range(0, 6000, 45)]
    topic = _topic(spark, placed).persist()
    source = f"{work_dir}/source"
    for trigger in range(10):
        share = (min(0.3 * (trigger + 1), 1), (trigger + 1) / 10, max(0.0, trigger - 4) / 5)
        before = (min(0.3 * trigger, 1), trigger / 10, max(0.0, trigger - 5) / 5)
        sec = (F.unix_millis("kafka_ts") - BASE_MS) / 6_000_000
        part = F.lit(False)
        for p in range(3):
            part = part | ((F.col("kafka_partition") == p) & (sec >= before[p]) & (sec < share[p]))
        topic.where(part).coalesce(1).write.mode("append").parquet(source)
    assert spark.read.parquet(source).count() == len(placed)
    tables = V.live_tables(spark, f"{work_dir}/job")
    _run(spark, source, tables, cooldown_ms=1_800_000, partitions=3)
    V.end_input(topic.agg(F.max("kafka_ts").alias("kafka_ts")), tables)
    _run(spark, source, tables, cooldown_ms=1_800_000, partitions=3)
    expected = _expected(topic_messages(topic))
    log = V.notification_log(tables)
    assert bag(log.select(*expected.columns).collect()) == bag(expected.collect())
    written = spark.read.parquet(f"{work_dir}/job/notification_log/batch=*")
    assert written.count() == log.count() > 20  # each alert is written once
    messaged = A.cool_down(W.arrival_batch_summary(E.event_core(topic_messages(topic)))).select("user_id", "batch_start_ms")
    assert bag(log.where("sent").select("user_id", "batch_start_ms").collect()) == bag(messaged.collect())
    assert spark.read.parquet(f"{work_dir}/job/outbox/batch=*").count() == 2 * messaged.count()


def test_a_silent_partition_is_not_waited_for_and_what_it_brings_later_is_kept(spark, work_dir, monkeypatch):
    source = f"{work_dir}/source"
    tables = V.live_tables(spark, f"{work_dir}/job")
    logged = []
    # In the second step, long after the first, partition 1 brings nothing; in the third it goes on where it was.
    for minute, placed in [(0, [(0, 1, 3, 0), (1, 1, 3, 10)]), (20, [(0, 1, 3, 500)]), (21, [(1, 1, 3, 20), (1, 1, 3, 510)])]:
        monkeypatch.setattr(V.time, "time", lambda: 1e9 + 60 * minute)
        _topic(spark, placed).coalesce(1).write.mode("append").parquet(source)
        _run(spark, source, tables, partitions=2, idle_ms=600_000)
        logged.append([r.batch_start_ms - BASE_MS for r in V.notification_log(tables).collect()])
    assert logged == [[], [0], [0]]
    assert [(r.batch_start_ms - BASE_MS, r.events) for r in tables.late.read().collect()] == [(0, 1)]


def test_cool_down_follows_the_rule_alert_by_alert(spark, small_dir):
    summaries = W.arrival_batch_summary(E.event_core(jobs._messages(spark, small_dir)))
    by_user = defaultdict(list)
    for row in A.alert_filter(summaries).collect():
        by_user[row.user_id].append(row.batch_start_ms)
    for cooldown in (240_000, 1_800_000):
        expected = []
        for user, starts in by_user.items():
            last, held = None, 0
            for start in sorted(starts):
                if last is None or start - last >= cooldown:
                    expected.append((user, start, held))
                    last, held = start, 0
                else:
                    held += 1
        got = A.cool_down(summaries, cooldown).select("user_id", "batch_start_ms", "held_back")
        assert bag(got.collect()) == bag(expected)
