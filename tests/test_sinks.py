"""Table sinks, ingest and backfill: keyed replacement, insert-once logs and idempotent reruns."""

from helpers import bag
from posturelab.plans import backfill as B
from posturelab.plans import ingest as I
from posturelab.sinks.tables import InsertOnceTable, KeyedTable
from posturelab.sources.archive import read_history, read_messages, read_notifications

SCHEMA = "k BIGINT, v STRING, o BIGINT"


def test_keyed_table_replaces_by_key_and_batch(spark, work_dir):
    t = KeyedTable(spark, f"{work_dir}/keyed", SCHEMA, ["k"], order=["o"])
    t.seed(spark.createDataFrame([(1, "stored", None), (2, "stored", None)], SCHEMA))
    t.write(spark.createDataFrame([(1, "a", 5), (3, "a", 5)], SCHEMA), 0)
    t.write(spark.createDataFrame([(1, "older", 4), (3, "b", 5)], SCHEMA), 1)
    expected = {(1, "a", 5), (2, "stored", None), (3, "b", 5)}
    assert {tuple(r) for r in t.read().collect()} == expected
    t.write(spark.createDataFrame([(1, "older", 4), (3, "b", 5)], SCHEMA), 1)  # a retried batch
    assert {tuple(r) for r in t.read().collect()} == expected


def test_insert_once_table_adds_each_key_once(spark, work_dir):
    t = InsertOnceTable(spark, f"{work_dir}/log", SCHEMA, ["k"])
    t.seed(spark.createDataFrame([(1, "stored", 0), (2, "stored", 0)], SCHEMA))
    new = spark.createDataFrame([(2, "new", 1), (3, "new", 1)], SCHEMA)
    t.append(new, 0)
    t.append(new, 1)
    t.append(new, 0)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "stored", 0), (2, "stored", 0), (3, "new", 1)]


def test_ingest_is_complete_and_idempotent(spark, odd_dir, work_dir):
    m = read_messages(spark, f"{odd_dir}/chair_messages.parquet")
    first = I.posture_event_ingest(spark, m, work_dir)
    assert first.events + first.rejected == first.distinct_input
    events = bag(spark.read.parquet(first.events_path).collect())
    second = I.posture_event_ingest(spark, m, work_dir)
    assert (second.events, second.rejected) == (first.events, first.rejected)
    assert bag(spark.read.parquet(second.events_path).collect()) == events


def test_backfill_twice_changes_nothing(spark, odd_dir, work_dir):
    m = read_messages(spark, f"{odd_dir}/chair_messages.parquet")
    tables = B.backfill_tables(spark, work_dir)
    B.seed_tables(tables, read_history(spark, f"{odd_dir}/posture_history.parquet"),
                  read_notifications(spark, f"{odd_dir}/notification_log.parquet"))
    history = bag(B.posture_alert_backfill(spark, m, tables, run_id=0).collect())
    log, outbox = bag(tables.notifications.read().collect()), bag(tables.outbox.read().collect())
    assert bag(B.posture_alert_backfill(spark, m, tables, run_id=1).collect()) == history
    assert bag(tables.notifications.read().collect()) == log
    assert bag(tables.outbox.read().collect()) == outbox
    assert len(outbox) == 2 * (len(log) - read_notifications(spark, f"{odd_dir}/notification_log.parquet").count())


def test_landed_events_feed_the_reports(spark, odd_dir, work_dir):
    from posturelab.operators import events as E
    from posturelab.operators import sequences as S
    from posturelab.operators import summary as W
    from posturelab.operators.quality import late_arrival_report
    from posturelab.sources.archive import read_events

    m = read_messages(spark, f"{odd_dir}/chair_messages.parquet")
    landed = read_events(spark, I.posture_event_ingest(spark, m, work_dir).events_path)
    raw = E.event_core(m)
    assert bag(W.window_summary(landed).collect()) == bag(W.window_summary(raw).collect())
    assert bag(S.sitting_sessions(landed).collect()) == bag(S.sitting_sessions(raw).collect())
    assert bag(late_arrival_report(landed).collect()) == bag(late_arrival_report(raw).collect())
    plan = W.window_summary(landed)._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan


def test_keyed_table_compaction_keeps_the_result(spark, work_dir):
    t = KeyedTable(spark, f"{work_dir}/keyed", SCHEMA, ["k"], order=["o"])
    t.write(spark.createDataFrame([(1, "a", 5), (2, "a", 1)], SCHEMA), 0)
    t.write(spark.createDataFrame([(1, "b", 6)], SCHEMA), 1)
    before = {tuple(r) for r in t.read().collect()}
    assert t.compact() == 1
    assert {tuple(r) for r in t.read().collect()} == before
    t.write(spark.createDataFrame([(2, "c", 0), (3, "c", 1)], SCHEMA), 2)
    # A lower order value does not replace a row, even after compaction.
    assert {tuple(r) for r in t.read().collect()} == {(1, "b", 6), (2, "a", 1), (3, "c", 1)}
    assert t.compact() == 2
    assert {tuple(r) for r in t.read().collect()} == {(1, "b", 6), (2, "a", 1), (3, "c", 1)}
    plan = t.all_versions()._jdf.queryExecution().executedPlan().toString()
    assert "snapshot=2" in plan
    assert t.compact() == 2  # nothing new: the snapshot stays
