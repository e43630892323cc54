"""Ready-to-run jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``chair_messages.parquet``, ``posture_history.parquet``,
``notification_log.parquet`` and ``calibration_readings.parquet``.  Jobs that write
tables or run streams use a fresh folder under the session's checkpoint folder and
return what they wrote, read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posturelab.config import DEFAULT_MQTT_TOPIC
from posturelab.functions.rules import grade_of, is_alert, recommendation_of
from posturelab.operators import alerts as A
from posturelab.operators import calibration as C
from posturelab.operators import events as E
from posturelab.operators import habits as HB
from posturelab.operators import history as H
from posturelab.operators import learning as L
from posturelab.operators import quality as Q
from posturelab.operators import recovery as R
from posturelab.operators import sequences as S
from posturelab.operators import summary as W
from posturelab.plans import backfill as B
from posturelab.plans import ingest as I
from posturelab.plans import repair as P
from posturelab.sources import archive as src
from posturelab.streaming import alerts as T
from posturelab.streaming import live as V
from posturelab.workspace import new_run_dir, stage


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_messages(spark, src.table_path(tables_dir, "chair_messages"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.event_core(_messages(spark, tables_dir))


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_summary(_events(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_history(spark, src.table_path(tables_dir, "posture_history"))


def _notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_notifications(spark, src.table_path(tables_dir, "notification_log"))


def _calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_calibration(spark, src.table_path(tables_dir, "calibration_readings"))


# ------------------------------------------------------------ messages and events


def message_value(spark, tables_dir):
    return src.message_value(_messages(spark, tables_dir))


def decode_readings(spark, tables_dir):
    return E.decode_readings(_messages(spark, tables_dir))


def default_missing_fields(spark, tables_dir):
    return E.default_missing_fields(_messages(spark, tables_dir))


def reject_invalid_readings(spark, tables_dir):
    return E.reject_invalid_readings(_messages(spark, tables_dir))


def name_channels(spark, tables_dir):
    return E.name_channels(_messages(spark, tables_dir))


def classify_posture(spark, tables_dir):
    return E.classify_posture(_messages(spark, tables_dir))


def label_posture(spark, tables_dir):
    return E.label_posture(_messages(spark, tables_dir))


def posture_events(spark, tables_dir):
    return E.posture_events(_messages(spark, tables_dir))


def posture_event_ingest(spark, tables_dir):
    result = I.posture_event_ingest(spark, _messages(spark, tables_dir), new_run_dir(spark, "ingest"))
    return src.read_events(spark, result.events_path).select(*I.EVENT_COLUMNS)


# ------------------------------------------------------------ window summaries


def posture_counts(spark, tables_dir):
    return W.posture_counts(_events(spark, tables_dir))


def earliest_reading(spark, tables_dir):
    return W.earliest_reading(_events(spark, tables_dir))


def latest_reading(spark, tables_dir):
    return W.latest_reading(_events(spark, tables_dir))


def dominant_posture(spark, tables_dir):
    return W.dominant_posture(_events(spark, tables_dir))


def window_summary(spark, tables_dir):
    return _summaries(spark, tables_dir)


def alert_filter(spark, tables_dir):
    return W.alert_filter(_summaries(spark, tables_dir))


def counts_preview(spark, tables_dir, k: int = 10):
    return W.counts_preview(_events(spark, tables_dir), k)


def hourly_posture_summary(spark, tables_dir):
    return W.hourly_posture_summary(_events(spark, tables_dir))


def history_record(spark, tables_dir):
    return A.history_record(_summaries(spark, tables_dir))


def notification_record(spark, tables_dir):
    return A.notification_record(_summaries(spark, tables_dir))


def push_payload(spark, tables_dir):
    return A.push_messages(A.notification_record(_summaries(spark, tables_dir)))


def mqtt_payload(spark, tables_dir):
    return A.mqtt_messages(A.notification_record(_summaries(spark, tables_dir)))


# ------------------------------------------------------------ sinks


def sink_push_outbox(spark, tables_dir):
    tables = B.backfill_tables(spark, new_run_dir(spark, "push-outbox"))
    tables.outbox.append(A.push_outbox_rows(A.notification_record(_summaries(spark, tables_dir))), 0)
    return tables.outbox.read()


def sink_mqtt_outbox(spark, tables_dir, mqtt_topic: str = DEFAULT_MQTT_TOPIC):
    tables = B.backfill_tables(spark, new_run_dir(spark, "mqtt-outbox"))
    tables.outbox.append(A.mqtt_outbox_rows(A.notification_record(_summaries(spark, tables_dir)), mqtt_topic), 0)
    return tables.outbox.read()


def sink_notification_log(spark, tables_dir):
    tables = B.backfill_tables(spark, new_run_dir(spark, "notification-log"))
    tables.notifications.seed(_notifications(spark, tables_dir))
    tables.notifications.append(A.notification_record(_summaries(spark, tables_dir)), 0)
    return tables.notifications.read()


def posture_alert_backfill(spark, tables_dir):
    tables = B.backfill_tables(spark, new_run_dir(spark, "backfill"))
    B.seed_tables(tables, _history(spark, tables_dir), _notifications(spark, tables_dir))
    return B.posture_alert_backfill(spark, _messages(spark, tables_dir), tables, run_id=0)


# ------------------------------------------------------------ streaming


def _archive_stream(spark, tables_dir):
    return T.message_stream(spark, src.table_glob(tables_dir, "chair_messages"))


def _run_alert_stream(spark, tables_dir, **kwargs) -> T.AlertStreamTables:
    tables = T.alert_stream_tables(spark, new_run_dir(spark, "alert-stream"))
    T.run_alert_stream(spark, _archive_stream(spark, tables_dir), tables, **kwargs)
    return tables


def source_message_stream(spark, tables_dir):
    """The archive replayed as a stream into a Parquet table, each record once."""
    out = new_run_dir(spark, "message-stream")
    rows = _archive_stream(spark, tables_dir).dropDuplicates(list(src.RECORD_KEY))
    q = (rows.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start(f"{out}/records"))
    q.awaitTermination()
    return spark.read.schema(src.MESSAGE_SCHEMA).parquet(f"{out}/records")


def posture_alert_stream(spark, tables_dir):
    return T.batch_summaries(_run_alert_stream(spark, tables_dir))


def stream_batch_summary(spark, tables_dir):
    return T.batch_summaries(_run_alert_stream(spark, tables_dir, quarantine=False, keep_history=False))


def stream_posture_counts(spark, tables_dir):
    return T.batch_posture_counts(_run_alert_stream(spark, tables_dir, quarantine=False, keep_history=False))


def stream_fan_out(spark, tables_dir, mqtt_topic: str = DEFAULT_MQTT_TOPIC):
    return T.outbox(_run_alert_stream(spark, tables_dir, quarantine=False, mqtt_topic=mqtt_topic))


def stream_current_posture(spark, tables_dir):
    return T.current_posture(_run_alert_stream(spark, tables_dir, quarantine=False, keep_history=False))


def stream_alert_counts_daily(spark, tables_dir):
    return T.alert_counts_daily(_run_alert_stream(spark, tables_dir, quarantine=False, keep_history=False))


def sink_history_upsert(spark, tables_dir):
    """The stored posture history, kept current by the stream."""
    tables = T.alert_stream_tables(spark, new_run_dir(spark, "posture-history"))
    tables.history.seed(_history(spark, tables_dir).withColumn("removed", F.lit(False)))
    T.run_alert_stream(spark, _archive_stream(spark, tables_dir), tables, quarantine=False)
    return T.history(tables)


def stream_rejections(spark, tables_dir):
    out = new_run_dir(spark, "rejections")
    T.run_rejection_stream(_archive_stream(spark, tables_dir), f"{out}/quarantine", f"{out}/_checkpoint").awaitTermination()
    return spark.read.schema(T.REJECTION_SCHEMA).parquet(f"{out}/quarantine")


def stream_late_readings(spark, tables_dir):
    out = new_run_dir(spark, "late-readings")
    T.run_late_reading_stream(_archive_stream(spark, tables_dir), f"{out}/late", f"{out}/_checkpoint").awaitTermination()
    return spark.read.schema(T.LATE_SCHEMA).parquet(f"{out}/late")


def stream_window_summary(spark, tables_dir):
    """Reading-time windows of the archive stream, those still open at its end included."""
    tables = T.window_tables(spark, new_run_dir(spark, "window-stream"))
    T.run_window_summary_stream(_archive_stream(spark, tables_dir), tables).awaitTermination()
    return T.window_summaries(tables, with_open=True)


def stream_sitting_sessions(spark, tables_dir):
    out = new_run_dir(spark, "session-stream")
    T.run_set_aside_stream(_archive_stream(spark, tables_dir), f"{out}/set_aside", f"{out}/_set_aside").awaitTermination()
    T.run_sitting_session_stream(_archive_stream(spark, tables_dir), f"{out}/sessions", f"{out}/_checkpoint").awaitTermination()
    return spark.read.schema(T.SESSION_SCHEMA).parquet(f"{out}/sessions")


def alert_cooldown_stream(spark, tables_dir, cooldown_ms: int = 1_800_000):
    """Alerts of the stream, at most one per user and half hour."""
    tables = _run_alert_stream(spark, tables_dir, quarantine=False, keep_history=False)
    return A.cool_down(T.batch_summaries(tables), cooldown_ms)


def live_topic_archive(spark, tables_dir):
    """Every record of the broker topic, landed in the layout of the message archive."""
    tables = V.live_tables(spark, new_run_dir(spark, "topic-archive"))
    records = V.topic_replay(spark, src.table_glob(tables_dir, "broker_records"))
    V.run_archive(records, tables.archive_path, tables.checkpoint("archive")).awaitTermination()
    return spark.read.schema(src.MESSAGE_SCHEMA).parquet(tables.archive_path)


def live_topic_alerts(spark, tables_dir):
    """The live job over a stored day of the broker topic, up to its end: the written notification log."""
    tables = V.live_tables(spark, new_run_dir(spark, "live-alerts"))
    records = V.topic_replay(spark, src.table_glob(tables_dir, "broker_records"))
    for query in V.run_alerts(spark, records, tables):
        query.awaitTermination()
    stored = spark.read.schema(src.TOPIC_SCHEMA).parquet(src.table_path(tables_dir, "broker_records"))
    V.end_input(stored.agg(F.max("kafka_ts").alias("kafka_ts")), tables)
    for query in V.run_alerts(spark, records, tables):
        query.awaitTermination()
    return V.notification_log(tables).drop("sent")


# ------------------------------------------------------------ reports


def recover_missing_users(spark, tables_dir):
    """Readings without a user, given to whoever used the same chair within five minutes."""
    return R.recover_missing_users(_messages(spark, tables_dir))


def quarantine_replay(spark, tables_dir):
    """Messages quarantined for new or respelled fields, brought back into the written events and history."""
    tables = P.archive_tables(spark, new_run_dir(spark, "quarantine-replay"))
    P.fill_archive(_messages(spark, tables_dir), tables)
    return P.replay_quarantine(tables, run_id=1)


def repaired_posture_history(spark, tables_dir):
    """The history rebuilt from the archive: resent messages dropped, clocks set right, missing users filled in."""
    tables = B.backfill_tables(spark, new_run_dir(spark, "repaired-history"))
    return P.repaired_posture_history(_messages(spark, tables_dir), tables.history, tables.quarantine_path)


def rule_order_impact(spark, tables_dir):
    """Windows whose posture would change if the mid-seat rule came before the on-edge rule."""
    return W.rule_order_impact(_messages(spark, tables_dir))


def rejection_report(spark, tables_dir):
    return Q.rejection_report(_messages(spark, tables_dir))


def late_arrival_report(spark, tables_dir):
    return Q.late_arrival_report(_events(spark, tables_dir))


def clock_fault_report(spark, tables_dir):
    return Q.clock_fault_report(_events(spark, tables_dir))


def repeated_records(spark, tables_dir):
    return Q.repeated_records(_messages(spark, tables_dir))


def repeated_readings(spark, tables_dir):
    return Q.repeated_readings(_messages(spark, tables_dir))


def device_identity_conflicts(spark, tables_dir):
    return Q.device_identity_conflicts(_messages(spark, tables_dir))


def chair_sharing_report(spark, tables_dir):
    return Q.chair_sharing_report(_messages(spark, tables_dir))


def channel_daily_profile(spark, tables_dir):
    return Q.channel_daily_profile(_messages(spark, tables_dir))


def approx_active_users_hourly(spark, tables_dir):
    return Q.approx_active_users_hourly(_events(spark, tables_dir))


def approx_lag_quantiles(spark, tables_dir):
    return Q.approx_lag_quantiles(_events(spark, tables_dir))


def daily_posture_mix(spark, tables_dir):
    return Q.daily_posture_mix(_events(spark, tables_dir))


def daily_window_outcomes(spark, tables_dir):
    return HB.daily_window_outcomes(_summaries(spark, tables_dir))


def alert_rate_by_hour(spark, tables_dir):
    return HB.alert_rate_by_hour(_summaries(spark, tables_dir))


def bad_window_streaks(spark, tables_dir):
    return S.bad_window_streaks(_summaries(spark, tables_dir))


def posture_transitions(spark, tables_dir):
    return S.posture_transitions(_summaries(spark, tables_dir))


def sitting_sessions(spark, tables_dir, gap_ms: int = 300_000):
    return S.sitting_sessions(_events(spark, tables_dir), gap_ms)


def reading_durations(spark, tables_dir):
    return S.reading_durations(_events(spark, tables_dir))


def time_in_posture(spark, tables_dir, gap_ms: int = 300_000):
    return S.time_in_posture(_events(spark, tables_dir), gap_ms)


def user_weekly_scorecard(spark, tables_dir):
    return HB.user_weekly_scorecard(_events(spark, tables_dir))


def alert_follow_up(spark, tables_dir):
    return HB.alert_follow_up(_summaries(spark, tables_dir))


# ------------------------------------------------------------ stored tables


def latest_user_posture(spark, tables_dir):
    return H.latest_user_posture(_history(spark, tables_dir))


def history_alert_consistency(spark, tables_dir):
    return H.history_alert_consistency(_history(spark, tables_dir), _notifications(spark, tables_dir))


def notification_dedup(spark, tables_dir):
    return H.notification_dedup(_notifications(spark, tables_dir))


# ------------------------------------------------------------ calibration and models


def calibration_rule_confusion(spark, tables_dir):
    return C.calibration_rule_confusion(_calibration(spark, tables_dir))


def calibration_rule_accuracy(spark, tables_dir):
    return C.calibration_rule_accuracy(_calibration(spark, tables_dir))


def user_threshold_calibration(spark, tables_dir):
    return C.user_threshold_calibration(_calibration(spark, tables_dir))


def body_threshold_calibration(spark, tables_dir):
    """The threshold fit on the repeated guided sessions of all regular users, whose bodies and chairs differ."""
    return C.user_threshold_calibration(src.read_calibration(spark, src.table_path(tables_dir, "body_calibration")))


def personal_posture_alerts(spark, tables_dir):
    """Windows judged by each user's own thresholds beside the standard ones; alerts by the former are written to a log."""
    thresholds = C.user_threshold_calibration(_calibration(spark, tables_dir))
    found = stage(C.personal_summaries(E.decode_readings(_messages(spark, tables_dir)), thresholds), "personal-summaries")
    personal = F.col("personal_posture_id")
    found = found.withColumns({"grade": grade_of(personal), "recommendation": recommendation_of(personal)})
    log = B.backfill_tables(spark, new_run_dir(spark, "personal-alerts")).notifications
    log.append(A.notification_record(found.withColumn("posture_id", personal)), 0)
    return found.select(
        "user_id", "window_start_ms", "posture_id", "personal_posture_id", is_alert(F.col("grade")).alias("personal_alert"), "recommendation"
    )


def _model_path(spark) -> str:
    return f"{new_run_dir(spark, 'posture-model')}/model"


def posture_classifier_fit(spark, tables_dir):
    _, report = L.posture_classifier_fit(_calibration(spark, tables_dir), _model_path(spark))
    return report


def posture_classifier_apply(spark, tables_dir):
    path = _model_path(spark)
    L.posture_classifier_fit(_calibration(spark, tables_dir), path)
    return L.posture_classifier_apply(L.load_classifier(path), E.decode_readings(_messages(spark, tables_dir)))


def reading_clusters(spark, tables_dir):
    return L.reading_clusters(E.decode_readings(_messages(spark, tables_dir)), _calibration(spark, tables_dir))
