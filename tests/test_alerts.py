"""Alert records and message payloads."""

import hashlib
import json

from pyspark.sql import functions as F

from helpers import BASE_MS, posture_messages
from posturelab.functions.records import mqtt_payload, push_payload
from posturelab.operators import alerts as A
from posturelab.operators import events as E
from posturelab.operators import summary as W


def test_single_reading_alert(spark):
    summaries = W.window_summary(E.event_core(posture_messages(spark, [(5, 7)])))
    note = A.notification_record(summaries).collect()[0]
    t = BASE_MS + 7000
    assert note.notification_id == hashlib.sha256(f"1:{t}:{t}:5".encode()).hexdigest()
    assert (note.grade, note.posture_id, note.recommendation) == ("Very Poor", "5", "Sit Upright")
    notes = A.notification_record(summaries)
    assert A.push_messages(notes).collect()[0].payload == (
        '{"message":{"topic":"news","notification":{"body":"Sit Upright","title":"Correct your Posture"}}}'
    )
    assert A.mqtt_messages(notes).collect()[0].payload == '{"body":"Sit Upright","title":"Correct your Posture"}'
    outbox = {r.channel: r for r in A.outbox_rows(notes, "alerts/test").collect()}
    assert outbox["push"].topic == "news" and outbox["mqtt"].topic == "alerts/test"


def test_history_record_stores_id_as_text(spark):
    summaries = W.window_summary(E.event_core(posture_messages(spark, [(2, 0), (8, 200)])))
    rows = A.history_record(summaries).orderBy("start_time").collect()
    assert [(r.posture_id, r.grade) for r in rows] == [("2", "Very Good"), ("8", "Not Sitting")]
    assert A.notification_record(summaries).count() == 0


def test_payload_escaping(spark):
    # Made-up advice texts with characters that need JSON escaping.
    texts = ["You're doing good", 'say "hi"\\now', "café ☕", "tab\tnew\nline"]
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    rows = df.select("r", push_payload(F.col("r")).alias("p"), mqtt_payload(F.col("r")).alias("m")).collect()
    for row in rows:
        assert json.loads(row.p) == {"message": {"topic": "news", "notification": {"body": row.r, "title": "Correct your Posture"}}}
        assert json.loads(row.m) == {"body": row.r, "title": "Correct your Posture"}
        assert ": " not in row.m.replace(row.r, "")
    assert rows[0].m == '{"body":"You\'re doing good","title":"Correct your Posture"}'
