"""Message decoding: single cases, strict mode, defaults and the whole odd table."""

import pyarrow.parquet as pq
import pytest

import brute_force as B
from helpers import messages
from posturelab.operators import events as E
from posturelab.sources.archive import read_messages

# Made-up message bodies for the test, many deliberately corrupted, with the expected angle
# (an int) or rejection reason (a str).
CASES = [
    ('{"angle":1,"time":5}', 1),
    ("{}", 0),
    ('{"angle":null}', 0),
    ('{"angle":"121"}', 121),
    ('{"angle":120.9}', 120),
    ('{"angle":-0.5}', 0),
    ('{"angle":1,"angle":2}', 2),
    ('{"angle":"","angle":5}', 5),
    ('{"angle":5,"angle":""}', 0),
    ('{"angle":1} x', 1),
    ('{"angle":1}\n{}', 1),
    ('  {"angle":7}  ', 7),
    ('{"angle":""}', 0),
    ('{"angle":1e2}', 100),
    ('{"angle":"1e2"}', 100),
    ('{"angle":1,"x":2}', "unknown_field"),
    ('{"Angle":1}', "unknown_field"),
    ('{"angle":1,"note":"caf\\u00e9"}', "unknown_field"),
    ('{"angle":"abc"}', "bad_value"),
    ('{"angle":"12a"}', "bad_value"),
    ('{"angle":true}', "bad_value"),
    ('{"angle":3000000000}', "bad_value"),
    ('{"time":3000000000}', 0),
    ('{"time":99999999999999999999}', "bad_value"),
    ('{"angle":[1]}', "bad_value"),
    ('{"angle":{"a":1}}', "bad_value"),
    ('{"angle":"null"}', "bad_value"),
    ('{"angle":1', "malformed"),
    ("{'angle':1}", "malformed"),
    ('[{"angle":1}]', "malformed"),
    ("null", "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ('{"angle":NaN}', "malformed"),
    ('{"angle":1,}', "malformed"),
    ('{"angle":01}', "malformed"),
    ("pressure_one=1029;angle=98", "malformed"),
    ('{"x":1,"angle":"abc"', "malformed"),
    ('{"x":"abc"}', "unknown_field"),
]


def test_single_cases(spark):
    df = messages(spark, [dict(value=v, offset=i) for i, (v, _) in enumerate(CASES)])
    got = {r.kafka_offset: r for r in E.decode_messages(df).collect()}
    for i, (body, expected) in enumerate(CASES):
        row = got[i]
        if isinstance(expected, str):
            assert row.reason == expected, body
        else:
            assert row.reason is None, body
            assert row.angle == expected, body
        assert B.decode(body)[0] == (expected if isinstance(expected, str) else None), body


def test_empty_body_defaults_every_field(spark):
    df = messages(spark, [dict(value="{}", user_id=None, chair_id=None)])
    row = E.default_missing_fields(df).collect()[0]
    assert list(row.defaulted) == ["pressure_one", "pressure_two", "pressure_three", "pressure_four",
                                   "distance_one", "distance_two", "angle", "time"]
    assert row.time_ms == 0
    event = E.posture_events(df).collect()[0]
    assert (event.user_id, event.chair_id, event.posture_id, event.grade) == (1, 1, 8, "Not Sitting")


def test_complete_bodies_are_not_listed_as_defaulted(spark):
    body = '{"pressure_one":1,"pressure_two":2,"pressure_three":3,"pressure_four":4,"distance_one":5,"distance_two":6,"angle":7,"time":8}'
    assert E.default_missing_fields(messages(spark, [dict(value=body)])).count() == 0


def test_repeated_rows_count_once(spark):
    row = dict(value='{"angle":1,"time":5}', offset=7)
    df = messages(spark, [row, row, dict(row, offset=8)])
    assert E.decode_readings(df).count() == 2
    assert E.reject_invalid_readings(messages(spark, [dict(value="x", offset=1)] * 3)).count() == 1


def test_strict_mode_fails_on_first_rejection(spark):
    good = messages(spark, [dict(value='{"angle":1}')])
    assert E.decode_readings(good, strict=True).count() == 1
    bad = messages(spark, [dict(value='{"angle":1}', offset=0), dict(value="{", offset=1)])
    with pytest.raises(Exception, match="rejected message"):
        E.decode_readings(bad, strict=True).collect()


def test_parse_happens_once_per_row(spark, small_dir):
    plan = E.event_core(read_messages(spark, f"{small_dir}/chair_messages.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_table_matches_plain_python_decoder(spark, data_root, folder):
    path = f"{data_root}/{folder}/chair_messages.parquet"
    expected = {}
    for r in pq.read_table(path, columns=["topic", "kafka_partition", "kafka_offset", "value"]).to_pylist():
        expected[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = B.decode(r["value"])
    decoded = E.decode_messages(read_messages(spark, path)).select(
        "topic", "kafka_partition", "kafka_offset", "reason", "defaulted", *B.FIELDS[:-1], "time_ms"
    )
    rows = decoded.collect()
    assert len(rows) > 0
    for r in rows:
        reason, values, defaulted = expected[(r.topic, r.kafka_partition, r.kafka_offset)]
        assert r.reason == reason
        if reason is None:
            got = {f: r[f] for f in B.FIELDS[:-1]}
            got["time"] = r.time_ms
            assert got == values
            assert list(r.defaulted) == defaulted


def test_accepted_plus_rejected_equal_distinct_records(spark, odd_dir):
    m = read_messages(spark, f"{odd_dir}/chair_messages.parquet")
    distinct = m.select("topic", "kafka_partition", "kafka_offset").distinct().count()
    accepted = E.decode_readings(m).count()
    rejected = E.reject_invalid_readings(m)
    assert accepted + rejected.count() == distinct
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"malformed", "unknown_field", "bad_value"}
    both = E.decode_readings(m).join(rejected, ["topic", "kafka_partition", "kafka_offset"])
    assert both.count() == 0


def test_message_value_keeps_body_bytes(spark):
    body = '  {"angle": 1}\té '
    from posturelab.sources.archive import message_value

    df = messages(spark, [dict(value=body, key="k"), dict(value=None, offset=1)])
    got = {r.kafka_offset: r.value for r in message_value(df).collect()}
    assert got == {0: body, 1: None}
    assert "key" not in message_value(df).columns
