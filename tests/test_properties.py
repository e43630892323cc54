"""Generated inputs: the decoder agrees with the plain-Python decoder, and summaries obey their laws."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as B
from helpers import BASE_MS, messages
from posturelab.operators import alerts as A
from posturelab.operators import events as E
from posturelab.operators import summary as W

# Generated, made-up message bodies: valid, corrupted and truncated variants.
NAMES = B.FIELDS + ["Angle", "x", "pressure_five", ""]
scalars = st.one_of(
    st.none(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.integers(min_value=-3000, max_value=3000),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["", "12", " 7 ", "1e2", "-0.5", "12a", "abc", "null", "+3", "9999999999"]),
    st.booleans(),
    st.lists(st.integers(), max_size=2),
)
objects = st.lists(st.tuples(st.sampled_from(NAMES), scalars), max_size=10)


def render(pairs, style):
    sep = (",", ":") if style == 0 else (", ", ": ")
    body = "{" + sep[0].join(json.dumps(k) + sep[1] + json.dumps(v) for k, v in pairs) + "}"
    return [body, body + " trailing", body[:-1], "  " + body, "[" + body + "]", body.replace('"', "'")][style % 6]


bodies = st.tuples(objects, st.integers(min_value=0, max_value=11)).map(lambda t: render(*t))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=1, max_size=150))
def test_decoder_agrees_with_plain_python(spark, generated):
    df = messages(spark, [dict(value=b, offset=i) for i, b in enumerate(generated)])
    rows = {r.kafka_offset: r for r in E.decode_messages(df).collect()}
    for i, body in enumerate(generated):
        reason, values, defaulted = B.decode(body)
        r = rows[i]
        assert r.reason == reason, body
        if reason is None:
            got = {f: r[f] for f in B.FIELDS[:-1]}
            got["time"] = r.time_ms
            assert got == values, body
            assert list(r.defaulted) == defaulted, body


readings = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, 4, 5, 7, 8]), st.integers(min_value=0, max_value=1500), st.integers(1, 3)),
    min_size=0,
    max_size=80,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(readings)
def test_summary_laws(spark, generated):
    from helpers import TEMPLATES, reading

    rows = [
        dict(value=reading(TEMPLATES[pid], BASE_MS + sec * 1000), user_id=user, offset=i, arrival_ms=BASE_MS + sec * 1000)
        for i, (pid, sec, user) in enumerate(generated)
    ]
    events = E.event_core(messages(spark, rows)) if rows else E.event_core(messages(spark, [dict(value="{}")])).limit(0)
    counts = W.posture_counts(events).collect()
    assert sum(r.n for r in counts) == len(generated)
    summaries = W.window_summary(events).collect()
    by_window = {}
    for r in counts:
        by_window.setdefault((r.user_id, r.window_start_ms), {})[r.posture_id] = r.n
    for s in summaries:
        c = by_window[(s.user_id, s.window_start_ms)]
        assert s.posture_id == min(p for p, n in c.items() if n == max(c.values()))
        assert s.start_time <= s.end_time and s.start_time >= s.window_start_ms
    history = {(r.user_id, r.start_time) for r in A.history_record(W.window_summary(events)).collect()}
    alerts = {(r.user_id, r.start_time) for r in A.notification_record(W.window_summary(events)).collect()}
    assert alerts <= history
    assert len(history) == len(summaries)
