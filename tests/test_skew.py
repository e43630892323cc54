"""Time-ordered jobs on a made-up skewed archive: one user holds a third of the rows at time 0,
a sitting session spans several hour chunks, and gaps sit exactly at the session limit."""

import datetime
import json

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import BASE_MS, TEMPLATES, bag, messages
from posturelab import jobs
from posturelab.sources.archive import MESSAGE_SCHEMA, message_value
from posturelab.statements import STATEMENTS

UTC = datetime.timezone.utc


def _rows():
    rows = []

    def add(user, pid, t, arrival=None):
        body = json.dumps({**TEMPLATES[pid], "time": t}, separators=(",", ":"))
        rows.append((user, body, t if arrival is None else arrival))

    # User 2: one session of readings every 4 minutes across five hour boundaries.
    for i in range(80):
        add(2, [1, 2, 4, 5][i % 4], BASE_MS + i * 240_000)
    # Gaps at exactly the limit (joins) and one millisecond over it (splits).
    t = BASE_MS + 100 * 3_600_000
    for gap in (0, 300_000, 300_001, 300_000, 0, 7_200_000):
        t += gap
        add(2, 3, t)
    # User 3: alternating bad and good windows, then a long bad streak across an hour boundary.
    for i in range(40):
        add(3, 5 if (i < 10 and i % 2 == 0) or i >= 20 else 1, BASE_MS + 3_540_000 + i * 120_000)
    n = len(rows)
    # User 1: a third of all rows read as empty bodies at time 0 (not sitting), plus a few sittings at 0.
    for i in range(n // 2):
        rows.append((1, "{}", BASE_MS))
    for pid in (1, 1, 4):
        add(1, pid, 0, arrival=BASE_MS)
    return rows


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    rows = _rows()
    cols = [c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]
    data = {
        "topic": ["seat-telemetry"] * len(rows),
        "kafka_partition": [i % 3 for i in range(len(rows))],
        "kafka_offset": list(range(len(rows))),
        "kafka_ts": [datetime.datetime.fromtimestamp(a / 1000, tz=UTC) for _, _, a in rows],
        "key": ["sc-000000000000" if u == 1 else f"sc-{u}" for u, _, _ in rows],
        "value": [b for _, b, _ in rows],
        "user_id": [u for u, _, _ in rows],
        "chair_id": [u for u, _, _ in rows],
    }
    schema = pa.schema([
        ("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
        ("kafka_ts", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string()),
        ("user_id", pa.int64()), ("chair_id", pa.int64()),
    ])
    pq.write_table(pa.table({c: data[c] for c in cols}, schema=schema), folder / "chair_messages.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name",
    ["sitting_sessions", "reading_durations", "time_in_posture", "posture_transitions", "bad_window_streaks",
     "window_summary", "alert_follow_up"],
)
def test_time_ordered_jobs_on_skewed_input(spark, skewed_dir, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW chair_messages AS SELECT * FROM '{skewed_dir}/chair_messages.parquet'")
    expected = bag(con.execute(STATEMENTS[name]).fetchall())
    assert bag(getattr(jobs, name)(spark, skewed_dir).collect()) == expected


def test_session_spans_hour_chunks(spark, skewed_dir):
    sessions = {r.session_start_ms: r for r in jobs.sitting_sessions(spark, skewed_dir).where("user_id = 2").collect()}
    first = sessions[BASE_MS]
    assert first.session_end_ms == BASE_MS + 79 * 240_000 and first.readings == 80


def test_tasks_do_not_gather_their_part_of_the_archive_to_find_copies(spark):
    records = messages(spark, [dict(value=f"body {i % 50}", offset=i % 50) for i in range(100)])
    bodies = message_value(records)
    plan = bodies._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle
    assert sorted(r.value for r in bodies.collect()) == sorted(f"body {i}" for i in range(50))
