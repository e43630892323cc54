"""Quarantined messages brought back, and the history rebuilt without known faults."""

from helpers import BASE_MS, TEMPLATES, bag, messages, reading
from posturelab.plans import repair
from posturelab.plans.backfill import backfill_tables
from posturelab.sources.archive import read_messages


def respelled(posture_id, time_ms):
    """A made-up body of a newer device: other spelling, one more field."""
    return reading(TEMPLATES[posture_id], time_ms).replace("pressure_one", "Pressure_One").replace("{", '{"firmware":[1,2],', 1)


def table_rows(tables):
    held = tables.quarantine.latest()
    return [bag(t.collect()) for t in (tables.events(), held, tables.stored_history())]


def test_replay_moves_a_window_to_its_new_start(spark, work_dir):
    rows = [
        dict(value=reading(TEMPLATES[2], BASE_MS + 30_000)),
        dict(value=respelled(5, BASE_MS + 10_000)),
        dict(value=respelled(5, BASE_MS + 20_000)),
        dict(value=respelled(4, BASE_MS + 200_000), user_id=None),
        dict(value='{"TIME":"noon","time2":1}'),
        dict(value='{"TIME":5,"time":true,"x":1}'),
        dict(value="not json"),
    ]
    tables = repair.archive_tables(spark, work_dir)
    repair.fill_archive(messages(spark, rows), tables)
    assert [r["start_time"] for r in tables.stored_history().collect()] == [BASE_MS + 30_000]

    windows = repair.replay_quarantine(tables, run_id=1).orderBy("window_start_ms").collect()
    assert [(w["rescued"], w["old_posture_id"], w["start_time"], w["posture_id"]) for w in windows] == [
        (2, 2, BASE_MS + 10_000, 5), (1, None, BASE_MS + 200_000, 4),
    ]
    assert sorted(r["start_time"] for r in tables.stored_history().collect()) == [BASE_MS + 10_000, BASE_MS + 200_000]
    held = {r["kafka_offset"]: r["reason"] for r in tables.quarantine.latest().collect()}
    assert held == {4: "bad_value", 5: "bad_value", 6: "malformed"}


def test_replay_loses_nothing_and_a_second_one_changes_nothing(spark, odd_dir, work_dir):
    tables = repair.archive_tables(spark, work_dir)
    repair.fill_archive(read_messages(spark, f"{odd_dir}/chair_messages.parquet"), tables)
    records = tables.events().count() + tables.quarantine.latest().count()
    repair.replay_quarantine(tables, run_id=1)
    after = table_rows(tables)
    assert sum(after[0].values()) + sum(after[1].values()) == records
    repair.replay_quarantine(tables, run_id=1)  # as after a lost connection
    assert table_rows(tables) == after
    assert repair.replay_quarantine(tables, run_id=2).count() == 0
    assert table_rows(tables) == after


def history_of(spark, work_dir, rows):
    tables = backfill_tables(spark, work_dir)
    found = repair.repaired_posture_history(messages(spark, rows), tables.history, tables.quarantine_path)
    assert tables.history.read().count() == found.count()
    return {(r["user_id"], r["start_time"], r["end_time"]): r["readings"] for r in found.collect()}


def test_resent_messages_count_once_along_a_chain(spark, work_dir):
    body = reading(TEMPLATES[2], BASE_MS)
    # Each copy within a minute of the one before goes, even far from the first; after a longer pause one stays.
    arrivals = [0, 45_000, 105_000, 165_000, 225_001]
    rows = [dict(value=body, arrival_ms=BASE_MS + a) for a in arrivals]
    rows += [dict(value=body, arrival_ms=BASE_MS, key=None, offset=9), dict(value=body + " ", arrival_ms=BASE_MS, offset=10)]
    rows += [rows[0] | dict(offset=0)]
    assert history_of(spark, work_dir, rows) == {(1, BASE_MS, BASE_MS): 4}


def test_wrong_clocks_and_missing_users(spark, work_dir):
    rows = [
        dict(value=reading(TEMPLATES[2], BASE_MS // 1000), arrival_ms=BASE_MS + 500, user_id=7),
        dict(value=reading(TEMPLATES[2], 2**63 - 1), arrival_ms=BASE_MS + 1000, user_id=7),
        dict(value=reading(TEMPLATES[2], -(2**63)), arrival_ms=BASE_MS + 2000, user_id=None),
        dict(value=reading(TEMPLATES[2], BASE_MS + 3000), arrival_ms=BASE_MS + 3000, user_id=None, chair_id=None),
    ]
    assert history_of(spark, work_dir, rows) == {(7, BASE_MS, BASE_MS + 2000): 3, (1, BASE_MS + 3000, BASE_MS + 3000): 1}


def test_no_messages(spark, work_dir):
    assert history_of(spark, f"{work_dir}/history", []) == {}
    tables = repair.archive_tables(spark, f"{work_dir}/archive")
    repair.fill_archive(messages(spark, []), tables)
    assert repair.replay_quarantine(tables, run_id=1).count() == 0
