"""Approximate reports, calibration and learned models, checked against exact values."""

import duckdb
import pytest
from pyspark.sql import functions as F

from posturelab import jobs
from posturelab.sources.archive import CALIBRATION_SCHEMA, read_calibration


def _events_sql(folder, select):
    from posturelab.statements import compose

    con = duckdb.connect()
    con.execute(f"CREATE VIEW chair_messages AS SELECT * FROM '{folder}/chair_messages.parquet'")
    return con.execute(compose(select)).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_active_users_estimate_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = dict(
        (h, (n, u))
        for h, n, u in _events_sql(
            tables,
            "SELECT time_ms - (((time_ms % 3600000) + 3600000) % 3600000) AS h, count(*), count(DISTINCT user_id) FROM events GROUP BY 1",
        )
    )
    rows = jobs.approx_active_users_hourly(spark, tables).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, users = exact[r.hour_start_ms]
        assert r.events == n
        assert abs(r.users_estimate - users) <= 0.05 * users


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lag_quantiles_within_rank_bounds(spark, data_root, folder):
    import math

    tables = f"{data_root}/{folder}"
    lags = {}
    for day, lag in _events_sql(
        tables,
        "SELECT CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS day, arrival_ms - time_ms FROM events",
    ):
        lags.setdefault(day, []).append(lag)
    rows = jobs.approx_lag_quantiles(spark, tables).collect()
    assert {r.day for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[r.day])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(max(lo, 1) <= k <= max(hi, 1) for k in ranks)


def test_classifier_apply_scores_every_reading(spark, data_root):
    tables = f"{data_root}/odd"
    applied = jobs.posture_classifier_apply(spark, tables)
    assert applied.count() == jobs.decode_readings(spark, tables).count()
    assert applied.where((F.col("predicted") < 1) | (F.col("predicted") > 8)).count() == 0


def _made_up_calibration(spark, n):
    """Made-up readings whose posture follows from pressure and distance, with some noise."""
    noise = [(i * 7919) % 1009 for i in range(n)]
    rows = [(i, 1, 1, 1, None, x, (x * 3) % 1400, i % 1300, 700 + x % 90, x % 61, i % 47, 80 + x % 50, 1 + (x // 200 + (i % 47) // 20) % 8)
            for i, x in enumerate(noise)]
    return spark.createDataFrame(rows, CALIBRATION_SCHEMA)


def test_threshold_fit_and_clusters_run_on_all_rows(spark, data_root):
    tables = f"{data_root}/odd"
    fit = jobs.user_threshold_calibration(spark, tables).collect()
    labelled = read_calibration(spark, f"{tables}/calibration_readings.parquet").where("instructed_posture IS NOT NULL").count()
    assert sum(r.train_rows + r.holdout_rows for r in fit) == labelled
    for r in fit:
        assert 0.7 <= r.pressure_scale <= 1.3 and 0.6 <= r.distance_scale <= 1.4 and -15 <= r.angle_offset <= 15
        assert r.thresholds["angle"] == [120 + r.angle_offset]
    clusters = jobs.reading_clusters(spark, tables).collect()
    readings = jobs.decode_readings(spark, tables).count()
    assert sum(r.size for r in clusters) == readings + labelled
    assert sum(r.calibration_readings for r in clusters) == labelled
    # Clusters agree with the instructed postures, and none is spent on the extreme values of broken sensors.
    assert sum(r.calibration_posture_share * r.calibration_readings for r in clusters if r.calibration_readings) >= 0.75 * labelled
    assert min(r.share for r in clusters) >= 0.01


def test_fitted_thresholds_beat_the_standard_ones_on_held_out_readings(spark, data_root):
    rows = jobs.body_threshold_calibration(spark, f"{data_root}/sf0.01").collect()
    held_out = sum(r.holdout_rows for r in rows)
    standard, fitted = (sum(r[c] * r.holdout_rows for r in rows) / held_out for c in ("rule_accuracy", "fitted_accuracy"))
    assert fitted >= standard + 0.05
