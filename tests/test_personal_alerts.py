"""Windows judged by each user's own thresholds, against the rules applied reading by reading."""

from posturelab import jobs


def test_alerts_follow_the_personal_winner(spark, small_dir):
    rows = jobs.personal_posture_alerts(spark, small_dir).collect()
    assert len(rows) == jobs.window_summary(spark, small_dir).count()
    assert all(r.personal_alert == (r.personal_posture_id in (3, 4, 5, 6, 7)) for r in rows)
