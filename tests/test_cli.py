"""The command line lists the jobs and writes one job's result."""

import subprocess
import sys
from pathlib import Path

from posturelab.__main__ import job_names

ROOT = Path(__file__).resolve().parents[1]


def test_lists_every_job():
    out = subprocess.run([sys.executable, "-m", "posturelab", "--list"], cwd=ROOT, capture_output=True, text=True, check=True)
    names = out.stdout.split()
    assert names == job_names()
    assert "window_summary" in names and "posture_alert_backfill" in names


def test_runs_a_job(spark, small_dir, work_dir):
    from posturelab.__main__ import main

    out = f"{work_dir}/summary"
    assert main(["window_summary", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
