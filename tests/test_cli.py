"""The command line runs a query into a new Parquet folder and refuses to overwrite it."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args):
    return subprocess.run(
        [sys.executable, "-m", "reeltally", *args], cwd=ROOT, capture_output=True, text=True,
        timeout=600,
    )


def test_query_command_writes_once(spark, sf0001, scratch):
    out = os.path.join(scratch, "counts")
    first = run_cli("query", "snapshot_count", "--landing", sf0001, "--out", out)
    assert first.returncode == 0, first.stderr[-2000:]
    row = spark.read.parquet(out).first()
    expected = spark.read.parquet(os.path.join(sf0001, "daily_metrics.parquet")).count()
    assert row["total_rows"] == expected
    second = run_cli("query", "snapshot_count", "--landing", sf0001, "--out", out)
    assert second.returncode != 0
