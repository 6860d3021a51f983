"""The command line writes a named job's result."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_job_command_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "status")
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "tierwise", "job", "subject_status", f"{data_root}/sf0.001", out],
        env=env, cwd=scratch, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    rows = spark.read.parquet(out).collect()
    assert sorted(r["classification"] for r in rows) == [1, 2, 3, 4]
