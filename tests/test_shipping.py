"""Executor Python workers import the package even when the driver runs elsewhere."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from hearth.session import build_session
from hearth.plans import models
spark = build_session("local[2]")
rows = models.evaluate_model_on_window(spark, {folder!r}).collect()
print("ROWS", rows[0].rows)
"""


def test_udf_jobs_run_from_another_directory(tmp_path, sf001):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=ROOT, folder=sf001)],
                         cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "ROWS" in out.stdout, out.stderr[-2000:]
