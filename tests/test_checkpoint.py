"""Steps that are stored leave no shuffle files behind."""

from __future__ import annotations

import subprocess
import sys

STEPS = """
import pathlib, sys, time
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from ordertide.checkpoint import SHUFFLE_CLEANUP, reliable_checkpoint
from ordertide.llm.common import stored

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.local.dir", sys.argv[1] + "/local").config("spark.checkpoint.dir", sys.argv[1] + "/shared").getOrCreate())
before = spark.conf.get(SHUFFLE_CLEANUP)
counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
for keep in (reliable_checkpoint, lambda df: stored(df, "counts")):
    kept = keep(counts)
    assert sorted(r.k for r in kept.collect()) == [*range(7)] and spark.conf.get(SHUFFLE_CLEANUP) == before
    until = time.time() + 10
    while (left := [*pathlib.Path(sys.argv[1], "local").rglob("shuffle_*.data")]) and time.time() < until:
        time.sleep(0.1)
    print("left", len(left))
spark.stop()
"""


def test_stored_steps_leave_no_shuffle_files(tmp_path):
    done = subprocess.run([sys.executable, "-c", STEPS, str(tmp_path)], capture_output=True, text=True, timeout=120)
    assert [line for line in done.stdout.splitlines() if line.startswith("left")] == ["left 0", "left 0"], done.stderr[-2000:]
