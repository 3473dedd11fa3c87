"""Jobs write under the checkpoint folder the session names."""

from __future__ import annotations

from tillroll.session import checkpoint_root, run_folder


def test_run_folders_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/tillroll/job/") and b.startswith(f"{root}/tillroll/job/")
