"""The shared work folder comes from the session, and fresh folders never collide."""

from __future__ import annotations

from encore.session import fresh_dir, shared_dir


def test_shared_folder_is_the_sessions_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert shared_dir(spark) == root


def test_fresh_folders_are_new_and_under_the_shared_folder(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
