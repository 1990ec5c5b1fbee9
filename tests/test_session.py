"""Session helpers: the shared work folder, fresh job folders, scoped settings."""

from __future__ import annotations

from quarry.session import ensure_checkpoint_dir, job_dir, session_conf, work_root


def test_work_root_and_fresh_job_folders(spark):
    root = work_root(spark)
    assert root and not root.endswith("/")
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(f"{root}/quarry-jobs/x/")
    assert job_dir(spark, "x", fresh=False) == f"{root}/quarry-jobs/x"
    assert ensure_checkpoint_dir(spark)


def test_session_conf_restores_previous_values(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "false", "spark.quarry.test.marker": "1"}):
        assert spark.conf.get(key) == "false"
        assert spark.conf.get("spark.quarry.test.marker") == "1"
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.quarry.test.marker", None) is None
