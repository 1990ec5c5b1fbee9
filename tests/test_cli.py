"""The command-line runner."""

from __future__ import annotations

import pytest

from quarry.cli import main


def test_run_writes_the_result(spark, tiny_dir, scratch_dir):
    out = f"{scratch_dir}/count"
    main(["run", "incident_count", tiny_dir, out, "--master", "local[2]"])
    assert spark.read.parquet(out).first().incidents > 0


def test_second_scheduled_run_adds_nothing(spark, tiny_dir, scratch_dir):
    run = ["run", "weather_incremental_load", tiny_dir, f"{scratch_dir}/out", "--root", f"{scratch_dir}/root", "--master", "local[2]"]
    main(run)
    first = spark.read.parquet(f"{scratch_dir}/root/target").count()
    main(run)
    assert spark.read.parquet(f"{scratch_dir}/root/target").count() == first > 0


def test_root_is_checked_before_the_job_starts(tiny_dir, scratch_dir):
    for args in (["weather_incremental_merge"], ["incident_count", "--root", scratch_dir], ["no_such_job"]):
        with pytest.raises(SystemExit):
            main(["run", args[0], tiny_dir, f"{scratch_dir}/out", *args[1:]])
