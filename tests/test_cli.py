"""The command-line entry lists the jobs and runs one of them."""

from __future__ import annotations

import tempfile

from rosterlens.__main__ import available_jobs, main


def test_cli_lists_every_job():
    names = available_jobs()
    assert "dept_understaffing" in names and "roster_load" in names
    assert all(not n.startswith("_") for n in names)


def test_cli_writes_a_report(spark, odd):
    out = f"{tempfile.mkdtemp(prefix='rosterlens-cli-')}/report"
    main(["dept_absenteeism", odd, "--output", out])
    assert spark.read.parquet(out).count() > 0
