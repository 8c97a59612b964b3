"""The command line finds the public jobs and runs one."""

from __future__ import annotations

from hourcast.__main__ import jobs, main


def test_runs_a_job(spark, sf_dir, capsys):
    main(["late_arrivals", sf_dir, "--rows", "2"])
    assert "delay_hours" in capsys.readouterr().out
