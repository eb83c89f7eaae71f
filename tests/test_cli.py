"""The command line lists the jobs and runs one over a tables folder."""

from __future__ import annotations

import os

from slotplan.__main__ import _jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("serial_report", "parallel_schedule", "campaign_batch_run", "roster_upsert"):
        assert name in out
    assert len(_jobs()) >= 60


def test_runs_a_job_to_parquet(spark, small, scratch):
    out = os.path.join(scratch, "report")
    assert main(["run", "serial_report", "--tables", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_plans_a_drive_from_a_file(spark, scratch):
    roster = os.path.join(scratch, "roster.csv")
    with open(roster, "w", encoding="utf-8") as file:
        file.write("state,city\nQQ,A\nQQ,B\nQQ,A\nQQ,\n")  # made up for the test
    for _ in range(2):  # a rerun replaces the reports
        assert main(["drive", roster, "--out", f"{scratch}/plan", "--copies", "3", "--capacity", "4", "--start", "31/12/2021"]) == 0
    rows = lambda plan: sorted(tuple(row)[:3] for row in spark.read.option("header", True).csv(f"{scratch}/plan/{plan}").collect())
    assert rows("serial") == [("A", "2021-12-31", "2022-01-01"), ("B", "2022-01-01", "2022-01-02")]
    assert rows("parallel") == [("A", "2021-12-31", "2022-01-01"), ("B", "2021-12-31", "2021-12-31")]
