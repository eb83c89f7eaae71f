"""Reports of campaigns are made once, replaced when their parameters change, and dropped with them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from slotplan.jobs import campaigns
from slotplan.sources import tables


def _files(out):
    return {name: sorted(x for x in os.listdir(os.path.join(out, "reports", name)) if x.endswith(".parquet"))
            for name in os.listdir(os.path.join(out, "reports")) if name.startswith("campaign_id")}


def test_restarts_keep_what_still_holds(spark, small, scratch):
    employees, planned = tables.employees(spark, small), tables.campaigns(spark, small)
    out = os.path.join(scratch, "campaigns")
    first = campaigns.run_campaigns(employees, planned, out).collect()
    before = _files(out)
    assert len(before) == len({row.campaign_id for row in first}) > 3
    assert sorted(campaigns.run_campaigns(employees, planned, out).collect()) == sorted(first)
    assert _files(out) == before
    changed, invalid = sorted({row.campaign_id for row in first})[:2]
    capacity = F.when(F.col("campaign_id") == changed, 1).when(F.col("campaign_id") == invalid, 0).otherwise(F.col("daily_capacity"))
    again = campaigns.run_campaigns(employees, planned.withColumn("daily_capacity", capacity), out).collect()
    rest = lambda rows: sorted(row for row in rows if row.campaign_id not in (changed, invalid))
    assert rest(again) == rest(first) and not any(row.campaign_id == invalid for row in again)
    assert max(row.span_days for row in again if row.campaign_id == changed) > max(
        row.span_days for row in first if row.campaign_id == changed)
    after = _files(out)
    assert {name for name in before if before[name] != after[name]} == {f"campaign_id={changed}"}
