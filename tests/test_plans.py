"""Plan checks: column pruning and filters reach the Parquet scan, and the core drive
plans stay inside the JVM."""

from __future__ import annotations

import re

from slotplan.jobs import checkins, drive, roster


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> set[str]:
    return set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))


def test_reports_read_only_the_group_column(spark, small):
    assert _read_schemas(_plan(drive.parallel_report(spark, small))) == {"struct<city:string>"}
    assert _read_schemas(_plan(drive.density_ranking(spark, small))) == {"struct<city:string>"}


def test_status_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(checkins.vaccination_coverage(spark, small))
    assert "EqualTo(status,vaccinated)" in plan
    assert "struct<emp_id:bigint,status:string>" in _read_schemas(plan)


def test_null_city_filter_is_pushed_to_the_scan(spark, small):
    assert "IsNotNull(city)" in _plan(drive.parallel_report(spark, small))


def test_no_python_in_core_plans(spark, small):
    for df in (drive.serial_schedule(spark, small), drive.parallel_schedule(spark, small),
               drive.serial_report(spark, small), checkins.global_row_index(spark, small),
               roster.current_roster_serial_report(spark, small)):
        plan = _plan(df)
        assert "Python" not in plan, plan[:500]


def _children(node):
    it = node.children().iterator()
    while it.hasNext():
        yield it.next()


def _reaches_scan_without_aggregate(node) -> bool:
    name = node.nodeName()
    if "Aggregate" in name or name in ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit"):
        return False
    if "Scan" in name or name == "Range":
        return True
    return any(_reaches_scan_without_aggregate(c) for c in _children(node))


def _unpartitioned_windows_over_rows(plan) -> list[str]:
    found = []
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            if _reaches_scan_without_aggregate(node):
                found.append(node.toString()[:200])
        stack.extend(_children(node))
    return found


def test_windows_without_partition_keys_only_see_aggregates(spark, small):
    from slotplan.jobs import blocks
    jobs = [drive.serial_schedule, drive.parallel_schedule, drive.serial_report, drive.serial_schedule_full_days,
            checkins.global_row_index, checkins.group_row_index, blocks.shuffle_rows, blocks.order_rows,
            drive.daily_slot_usage, drive.capacity_for_deadline_parallel]
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        from pyspark.sql import Window
        from pyspark.sql import functions as F
        from slotplan.sources import tables
        naive = tables.employees(spark, small).withColumn("n", F.row_number().over(Window.orderBy("emp_id")))
        assert len(_unpartitioned_windows_over_rows(naive._jdf.queryExecution().executedPlan())) == 1
        for job in jobs:
            plan = job(spark, small)._jdf.queryExecution().executedPlan()
            assert _unpartitioned_windows_over_rows(plan) == [], job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
