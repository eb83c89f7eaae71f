"""Distributed numbering against brute force, with hot groups and repeated rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import helpers
from slotplan.jobs import drive
from slotplan.operators import indexing
from slotplan.operators.indexing import global_row_index, group_row_index, sorted_ranges
from slotplan.operators.ordering import shuffle_rows
from slotplan.sources import tables


def _data(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holding about a third of the rows; repeated keys and rows.
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        rows.append((rnd.randint(0, 50), g, rnd.randint(1, 4)))
    rows += [(7, "hot", 2)] * 40  # a heavily repeated row
    return spark.createDataFrame(rows, "k bigint, g string, w bigint"), rows


def test_ranges_are_even_on_a_heavy_tailed_key(spark):
    """Also where the key's range says nothing, and where a third of the rows are equal."""
    skewed = spark.range(60000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.pow(F.lit(1.0005), "id").cast("long")).alias("k"))
    ranges = sorted_ranges(skewed, ["k"])
    sizes = [row["count"] for row in ranges.groupBy("_range").count().collect()]
    assert sum(sizes) == 60000 and len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(sizes) < 2 * sum(sizes) / len(sizes)
    bounds = sorted((row._range, row.low, row.high) for row in
                    ranges.groupBy("_range").agg(F.min("k").alias("low"), F.max("k").alias("high")).collect())
    assert all(x[2] <= y[1] for x, y in zip(bounds, bounds[1:], strict=False))


def test_ranges_stay_small_however_many_rows(spark, monkeypatch):
    monkeypatch.setattr(indexing, "ROWS_OF_RANGE", 500)
    sizes = [row["count"] for row in sorted_ranges(spark.range(60000), ["id"]).groupBy("_range").count().collect()]
    assert sum(sizes) == 60000 and max(sizes) < 2 * 500


def test_global_row_index_is_a_permutation_in_order(spark):
    df, rows = _data(spark)
    out = global_row_index(df, ["k", "g", "w"]).collect()
    assert sorted(r.row_idx for r in out) == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r.row_idx)
    keys = [(r.k, r.g is not None, r.g or "", r.w) for r in ordered]
    assert keys == sorted(keys, key=lambda t: (t[0], t[1], t[2], t[3]))
    assert Counter((r.k, r.g, r.w) for r in out) == Counter(rows)


def test_group_row_index_hot_group(spark):
    df, rows = _data(spark)
    out = group_row_index(df, ["g"], ["k"], out="rn").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.rn, r.k))
    for g, items in by_group.items():
        assert sorted(rn for rn, _ in items) == list(range(1, len(items) + 1))
        assert [k for _, k in sorted(items)] == sorted(k for _, k in items)


def _draws(rows):
    return {tuple(r)[:-1]: r.draw for r in rows}


def _city_days(df):
    return Counter((r.city, r.slot_day) for r in df.select("city", "slot_day").collect())


def test_shuffle_rows_properties(spark, small):
    emp = tables.employees(spark, small)
    a = shuffle_rows(emp, 11).collect()
    b = shuffle_rows(emp.repartition(5), 11).collect()
    c = shuffle_rows(emp, 12).collect()
    n = emp.count()
    assert sorted(r.draw for r in a) == list(range(1, n + 1))
    assert Counter(tuple(r)[:-1] for r in a) == Counter(tuple(r) for r in emp.collect())
    assert _draws(a) == _draws(b)
    assert _draws(a) != _draws(c)


def test_lottery_keeps_each_citys_days(spark, small):
    emp = tables.employees(spark, small)
    lottery = drive.lottery_serial_schedule(spark, small)
    serial = drive.serial_schedule(spark, small)
    assert _city_days(lottery) == _city_days(serial)
    assert Counter(r.emp_id for r in lottery.collect()) == Counter(r.emp_id for r in emp.where("city IS NOT NULL").collect())
    assert sorted(lottery.collect()) == sorted(drive.lottery_serial_schedule(spark, small).collect())
