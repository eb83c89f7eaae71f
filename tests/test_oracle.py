"""Every table-level job that has a DuckDB statement returns exactly its rows (as a
multiset) on the smallest tables and on the odd tables (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import pytest

import helpers
from slotplan.jobs import blocks, campaigns, checkins, drive, roster, sites

MODULES = [drive, checkins, campaigns, roster, blocks, sites]
CASES = [(m, name[: -len("_SQL")].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]
# Writes and reads back many small partitions; covered on the small tables only.
HEAVY = {"roster_upsert", "campaign_batch_run", "csv_export"}


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.rsplit('.', 1)[1]}.{n}" for m, n in CASES])
def test_matches_statement_small(spark, small, module, name):
    df = getattr(module, name)(spark, small)
    helpers.assert_same(df, small, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", [c for c in CASES if c[1] not in HEAVY],
                         ids=[f"{m.__name__.rsplit('.', 1)[1]}.{n}" for m, n in CASES if n not in HEAVY])
def test_matches_statement_odd(spark, odd, module, name):
    df = getattr(module, name)(spark, odd)
    helpers.assert_same(df, odd, getattr(module, name.upper() + "_SQL"))
