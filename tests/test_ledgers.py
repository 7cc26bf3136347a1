"""Accounts, restated revenue and server load against SQL, and on hand-made contracts."""

from __future__ import annotations

import datetime as dt

import pytest

from kiln.plans import ledgers
from kiln.sources.tables import RENTAL_SCHEMAS

from .helpers import assert_matches_sql


@pytest.mark.parametrize("name", ["RENTER_ACCOUNTS", "REVENUE_AS_REPORTED", "SERVER_PEAK_LOAD", "RENTER_RETENTION", "UNUSUAL_PAYMENTS"])
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_ledgers_match_sql(spark, request, name, where):
    base = request.getfixturevalue(where)
    assert_matches_sql(getattr(ledgers, name.lower())(spark, base), base, getattr(ledgers, f"{name}_SQL"))


def test_peak_load_counts_shared_days_and_changes(spark, tmp_path):
    def day(n):
        return dt.date(2024, 1, n)

    tables = {
        "servers": [(s, "a", "b", 1, None, 0, None) for s in (1, 2)],
        "contracts": [(10, 1, None, 1, None, 5, None, day(1), day(10), None),
                      (11, 1, None, 1, None, 7, None, day(10), None, None),     # shares one day with the first
                      (12, 1, None, 1, None, 99, None, day(9), day(8), None),   # never runs
                      (13, 1, None, 1, None, None, None, day(20), day(20), None)],
        "contractrentedspacehistory": [(10, 6, day(4)), (10, 8, day(4)), (10, 8, day(4)),  # the larger of two, repeated
                                       (11, None, day(15)), (10, 500, day(11))],           # null: as agreed; after the end
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RENTAL_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {tuple(r) for r in ledgers.server_peak_load(spark, str(tmp_path)).collect()}
    assert got == {(1, 15, day(10), 2), (2, None, None, None)}
