"""Point-in-time jobs against SQL, plus hand-made histories with every awkward case."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from kiln.operators import temporal
from kiln.plans import histories
from kiln.sources.tables import RENTAL_SCHEMAS

from .helpers import assert_matches_sql

SQL_CHECKED = ["LATEST_STATUS_ROWS", "LAST_CHANGE_DATES", "ASOF_MONTHLY_PAYMENT", "CONTRACT_SNAPSHOT",
               "MONTHLY_CONTRACT_SNAPSHOTS", "CONTRACT_STATE_TIMELINE", "UNION_CONTRACT_HISTORIES",
               "CONTRACT_STATUS_MULTI_HOT"]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_history_jobs_match_sql(spark, request, name, where):
    base = request.getfixturevalue(where)
    job = getattr(histories, name.lower())
    assert_matches_sql(job(spark, base), base, getattr(histories, f"{name}_SQL"))


D = dt.date


def _frames(spark):
    contracts = spark.createDataFrame([
        (1, 10, "Individual", 1, 1, 100, decimal.Decimal("50.00"), D(2024, 1, 1), D(2024, 12, 31), "Active"),
        (2, 11, "Legal", 1, 1, 200, decimal.Decimal("80.00"), D(2024, 6, 1), None, "Pending"),
        (3, 12, "Legal", 1, 1, 300, decimal.Decimal("90.00"), D(2023, 1, 1), D(2023, 6, 30), "Closed"),
    ], RENTAL_SCHEMAS["contracts"])
    status = spark.createDataFrame([
        (1, "Active", D(2024, 1, 1)),
        (1, "Suspended", D(2024, 3, 31)),    # exactly on the cutoff
        (1, "Closed", D(2024, 3, 31)),       # tied on the same date
        (1, "Closed", D(2024, 3, 31)),       # exact repeat of a tied row
        (1, "Active", D(2024, 5, 1)),        # after the cutoff: ignored
        (3, None, D(2023, 2, 1)),            # null value: falls back to the contract
        (99, "Active", D(2024, 1, 1)),       # unknown contract: ignored
    ], RENTAL_SCHEMAS["contractstatushistory"])
    payment = spark.createDataFrame([(1, decimal.Decimal("55.00"), D(2024, 2, 1))],
                                    RENTAL_SCHEMAS["contractpaymenthistory"])
    space = spark.createDataFrame([(2, 250, D(2024, 7, 1))], RENTAL_SCHEMAS["contractrentedspacehistory"])
    return contracts, status, payment, space


def test_latest_rows_keeps_ties_and_repeats(spark):
    _, status, _, _ = _frames(spark)
    rows = sorted(tuple(r) for r in temporal.latest_rows(status, "ID_Contract_Contracts", "StatusChangeDate",
                                                         D(2024, 3, 31)).collect() if r[0] == 1)
    assert rows == [(1, "Closed", D(2024, 3, 31)), (1, "Closed", D(2024, 3, 31)),
                    (1, "Suspended", D(2024, 3, 31))]


def test_monthly_snapshots_equal_single_snapshots(spark):
    contracts, status, payment, space = _frames(spark)
    hist = {"contractstatushistory": status, "contractpaymenthistory": payment,
            "contractrentedspacehistory": space}
    first, last = 2023 * 12 + 11, 2024 * 12 + 7          # 2023-12 .. 2024-08
    stacked = histories.monthly_snapshots_frame(contracts, hist, first, last).persist()
    for m in range(first, last + 1):
        y, mo = divmod(m, 12)
        d = (dt.date(y, mo + 1, 28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        one = stacked.filter(F.col("SnapshotDate") == F.lit(d)).drop("SnapshotDate")
        # The same snapshot computed directly with latest rows per history.
        direct = contracts.filter(F.col("StartDate") <= F.lit(d))
        for h, value, ts, alias in ((status, "Status", "StatusChangeDate", "s"),
                                    (payment, "MonthlyPayment", "PaymentChangeDate", "p"),
                                    (space, "RentedSpace", "SpaceChangeDate", "r")):
            lr = temporal.latest_rows(h, "ID_Contract_Contracts", ts, d).select(
                F.col("ID_Contract_Contracts").alias(f"{alias}_id"), F.col(value).alias(alias))
            direct = direct.join(lr, direct.ID_Contracts == lr[f"{alias}_id"], "left")
        direct = direct.select("ID_Contracts", F.coalesce("s", "Status").alias("Status"),
                               F.coalesce("p", "MonthlyPayments").alias("MonthlyPayment"),
                               F.coalesce("r", "RentedSpace").alias("RentedSpace"),
                               "StartDate", "EndDate", "RenterType")
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, direct.collect())), d
    # Contract 1 on 2024-03-31 has three tied status rows.
    march = stacked.filter(F.col("SnapshotDate") == F.lit(D(2024, 3, 31)))
    assert march.filter(F.col("ID_Contracts") == 1).count() == 3
    # A null history value falls back to the contract's own status.
    assert {r["Status"] for r in stacked.filter(F.col("ID_Contracts") == 3).collect()} == {"Closed"}


def test_asof_dates_count_a_change_on_the_date(spark):
    base = spark.createDataFrame([(1, D(2024, 3, 31)), (1, D(2024, 3, 30)), (5, D(2024, 1, 1))],
                                 "k long, at date")
    hist = spark.createDataFrame([(1, D(2024, 3, 31)), (1, D(2024, 1, 1))], "k long, t date")
    got = {(r["k"], r["at"]): r["found"] for r in
           temporal.asof_dates(base, "k", "at", {"found": (hist, "k", "t")}).collect()}
    assert got == {(1, D(2024, 3, 31)): D(2024, 3, 31), (1, D(2024, 3, 30)): D(2024, 1, 1),
                   (5, D(2024, 1, 1)): None}


def test_monthly_snapshots_equal_single_ones_in_a_closed_range(spark, tiny):
    """Also where most contracts start after the range."""
    months = histories.monthly_contract_snapshots(spark, tiny, "2020-11", "2020-12")
    for day in (D(2020, 11, 30), D(2020, 12, 31)):
        found = months.filter(F.col("SnapshotDate") == day).drop("SnapshotDate")
        expected = histories.contract_snapshot(spark, tiny, day.isoformat())
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())) != []


def test_monthly_values_are_never_broadcast(spark, tiny):
    # A history that is small itself grows with every month its values last.
    snapshots = histories.monthly_snapshots_frame(spark.read.parquet(f"{tiny}/contracts.parquet"),
                                                  histories._histories(spark, tiny), 2020 * 12, 2024 * 12)
    plan = snapshots._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
