"""Contract state over time: snapshots, as-of joins and change-log views.

The "snapshot" answers what a contract looked like on a date: its status,
monthly payment and rented space from the three change histories, falling back
to the contract's current values when nothing had changed yet or the recorded
value is null. Rows tied on the deciding change date all match, so ties and
repeated history rows multiply a contract's rows (as a SQL join would).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.dates import month_end, month_index, parse_date, parse_month
from kiln.operators.temporal import asof_dates, join_at, last_change, latest_rows, month_spans
from kiln.sources.tables import read_table

SNAPSHOT_DATE = "2024-06-30"
CUTOFF_DATE = "2024-06-30"
FIRST_MONTH = "2019-01"
LAST_MONTH = "2026-12"

STATUS = ("contractstatushistory", "Status", "StatusChangeDate")
PAYMENT = ("contractpaymenthistory", "MonthlyPayment", "PaymentChangeDate")
SPACE = ("contractrentedspacehistory", "RentedSpace", "SpaceChangeDate")
HKEY = "ID_Contract_Contracts"


def _histories(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base_dir, t) for t, _, _ in (STATUS, PAYMENT, SPACE)}


def _current_or_history(contract_col: str, hist_col: str) -> F.Column:
    return F.coalesce(F.col(hist_col), F.col(contract_col))


# ---------------------------------------------------------------- single cutoff

LATEST_STATUS_ROWS_SQL = f"""
SELECT h.* FROM contractstatushistory h
JOIN (SELECT ID_Contract_Contracts AS id, MAX(StatusChangeDate) AS L
      FROM contractstatushistory WHERE StatusChangeDate <= DATE '{CUTOFF_DATE}' GROUP BY 1) m
  ON h.ID_Contract_Contracts = m.id AND h.StatusChangeDate = m.L
"""


def latest_status_rows(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Every status row on each contract's last change date <= cutoff (ties and repeats kept)."""
    c = parse_date(cutoff, "cutoff")
    return latest_rows(read_table(spark, base_dir, STATUS[0]), HKEY, STATUS[2], c)


LAST_CHANGE_DATES_SQL = f"""
WITH s AS (SELECT ID_Contract_Contracts AS id, MAX(StatusChangeDate) AS d FROM contractstatushistory
           WHERE StatusChangeDate <= DATE '{CUTOFF_DATE}' GROUP BY 1),
     p AS (SELECT ID_Contract_Contracts AS id, MAX(PaymentChangeDate) AS d FROM contractpaymenthistory
           WHERE PaymentChangeDate <= DATE '{CUTOFF_DATE}' GROUP BY 1),
     r AS (SELECT ID_Contract_Contracts AS id, MAX(SpaceChangeDate) AS d FROM contractrentedspacehistory
           WHERE SpaceChangeDate <= DATE '{CUTOFF_DATE}' GROUP BY 1),
     ids AS (SELECT id FROM s UNION SELECT id FROM p UNION SELECT id FROM r)
SELECT ids.id AS ID_Contracts, s.d AS LastStatusChangeDate, p.d AS LastPaymentChangeDate,
       r.d AS LastSpaceChangeDate
FROM ids LEFT JOIN s ON s.id = ids.id LEFT JOIN p ON p.id = ids.id LEFT JOIN r ON r.id = ids.id
"""


def last_change_dates(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Per contract id, its last status, payment and space change date <= cutoff.

    The three histories are unioned into one narrow stream and reduced by a
    single hash aggregate, so there is one shuffle instead of three plus joins.
    """
    c = parse_date(cutoff, "cutoff")
    h = _histories(spark, base_dir)
    outs = ["LastStatusChangeDate", "LastPaymentChangeDate", "LastSpaceChangeDate"]
    parts = []
    for i, (table, _, ts) in enumerate((STATUS, PAYMENT, SPACE)):
        cols = [F.col(ts).alias(o) if j == i else F.lit(None).cast("date").alias(o)
                for j, o in enumerate(outs)]
        parts.append(h[table].filter(F.col(ts) <= F.lit(c))
                     .select(F.col(HKEY).alias("ID_Contracts"), *cols))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("ID_Contracts").agg(*[F.max(o).alias(o) for o in outs])


ASOF_MONTHLY_PAYMENT_SQL = f"""
WITH l AS (SELECT ID_Contract_Contracts AS id, MAX(PaymentChangeDate) AS L FROM contractpaymenthistory
           WHERE PaymentChangeDate <= DATE '{CUTOFF_DATE}' GROUP BY 1)
SELECT c.ID_Contracts, l.L AS LastPaymentChangeDate, h.MonthlyPayment AS HistoryPayment,
       c.MonthlyPayments AS CurrentPayment
FROM contracts c LEFT JOIN l ON l.id = c.ID_Contracts
LEFT JOIN contractpaymenthistory h ON h.ID_Contract_Contracts = l.id AND h.PaymentChangeDate = l.L
"""


def asof_monthly_payment(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Every contract with its payment-history value as of the cutoff (no fallback)."""
    c = parse_date(cutoff, "cutoff")
    contracts = read_table(spark, base_dir, "contracts").select("ID_Contracts", "MonthlyPayments")
    latest = latest_rows(read_table(spark, base_dir, PAYMENT[0]), HKEY, PAYMENT[2], c)
    joined = contracts.join(latest, contracts.ID_Contracts == latest[HKEY], "left")
    return joined.select("ID_Contracts", F.col(PAYMENT[2]).alias("LastPaymentChangeDate"),
                         F.col("MonthlyPayment").alias("HistoryPayment"),
                         F.col("MonthlyPayments").alias("CurrentPayment"))


def _snapshot_sql(d: str) -> str:
    return f"""
WITH c AS (SELECT * FROM contracts WHERE StartDate <= DATE '{d}'),
     sl AS (SELECT ID_Contract_Contracts AS id, MAX(StatusChangeDate) AS L FROM contractstatushistory
            WHERE StatusChangeDate <= DATE '{d}' GROUP BY 1),
     pl AS (SELECT ID_Contract_Contracts AS id, MAX(PaymentChangeDate) AS L FROM contractpaymenthistory
            WHERE PaymentChangeDate <= DATE '{d}' GROUP BY 1),
     rl AS (SELECT ID_Contract_Contracts AS id, MAX(SpaceChangeDate) AS L FROM contractrentedspacehistory
            WHERE SpaceChangeDate <= DATE '{d}' GROUP BY 1),
     s AS (SELECT h.* FROM contractstatushistory h JOIN sl ON h.ID_Contract_Contracts = sl.id AND h.StatusChangeDate = sl.L),
     p AS (SELECT h.* FROM contractpaymenthistory h JOIN pl ON h.ID_Contract_Contracts = pl.id AND h.PaymentChangeDate = pl.L),
     r AS (SELECT h.* FROM contractrentedspacehistory h JOIN rl ON h.ID_Contract_Contracts = rl.id AND h.SpaceChangeDate = rl.L)
SELECT c.ID_Contracts, COALESCE(s.Status, c.Status) AS Status,
       COALESCE(p.MonthlyPayment, c.MonthlyPayments) AS MonthlyPayment,
       COALESCE(r.RentedSpace, c.RentedSpace) AS RentedSpace, c.StartDate, c.EndDate, c.RenterType
FROM c LEFT JOIN s ON s.ID_Contract_Contracts = c.ID_Contracts
LEFT JOIN p ON p.ID_Contract_Contracts = c.ID_Contracts
LEFT JOIN r ON r.ID_Contract_Contracts = c.ID_Contracts
"""


CONTRACT_SNAPSHOT_SQL = _snapshot_sql(SNAPSHOT_DATE)

SNAPSHOT_COLUMNS = ["ID_Contracts", "Status", "MonthlyPayment", "RentedSpace", "StartDate",
                    "EndDate", "RenterType"]


def contract_snapshot(spark: SparkSession, base_dir: str, date: str = SNAPSHOT_DATE) -> DataFrame:
    """Contracts started by ``date`` with status, payment and space as of that date.

    All three joins are on the contract id, so each input is shuffled once and
    the joins chain on one partitioning.
    """
    d = parse_date(date, "date")
    h = _histories(spark, base_dir)
    c = read_table(spark, base_dir, "contracts").filter(F.col("StartDate") <= F.lit(d))
    out = c
    for (table, value, ts), alias in ((STATUS, "__s"), (PAYMENT, "__p"), (SPACE, "__r")):
        lr = latest_rows(h[table], HKEY, ts, d).select(F.col(HKEY).alias(f"{alias}_id"),
                                                         F.col(value).alias(alias))
        out = out.join(lr, out.ID_Contracts == lr[f"{alias}_id"], "left")
    return out.select("ID_Contracts", _current_or_history("Status", "__s").alias("Status"),
                      _current_or_history("MonthlyPayments", "__p").alias("MonthlyPayment"),
                      _current_or_history("RentedSpace", "__r").alias("RentedSpace"),
                      "StartDate", "EndDate", "RenterType")


# ---------------------------------------------------------------- many dates

MONTHLY_CONTRACT_SNAPSHOTS_SQL = f"""
WITH m AS (SELECT last_day(CAST(d AS DATE)) AS D
           FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-01', INTERVAL 1 MONTH) t(d)),
     c AS (SELECT m.D, c.* FROM contracts c JOIN m ON c.StartDate <= m.D),
     sl AS (SELECT m.D, h.ID_Contract_Contracts AS id, MAX(h.StatusChangeDate) AS L
            FROM contractstatushistory h JOIN m ON h.StatusChangeDate <= m.D GROUP BY 1, 2),
     pl AS (SELECT m.D, h.ID_Contract_Contracts AS id, MAX(h.PaymentChangeDate) AS L
            FROM contractpaymenthistory h JOIN m ON h.PaymentChangeDate <= m.D GROUP BY 1, 2),
     rl AS (SELECT m.D, h.ID_Contract_Contracts AS id, MAX(h.SpaceChangeDate) AS L
            FROM contractrentedspacehistory h JOIN m ON h.SpaceChangeDate <= m.D GROUP BY 1, 2),
     s AS (SELECT sl.D, h.* FROM contractstatushistory h JOIN sl ON h.ID_Contract_Contracts = sl.id AND h.StatusChangeDate = sl.L),
     p AS (SELECT pl.D, h.* FROM contractpaymenthistory h JOIN pl ON h.ID_Contract_Contracts = pl.id AND h.PaymentChangeDate = pl.L),
     r AS (SELECT rl.D, h.* FROM contractrentedspacehistory h JOIN rl ON h.ID_Contract_Contracts = rl.id AND h.SpaceChangeDate = rl.L)
SELECT c.D AS SnapshotDate, c.ID_Contracts, COALESCE(s.Status, c.Status) AS Status,
       COALESCE(p.MonthlyPayment, c.MonthlyPayments) AS MonthlyPayment,
       COALESCE(r.RentedSpace, c.RentedSpace) AS RentedSpace, c.StartDate, c.EndDate, c.RenterType
FROM c LEFT JOIN s ON s.ID_Contract_Contracts = c.ID_Contracts AND s.D = c.D
LEFT JOIN p ON p.ID_Contract_Contracts = c.ID_Contracts AND p.D = c.D
LEFT JOIN r ON r.ID_Contract_Contracts = c.ID_Contracts AND r.D = c.D
"""


def monthly_snapshots_frame(contracts: DataFrame, histories: dict[str, DataFrame],
                            first: int, last: int) -> DataFrame:
    """Snapshots at the month ends of months ``first..last`` (month indices), stacked."""
    # A sequence whose start lies behind its end counts down, so later contracts go first.
    started = contracts.filter(month_index(F.col("StartDate")) <= last)
    base = started.select(
        "ID_Contracts", "Status", "MonthlyPayments", "RentedSpace", "StartDate", "EndDate",
        "RenterType",
        F.explode(F.sequence(F.greatest(month_index(F.col("StartDate")), F.lit(first)),
                             F.lit(last))).alias("__m"))
    out = base
    for (table, value, ts), alias in ((STATUS, "__s"), (PAYMENT, "__p"), (SPACE, "__r")):
        spans = month_spans(histories[table], HKEY, ts, first, last, {value: alias})
        spans = spans.withColumnRenamed(HKEY, f"{alias}_id").withColumnRenamed("__m", f"{alias}_m")
        cond = (out.ID_Contracts == spans[f"{alias}_id"]) & (out["__m"] == spans[f"{alias}_m"])
        # The planner takes the spans for as small as their history and would broadcast every month of it.
        out = out.join(spans.hint("merge"), cond, "left")
    return out.select(month_end(F.col("__m")).alias("SnapshotDate"), "ID_Contracts",
                      _current_or_history("Status", "__s").alias("Status"),
                      _current_or_history("MonthlyPayments", "__p").alias("MonthlyPayment"),
                      _current_or_history("RentedSpace", "__r").alias("RentedSpace"),
                      "StartDate", "EndDate", "RenterType")


def monthly_contract_snapshots(spark: SparkSession, base_dir: str, first: str = FIRST_MONTH,
                               last: str = LAST_MONTH, out_dir: str | None = None) -> DataFrame:
    """The contract snapshot at every month end from ``first`` to ``last`` (YYYY-MM).

    Every month-end snapshot is an equi-join on (contract, month): history rows
    are expanded once to the month ends they are current for. Output is written
    partitioned by SnapshotDate.
    """
    from kiln.session import job_dir
    f, l = parse_month(first, "first"), parse_month(last, "last")
    if f > l:
        raise ValueError(f"first month {first} is after last month {last}")
    result = monthly_snapshots_frame(read_table(spark, base_dir, "contracts"),
                                     _histories(spark, base_dir), f, l)
    out = out_dir or job_dir(spark, "monthly_contract_snapshots")
    # Range-partitioning on (date, contract) gives each task a contiguous block of
    # dates, so few files per date; one date can still span several tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    (result.repartitionByRange(parts, "SnapshotDate", "ID_Contracts")
     .write.mode("errorifexists").partitionBy("SnapshotDate").parquet(out))
    back = spark.read.parquet(out)
    return back.select("SnapshotDate", *[c for c in result.columns if c != "SnapshotDate"]) \
        .withColumn("SnapshotDate", F.col("SnapshotDate").cast("date"))


CONTRACT_STATE_TIMELINE_SQL = """
WITH ch AS (SELECT ID_Contract_Contracts AS id, StatusChangeDate AS d FROM contractstatushistory
            UNION SELECT ID_Contract_Contracts, PaymentChangeDate FROM contractpaymenthistory
            UNION SELECT ID_Contract_Contracts, SpaceChangeDate FROM contractrentedspacehistory),
     pts AS (SELECT ID_Contracts AS id, StartDate AS D FROM contracts
             UNION SELECT c.ID_Contracts, ch.d FROM contracts c JOIN ch ON ch.id = c.ID_Contracts AND ch.d >= c.StartDate),
     sl AS (SELECT pts.id, pts.D, MAX(h.StatusChangeDate) AS L FROM pts JOIN contractstatushistory h
            ON h.ID_Contract_Contracts = pts.id AND h.StatusChangeDate <= pts.D GROUP BY 1, 2),
     pl AS (SELECT pts.id, pts.D, MAX(h.PaymentChangeDate) AS L FROM pts JOIN contractpaymenthistory h
            ON h.ID_Contract_Contracts = pts.id AND h.PaymentChangeDate <= pts.D GROUP BY 1, 2),
     rl AS (SELECT pts.id, pts.D, MAX(h.SpaceChangeDate) AS L FROM pts JOIN contractrentedspacehistory h
            ON h.ID_Contract_Contracts = pts.id AND h.SpaceChangeDate <= pts.D GROUP BY 1, 2)
SELECT pts.id AS ID_Contracts, pts.D AS StateDate, COALESCE(s.Status, c.Status) AS Status,
       COALESCE(p.MonthlyPayment, c.MonthlyPayments) AS MonthlyPayment,
       COALESCE(r.RentedSpace, c.RentedSpace) AS RentedSpace
FROM pts JOIN contracts c ON c.ID_Contracts = pts.id
LEFT JOIN sl ON sl.id = pts.id AND sl.D = pts.D
LEFT JOIN contractstatushistory s ON s.ID_Contract_Contracts = sl.id AND s.StatusChangeDate = sl.L
LEFT JOIN pl ON pl.id = pts.id AND pl.D = pts.D
LEFT JOIN contractpaymenthistory p ON p.ID_Contract_Contracts = pl.id AND p.PaymentChangeDate = pl.L
LEFT JOIN rl ON rl.id = pts.id AND rl.D = pts.D
LEFT JOIN contractrentedspacehistory r ON r.ID_Contract_Contracts = rl.id AND r.SpaceChangeDate = rl.L
"""


def contract_state_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contract's snapshot state at its start and at every later change date.

    State dates come from one union of the three histories joined to the
    contract's start (one row per contract on that side). The as-of dates for
    all three histories are found in a single window pass over the contract's
    events, then the history rows are joined on (contract, date).
    """
    contracts = read_table(spark, base_dir, "contracts").select(
        "ID_Contracts", "StartDate", "Status", "MonthlyPayments", "RentedSpace")
    h = _histories(spark, base_dir)
    changes = (h[STATUS[0]].select(F.col(HKEY).alias("__id"), F.col(STATUS[2]).alias("__d"))
               .unionByName(h[PAYMENT[0]].select(F.col(HKEY).alias("__id"), F.col(PAYMENT[2]).alias("__d")))
               .unionByName(h[SPACE[0]].select(F.col(HKEY).alias("__id"), F.col(SPACE[2]).alias("__d")))
               .distinct())
    later = (contracts.join(changes, (contracts.ID_Contracts == changes["__id"])
                            & (changes["__d"] >= contracts.StartDate), "inner")
             .select("ID_Contracts", "Status", "MonthlyPayments", "RentedSpace",
                     F.col("__d").alias("StateDate")))
    starts = contracts.select("ID_Contracts", "Status", "MonthlyPayments", "RentedSpace",
                              F.col("StartDate").alias("StateDate"))
    points = starts.unionByName(later).distinct()
    dated = asof_dates(points, "ID_Contracts", "StateDate", {
        "__ls": (h[STATUS[0]], HKEY, STATUS[2]),
        "__lp": (h[PAYMENT[0]], HKEY, PAYMENT[2]),
        "__lr": (h[SPACE[0]], HKEY, SPACE[2]),
    })
    out = join_at(dated, "ID_Contracts", "__ls", h[STATUS[0]], HKEY, STATUS[2], {"Status": "__s"})
    out = join_at(out, "ID_Contracts", "__lp", h[PAYMENT[0]], HKEY, PAYMENT[2], {"MonthlyPayment": "__p"})
    out = join_at(out, "ID_Contracts", "__lr", h[SPACE[0]], HKEY, SPACE[2], {"RentedSpace": "__r"})
    return out.select("ID_Contracts", "StateDate",
                      _current_or_history("Status", "__s").alias("Status"),
                      _current_or_history("MonthlyPayments", "__p").alias("MonthlyPayment"),
                      F.coalesce(F.col("__r"), F.col("RentedSpace")).alias("RentedSpace"))


# ---------------------------------------------------------------- change log

UNION_CONTRACT_HISTORIES_SQL = """
SELECT 'status' AS source, 1 AS source_order, ID_Contract_Contracts, StatusChangeDate AS ChangeDate,
       Status, CAST(NULL AS DECIMAL(18,2)) AS MonthlyPayment, CAST(NULL AS BIGINT) AS RentedSpace
FROM contractstatushistory
UNION ALL
SELECT 'payment', 2, ID_Contract_Contracts, PaymentChangeDate, NULL, MonthlyPayment, NULL
FROM contractpaymenthistory
UNION ALL
SELECT 'space', 3, ID_Contract_Contracts, SpaceChangeDate, NULL, NULL, RentedSpace
FROM contractrentedspacehistory
"""


def union_contract_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three histories appended into one tagged change log; every row kept."""
    h = _histories(spark, base_dir)
    null = {"Status": T.StringType(), "MonthlyPayment": T.DecimalType(18, 2),
            "RentedSpace": T.LongType()}
    parts = []
    for order, (name, (table, value, ts)) in enumerate(
            (("status", STATUS), ("payment", PAYMENT), ("space", SPACE)), start=1):
        cols = [F.col(c) if c == value else F.lit(None).cast(t).alias(c) for c, t in null.items()]
        parts.append(h[table].select(F.lit(name).alias("source"), F.lit(order).alias("source_order"),
                                     HKEY, F.col(ts).alias("ChangeDate"), *cols))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CONTRACT_STATUS_MULTI_HOT_SQL = """
WITH cls AS (SELECT list_sort(list(DISTINCT Status)) AS classes FROM contractstatushistory
             WHERE Status IS NOT NULL),
     per AS (SELECT ID_Contract_Contracts, list(DISTINCT Status) FILTER (WHERE Status IS NOT NULL) AS st
             FROM contractstatushistory GROUP BY 1)
SELECT per.ID_Contract_Contracts, cls.classes,
       [CAST(CASE WHEN list_contains(COALESCE(per.st, []::VARCHAR[]), x) THEN 1 ELSE 0 END AS INTEGER)
        FOR x IN cls.classes] AS indicators
FROM per, cls
"""


def multi_hot(df: DataFrame, key: str, label: str, classes: list) -> DataFrame:
    """Indicator vector per key of which ``classes`` occur among its ``label`` values.

    Each position is a max over the group, so the aggregate is partial on the
    map side and a key with many rows never gathers them in one place.
    """
    ind = [F.max(F.when(F.col(label) == F.lit(c), 1).otherwise(0)).cast("int") for c in classes]
    return (df.groupBy(key)
            .agg(F.array(*ind).alias("indicators") if ind
                 else F.array().cast("array<int>").alias("indicators"))
            .select(key, F.array(*[F.lit(c) for c in classes]).cast("array<string>").alias("classes"),
                    "indicators"))


def contract_status_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract, which of all stored status values it has ever had."""
    h = read_table(spark, base_dir, STATUS[0]).select(HKEY, "Status")
    classes = sorted(r[0] for r in h.filter(F.col("Status").isNotNull())
                     .select("Status").distinct().collect())
    return multi_hot(h, HKEY, "Status", classes)


# ---------------------------------------------------------------- arrears

def payment_arrears(spark: SparkSession, base_dir: str, first: str = FIRST_MONTH,
                    last: str = LAST_MONTH) -> DataFrame:
    """Per contract and calendar month while it runs: payment due, payments received, shortfall.

    The amount due is the payment history's value current at the month end
    (the largest one when several changes tie), falling back to the contract's
    own monthly payment. Received amounts are summed per (contract, month)
    before the join, so a contract with very many payments is one row per
    month. Months run from the contract's start month to its end month (or
    ``last`` for open-ended contracts), clipped to ``first..last``.
    """
    f, l = parse_month(first, "first"), parse_month(last, "last")
    if f > l:
        raise ValueError(f"first month {first} is after last month {last}")
    contracts = read_table(spark, base_dir, "contracts")
    end_m = F.least(F.coalesce(month_index(F.col("EndDate")), F.lit(l)), F.lit(l))
    start_m = F.greatest(month_index(F.col("StartDate")), F.lit(f))
    months = (contracts.filter(start_m <= end_m)
              .select("ID_Contracts", "MonthlyPayments", F.explode(F.sequence(start_m, end_m)).alias("__m")))
    spans = month_spans(read_table(spark, base_dir, PAYMENT[0]), HKEY, PAYMENT[2], f, l, {PAYMENT[1]: "__due"})
    due = spans.groupBy(F.col(HKEY).alias("ID_Contracts"), "__m").agg(F.max("__due").alias("__due"))
    from kiln.plans.reports import distinct_payments
    paid = (distinct_payments(read_table(spark, base_dir, "payments")
                              .select("ID_Payment", "Contract_ID", "PaymentDate", "PaymentAmount"))
            .groupBy(F.col("Contract_ID").alias("ID_Contracts"), month_index(F.col("PaymentDate")).alias("__m"))
            .agg(F.sum("PaymentAmount").alias("__paid")))
    # The planner takes the amounts due for as small as their history and would broadcast every month of it.
    out = months.join(due.hint("merge"), ["ID_Contracts", "__m"], "left").join(paid, ["ID_Contracts", "__m"], "left")
    due_amount = F.coalesce(F.col("__due"), F.col("MonthlyPayments"))
    received = F.coalesce(F.col("__paid"), F.lit(0).cast("decimal(28,2)"))
    return out.select("ID_Contracts", F.floor(F.col("__m") / 12).cast("int").alias("Year"),
                      (F.col("__m") % 12 + 1).cast("int").alias("Month"),
                      due_amount.cast("decimal(18,2)").alias("Due"), received.cast("decimal(28,2)").alias("Received"),
                      (due_amount - received).cast("decimal(28,2)").alias("Shortfall"))


PAYMENT_ARREARS_SQL = f"""
WITH m AS (SELECT CAST(d AS DATE) AS ms, last_day(CAST(d AS DATE)) AS me
           FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-01', INTERVAL 1 MONTH) t(d)),
     cm AS (SELECT c.ID_Contracts, c.MonthlyPayments, m.ms, m.me FROM contracts c JOIN m
            ON date_trunc('month', c.StartDate) <= m.ms
           AND (c.EndDate IS NULL OR date_trunc('month', c.EndDate) >= m.ms)),
     l AS (SELECT cm.ID_Contracts, cm.ms, MAX(h.PaymentChangeDate) AS L FROM cm JOIN contractpaymenthistory h
           ON h.ID_Contract_Contracts = cm.ID_Contracts AND h.PaymentChangeDate <= cm.me GROUP BY 1, 2),
     due AS (SELECT l.ID_Contracts, l.ms, MAX(h.MonthlyPayment) AS d FROM l JOIN contractpaymenthistory h
             ON h.ID_Contract_Contracts = l.ID_Contracts AND h.PaymentChangeDate = l.L GROUP BY 1, 2),
     p AS (SELECT DISTINCT ID_Payment, Contract_ID, PaymentDate, PaymentAmount FROM payments),
     paid AS (SELECT Contract_ID, date_trunc('month', PaymentDate) AS ms, SUM(PaymentAmount) AS s FROM p GROUP BY 1, 2)
SELECT cm.ID_Contracts, CAST(year(cm.ms) AS INTEGER) AS Year, CAST(month(cm.ms) AS INTEGER) AS Month,
       CAST(COALESCE(due.d, cm.MonthlyPayments) AS DECIMAL(18,2)) AS Due,
       CAST(COALESCE(paid.s, 0) AS DECIMAL(28,2)) AS Received,
       CAST(COALESCE(due.d, cm.MonthlyPayments) - COALESCE(paid.s, 0) AS DECIMAL(28,2)) AS Shortfall
FROM cm LEFT JOIN due ON due.ID_Contracts = cm.ID_Contracts AND due.ms = cm.ms
LEFT JOIN paid ON paid.Contract_ID = cm.ID_Contracts AND paid.ms = cm.ms
"""
