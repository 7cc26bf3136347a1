"""Back-office analyses over time: customer accounts, restated revenue, server load.

Each job is a function of ``(spark, base_dir)``. The large tables are summed
before any join, so a contract, renter or server with very many rows costs no
more than one row per key (or per key and date) after the first aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.dates import month_end, month_index
from kiln.plans.reports import distinct_payments
from kiln.sources.tables import read_table

# ---------------------------------------------------------------- customer accounts

RENTER_ACCOUNTS_SQL = """
WITH p AS (SELECT DISTINCT ID_Payment, Contract_ID, PaymentDate, PaymentAmount FROM payments),
r AS (SELECT 'Individual' AS RenterType, ID_RenterIndividual AS Renter_ID, Surname, Name FROM renterindividual
      UNION ALL SELECT 'Legal', ID_RenterLegal, NULL, Name FROM renterlegal),
c AS (SELECT ID_Contracts, r.RenterType, r.Renter_ID FROM contracts LEFT JOIN r USING (RenterType, Renter_ID)),
paid AS (SELECT c.RenterType, c.Renter_ID, COUNT(*) AS Payments, SUM(PaymentAmount) AS TotalPaid,
                MAX(PaymentDate) AS LastPaymentDate
         FROM p LEFT JOIN c ON c.ID_Contracts = p.Contract_ID GROUP BY 1, 2),
held AS (SELECT RenterType, Renter_ID, COUNT(*) AS Contracts FROM c GROUP BY 1, 2)
SELECT a.RenterType, a.Renter_ID, a.Surname, a.Name, COALESCE(Contracts, 0) AS Contracts,
       COALESCE(Payments, 0) AS Payments, CAST(TotalPaid AS DECIMAL(28,2)) AS TotalPaid, LastPaymentDate
FROM (SELECT * FROM r UNION ALL SELECT NULL, NULL, NULL, NULL) a
LEFT JOIN held ON held.RenterType IS NOT DISTINCT FROM a.RenterType AND held.Renter_ID IS NOT DISTINCT FROM a.Renter_ID
LEFT JOIN paid ON paid.RenterType IS NOT DISTINCT FROM a.RenterType AND paid.Renter_ID IS NOT DISTINCT FROM a.Renter_ID
"""


def _account_totals() -> list[Column]:
    return [F.coalesce(F.sum("Contracts"), F.lit(0)).cast("bigint").alias("Contracts"),
            F.coalesce(F.sum("Payments"), F.lit(0)).cast("bigint").alias("Payments"),
            F.sum("TotalPaid").cast("decimal(28,2)").alias("TotalPaid"),
            F.max("LastPaymentDate").alias("LastPaymentDate")]


def renter_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ledger: every renter with their contracts and the money received from them.

    A contract belongs to the renter named by its exact renter type and id.
    One more row, with a null renter, holds the contracts and payments that
    belong to nobody, so the ledger adds up to all contracts and payments.
    """
    individuals = read_table(spark, base_dir, "renterindividual").select(
        F.lit("Individual").alias("RenterType"), F.col("ID_RenterIndividual").alias("Renter_ID"), "Surname", "Name")
    companies = read_table(spark, base_dir, "renterlegal").select(
        F.lit("Legal").alias("RenterType"), F.col("ID_RenterLegal").alias("Renter_ID"),
        F.lit(None).cast("string").alias("Surname"), "Name")
    renters = individuals.unionByName(companies)

    received = (distinct_payments(read_table(spark, base_dir, "payments").select(
                    "ID_Payment", "Contract_ID", "PaymentDate", "PaymentAmount"))
                .groupBy("Contract_ID")
                .agg(F.count(F.lit(1)).alias("Payments"), F.sum("PaymentAmount").alias("TotalPaid"),
                     F.max("PaymentDate").alias("LastPaymentDate")))
    contracts = read_table(spark, base_dir, "contracts").select(
        "ID_Contracts", "RenterType", "Renter_ID", F.lit(1).alias("Contracts"))
    accounts = (contracts.join(received, F.col("ID_Contracts") == F.col("Contract_ID"), "full")
                .groupBy("RenterType", "Renter_ID").agg(*_account_totals()))

    key = ["RenterType", "Renter_ID"]
    columns = [*key, "Surname", "Name", "Contracts", "Payments", "TotalPaid", "LastPaymentDate"]
    known = renters.join(accounts, key, "left").fillna(0, ["Contracts", "Payments"]).select(*columns)
    nobody = accounts.join(renters.select(*key), key, "left_anti").agg(*_account_totals())
    return known.unionByName(nobody, allowMissingColumns=True)


# ---------------------------------------------------------------- revenue as reported

REVENUE_AS_REPORTED_SQL = """
WITH p AS (SELECT DISTINCT ID_Payment, date_trunc('month', PaymentDate)::DATE AS m, RecordedAt, PaymentAmount
           FROM payments),
reports AS (SELECT m, unnest(generate_series(m::TIMESTAMP, (SELECT date_trunc('month', max(RecordedAt)) FROM payments)::TIMESTAMP,
                                             INTERVAL 1 MONTH)) AS r
            FROM (SELECT DISTINCT m FROM p WHERE m IS NOT NULL))
SELECT CAST(year(reports.m) AS INTEGER) AS Year, CAST(month(reports.m) AS INTEGER) AS Month,
       CAST(year(r) AS INTEGER) AS ReportYear, CAST(month(r) AS INTEGER) AS ReportMonth,
       COUNT(ID_Payment) AS Payments, CAST(SUM(PaymentAmount) AS DECIMAL(28,2)) AS TotalPayment
FROM reports LEFT JOIN p ON p.m = reports.m AND RecordedAt < r + INTERVAL 1 MONTH
GROUP BY reports.m, r
"""


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def revenue_as_reported(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's revenue as every later month-end report would have shown it.

    Payments are summed per month paid and month recorded; what follows works
    on those sums, whose number is bounded by the calendar.
    """
    payments = distinct_payments(read_table(spark, base_dir, "payments").select(
        "ID_Payment", "PaymentDate", "PaymentAmount", "RecordedAt"))
    sums = (payments.groupBy(_month_number("PaymentDate").alias("paid"), _month_number("RecordedAt").alias("recorded"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("PaymentAmount").alias("amount"))
            .withColumn("last", F.max("recorded").over(Window.partitionBy(F.lit(0))))
            .filter(F.col("paid").isNotNull()))
    # Each month gets an empty entry for every report, so that no report is missing.
    reports = (sums.select("paid", "last").distinct().filter("paid <= last")
               .select("paid", F.explode(F.sequence("paid", "last")).alias("report")))
    entries = (sums.filter(F.col("recorded").isNotNull())
               .select("paid", F.greatest("paid", "recorded").alias("report"), "n", "amount")
               .join(reports.select("paid").distinct(), "paid", "left_semi")
               .unionByName(reports, allowMissingColumns=True)
               .groupBy("paid", "report").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("paid").orderBy("report")

    def year(month: str) -> Column:
        return F.floor(F.col(month) / 12).cast("int")

    return entries.select(
        year("paid").alias("Year"), (F.col("paid") % 12 + 1).cast("int").alias("Month"),
        year("report").alias("ReportYear"), (F.col("report") % 12 + 1).cast("int").alias("ReportMonth"),
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint").alias("Payments"),
        F.sum("amount").over(so_far).cast("decimal(28,2)").alias("TotalPayment"))


# ---------------------------------------------------------------- server load

SERVER_PEAK_LOAD_SQL = """
WITH h AS (SELECT ID_Contract_Contracts AS c, SpaceChangeDate AS d, MAX(RentedSpace) AS s
           FROM contractrentedspacehistory GROUP BY 1, 2),
days AS (SELECT Server_ID, StartDate AS d FROM contracts
         UNION SELECT Server_ID, h.d FROM contracts JOIN h ON h.c = ID_Contracts),
running AS (SELECT days.Server_ID, days.d, k.ID_Contracts AS c, k.RentedSpace
            FROM days JOIN contracts k ON k.Server_ID = days.Server_ID AND k.StartDate <= days.d
                                      AND (k.EndDate IS NULL OR k.EndDate >= days.d)),
loads AS (SELECT Server_ID, running.d, SUM(COALESCE(h.s, RentedSpace, 0)) AS space, COUNT(*) AS n
          FROM running ASOF LEFT JOIN h ON h.c = running.c AND h.d <= running.d GROUP BY 1, 2),
peaks AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY Server_ID ORDER BY space DESC, d) = 1)
SELECT ID_Server, CAST(space AS BIGINT) AS PeakSpace, d AS PeakDate, n AS Contracts
FROM servers LEFT JOIN peaks ON Server_ID = ID_Server
"""


def server_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each server, the most space ever rented on it at once, and the first such day.

    A contract's life is cut into spans of constant space. Each span adds its
    space on its first day and takes it back after its last, and the running
    sum per server over those days is the load. The sum sees one row per server
    and day, however many contracts a server has.
    """
    contracts = (read_table(spark, base_dir, "contracts").filter("StartDate IS NOT NULL AND Server_ID IS NOT NULL")
                 .select("ID_Contracts", "Server_ID", "StartDate", "EndDate",
                         F.coalesce("RentedSpace", F.lit(0)).alias("agreed")))
    changes = (read_table(spark, base_dir, "contractrentedspacehistory").filter("SpaceChangeDate IS NOT NULL")
               .groupBy(F.col("ID_Contract_Contracts").alias("ID_Contracts"), F.col("SpaceChangeDate").alias("since"))
               .agg(F.max("RentedSpace").alias("changed")))
    # The agreed space holds before the first change; its null date sorts first.
    points = contracts.join(changes, "ID_Contracts").unionByName(contracts, allowMissingColumns=True)
    following = F.lead("since").over(Window.partitionBy("ID_Contracts").orderBy(F.asc_nulls_first("since")))
    spans = (points.withColumn("until", F.least(F.date_sub(following, 1), "EndDate"))
             .select("Server_ID", F.greatest("since", "StartDate").alias("first"), "until",
                     F.coalesce("changed", "agreed").alias("space"))
             .filter("until IS NULL OR first <= until"))
    steps = spans.select("Server_ID", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.col("space"), F.lit(1).alias("n")),
        F.struct(F.date_add("until", 1).alias("day"), (-F.col("space")).alias("space"), F.lit(-1).alias("n")))))
    daily = steps.filter("day IS NOT NULL").groupBy("Server_ID", "day").agg(F.sum("space").alias("space"), F.sum("n").alias("n"))
    so_far = Window.partitionBy("Server_ID").orderBy("day")
    peaks = (daily.select("Server_ID", "day", F.sum("space").over(so_far).alias("load"), F.sum("n").over(so_far).alias("running"))
             .filter("running > 0").groupBy("Server_ID")
             .agg(F.max_by(F.struct("load", "day", "running"),
                           F.struct("load", -F.unix_date("day"))).alias("peak")))
    servers = read_table(spark, base_dir, "servers").select("ID_Server")
    return servers.join(peaks, F.col("ID_Server") == F.col("Server_ID"), "left").select(
        "ID_Server", F.col("peak.load").alias("PeakSpace"), F.col("peak.day").alias("PeakDate"),
        F.col("peak.running").alias("Contracts"))


# ---------------------------------------------------------------- customer retention

RENTER_RETENTION_SQL = """
WITH r AS (SELECT 'Individual' AS RenterType, ID_RenterIndividual AS Renter_ID FROM renterindividual
           UNION ALL SELECT 'Legal', ID_RenterLegal FROM renterlegal),
c AS (SELECT RenterType, Renter_ID, StartDate, COALESCE(EndDate, DATE '9999-12-31') AS EndDate
      FROM contracts JOIN r USING (RenterType, Renter_ID) WHERE EndDate IS NULL OR EndDate >= StartDate),
came AS (SELECT RenterType, Renter_ID, date_trunc('month', MIN(StartDate)) AS Cohort FROM c GROUP BY 1, 2),
sizes AS (SELECT Cohort, COUNT(*) AS Renters FROM came GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(MIN(Cohort), (SELECT date_trunc('month', MAX(StartDate)) FROM c), INTERVAL 1 MONTH)) AS DATE) AS M FROM sizes),
running AS (SELECT Cohort, M, COUNT(DISTINCT (c.RenterType, c.Renter_ID)) AS Active
            FROM c JOIN came USING (RenterType, Renter_ID) JOIN months ON last_day(M) BETWEEN StartDate AND EndDate GROUP BY 1, 2)
SELECT CAST(year(Cohort) AS INT) AS CohortYear, CAST(month(Cohort) AS INT) AS CohortMonth, CAST(year(M) AS INT) AS Year,
       CAST(month(M) AS INT) AS Month, Renters, COALESCE(Active, 0) AS Active
FROM sizes JOIN months ON M >= Cohort LEFT JOIN running USING (Cohort, M)
"""


def renter_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the renters who came in each month, how many had a running contract at each later month end.

    A renter comes with their first contract. The months in which any of a renter's
    contracts runs are cut into spans that don't overlap, so only the starts and ends of
    spans are summed per cohort, and no contract is expanded to months.
    """
    key = ["RenterType", "Renter_ID"]
    renters = (read_table(spark, base_dir, "renterindividual").select(F.lit("Individual").alias(key[0]), F.col("ID_RenterIndividual").alias(key[1]))
               .unionByName(read_table(spark, base_dir, "renterlegal").select(F.lit("Legal").alias(key[0]), F.col("ID_RenterLegal").alias(key[1]))))
    contracts = (read_table(spark, base_dir, "contracts").filter("EndDate IS NULL OR EndDate >= StartDate").join(renters, key, "left_semi"))
    latest = F.lit(contracts.agg(F.max(month_index(F.col("StartDate")))).first()[0]).cast("int")
    # The last month whose last day is still in the contract; the day after the end tells.
    until = F.coalesce(month_index(F.date_add("EndDate", 1)) - 1, latest)
    spans = (contracts.groupBy(*key, month_index(F.col("StartDate")).alias("first")).agg(F.max(F.least(until, latest)).alias("last")))
    own = Window.partitionBy(*key)
    covered = F.max("last").over(own.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    parts = (spans.withColumn("cohort", F.min("first").over(own))
             .withColumn("from", F.greatest("first", F.coalesce(covered + 1, F.col("first"))))
             .withColumn("new", F.col("first") == F.col("cohort")))

    sizes = parts.groupBy("cohort").agg(F.count_if("new").alias("Renters"))
    edges = F.explode(F.array(F.struct(F.col("from").alias("m"), F.lit(1).alias("change")),
                              F.struct((F.col("last") + 1).alias("m"), F.lit(-1).alias("change"))))
    changes = parts.filter("last >= `from`").select("cohort", edges.alias("e")).groupBy("cohort", "e.m").agg(F.sum("e.change").alias("change"))
    grid = sizes.withColumn("m", F.explode(F.sequence(F.col("cohort"), latest)))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("cohort").orderBy("m"))

    def year_month(column, prefix=""):
        day = month_end(F.col(column))
        return F.year(day).alias(f"{prefix}Year"), F.month(day).alias(f"{prefix}Month")

    return grid.join(changes, ["cohort", "m"], "left").select(
        *year_month("cohort", "Cohort"), *year_month("m"), "Renters", running.alias("Active"))


# ---------------------------------------------------------------- payments that don't fit

UNUSUAL_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT ID_Payment, Contract_ID, PaymentDate, PaymentAmount FROM payments
           WHERE Contract_ID IS NOT NULL AND PaymentAmount > 0),
u AS (SELECT Contract_ID, quantile_disc(PaymentAmount, 0.5) AS UsualAmount FROM p GROUP BY 1)
SELECT p.*, UsualAmount FROM p JOIN u USING (Contract_ID) WHERE 2 * PaymentAmount < UsualAmount OR PaymentAmount > 2 * UsualAmount
"""


def unusual_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of less than half or more than twice the amount usually paid on their contract.

    The usual amount is the lower median of the contract's positive payments. Tasks count
    amounts before they are shuffled, so a contract with very many payments moves few rows.
    """
    payments = distinct_payments(read_table(spark, base_dir, "payments").select(
        "ID_Payment", "Contract_ID", "PaymentDate", "PaymentAmount").filter("Contract_ID IS NOT NULL AND PaymentAmount > 0"))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY PaymentAmount)").cast("decimal(18,2)")
    usual = payments.groupBy("Contract_ID").agg(median.alias("UsualAmount"))
    return payments.join(usual, "Contract_ID").filter("2 * PaymentAmount < UsualAmount OR PaymentAmount > 2 * UsualAmount").select(
        "ID_Payment", "Contract_ID", "PaymentDate", "PaymentAmount", "UsualAmount")
