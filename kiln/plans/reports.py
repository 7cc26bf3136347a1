"""Back-office reports: servers, contracts, monthly revenue, rendered contracts.

Each job is a function of ``(spark, base_dir, ...)`` that returns a DataFrame.
Jobs that produce report files take an ``out_dir``; when it is omitted a fresh
folder under the session's shared root is used.

Scale notes
-----------
* Payments are the largest table and one contract may hold a large share of
  them. Revenue by renter type therefore aggregates payments per
  (contract, month) before joining contracts, so the join sees at most one row
  per contract and month whatever the skew.
* Re-delivered payments (rows sharing ``ID_Payment``) are removed with one
  hash aggregate on the id; partial aggregation drops local copies map-side.
* Dimension joins (servers, models, employees, renters) are plain equi-joins:
  Spark broadcasts a side only when its measured size is under the broadcast
  threshold, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.dates import month_label, validate_range
from kiln.session import job_dir
from kiln.sources.tables import read_table
from kiln.sources.writers import (assert_file_order, assert_same_rows, read_documents,
                                  read_report, write_documents, write_report)

# ---------------------------------------------------------------- monthly revenue

MONTHLY_REVENUE_SCHEMA = T.StructType([
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Label", T.StringType()),
    T.StructField("TotalPayment", T.DecimalType(28, 2)),
])

MONTHLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT ID_Payment, PaymentDate, PaymentAmount FROM payments)
SELECT CAST(year(PaymentDate) AS INTEGER) AS Year,
       CAST(month(PaymentDate) AS INTEGER) AS Month,
       printf('%d-%02d', year(PaymentDate), month(PaymentDate)) AS Label,
       CAST(SUM(PaymentAmount) AS DECIMAL(28,2)) AS TotalPayment
FROM p GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per ``ID_Payment``: re-deliveries are exact copies, any one is kept."""
    return payments.dropDuplicates(["ID_Payment"])


def monthly_revenue_frame(payments: DataFrame, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """Sum of payment amounts per calendar month, bounds inclusive, in date order."""
    s, e = validate_range(start, end)
    p = payments.select("ID_Payment", "PaymentDate", "PaymentAmount")
    if s is not None:
        p = p.filter(F.col("PaymentDate") >= F.lit(s))
    if e is not None:
        p = p.filter(F.col("PaymentDate") <= F.lit(e))
    p = distinct_payments(p)
    agg = (p.groupBy(F.year("PaymentDate").alias("Year"), F.month("PaymentDate").alias("Month"))
           .agg(F.sum("PaymentAmount").cast(T.DecimalType(28, 2)).alias("TotalPayment")))
    return (agg.select("Year", "Month", month_label(F.col("Year"), F.col("Month")).alias("Label"),
                       "TotalPayment")
            .orderBy("Year", "Month"))


def monthly_revenue(spark: SparkSession, base_dir: str, start: str | None = None,
                    end: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue report: validated bounds, ordered CSV report, read back and checked."""
    validate_range(start, end)
    result = monthly_revenue_frame(read_table(spark, base_dir, "payments"), start, end)
    out = out_dir or job_dir(spark, "monthly_revenue")
    write_report(result, out, [F.col("Year"), F.col("Month")])
    back = read_report(spark, out, MONTHLY_REVENUE_SCHEMA)
    assert_same_rows(result, back, "monthly revenue report")
    return back.orderBy("Year", "Month")


MONTHLY_REVENUE_BY_RENTER_TYPE_SQL = """
WITH p AS (SELECT DISTINCT ID_Payment, Contract_ID, PaymentDate, PaymentAmount FROM payments)
SELECT CAST(year(p.PaymentDate) AS INTEGER) AS Year,
       CAST(month(p.PaymentDate) AS INTEGER) AS Month,
       c.RenterType,
       CAST(SUM(p.PaymentAmount) AS DECIMAL(28,2)) AS TotalPayment,
       COUNT(DISTINCT p.ID_Payment) AS Payments
FROM p LEFT JOIN contracts c ON c.ID_Contracts = p.Contract_ID
GROUP BY 1, 2, 3
"""


def monthly_revenue_by_renter_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals and payment counts split by the paying contract's renter type.

    Payments are first reduced to one row per (contract, month) so the join to
    contracts is bounded per key even when one contract holds many payments.
    """
    payments = distinct_payments(read_table(spark, base_dir, "payments").select(
        "ID_Payment", "Contract_ID", "PaymentDate", "PaymentAmount"))
    per_contract = (payments
                    .groupBy("Contract_ID", F.year("PaymentDate").alias("Year"),
                             F.month("PaymentDate").alias("Month"))
                    .agg(F.sum("PaymentAmount").alias("amount"), F.count(F.lit(1)).alias("n")))
    contracts = read_table(spark, base_dir, "contracts").select("ID_Contracts", "RenterType")
    joined = per_contract.join(contracts, per_contract.Contract_ID == contracts.ID_Contracts, "left")
    return (joined.groupBy("Year", "Month", "RenterType")
            .agg(F.sum("amount").cast(T.DecimalType(28, 2)).alias("TotalPayment"),
                 F.sum("n").cast("bigint").alias("Payments")))


# ---------------------------------------------------------------- server report

SERVER_STATISTICS_SCHEMA = T.StructType([
    T.StructField("ID_Server", T.LongType()),
    T.StructField("Adress", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("ServerModel", T.StringType()),
    T.StructField("StorageLeft", T.LongType()),
    T.StructField("MonthlyRentCost", T.DecimalType(18, 2)),
    T.StructField("TechnicianSurname", T.StringType()),
    T.StructField("TechnicianName", T.StringType()),
])


def server_statistics_frame(servers: DataFrame, models: DataFrame, employees: DataFrame) -> DataFrame:
    s, m, e = servers.alias("s"), models.alias("m"), employees.alias("e")
    return (s.join(m, F.col("s.Model_ID") == F.col("m.ID_Model"), "inner")
            .join(e, F.col("s.Technician_ID") == F.col("e.ID_Employee"), "inner")
            .select(F.col("s.ID_Server"), F.col("s.Adress"), F.col("s.City"),
                    F.col("m.ModelName").alias("ServerModel"), F.col("s.StorageLeft"),
                    F.col("s.MonthlyRentCost"), F.col("e.Surname").alias("TechnicianSurname"),
                    F.col("e.Name").alias("TechnicianName")))


def server_statistics(spark: SparkSession, base_dir: str, order: str = "asc",
                      out_dir: str | None = None) -> DataFrame:
    """Each server with its model and technician, written as an ordered report file."""
    direction = (order or "").strip().lower()
    if direction not in ("asc", "desc", "ascending", "descending"):
        raise ValueError(f"order must be ascending or descending, got {order!r}")
    descending = direction.startswith("desc")
    key = F.col("ID_Server").desc() if descending else F.col("ID_Server").asc()
    result = server_statistics_frame(read_table(spark, base_dir, "servers"),
                                     read_table(spark, base_dir, "models"),
                                     read_table(spark, base_dir, "employees"))
    out = out_dir or job_dir(spark, "server_statistics")
    write_report(result, out, [key])
    back = read_report(spark, out, SERVER_STATISTICS_SCHEMA)
    assert_same_rows(result, back, "server report")
    assert_file_order(spark, out, SERVER_STATISTICS_SCHEMA, "ID_Server", descending)
    return back.orderBy(key)


# ---------------------------------------------------------------- contract report

CONTRACT_DETAILS_SCHEMA = T.StructType([
    T.StructField("ID_Contracts", T.LongType()),
    T.StructField("RenterSurname", T.StringType()),
    T.StructField("RenterName", T.StringType()),
    T.StructField("RenterLegalName", T.StringType()),
    T.StructField("RentedSpace", T.LongType()),
    T.StructField("MonthlyPayments", T.DecimalType(18, 2)),
    T.StructField("StartDate", T.DateType()),
    T.StructField("EndDate", T.DateType()),
    T.StructField("RenterType", T.StringType()),
    T.StructField("ServerAdress", T.StringType()),
    T.StructField("ServerCity", T.StringType()),
    T.StructField("SellerSurname", T.StringType()),
    T.StructField("SellerName", T.StringType()),
    T.StructField("SellerAccountNumber", T.StringType()),
])

CONTRACT_LOOKUP_ID = 1


def polymorphic_join(base: DataFrame, type_col: str, id_col: str,
                     targets: list[tuple[str, DataFrame, str, dict[str, str]]]) -> DataFrame:
    """Resolve a foreign key whose target table is chosen by a discriminator column.

    ``targets`` holds (type value, table, key column, {source column: output name}).
    The type test sits inside each join condition, so rows of another type (or an
    unknown type) get nulls and ids shared by two tables never leak across types.
    """
    out = base
    for i, (type_value, table, key, cols) in enumerate(targets):
        t = table.select(F.col(key).alias(f"__k{i}"),
                         *[F.col(c).alias(a) for c, a in cols.items()])
        cond = (F.col(id_col) == F.col(f"__k{i}")) & (F.col(type_col) == F.lit(type_value))
        out = out.join(t, cond, "left").drop(f"__k{i}")
    return out


def contract_details_frame(contracts: DataFrame, individuals: DataFrame, legals: DataFrame,
                           servers: DataFrame, employees: DataFrame) -> DataFrame:
    resolved = polymorphic_join(
        contracts, "RenterType", "Renter_ID",
        [("Individual", individuals, "ID_RenterIndividual",
          {"Surname": "RenterSurname", "Name": "RenterName"}),
         ("Legal", legals, "ID_RenterLegal", {"Name": "RenterLegalName"})])
    srv = servers.select(F.col("ID_Server"), F.col("Adress").alias("ServerAdress"),
                         F.col("City").alias("ServerCity"))
    emp = employees.select(F.col("ID_Employee"), F.col("Surname").alias("SellerSurname"),
                           F.col("Name").alias("SellerName"),
                           F.col("AccountNumber").alias("SellerAccountNumber"))
    joined = (resolved.join(srv, resolved.Server_ID == srv.ID_Server, "inner")
              .join(emp, resolved.Seller_ID == emp.ID_Employee, "inner"))
    return joined.select(*[f.name for f in CONTRACT_DETAILS_SCHEMA.fields])


def _contract_inputs(spark: SparkSession, base_dir: str, contract_id: int | None = None):
    contracts = read_table(spark, base_dir, "contracts")
    if contract_id is not None:
        contracts = contracts.filter(F.col("ID_Contracts") == F.lit(int(contract_id)))
    return (contracts, read_table(spark, base_dir, "renterindividual"),
            read_table(spark, base_dir, "renterlegal"), read_table(spark, base_dir, "servers"),
            read_table(spark, base_dir, "employees"))


def contract_details(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contract report for all contracts, written with a header and read back."""
    result = contract_details_frame(*_contract_inputs(spark, base_dir))
    out = out_dir or job_dir(spark, "contract_details")
    write_report(result, out, [F.col("ID_Contracts")])
    back = read_report(spark, out, CONTRACT_DETAILS_SCHEMA)
    assert_same_rows(result, back, "contract report")
    return back


def contract_lookup(spark: SparkSession, base_dir: str,
                    contract_id: int = CONTRACT_LOOKUP_ID) -> DataFrame:
    """The contract report row of one contract; empty when the id is unknown.

    The id filter is applied to the contracts scan (pushed into Parquet), so the
    joins see a single row on that side.
    """
    if contract_id is None or isinstance(contract_id, bool):
        raise ValueError("contract_id must be an integer")
    return contract_details_frame(*_contract_inputs(spark, base_dir, int(contract_id)))


# ---------------------------------------------------------------- period check

VALIDATE_CONTRACT_PERIODS_SQL = """
SELECT ID_Contracts,
       CASE WHEN StartDate IS NULL THEN 'missing_start'
            WHEN EndDate IS NULL THEN 'open'
            WHEN EndDate < StartDate THEN 'reversed' ELSE 'ok' END AS Verdict,
       CAST(EndDate - StartDate AS INTEGER) AS Days
FROM contracts
"""


def period_verdict(start: str, end: str) -> F.Column:
    return (F.when(F.col(start).isNull(), F.lit("missing_start"))
            .when(F.col(end).isNull(), F.lit("open"))
            .when(F.col(end) < F.col(start), F.lit("reversed"))
            .otherwise(F.lit("ok")))


def validate_contract_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract: 'ok', 'open', 'reversed' or 'missing_start', and the length in days."""
    c = read_table(spark, base_dir, "contracts").select("ID_Contracts", "StartDate", "EndDate")
    return c.select("ID_Contracts", period_verdict("StartDate", "EndDate").alias("Verdict"),
                    F.datediff("EndDate", "StartDate").cast("int").alias("Days"))


# ---------------------------------------------------------------- mail merge

# Our own contract wording. Fields in braces are filled per contract; a field may repeat.
INDIVIDUAL_TEMPLATE = """STORAGE RENTAL AGREEMENT (private renter)

Renter: {renter_surname} {renter_name}
The renter {renter_surname} rents storage space on a server of the provider.
Monthly payment: {monthly_payment}
Term: from {start_date} to {end_date}
Signed for the provider by {seller_surname} {seller_name}.
Questions about this agreement: {email}
"""

LEGAL_TEMPLATE = """STORAGE RENTAL AGREEMENT (company renter)

Renter: {renter_legal_name}
The company {renter_legal_name} rents storage space on a server of the provider.
Monthly payment: {monthly_payment}
Term: from {start_date} to {end_date}
Signed for the provider by {seller_surname} {seller_name}.
Questions about this agreement: {email}
"""

TEMPLATE_FIELDS = ("renter_surname", "renter_name", "renter_legal_name", "monthly_payment",
                   "start_date", "end_date", "seller_surname", "seller_name", "email")

CONTACT_EMAIL = "contracts@example.org"


def _clean_text(c: F.Column) -> F.Column:
    """Drop characters that are not valid text: invalid byte sequences and control codes."""
    valid = F.regexp_replace(F.make_valid_utf8(c), "�", "")
    return F.regexp_replace(valid, r"[\p{Cc}&&[^\n\t]]", "")


def render_template(template: str, values: dict[str, F.Column]) -> F.Column:
    """Fill ``{field}`` placeholders with column values; null renders blank.

    The template is split on the driver into literal and field pieces once; the
    per-row work is a single JVM-side ``concat``.
    """
    import re
    parts: list[F.Column] = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(values[m.group(1)], F.lit("")))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def render_documents_frame(details: DataFrame, email: str = CONTACT_EMAIL) -> DataFrame:
    text = {
        "renter_surname": _clean_text(F.col("RenterSurname")),
        "renter_name": _clean_text(F.col("RenterName")),
        "renter_legal_name": _clean_text(F.col("RenterLegalName")),
        "monthly_payment": F.col("MonthlyPayments").cast("decimal(18,2)").cast("string"),
        "start_date": F.date_format("StartDate", "yyyy-MM-dd"),
        "end_date": F.date_format("EndDate", "yyyy-MM-dd"),
        "seller_surname": _clean_text(F.col("SellerSurname")),
        "seller_name": _clean_text(F.col("SellerName")),
        "email": F.lit(email),
    }
    individual = dict(text, renter_legal_name=F.lit(""))
    legal = dict(text, renter_surname=F.lit(""), renter_name=F.lit(""))
    template = (F.when(F.col("RenterType") == "Individual", F.lit("individual"))
                .when(F.col("RenterType") == "Legal", F.lit("legal")))
    document = (F.when(template == "individual", render_template(INDIVIDUAL_TEMPLATE, individual))
                .when(template == "legal", render_template(LEGAL_TEMPLATE, legal)))
    return details.select("ID_Contracts", template.alias("Template"), document.alias("Document"))


def render_rental_contracts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            email: str = CONTACT_EMAIL) -> DataFrame:
    """Render a contract document per contract, write them line by line, read them back."""
    details = contract_details_frame(*_contract_inputs(spark, base_dir))
    docs = render_documents_frame(details, email)
    out = out_dir or job_dir(spark, "render_rental_contracts")
    write_documents(docs, out, "ID_Contracts", "Document", "Template")
    back = read_documents(spark, out, "ID_Contracts", "Document", "Template")
    written = docs.filter(F.col("Document").isNotNull())
    assert_same_rows(written.select("ID_Contracts", "Template", "Document"),
                     back.select("ID_Contracts", "Template", "Document"), "rendered contracts")
    # Rows without a template have no document and are returned with nulls.
    return docs


# ---------------------------------------------------------------- revenue by location and model

REVENUE_BY_CITY_AND_MODEL_SQL = """
WITH p AS (SELECT DISTINCT ID_Payment, Contract_ID, PaymentDate, PaymentAmount FROM payments)
SELECT CAST(year(p.PaymentDate) AS INTEGER) AS Year, CAST(month(p.PaymentDate) AS INTEGER) AS Month,
       lower(trim(s.City)) AS City, lower(trim(m.ModelName)) AS ServerModel,
       CAST(SUM(p.PaymentAmount) AS DECIMAL(28,2)) AS TotalPayment, COUNT(*) AS Payments
FROM p LEFT JOIN contracts c ON c.ID_Contracts = p.Contract_ID
LEFT JOIN servers s ON s.ID_Server = c.Server_ID
LEFT JOIN models m ON m.ID_Model = s.Model_ID
GROUP BY 1, 2, 3, 4
"""


def revenue_by_city_and_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly payment totals by server city and server model, for capacity planning.

    City and model names are trimmed and lower-cased, so spelling variants of
    one city or model fall into one group. Payments whose contract, server or
    model is unknown land in the null groups and still count. Payments are
    summed per (contract, month) first, so the joins see at most one row per
    contract and month.
    """
    payments = distinct_payments(read_table(spark, base_dir, "payments").select(
        "ID_Payment", "Contract_ID", "PaymentDate", "PaymentAmount"))
    per_contract = (payments.groupBy("Contract_ID", F.year("PaymentDate").alias("Year"),
                                     F.month("PaymentDate").alias("Month"))
                    .agg(F.sum("PaymentAmount").alias("amount"), F.count(F.lit(1)).alias("n")))
    contracts = read_table(spark, base_dir, "contracts").select("ID_Contracts", "Server_ID")
    servers = read_table(spark, base_dir, "servers").select(
        "ID_Server", F.lower(F.trim("City")).alias("City"), "Model_ID")
    models = read_table(spark, base_dir, "models").select(
        "ID_Model", F.lower(F.trim("ModelName")).alias("ServerModel"))
    joined = (per_contract.join(contracts, per_contract.Contract_ID == contracts.ID_Contracts, "left")
              .join(servers, F.col("Server_ID") == servers.ID_Server, "left")
              .join(models, F.col("Model_ID") == models.ID_Model, "left"))
    return (joined.groupBy("Year", "Month", "City", "ServerModel")
            .agg(F.sum("amount").cast(T.DecimalType(28, 2)).alias("TotalPayment"),
                 F.sum("n").cast("bigint").alias("Payments")))
