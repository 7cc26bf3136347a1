"""Table maintenance jobs: describe, browse, keyed edits, ingestion, payment loads.

Edits never overwrite their input: each writes a new table version under an
output root (a fresh folder under the session's shared root by default) and
returns that version read back. Jobs that "replace" earlier output on a rerun
write the next numbered version; readers take the highest one.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import edits
from kiln.plans.reports import distinct_payments
from kiln.session import job_dir
from kiln.sources.tables import (HISTORY_TABLES, RENTAL_SCHEMAS, SCHEMAS, read_table)
from kiln.sources.writers import write_version

DESCRIBED_TABLES = ("models", "employees", "servers", "renterindividual", "renterlegal",
                    "contracts", "payments", "contractstatushistory", "contractpaymenthistory",
                    "contractrentedspacehistory", "garment_images", "reviews")


def _keyless(name: str) -> bool:
    return name in HISTORY_TABLES


def write_parts(df: DataFrame, rows: int, rows_per_file: int = 2_000_000) -> int:
    """Number of write tasks: the cluster's parallelism, more only for very large outputs.

    Writes take their partitioning from the last shuffle, which follows the
    session's batch setting; sizing them by rows keeps files few and large.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / rows_per_file))


# ---------------------------------------------------------------- describe

def describe_tables(spark: SparkSession, base_dir: str,
                    tables: tuple[str, ...] = DESCRIBED_TABLES) -> DataFrame:
    """Columns and types in stored order, declared key, row count and distinct keys per table.

    Names and types come from the stored schema (no data read). Counts for all
    tables are one job: a union of single-row aggregates.
    """
    parts = []
    for name in tables:
        df = read_table(spark, base_dir, name)
        names = [f.name for f in df.schema.fields]
        types = [f.dataType.simpleString() for f in df.schema.fields]
        key = None if _keyless(name) else names[0]
        aggs = [F.count(F.lit(1)).alias("row_count"),
                (F.count_distinct(F.col(key)) if key else F.lit(None).cast("bigint")).alias("distinct_keys")]
        parts.append(df.agg(*aggs).select(
            F.lit(name).alias("table_name"),
            F.array(*[F.lit(n) for n in names]).alias("column_names"),
            F.array(*[F.lit(t) for t in types]).alias("column_types"),
            F.lit(key).cast("string").alias("key_column"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("distinct_keys").cast("bigint").alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _describe_sql() -> str:
    rows = []
    for name in DESCRIBED_TABLES:
        cols = [f.name for f in SCHEMAS[name].fields]
        types = [f.dataType.simpleString() for f in SCHEMAS[name].fields]
        key = None if _keyless(name) else cols[0]
        lst = lambda xs: "[" + ", ".join(f"'{x}'" for x in xs) + "]"
        rows.append(
            f"SELECT '{name}' AS table_name, {lst(cols)} AS column_names, {lst(types)} AS column_types, "
            + (f"'{key}'" if key else "CAST(NULL AS VARCHAR)") + " AS key_column, "
            + "COUNT(*) AS row_count, "
            + (f"COUNT(DISTINCT {key})" if key else "CAST(NULL AS BIGINT)") + f" AS distinct_keys FROM {name}")
    return "\nUNION ALL\n".join(rows)


DESCRIBE_TABLES_SQL = _describe_sql()


# ---------------------------------------------------------------- browse

BROWSE_COLUMNS = ("ID_Contracts", "RenterType", "MonthlyPayments")
BROWSE_CONDITIONS = {"Status": ("=", "Active"), "StartDate": (">=", "2024-01-01")}
BROWSE_LIMIT = 1000

BROWSE_CONTRACTS_SQL = f"""
SELECT ID_Contracts, RenterType, MonthlyPayments FROM contracts
WHERE Status = 'Active' AND StartDate >= DATE '2024-01-01'
ORDER BY ID_Contracts LIMIT {BROWSE_LIMIT}
"""


def browse_contracts(spark: SparkSession, base_dir: str, columns=BROWSE_COLUMNS,
                     conditions=None, limit: int = BROWSE_LIMIT) -> DataFrame:
    """Chosen contract columns filtered by per-column conditions, first ``limit`` by id."""
    conds = BROWSE_CONDITIONS if conditions is None else conditions
    return edits.browse(read_table(spark, base_dir, "contracts"), list(columns), conds,
                        limit, "ID_Contracts")


# ---------------------------------------------------------------- keyed edits

UPDATE_IDS = "1, 7, 7, 999999999999"
UPDATE_VALUES = {"Status": "Closed", "EndDate": "2026-12-31"}
DELETE_IDS = "2, 3, 3, 999999999999"

UPDATE_CONTRACT_ROWS_SQL = """
SELECT ID_Contracts, Renter_ID, RenterType, Server_ID, Seller_ID, RentedSpace, MonthlyPayments,
       StartDate,
       CASE WHEN ID_Contracts IN (1, 7, 999999999999) THEN DATE '2026-12-31' ELSE EndDate END AS EndDate,
       CASE WHEN ID_Contracts IN (1, 7, 999999999999) THEN 'Closed' ELSE Status END AS Status
FROM contracts
"""

DELETE_CONTRACT_ROWS_SQL = """
SELECT * FROM contracts WHERE ID_Contracts NOT IN (2, 3, 999999999999)
"""


def _write_new_version(spark: SparkSession, df: DataFrame, out_root: str | None, job: str) -> DataFrame:
    root = out_root or job_dir(spark, job)
    path = write_version(df, root)
    return spark.read.parquet(path)


def update_contract_rows(spark: SparkSession, base_dir: str, ids: str = UPDATE_IDS,
                         values: dict[str, str] | None = None,
                         out_root: str | None = None) -> DataFrame:
    """Set the same values in chosen columns of the listed contracts; write a new version."""
    values = UPDATE_VALUES if values is None else values
    contracts = read_table(spark, base_dir, "contracts")
    new = edits.update_rows(contracts, "ID_Contracts", ids, values)
    return _write_new_version(spark, new, out_root, "update_contract_rows")


def delete_contract_rows(spark: SparkSession, base_dir: str, ids: str = DELETE_IDS,
                         out_root: str | None = None) -> DataFrame:
    """Remove the listed contracts; write a new version."""
    contracts = read_table(spark, base_dir, "contracts")
    new = edits.delete_rows(contracts, "ID_Contracts", ids)
    return _write_new_version(spark, new, out_root, "delete_contract_rows")


def insert_contract_rows(spark: SparkSession, base_dir: str, batch: DataFrame,
                         out_root: str | None = None) -> DataFrame:
    """Insert text rows into contracts; rejected rows are written with a reason."""
    contracts = read_table(spark, base_dir, "contracts")
    new, rejected = edits.insert_rows(contracts, "ID_Contracts", batch)
    root = out_root or job_dir(spark, "insert_contract_rows")
    write_version(rejected, f"{root}/rejected")
    return spark.read.parquet(write_version(new, f"{root}/contracts"))


def insert_with_generated_keys(spark: SparkSession, base_dir: str, batch: DataFrame,
                               position: str = "position", out_root: str | None = None) -> DataFrame:
    """Insert rows without ids; ids continue after the current largest one in batch order."""
    contracts = read_table(spark, base_dir, "contracts")
    new = edits.insert_with_keys(contracts, "ID_Contracts", batch, position)
    return _write_new_version(spark, new, out_root, "insert_with_generated_keys")


def upsert_contract_rows(spark: SparkSession, base_dir: str, batch: DataFrame,
                         sequence: str = "sequence", out_root: str | None = None) -> DataFrame:
    """Merge full text rows into contracts by id; the latest sequence number wins."""
    contracts = read_table(spark, base_dir, "contracts")
    merged, quarantined = edits.upsert_rows(contracts, "ID_Contracts", batch, sequence)
    root = out_root or job_dir(spark, "upsert_contract_rows")
    write_version(quarantined, f"{root}/quarantined")
    return spark.read.parquet(write_version(merged, f"{root}/contracts"))


# ---------------------------------------------------------------- ingestion

INGESTED_TABLES = tuple(RENTAL_SCHEMAS)

INGEST_COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("repeats", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


def classify_rows(df: DataFrame, name: str, contract_ids: DataFrame | None) -> DataFrame:
    """Distinct rows of ``df`` with their multiplicity ``__n`` and a quarantine ``reason``.

    Exact repeats collapse in one hash aggregate over all columns. Key conflicts
    are found by counting distinct rows per key (an aggregate, safe under a hot
    key) and joining the count back.
    """
    cols = df.columns
    first = cols[0]
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    reason = F.when(F.col(first).isNull(), F.lit("null key"))
    if not _keyless(name):
        per_key = rows.groupBy(first).agg(F.count(F.lit(1)).alias("__versions"))
        rows = rows.join(per_key, first, "left")
        reason = reason.when(F.col("__versions") > 1, F.lit("key conflict"))
    elif contract_ids is not None:
        known = contract_ids.withColumnRenamed("ID_Contracts", first).withColumn("__known", F.lit(True))
        rows = rows.join(known, first, "left")
        reason = reason.when(F.col("__known").isNull(), F.lit("unknown contract"))
    return rows.select(*cols, "__n", reason.alias("reason"))


def ingest_rental_tables(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the back-office tables with declared schemas, drop repeats, quarantine key breaks.

    Each table is read strictly (a schema mismatch fails the job), classified
    once and persisted, then written as a clean table and a quarantine table
    under a new version of ``out_root``. Returns per-table counts.
    """
    root = out_root or job_dir(spark, "ingest_rental_tables")
    tables = {name: read_table(spark, base_dir, name) for name in INGESTED_TABLES}
    contract_ids = (tables["contracts"].select("ID_Contracts")
                    .filter(F.col("ID_Contracts").isNotNull()).distinct())
    counts, persisted = [], []
    for name, df in tables.items():
        rows = classify_rows(df, name, contract_ids if _keyless(name) else None)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(rows)
        parts = write_parts(rows, rows.count())
        write_version(rows.filter(F.col("reason").isNull()).select(*df.columns).coalesce(parts),
                      f"{root}/clean/{name}")
        write_version(rows.filter(F.col("reason").isNotNull()).select(*df.columns, "__n", "reason")
                      .withColumnRenamed("__n", "copies").coalesce(parts), f"{root}/quarantine/{name}")
        counts.append(rows.agg(
            F.sum("__n").alias("rows_read"), F.sum(F.col("__n") - 1).alias("repeats"),
            F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("quarantined"),
            F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("rows_written"))
            .select(F.lit(name).alias("table_name"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows_read", "repeats", "quarantined", "rows_written")]))
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    result = write_version(union, f"{root}/counts")
    for rows in persisted:
        rows.unpersist()
    return spark.read.parquet(result)


def _ingest_sql() -> str:
    parts = []
    for name in INGESTED_TABLES:
        cols = [f.name for f in RENTAL_SCHEMAS[name].fields]
        first = cols[0]
        collist = ", ".join(cols)
        if name in HISTORY_TABLES:
            bad = (f"d.{first} IS NULL OR d.{first} NOT IN "
                   "(SELECT ID_Contracts FROM contracts WHERE ID_Contracts IS NOT NULL)")
        else:
            bad = (f"d.{first} IS NULL OR d.{first} IN (SELECT {first} FROM "
                   f"(SELECT DISTINCT {collist} FROM {name}) WHERE {first} IS NOT NULL "
                   f"GROUP BY {first} HAVING COUNT(*) > 1)")
        parts.append(f"""SELECT '{name}' AS table_name,
  (SELECT COUNT(*) FROM {name}) AS rows_read,
  (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {collist} FROM {name})) AS repeats,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {collist} FROM {name}) d WHERE {bad}) AS quarantined,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {collist} FROM {name}) d WHERE NOT ({bad})) AS rows_written""")
    return "\nUNION ALL\n".join(parts)


INGEST_RENTAL_TABLES_SQL = _ingest_sql()


# ---------------------------------------------------------------- payment load

PAYMENT_COLUMNS = [f.name for f in RENTAL_SCHEMAS["payments"].fields]

LOAD_PAYMENTS_SQL = """
SELECT DISTINCT p.* FROM payments p
WHERE p.PaymentAmount IS NOT NULL AND p.Contract_ID IS NOT NULL
  AND p.Contract_ID IN (SELECT ID_Contracts FROM contracts)
"""


def classify_payments(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct payments with a quarantine ``reason`` (null amount, null or unknown contract).

    The contract check is a left join on the contract id; a contract holding a
    large share of payments is a skewed key, which adaptive execution splits.
    """
    known = (contracts.select(F.col("ID_Contracts").alias("Contract_ID")).distinct()
             .withColumn("__known", F.lit(True)))
    p = distinct_payments(payments).join(known, "Contract_ID", "left")
    reason = (F.when(F.col("PaymentAmount").isNull(), F.lit("null amount"))
              .when(F.col("Contract_ID").isNull(), F.lit("null contract"))
              .when(F.col("__known").isNull(), F.lit("unknown contract")))
    return p.select(*PAYMENT_COLUMNS, reason.alias("reason"))


def load_payments(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Batch load: one row per payment, bad rows quarantined, clean rows by payment month.

    A rerun writes the next version of both outputs, so it replaces (never
    appends to) the earlier load.
    """
    root = out_root or job_dir(spark, "load_payments")
    rows = classify_payments(read_table(spark, base_dir, "payments"),
                             read_table(spark, base_dir, "contracts"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    clean = (rows.filter(F.col("reason").isNull()).select(*PAYMENT_COLUMNS)
             .withColumn("year", F.year("PaymentDate")).withColumn("month", F.month("PaymentDate")))
    # Range-partitioning on (year, month, id) gives each write task a contiguous
    # run of months, so each month folder gets few files; a month can still span tasks.
    parts = write_parts(rows, rows.count())
    clean = clean.repartitionByRange(parts, "year", "month", "ID_Payment")
    clean_path = write_version(clean, f"{root}/clean", partition_by=["year", "month"])
    write_version(rows.filter(F.col("reason").isNotNull()).coalesce(parts), f"{root}/quarantine")
    rows.unpersist()
    return spark.read.parquet(clean_path).select(*PAYMENT_COLUMNS)
