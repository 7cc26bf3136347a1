"""Views of the back office by staff role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import HISTORY_TABLES, read_table

RENTAL_TABLES = ("models", "employees", "servers", "renterindividual", "renterlegal", "contracts", "payments", *HISTORY_TABLES)
#: The tables that each role may open.
GRANTS = {role: RENTAL_TABLES for role in ("administrator", "manager", "root")} | {
    "seller": ("contracts", "renterindividual", "renterlegal")}


def granted_tables(role: str) -> tuple[str, ...]:
    """Tables of a role, whose name may have other case and outer white space."""
    name = role.strip().lower()
    if name not in GRANTS:
        raise ValueError(f"unknown role {role!r}; known are {', '.join(GRANTS)}")
    return GRANTS[name]


def session_for_role(spark: SparkSession, base_dir: str, role: str) -> SparkSession:
    """A session of its own in which the role's tables, and no others, can be read by name."""
    session = spark.newSession()
    for table in granted_tables(role):
        read_table(session, base_dir, table).createOrReplaceTempView(table)
    return session


TABLES_FOR_ROLE_SQL = " UNION ALL ".join(
    f"SELECT '{role}' AS role, '{table}' AS table_name, COUNT(*) AS row_count FROM {table}"
    for role, tables in GRANTS.items() for table in tables)


def tables_for_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every role with the tables it may open and their sizes; each table is counted once."""
    counts = None
    for table in RENTAL_TABLES:
        roles = F.array(*[F.lit(role) for role, tables in GRANTS.items() if table in tables])
        one = read_table(spark, base_dir, table).agg(F.count("*").alias("row_count")).select(
            roles.alias("roles"), F.lit(table).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts.select(F.explode("roles").alias("role"), "table_name", "row_count")
