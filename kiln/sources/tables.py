"""Declared schemas of the back-office and learning tables, and strict readers.

Every job reads its inputs through :func:`read_table`, which names the columns
it expects so that a file with other columns or types fails early instead of
producing quietly wrong reports. Column pruning and filters still reach the
Parquet scan, because the declared schema only checks, it never forces a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kiln.session import ship_package, table_path

MONEY = T.DecimalType(18, 2)

RENTAL_SCHEMAS: dict[str, T.StructType] = {
    "models": T.StructType([
        T.StructField("ID_Model", T.LongType()),
        T.StructField("ModelName", T.StringType()),
    ]),
    "employees": T.StructType([
        T.StructField("ID_Employee", T.LongType()),
        T.StructField("Surname", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("AccountNumber", T.StringType()),
    ]),
    "servers": T.StructType([
        T.StructField("ID_Server", T.LongType()),
        T.StructField("Adress", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Model_ID", T.LongType()),
        T.StructField("Technician_ID", T.LongType()),
        T.StructField("StorageLeft", T.LongType()),
        T.StructField("MonthlyRentCost", MONEY),
    ]),
    "renterindividual": T.StructType([
        T.StructField("ID_RenterIndividual", T.LongType()),
        T.StructField("Surname", T.StringType()),
        T.StructField("Name", T.StringType()),
    ]),
    "renterlegal": T.StructType([
        T.StructField("ID_RenterLegal", T.LongType()),
        T.StructField("Name", T.StringType()),
    ]),
    "contracts": T.StructType([
        T.StructField("ID_Contracts", T.LongType()),
        T.StructField("Renter_ID", T.LongType()),
        T.StructField("RenterType", T.StringType()),
        T.StructField("Server_ID", T.LongType()),
        T.StructField("Seller_ID", T.LongType()),
        T.StructField("RentedSpace", T.LongType()),
        T.StructField("MonthlyPayments", MONEY),
        T.StructField("StartDate", T.DateType()),
        T.StructField("EndDate", T.DateType()),
        T.StructField("Status", T.StringType()),
    ]),
    "payments": T.StructType([
        T.StructField("ID_Payment", T.LongType()),
        T.StructField("Contract_ID", T.LongType()),
        T.StructField("PaymentDate", T.DateType()),
        T.StructField("PaymentAmount", MONEY),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("RecordedAt", T.TimestampNTZType()),
    ]),
    "contractstatushistory": T.StructType([
        T.StructField("ID_Contract_Contracts", T.LongType()),
        T.StructField("Status", T.StringType()),
        T.StructField("StatusChangeDate", T.DateType()),
    ]),
    "contractpaymenthistory": T.StructType([
        T.StructField("ID_Contract_Contracts", T.LongType()),
        T.StructField("MonthlyPayment", MONEY),
        T.StructField("PaymentChangeDate", T.DateType()),
    ]),
    "contractrentedspacehistory": T.StructType([
        T.StructField("ID_Contract_Contracts", T.LongType()),
        T.StructField("RentedSpace", T.LongType()),
        T.StructField("SpaceChangeDate", T.DateType()),
    ]),
}

LEARNING_SCHEMAS: dict[str, T.StructType] = {
    "garment_images": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
    ]),
    "reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
}

SCHEMAS: dict[str, T.StructType] = {**RENTAL_SCHEMAS, **LEARNING_SCHEMAS}

# Tables whose first column is a primary key; the histories have none.
KEYED_TABLES = ("models", "employees", "servers", "renterindividual", "renterlegal",
                "contracts", "payments", "garment_images", "reviews")
HISTORY_TABLES = ("contractstatushistory", "contractpaymenthistory",
                  "contractrentedspacehistory")


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    return stored == declared


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    got = [(f.name, f.dataType) for f in stored.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if len(got) != len(want) or any(
            g[0] != w[0] or not _same_type(g[1], w[1]) for g, w in zip(got, want)):
        raise SchemaMismatch(
            f"table {name}: stored columns {[(n, t.simpleString()) for n, t in got]} "
            f"differ from declared {[(n, t.simpleString()) for n, t in want]}")


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read table ``name`` from ``base_dir``; with ``strict`` its schema must match."""
    ship_package(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    if strict and name in SCHEMAS:
        check_schema(name, df.schema, SCHEMAS[name])
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             names: list[str] | None = None, header: bool = False) -> DataFrame:
    """Read a CSV file either with a header or headerless with supplied names.

    A declared ``schema`` avoids a type-inference pass over the whole file.
    """
    reader = spark.read.option("header", str(header).lower()).option("mode", "FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    if names:
        df = df.toDF(*names)
    return df
