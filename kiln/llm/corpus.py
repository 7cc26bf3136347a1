"""Reading corpus tables, writing intermediate tables and picking documents by decision."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import job_dir, ship_package, table_path


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``base_dir``, with the package shipped to the Python workers."""
    ship_package(spark)
    return spark.read.parquet(table_path(base_dir, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage, fixes generated row numbers, survives lost executors
    and gives the planner a true size to choose joins by.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def body(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def pick_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``chosen`` names by ``doc_id`` and ``text_sha256``.

    All columns are kept, whatever their names. Where a document is repeated
    with the same id and text, one of the repeated rows is returned.
    """
    tag = f"k{uuid.uuid4().hex[:8]}"
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(f"{tag}_row"),
                       F.coalesce("doc_id", F.lit(0)).alias(f"{tag}_id"),
                       F.col("doc_id").isNull().alias(f"{tag}_none"),
                       F.sha2(body("text"), 256).alias(f"{tag}_sha"))
    keys = chosen.select(F.coalesce("doc_id", F.lit(0)).alias(f"{tag}_id"),
                         F.col("doc_id").isNull().alias(f"{tag}_none"),
                         F.col("text_sha256").alias(f"{tag}_sha")).distinct()
    on = [f"{tag}_id", f"{tag}_none", f"{tag}_sha"]
    first = Window.partitionBy(*on).orderBy(F.lit(0))
    return (rows.join(keys, on, "left_semi")
            .withColumn(f"{tag}_n", F.row_number().over(first)).filter(F.col(f"{tag}_n") == 1)
            .select(f"{tag}_row.*"))
