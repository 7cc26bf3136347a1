"""Writers for reports, documents and versioned tables.

Reports are ordered CSV files with a header line. Spark writes a sorted frame as
part files whose key ranges follow the file names, so no single task has to
hold the whole report. Tables that a job "replaces" on a rerun are written as a
new numbered version beside the old ones; readers take the highest version, so
a rerun supersedes earlier output without deleting anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for an empty text while a report is read.
EMPTY_MARKER = "\x01"

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "escape": '"',
}


def write_report(df: DataFrame, path: str, order: list[Column]) -> None:
    """Write ``df`` sorted by ``order`` as CSV part files with a header line."""
    df.orderBy(*order).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def _scan_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The report as Spark's reader gives it, empty texts as a marker."""
    return (spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARKER).option("mode", "FAILFAST")
            .schema(schema).csv(path))


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report` with its declared schema."""
    # An unquoted nothing is a null; a quoted one is read as a marker first.
    back = _scan_report(spark, path, schema)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return back.select(*[F.when(F.col(c) == EMPTY_MARKER, "").otherwise(F.col(c)).alias(c) if c in texts else c
                         for c in back.columns])


def assert_same_rows(expected: DataFrame, actual: DataFrame, what: str) -> None:
    """Fail unless both frames hold the same multiset of rows (one distributed job)."""
    missing = expected.exceptAll(actual).select(F.lit(1).alias("side"))
    extra = actual.exceptAll(expected).select(F.lit(2).alias("side"))
    bad = missing.unionByName(extra).groupBy("side").count().collect()
    if bad:
        raise AssertionError(f"{what}: read-back differs from written rows: "
                             f"{sorted((r['side'], r['count']) for r in bad)}")


def assert_file_order(spark: SparkSession, path: str, schema: T.StructType,
                      key: str, descending: bool = False) -> None:
    """Check that the report's part files hold consecutive key ranges in name order."""
    back = _scan_report(spark, path, schema).select(
        F.col("_metadata.file_name").alias("file"), F.col(key).alias("k"))
    ranges = back.groupBy("file").agg(F.min("k").alias("lo"), F.max("k").alias("hi"))
    rows = sorted(ranges.collect(), key=lambda r: r["file"])
    for prev, cur in zip(rows, rows[1:]):
        ok = cur["hi"] <= prev["lo"] if descending else cur["lo"] >= prev["hi"]
        if not ok:
            raise AssertionError(f"report {path}: part files out of key order")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed versions (those with a ``_SUCCESS`` marker) under root."""
    fs, jpath = _fs_and_path(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def next_version_path(spark: SparkSession, root: str) -> str:
    versions = list_versions(spark, root)
    return f"{root}/version={(versions[-1] + 1) if versions else 1}"


def committed_attempts(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The committed folder of each number under ``root``, where attempts lie in ``name=number``.

    An attempt that a stop left half-written has no ``_SUCCESS`` marker and is passed over.
    """
    fs, jpath = _fs_and_path(spark, root)
    out = {}
    for folder in fs.listStatus(jpath) if fs.exists(jpath) else []:
        label, _, number = folder.getPath().getName().partition("=")
        if label == name:
            for attempt in fs.listStatus(folder.getPath()):
                if fs.exists(attempt.getPath().suffix("/_SUCCESS")):
                    out[int(number)] = attempt.getPath().toString()
    return out


def new_attempt(root: str, name: str, number: int) -> str:
    """A folder of its own for one more attempt to write ``number``."""
    return f"{root}/{name}={number}/{uuid.uuid4().hex}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version under ``root``; returns the version path."""
    spark = df.sparkSession
    path = next_version_path(spark, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """Read the highest committed version under ``root``."""
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/version={versions[-1]}")


def write_documents(docs: DataFrame, path: str, key: str, text_col: str,
                    group_col: str) -> None:
    """Write each document line by line, partitioned by ``group_col``.

    One output row per line: (key, line_no, line). Documents stay distributed;
    nothing is concatenated on the driver.
    """
    lines = docs.filter(F.col(text_col).isNotNull()).select(
        group_col, key, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line_no", "line"))
    lines.write.mode("errorifexists").partitionBy(group_col).parquet(path)


def read_documents(spark: SparkSession, path: str, key: str, text_col: str,
                   group_col: str) -> DataFrame:
    """Rebuild documents from their lines, in line order."""
    lines = spark.read.parquet(path)
    return (lines.groupBy(group_col, key)
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("ls"))
            .select(key, group_col, F.concat_ws("\n", F.col("ls.line")).alias(text_col)))
