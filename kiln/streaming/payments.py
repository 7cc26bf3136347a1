"""Streaming payment jobs: exactly-once clean load and a continuously upserted revenue table.

Both jobs read payments as a Structured Streaming file source and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off.

* :func:`ingest_payments_stream` removes re-deliveries with a stateful
  ``dropDuplicates`` on ``ID_Payment`` (a copy is dropped even when it arrives
  in a later micro-batch or after a restart), checks each payment's contract
  with a stream-static join, and writes clean and quarantined rows through
  Spark's file sink, whose commit log makes each micro-batch land exactly once.
  No watermark bounds the de-duplication state, because a re-delivery may come
  arbitrarily late; on a cluster the state store should be RocksDB-backed
  (``spark.sql.streaming.stateStore.providerClass``).
* :func:`stream_monthly_revenue` keeps a running sum per calendar month in
  streaming aggregation state and, in every micro-batch, upserts the months
  that changed into a versioned sink table. The version is named by the batch
  id, so a replayed batch finds its version already committed and skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.dates import month_label
from kiln.session import job_dir, ship_package, state_partitions, table_source
from kiln.sources.tables import RENTAL_SCHEMAS, read_table
from kiln.sources.writers import committed_attempts, new_attempt, path_exists

PAYMENTS_SCHEMA = RENTAL_SCHEMAS["payments"]
PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]


def payment_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Payments arriving as Parquet files in ``source_dir`` (optionally only names matching a glob)."""
    ship_package(spark)
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source_dir)


def classify_stream(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """De-duplicated payments with a quarantine reason (null amount, null or unknown contract)."""
    known = (contracts.select(F.col("ID_Contracts").alias("__cid")).filter(F.col("__cid").isNotNull())
             .distinct().withColumn("__known", F.lit(True)))
    unique = payments.dropDuplicates(["ID_Payment"])
    joined = unique.join(known, unique.Contract_ID == known["__cid"], "left")
    reason = (F.when(F.col("PaymentAmount").isNull(), F.lit("null amount"))
              .when(F.col("Contract_ID").isNull(), F.lit("null contract"))
              .when(F.col("__known").isNull(), F.lit("unknown contract")))
    return joined.select(*PAYMENT_COLUMNS, reason.alias("reason"))


def ingest_payments_stream_into(spark: SparkSession, stream: DataFrame, contracts: DataFrame,
                                sink_root: str, run_once: bool = True) -> DataFrame:
    """Run (or resume) the clean load from ``stream`` into ``sink_root``; returns the clean table.

    Clean rows go to ``sink_root/clean`` and quarantined rows, with their
    reason, to ``sink_root/quarantine``; checkpoints live under
    ``sink_root/_checkpoints``.
    """
    rows = classify_stream(stream, contracts)
    clean = rows.filter(F.col("reason").isNull()).select(*PAYMENT_COLUMNS)
    bad = rows.filter(F.col("reason").isNotNull())
    queries = []
    for name, frame in (("clean", clean), ("quarantine", bad)):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{sink_root}/_checkpoints/{name}"))
        writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="10 seconds")
        with state_partitions(spark):
            queries.append(writer.start(f"{sink_root}/{name}"))
    if run_once:
        for q in queries:
            q.awaitTermination()
    return read_sink(spark, f"{sink_root}/clean", T.StructType(PAYMENTS_SCHEMA.fields))


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Committed rows of a streaming file sink (empty when nothing was committed yet)."""
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_payments_stream(spark: SparkSession, base_dir: str, sink_root: str | None = None) -> DataFrame:
    """Stream the payments table into a clean payments table, exactly once."""
    root = sink_root or job_dir(spark, "ingest_payments_stream")
    stream = payment_stream(spark, table_source(base_dir, "payments"))
    return ingest_payments_stream_into(spark, stream, read_table(spark, base_dir, "contracts"), root)


# ---------------------------------------------------------------- revenue

REVENUE_SCHEMA = T.StructType([
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Label", T.StringType()),
    T.StructField("TotalPayment", T.DecimalType(28, 2)),
])


def _upsert_batch(sink: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        committed = committed_attempts(spark, sink, "version")
        if batch_id + 1 in committed:
            return  # this batch was committed before a restart
        earlier = [v for v in committed if v <= batch_id]
        changed = batch.select("Year", "Month", month_label(F.col("Year"), F.col("Month")).alias("Label"),
                               F.col("TotalPayment").cast(T.DecimalType(28, 2)).alias("TotalPayment"))
        if earlier:
            previous = spark.read.schema(REVENUE_SCHEMA).parquet(committed[max(earlier)])
            merged = previous.join(changed.select("Year", "Month"), ["Year", "Month"], "left_anti") \
                .unionByName(changed)
        else:
            merged = changed
        merged.write.mode("errorifexists").parquet(new_attempt(sink, "version", batch_id + 1))
    return run


def stream_monthly_revenue_into(spark: SparkSession, stream: DataFrame, sink_root: str,
                                run_once: bool = True) -> DataFrame:
    """Run (or resume) the revenue upsert stream; returns the current month table."""
    monthly = (stream.dropDuplicates(["ID_Payment"])
               .groupBy(F.year("PaymentDate").alias("Year"), F.month("PaymentDate").alias("Month"))
               .agg(F.sum("PaymentAmount").alias("TotalPayment")))
    writer = (monthly.writeStream.outputMode("update")
              .option("checkpointLocation", f"{sink_root}/_checkpoint")
              .foreachBatch(_upsert_batch(f"{sink_root}/months")))
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark):
        q = writer.start()
    if run_once:
        q.awaitTermination()
    return current_revenue(spark, sink_root)


def current_revenue(spark: SparkSession, sink_root: str) -> DataFrame:
    versions = committed_attempts(spark, f"{sink_root}/months", "version")
    if not versions:
        return spark.createDataFrame([], REVENUE_SCHEMA)
    return spark.read.schema(REVENUE_SCHEMA).parquet(versions[max(versions)]) \
        .orderBy("Year", "Month")


def stream_monthly_revenue(spark: SparkSession, base_dir: str, sink_root: str | None = None) -> DataFrame:
    """Monthly revenue kept current from the payment stream, one upserted row per month."""
    root = sink_root or job_dir(spark, "stream_monthly_revenue")
    return stream_monthly_revenue_into(spark, payment_stream(spark, table_source(base_dir, "payments")), root)
