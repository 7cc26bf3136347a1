"""Principal components kept current from a stream of images.

Every micro-batch is reduced to mergeable moment cells (count, per-pixel sums
and the 784 x 784 cross products) with per-task NumPy partials, and the cells
are written to a state table under a folder named by the batch id. Image ids
are de-duplicated by streaming state, so a repeat in a later batch or after a
restart is not counted twice; a replayed batch finds its folder committed and
skips it. The components are computed from the sum of all committed cells, so
the result does not depend on how the stream was cut into batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import linalg
from kiln.session import job_dir, ship_package, state_partitions, table_source
from kiln.sources.images import PIXELS
from kiln.sources.tables import LEARNING_SCHEMAS
from kiln.sources.writers import committed_attempts, new_attempt


def image_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    ship_package(spark)
    reader = spark.readStream.schema(LEARNING_SCHEMAS["garment_images"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source_dir)


def _write_cells(state: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in committed_attempts(spark, state, "batch"):
            return
        linalg.moment_cells(batch, "pixels", PIXELS).write.mode("errorifexists").parquet(
            new_attempt(state, "batch", batch_id))
    return run


def streaming_pca_into(spark: SparkSession, stream: DataFrame, state_root: str, k: int = 10,
                       run_once: bool = True) -> DataFrame:
    """Update the moment state from ``stream`` and return the current components."""
    train = (stream.filter((F.col("split") == "train") & (F.size("pixels") == PIXELS))
             .dropDuplicates(["image_id"]).select("pixels"))
    writer = (train.writeStream.outputMode("append")
              .option("checkpointLocation", f"{state_root}/_checkpoint")
              .foreachBatch(_write_cells(f"{state_root}/cells")))
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark):
        q = writer.start()
    if run_once:
        q.awaitTermination()
    return components_from_state(spark, state_root, k)


def components_from_state(spark: SparkSession, state_root: str, k: int = 10) -> DataFrame:
    folders = committed_attempts(spark, f"{state_root}/cells", "batch").values()
    cells = (spark.read.parquet(*folders).groupBy("i", "j").agg(F.sum("v").alias("v")))
    n, s, g = linalg.collect_cells(cells, PIXELS, PIXELS)
    mean = s / n
    scatter = g - n * np.outer(mean, mean)
    vals, ratio, vecs = linalg.pca_from_moments(int(n), scatter, k)
    return linalg.components_frame(spark, vals, ratio, vecs)


def streaming_pca_moments(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    """Components of the training images read as a stream from the image table."""
    root = state_root or job_dir(spark, "streaming_pca_moments")
    return streaming_pca_into(spark, image_stream(spark, table_source(base_dir, "garment_images")), root)
