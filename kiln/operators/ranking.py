"""Row positions, splits, folds, batches and sampling without a single-task sort.

Spark rows have no position, but several jobs need "the i-th row in key order"
(contiguous folds, fixed-size batches, first-n splits, generated keys, draws by
position). :func:`global_rank` computes a dense 0-based position in a
distributed way:

1. approximate quantiles of the leading sort key give range buckets (only the
   bucket boundaries reach the driver);
2. rows are counted per bucket, and running bucket offsets are computed on that
   small count table;
3. rows are numbered inside each (bucket) window - a window partition holds
   about n / buckets rows, never the whole table - and the bucket offset is
   added.

Randomness is derived from a hash of (seed, id), so splits and samples are
reproducible and independent of partitioning and row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_uniform(seed: int, id_col: str | Column) -> Column:
    """A uniform number in [0, 1) from the first 32 bits of md5('seed:id')."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    h = F.substring(F.md5(F.concat(F.lit(f"{int(seed)}:"), c.cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_uniform_sql(seed: int, id_expr: str) -> str:
    """The same number as :func:`seeded_uniform`, as DuckDB SQL."""
    return (f"(('0x' || substr(md5('{int(seed)}:' || CAST({id_expr} AS VARCHAR)), 1, 8))"
            f"::BIGINT / 4294967296.0)")


def _bucket_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return max(1, int(requested))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def global_rank(df: DataFrame, order: list[str], within: list[str] | None = None,
                name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add a dense 0-based position by ``order`` (ascending), optionally per group ``within``.

    ``order[0]`` must be numeric; later columns break ties. Equal leading keys
    always share a bucket, so ties are numbered consistently.
    """
    within = list(within or [])
    lead = order[0]
    b = _bucket_count(df, buckets)
    bounds = []
    if b > 1:
        qs = df.approxQuantile(lead, [i / b for i in range(1, b)], 1.0 / (4 * b))
        bounds = sorted(set(q for q in qs if q is not None and not math.isnan(q)))
    if bounds:
        arr = F.array(*[F.lit(float(x)) for x in bounds])
        bucket = F.size(F.filter(arr, lambda x: x < F.col(lead).cast("double")))
    else:
        bucket = F.lit(0)
    tagged = df.withColumn("__bucket", bucket)
    counts = tagged.groupBy(*within, "__bucket").agg(F.count(F.lit(1)).alias("__cnt"))
    wc = (Window.partitionBy(*within).orderBy("__bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*within, "__bucket",
                            F.coalesce(F.sum("__cnt").over(wc), F.lit(0)).alias("__offset"))
    if not within:
        # At most ``buckets`` rows: a proven bound, so broadcasting is safe.
        offsets = F.broadcast(offsets)
    w = Window.partitionBy(*within, "__bucket").orderBy(*[F.col(c).asc() for c in order])
    ranked = tagged.join(offsets, [*within, "__bucket"], "left")
    return (ranked.withColumn(name, (F.col("__offset") + F.row_number().over(w) - 1).cast("long"))
            .drop("__bucket", "__offset"))


def kfold(df: DataFrame, order: list[str], k: int, name: str = "fold") -> DataFrame:
    """Contiguous folds in ``order``: the first n mod k folds get one more row."""
    if k < 2:
        raise ValueError("k must be at least 2")
    ranked = global_rank(df, order, name="__pos")
    n = ranked.count()
    q, rem = divmod(n, k)
    big = rem * (q + 1)
    fold = F.when(F.col("__pos") < big, F.floor(F.col("__pos") / (q + 1))) \
        .otherwise(F.lit(rem) + F.floor((F.col("__pos") - big) / max(q, 1)))
    return ranked.withColumn(name, fold.cast("int")).drop("__pos")


def stratified_kfold(df: DataFrame, id_col: str, label: str, k: int, seed: int = 0,
                     name: str = "fold") -> DataFrame:
    """Folds 0..k-1 whose per-class counts differ by at most one.

    Rows of each class are put in a seeded random order and dealt round-robin.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    u = df.withColumn("__u", seeded_uniform(seed, id_col))
    ranked = global_rank(u, ["__u", id_col], within=[label], name="__pos")
    return ranked.withColumn(name, (F.col("__pos") % k).cast("int")).drop("__u", "__pos")


def fixed_batches(df: DataFrame, order: list[str], size: int) -> DataFrame:
    """batch = position div size, position-in-batch = position mod size (short last batch)."""
    if size < 1:
        raise ValueError("size must be positive")
    ranked = global_rank(df, order, name="__pos")
    return (ranked.withColumn("batch", F.floor(F.col("__pos") / size).cast("long"))
            .withColumn("position", (F.col("__pos") % size).cast("int")).drop("__pos"))


def positional_split(df: DataFrame, order: list[str], n: int, name: str = "part",
                     first: str = "fit", rest: str = "holdout") -> DataFrame:
    """The first ``n`` rows in ``order`` get ``first``, the others ``rest``."""
    ranked = global_rank(df, order, name="__pos")
    return ranked.withColumn(name, F.when(F.col("__pos") < n, F.lit(first))
                             .otherwise(F.lit(rest))).drop("__pos")


def seeded_split(df: DataFrame, id_col: str, fraction: float, seed: int, name: str = "subset",
                 chosen: str = "validation", rest: str = "training") -> DataFrame:
    """Exactly ceil(n * fraction) rows, the smallest seeded hashes, get ``chosen``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = df.withColumn("__u", seeded_uniform(seed, id_col))
    ranked = global_rank(u, ["__u", id_col], name="__pos")
    n = df.count()
    m = math.ceil(n * fraction - 1e-12)
    return ranked.withColumn(name, F.when(F.col("__pos") < m, F.lit(chosen))
                             .otherwise(F.lit(rest))).drop("__u", "__pos")


def sample_with_replacement(population: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """``n`` draws, each uniform over the population, reproducible by seed.

    Draw i picks position floor(u(seed, i) * N) of the population in id order;
    draws and positions meet in an equi-join.
    """
    spark = population.sparkSession
    pop = global_rank(population.select(id_col).distinct(), [id_col], name="__pos")
    size = pop.count()
    if size == 0:
        raise ValueError("cannot sample from an empty population")
    draws = spark.range(int(n)).select(
        F.col("id").cast("int").alias("draw"),
        F.floor(seeded_uniform(seed, F.col("id")) * size).cast("long").alias("__pos"))
    return draws.join(pop, "__pos", "inner").select("draw", id_col)
