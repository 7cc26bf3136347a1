"""Point-in-time operators over change histories.

A change history is a narrow table ``(key, value..., change_date)`` with any
number of changes per key, stored in no order, possibly with several changes on
one date. The operators answer "what was the value at date D":

* :func:`latest_rows` - every row on the last change date <= cutoff, ties kept.
  Planned as ``rank() == 1`` over a window per key, which Spark executes with a
  partial group limit before the shuffle, so a key with many changes never
  moves more than its tied top rows from each map task.
* :func:`last_change` - the last change date <= cutoff per key (hash aggregate
  with map-side partial maxima).
* :func:`asof_join` - backward, inclusive as-of join of base rows carrying their
  own dates. Base dates and history dates are unioned into one event stream per
  key and the latest history date at or before each base date is found with a
  running maximum, then history rows are joined on ``(key, that date)``. This is
  an equi-join: no range condition, no pairs of rows within a key.
* :func:`month_spans` - for month-end snapshots, each history row is expanded to
  the month ends it is current for, so snapshots at many month ends become
  equi-joins on ``(key, month)`` that all share one partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.dates import month_end, month_index


def latest_rows(history: DataFrame, key: str, ts: str, cutoff: dt.date | str) -> DataFrame:
    """Rows of ``history`` on each key's greatest ``ts`` <= cutoff; every tied row is kept."""
    h = history.filter(F.col(ts) <= F.lit(cutoff).cast("date"))
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return h.withColumn("__rank", F.rank().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def last_change(history: DataFrame, key: str, ts: str, cutoff: dt.date | str,
                alias: str | None = None) -> DataFrame:
    """Greatest ``ts`` <= cutoff per key."""
    return (history.filter(F.col(ts) <= F.lit(cutoff).cast("date"))
            .groupBy(key).agg(F.max(ts).alias(alias or ts)))


def _day(c: Column) -> Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def asof_dates(base: DataFrame, key: str, at: str,
               histories: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Add to each base row, per history, the latest change date <= its ``at`` date.

    ``histories`` maps an output column name to (history, history key, history date).
    All histories and the base are unioned into one event stream per key, so one
    window pass (one shuffle of the base) serves every history.
    """
    names = list(histories)
    events = base.withColumn("__t", F.col(at)).withColumn("__kind", F.lit(1))
    for name in names:
        events = events.withColumn(f"__h_{name}", F.lit(None).cast("date"))
    for name, (hist, hkey, hts) in histories.items():
        marks = (hist.select(F.col(hkey).alias(key), F.col(hts).alias("__t")).distinct()
                 .withColumn("__kind", F.lit(0)))
        for other in names:
            marks = marks.withColumn(
                f"__h_{other}", F.col("__t") if other == name else F.lit(None).cast("date"))
        events = events.unionByName(marks, allowMissingColumns=True)
    w = (Window.partitionBy(key).orderBy("__t", "__kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in names:
        events = events.withColumn(name, F.max(f"__h_{name}").over(w))
    out = events.filter(F.col("__kind") == 1)
    return out.drop("__t", "__kind", *[f"__h_{n}" for n in names])


def join_at(base: DataFrame, key: str, date_col: str, history: DataFrame, hkey: str,
            hts: str, values: dict[str, str]) -> DataFrame:
    """Left join ``history`` rows on (key, date): ties and repeats multiply base rows."""
    h = history.select(F.col(hkey).alias("__hk"), F.col(hts).alias("__hd"),
                       *[F.col(src).alias(dst) for src, dst in values.items()])
    cond = (F.col(key) == F.col("__hk")) & (F.col(date_col) == F.col("__hd"))
    return base.join(h, cond, "left").drop("__hk", "__hd")


def asof_join(base: DataFrame, key: str, at: str, history: DataFrame, hkey: str, hts: str,
              values: dict[str, str], found: str = "__asof") -> DataFrame:
    """Backward inclusive as-of join of base rows (each with its own date ``at``)."""
    dated = asof_dates(base, key, at, {found: (history, hkey, hts)})
    return join_at(dated, key, found, history, hkey, hts, values)


def month_spans(history: DataFrame, key: str, ts: str, first: int, last: int,
                values: dict[str, str]) -> DataFrame:
    """Expand history rows to the month ends (as month indices) at which they are current.

    A row changed on day t stays current until the key's next distinct change
    date; it is current at every month end D with t <= D < next, clipped to
    months ``first..last``. Rows tied on a date are all current together.
    """
    w = (Window.partitionBy(key).orderBy(_day(F.col(ts)))
         .rangeBetween(1, Window.unboundedFollowing))
    h = history.select(key, ts, *values).withColumn("__next", F.min(ts).over(w))
    lo = F.greatest(month_index(F.col(ts)), F.lit(first))
    # Largest month end strictly before the next change: the day before its month starts.
    hi_before_next = month_index(F.date_sub(F.trunc("__next", "MM"), 1))
    hi = F.least(F.coalesce(hi_before_next, F.lit(last)), F.lit(last))
    spans = h.filter(lo <= hi).select(
        F.col(key), F.explode(F.sequence(lo, hi)).alias("__m"),
        *[F.col(src).alias(dst) for src, dst in values.items()])
    return spans


def month_end_date(m: Column) -> Column:
    return month_end(m)
