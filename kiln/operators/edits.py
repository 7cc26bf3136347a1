"""Keyed edits of a table: update, delete, insert, insert with generated keys, upsert.

Parquet tables are immutable, so every edit returns a new DataFrame and the
caller writes it as a new version; the input is never overwritten.

Values arrive as text and are cast strictly: a value that does not parse as
the column's type is an error (for parameters) or a quarantined row (for batch
rows), never a silent null. Spark chooses how id lists and batches of rows are joined,
by their size.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?[0-9]+(\.[0-9]{1,%d})?$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class EditError(ValueError):
    """An edit request is malformed; nothing is written."""


# ------------------------------------------------------------------ driver-side parameters

def parse_id_list(text: str | list) -> list[int]:
    """Ids given as comma-separated text (or a list): trimmed, cast to long, de-duplicated."""
    items = text.split(",") if isinstance(text, str) else list(text)
    items = [str(i).strip() for i in items]
    items = [i for i in items if i != ""]
    if not items:
        raise EditError("the id list is empty")
    ids = []
    for i in items:
        if not re.match(_INT_RE, i):
            raise EditError(f"id {i!r} is not an integer")
        ids.append(int(i))
    return sorted(set(ids))


def cast_text(value: str | None, dtype: T.DataType, column: str):
    """Cast one text parameter strictly to ``dtype``; empty text means null."""
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return None
    s = str(value).strip()
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        if not re.match(_INT_RE, s):
            raise EditError(f"{column}: {value!r} is not an integer")
        return int(s)
    if isinstance(dtype, T.DecimalType):
        if not re.match(_DEC_RE % dtype.scale, s):
            raise EditError(f"{column}: {value!r} is not a decimal with at most "
                            f"{dtype.scale} decimals")
        d = decimal.Decimal(s)
        if abs(d) >= decimal.Decimal(10) ** (dtype.precision - dtype.scale):
            raise EditError(f"{column}: {value!r} is out of range")
        return d
    if isinstance(dtype, T.DateType):
        if not re.match(_DATE_RE, s):
            raise EditError(f"{column}: {value!r} is not a date YYYY-MM-DD")
        try:
            return dt.date.fromisoformat(s)
        except ValueError as exc:
            raise EditError(f"{column}: {value!r} is not a valid date") from exc
    if isinstance(dtype, T.StringType):
        return str(value)
    raise EditError(f"{column}: unsupported type {dtype.simpleString()}")


def _ids_frame(spark: SparkSession, key: str, dtype: T.DataType, ids: list[int]) -> DataFrame:
    schema = T.StructType([T.StructField(key, dtype, False)])
    return spark.createDataFrame([(i,) for i in ids], schema)


# ------------------------------------------------------------------ row edits

def update_rows(df: DataFrame, key: str, ids: str | list, values: dict[str, str]) -> DataFrame:
    """Set the same values in the mapped columns of every listed row; others unchanged."""
    id_list = parse_id_list(ids)
    if not values:
        raise EditError("no columns to update")
    types = {f.name: f.dataType for f in df.schema.fields}
    typed = {}
    for column, text in values.items():
        if column not in types:
            raise EditError(f"unknown column {column!r}")
        if column == key:
            raise EditError("the key column cannot be updated")
        typed[column] = cast_text(text, types[column], column)
    hits = _ids_frame(df.sparkSession, key, types[key], id_list).withColumn("__hit", F.lit(True))
    joined = df.join(hits, key, "left")
    cols = []
    for f in df.schema.fields:
        if f.name in typed:
            cols.append(F.when(F.col("__hit"), F.lit(typed[f.name]).cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return joined.select(*cols)


def delete_rows(df: DataFrame, key: str, ids: str | list) -> DataFrame:
    """Remove the listed rows (anti join against the id list)."""
    id_list = parse_id_list(ids)
    types = {f.name: f.dataType for f in df.schema.fields}
    gone = _ids_frame(df.sparkSession, key, types[key], id_list)
    return df.join(gone, key, "left_anti").select(*df.columns)


# ------------------------------------------------------------------ batches of text rows

def strict_cast(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, castable flag) for a text column; empty text is a valid null."""
    s = F.trim(text)
    empty = text.isNull() | (s == F.lit(""))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        value = s.try_cast(dtype)
        ok = empty | (s.rlike(_INT_RE) & value.isNotNull())
    elif isinstance(dtype, T.DecimalType):
        value = s.try_cast(dtype)
        ok = empty | (s.rlike(_DEC_RE % dtype.scale) & value.isNotNull())
    elif isinstance(dtype, T.DateType):
        value = F.try_to_date(s, "yyyy-MM-dd")
        ok = empty | (s.rlike(_DATE_RE) & value.isNotNull())
    elif isinstance(dtype, T.StringType):
        value = text
        ok = F.lit(True)
        empty = text.isNull() | (text == F.lit(""))
    else:
        raise EditError(f"unsupported type {dtype.simpleString()}")
    return F.when(empty, F.lit(None).cast(dtype)).otherwise(value), ok


def cast_batch(batch: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Cast every schema column of a text batch; adds ``__bad``: names that failed to cast."""
    cols, bad = [], []
    for f in schema.fields:
        if f.name not in batch.columns:
            continue
        value, ok = strict_cast(F.col(f.name).cast("string"), f.dataType)
        cols.append(value.alias(f.name))
        bad.append(F.when(~ok, F.lit(f.name)))
    extra = [F.col(c) for c in (keep or [])]
    # The text as delivered stays beside the typed values, for rows that are turned away.
    return batch.select(*cols, *extra, F.struct(*[F.col(f.name) for f in schema.fields if f.name in batch.columns]).alias("__text"),
                        F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("__bad"))


def insert_rows(df: DataFrame, key: str, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert text rows with every column; returns (new table, rejected rows as text with reason).

    A row is rejected when a value cannot be cast, its key is null, the key
    already exists, or the key occurs more than once in the batch.
    """
    typed = cast_batch(batch, df.schema)
    in_batch = typed.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    # Keys of the batch that already exist: a semi join driven by the (usually
    # small) batch, so the table's key column is probed, not de-duplicated.
    existing = (df.select(key).join(typed.select(key).distinct(), key, "left_semi")
                .distinct().withColumn("__exists", F.lit(True)))
    t = (typed.join(in_batch, key, "left").join(existing, key, "left"))
    reason = (F.when(F.size("__bad") > 0, F.concat(F.lit("uncastable: "), F.array_join("__bad", ",")))
              .when(F.col(key).isNull(), F.lit("null key"))
              .when(F.col("__exists"), F.lit("key exists"))
              .when(F.col("__n") > 1, F.lit("key repeated in batch")))
    t = t.withColumn("reason", reason)
    accepted = t.filter(F.col("reason").isNull()).select(*df.columns)
    rejected = t.filter(F.col("reason").isNotNull()).select("__text.*", "reason")
    return df.unionByName(accepted), rejected


def insert_with_keys(df: DataFrame, key: str, batch: DataFrame, position: str,
                     max_key: int | None = None) -> DataFrame:
    """Insert rows without keys: the row at batch position i gets key M + i.

    M is the largest existing key (0 for an empty table), one scalar aggregate.
    Any uncastable value fails the whole insert. Single writer assumed.
    """
    schema = T.StructType([f for f in df.schema.fields if f.name != key])
    typed = cast_batch(batch, schema, keep=[position])
    bad = typed.filter(F.size("__bad") > 0).select("__bad").limit(1).collect()
    if bad:
        raise EditError(f"uncastable values in columns {bad[0][0]}")
    if max_key is None:
        max_key = df.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).collect()[0]["m"]
    key_type = {f.name: f.dataType for f in df.schema.fields}[key]
    new = typed.withColumn(key, (F.lit(int(max_key)) + F.col(position).cast("long")).cast(key_type))
    return df.unionByName(new.select(*df.columns))


def upsert_rows(df: DataFrame, key: str, batch: DataFrame, sequence: str) -> tuple[DataFrame, DataFrame]:
    """Merge full text rows: the highest sequence per key wins; replaces or inserts.

    Returns (merged table, quarantined rows as text with reason). Winners are chosen with
    ``max_by`` in a hash aggregate, so a key repeated many times in the batch is
    reduced map-side. Applying the same batch twice gives the same table.
    """
    typed = cast_batch(batch, df.schema, keep=[sequence])
    reason = (F.when(F.size("__bad") > 0, F.concat(F.lit("uncastable: "), F.array_join("__bad", ",")))
              .when(F.col(key).isNull(), F.lit("null key")))
    typed = typed.withColumn("reason", reason)
    quarantined = typed.filter(F.col("reason").isNotNull()).select("__text.*", sequence, "reason")
    good = typed.filter(F.col("reason").isNull())
    others = [c for c in df.columns if c != key]
    winners = (good.groupBy(key)
               .agg(F.max_by(F.struct(*others), F.col(sequence)).alias("__row"))
               .select(key, *[F.col(f"__row.{c}").alias(c) for c in others]))
    kept = df.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*df.columns)), quarantined


# ------------------------------------------------------------------ browsing

_OPS = {
    "=": lambda c, v: c == v, "==": lambda c, v: c == v, "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
    "like": lambda c, v: c.like(v), "in": lambda c, v: c.isin(list(v)),
    "is null": lambda c, v: c.isNull(), "is not null": lambda c, v: c.isNotNull(),
}


def condition(df: DataFrame, column: str, op: str, value=None) -> Column:
    """A typed predicate on one column; the value is cast strictly to the column type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if column not in types:
        raise EditError(f"unknown column {column!r}")
    op = op.strip().lower()
    if op not in _OPS:
        raise EditError(f"unknown operator {op!r}")
    if op in ("is null", "is not null"):
        return _OPS[op](F.col(column), None)
    if op == "like":
        return _OPS[op](F.col(column), str(value))
    if op == "in":
        vals = [cast_text(v, types[column], column) for v in value]
        return F.col(column).isin([F.lit(v).cast(types[column]) for v in vals])
    typed = cast_text(value, types[column], column)
    if typed is None:
        raise EditError(f"{column}: comparison with an empty value")
    return _OPS[op](F.col(column), F.lit(typed).cast(types[column]))


def browse(df: DataFrame, columns: list[str], conditions: dict[str, tuple] | None,
           limit: int, key: str) -> DataFrame:
    """Chosen columns (in table order) of the first ``limit`` matching rows by key order.

    Blank conditions are skipped; unselected columns may be filtered. The limit
    plans as a per-partition top-k followed by a small merge.
    """
    if not columns:
        raise EditError("choose at least one column")
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise EditError(f"unknown columns {unknown}")
    pred = F.lit(True)
    for column, spec in (conditions or {}).items():
        if spec is None or (isinstance(spec, str) and not spec.strip()):
            continue
        op, *val = spec
        pred = pred & condition(df, column, op, val[0] if val else None)
    ordered = [c for c in df.columns if c in columns]
    return (df.filter(pred).orderBy(F.col(key).asc()).limit(int(limit))
            .select(*ordered))
