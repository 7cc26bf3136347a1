"""Table description, browsing, keyed edits, ingestion and the payment load."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from kiln.operators import edits
from kiln.plans import tables
from kiln.sources.tables import RENTAL_SCHEMAS, SchemaMismatch

from .helpers import assert_matches_sql


@pytest.mark.parametrize("name", ["DESCRIBE_TABLES", "BROWSE_CONTRACTS", "UPDATE_CONTRACT_ROWS",
                                  "DELETE_CONTRACT_ROWS", "INGEST_RENTAL_TABLES", "LOAD_PAYMENTS"])
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_table_jobs_match_sql(spark, request, name, where):
    base = request.getfixturevalue(where)
    job = getattr(tables, name.lower())
    assert_matches_sql(job(spark, base), base, getattr(tables, f"{name}_SQL"))


def _contracts(spark, rows=None):
    rows = rows if rows is not None else [
        (1, 10, "Individual", 1, 1, 100, decimal.Decimal("50.00"), dt.date(2024, 1, 1), None, "Active"),
        (2, 11, "Legal", 1, 1, 200, decimal.Decimal("80.00"), dt.date(2024, 6, 1), None, "Pending"),
    ]
    return spark.createDataFrame(rows, RENTAL_SCHEMAS["contracts"])


def test_id_lists(spark):
    assert edits.parse_id_list(" 3, 1 ,3,, ") == [1, 3]
    with pytest.raises(edits.EditError):
        edits.parse_id_list("")
    with pytest.raises(edits.EditError):
        edits.parse_id_list(" , ")
    with pytest.raises(edits.EditError):
        edits.parse_id_list("1, two")


def test_update_casts_strictly_and_ignores_unknown_ids(spark):
    c = _contracts(spark)
    out = edits.update_rows(c, "ID_Contracts", "2, 2, 77", {"Status": "Closed", "MonthlyPayments": "12.5"})
    rows = {r["ID_Contracts"]: (r["Status"], r["MonthlyPayments"]) for r in out.collect()}
    assert rows == {1: ("Active", decimal.Decimal("50.00")), 2: ("Closed", decimal.Decimal("12.50"))}
    for bad in ({"MonthlyPayments": "1.234"}, {"StartDate": "2024-02-30"}, {"RentedSpace": "ten"}, {}):
        with pytest.raises(edits.EditError):
            edits.update_rows(c, "ID_Contracts", "1", bad)


def test_delete_rows(spark):
    out = edits.delete_rows(_contracts(spark), "ID_Contracts", "2, 2, 99")
    assert [r[0] for r in out.collect()] == [1]


def _text(rows):
    return [tuple(None if v is None else str(v) for v in r) for r in rows]


def test_insert_rejects_clashes_repeats_and_bad_values(spark):
    c = _contracts(spark)
    cols = [f.name for f in RENTAL_SCHEMAS["contracts"].fields]
    batch = spark.createDataFrame(_text([
        (3, 12, "Legal", 1, 1, 10, "1.00", "2024-01-01", "", "Active"),       # accepted; empty end is null
        (1, 12, "Legal", 1, 1, 10, "1.00", "2024-01-01", "", "Active"),       # key exists
        (4, 12, "Legal", 1, 1, 10, "1.00", "2024-01-01", "", "Active"),       # repeated in the batch
        (4, 12, "Legal", 1, 1, 10, "1.00", "2024-01-01", "", "Active"),
        (5, 12, "Legal", 1, 1, "x", "1.00", "2024-01-01", "", "Active"),      # uncastable space
        (None, 12, "Legal", 1, 1, 10, "1.00", "2024-01-01", "", "Active"),    # null key
    ]), ", ".join(f"{n} string" for n in cols))
    new, rejected = edits.insert_rows(c, "ID_Contracts", batch)
    assert sorted(r[0] for r in new.collect()) == [1, 2, 3]
    reasons = sorted(((r["ID_Contracts"], r["reason"].split(":")[0]) for r in rejected.collect()), key=repr)
    assert [r["RentedSpace"] for r in rejected.filter("ID_Contracts = '5'").collect()] == ["x"]
    assert reasons == sorted([("1", "key exists"), ("4", "key repeated in batch"), ("4", "key repeated in batch"),
                              ("5", "uncastable"), (None, "null key")], key=repr)


def test_insert_into_empty_table_and_generated_keys(spark):
    empty = _contracts(spark, [])
    cols = [f.name for f in RENTAL_SCHEMAS["contracts"].fields if f.name != "ID_Contracts"]
    batch = spark.createDataFrame(_text([(12, "Legal", 1, 1, 10, "1.00", "2024-01-01", "", "Active", 2),
                                         (13, "Legal", 1, 1, 11, "2.00", "2024-01-02", "", "Active", 1)]),
                                  ", ".join(f"{n} string" for n in cols + ["position"]))
    out = edits.insert_with_keys(empty, "ID_Contracts", batch, "position")
    assert sorted((r["ID_Contracts"], r["Renter_ID"]) for r in out.collect()) == [(1, 13), (2, 12)]
    out2 = edits.insert_with_keys(_contracts(spark), "ID_Contracts", batch, "position")
    assert sorted(r[0] for r in out2.collect()) == [1, 2, 3, 4]


def test_upsert_is_idempotent_and_latest_wins(spark):
    c = _contracts(spark)
    cols = [f.name for f in RENTAL_SCHEMAS["contracts"].fields]
    batch = spark.createDataFrame(_text([
        (2, 11, "Legal", 1, 1, 200, "80.00", "2024-06-01", "", "Closed", 1),
        (2, 11, "Legal", 1, 1, 200, "80.00", "2024-06-01", "", "Active", 2),   # latest for id 2
        (9, 19, "Legal", 1, 1, 1, "1.00", "2024-06-01", "", "Pending", 1),     # new id
        (7, 19, "Legal", 1, 1, 1, "1.001", "2024-06-01", "", "Pending", 1),    # uncastable
    ]), ", ".join(f"{n} string" for n in cols + ["sequence"]))
    once, quarantined = edits.upsert_rows(c, "ID_Contracts", batch, "sequence")
    twice, _ = edits.upsert_rows(once, "ID_Contracts", batch, "sequence")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r[0]: r["Status"] for r in once.collect()} == {1: "Active", 2: "Active", 9: "Pending"}
    assert [r["ID_Contracts"] for r in quarantined.collect()] == ["7"]


def test_browse_rejects_empty_choice_and_filters_unselected(spark):
    c = _contracts(spark)
    with pytest.raises(edits.EditError):
        edits.browse(c, [], None, 10, "ID_Contracts")
    out = edits.browse(c, ["RenterType"], {"Status": ("=", "Pending"), "RentedSpace": ""}, 10, "ID_Contracts")
    assert out.columns == ["RenterType"] and [r[0] for r in out.collect()] == ["Legal"]


def test_ingest_counts_obey_the_key_law(spark, odd):
    counts = {r["table_name"]: r for r in tables.ingest_rental_tables(spark, odd).collect()}
    for name, r in counts.items():
        assert r["rows_written"] == r["rows_read"] - r["repeats"] - r["quarantined"]
    contracts = spark.read.parquet(f"{odd}/contracts.parquet")
    keys = contracts.distinct().groupBy("ID_Contracts").count()
    clean_keys = keys.filter((F.col("count") == 1) & F.col("ID_Contracts").isNotNull()).count()
    assert counts["contracts"]["rows_written"] == clean_keys


def test_ingest_fails_on_schema_mismatch(spark, tmp_path, tiny):
    for name in RENTAL_SCHEMAS:
        table = spark.read.parquet(f"{tiny}/{name}.parquet").limit(5)
        if name == "models":
            table = table.withColumn("ID_Model", F.col("ID_Model").cast("string"))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        tables.ingest_rental_tables(spark, str(tmp_path))
