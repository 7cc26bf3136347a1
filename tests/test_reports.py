"""Back-office reports against their SQL statements and hand-made odd rows."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from kiln.plans import reports
from kiln.sources.tables import RENTAL_SCHEMAS

from .helpers import assert_matches_sql


@pytest.mark.parametrize("name", ["MONTHLY_REVENUE", "MONTHLY_REVENUE_BY_RENTER_TYPE", "REVENUE_BY_CITY_AND_MODEL",
                                  "VALIDATE_CONTRACT_PERIODS"])
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_reports_match_sql(spark, request, name, where):
    base = request.getfixturevalue(where)
    job = getattr(reports, name.lower())
    assert_matches_sql(job(spark, base), base, getattr(reports, f"{name}_SQL"))


def test_monthly_revenue_rejects_bad_bounds(spark, tiny):
    with pytest.raises(ValueError):
        reports.monthly_revenue(spark, tiny, "2024-02-30", None)
    with pytest.raises(ValueError):
        reports.monthly_revenue(spark, tiny, "2024-05-01", "2024-01-01")
    with pytest.raises(ValueError):
        reports.monthly_revenue(spark, tiny, "May 2024", None)


def _payments(spark, rows):
    return spark.createDataFrame(rows, RENTAL_SCHEMAS["payments"])


def test_monthly_revenue_bounds_nulls_and_copies(spark):
    d = dt.date
    ts = dt.datetime(2024, 1, 1)
    p = _payments(spark, [
        (1, 1, d(2024, 1, 1), decimal.Decimal("10.00"), "card", ts),   # on the lower bound
        (1, 1, d(2024, 1, 1), decimal.Decimal("10.00"), "card", ts),   # a re-delivered copy
        (2, 1, d(2024, 3, 31), decimal.Decimal("-2.50"), "card", ts),  # refund on the upper bound
        (3, 1, d(2024, 3, 31), None, "card", ts),                      # null amount
        (4, 2, d(2024, 2, 10), None, "card", ts),                      # month with only nulls
        (5, 2, d(2024, 4, 1), decimal.Decimal("99.00"), "card", ts),   # after the range
        (6, 3, d(2023, 12, 31), decimal.Decimal("1.00"), "card", ts),  # before the range
    ])
    got = [tuple(r) for r in reports.monthly_revenue_frame(p, "2024-01-01", "2024-03-31").collect()]
    assert got == [(2024, 1, "2024-01", decimal.Decimal("10.00")),
                   (2024, 2, "2024-02", None),
                   (2024, 3, "2024-03", decimal.Decimal("-2.50"))]


def test_polymorphic_join_keeps_types_apart(spark):
    c = spark.createDataFrame(
        [(1, 7, "Individual"), (2, 7, "Legal"), (3, 7, "LEGAL"), (4, 8, None), (5, 99, "Individual")],
        "ID_Contracts long, Renter_ID long, RenterType string")
    ind = spark.createDataFrame([(7, "Ivanova", "Anna")], "ID_RenterIndividual long, Surname string, Name string")
    leg = spark.createDataFrame([(7, "LLC Seven")], "ID_RenterLegal long, Name string")
    out = reports.polymorphic_join(c, "RenterType", "Renter_ID", [
        ("Individual", ind, "ID_RenterIndividual", {"Surname": "RenterSurname", "Name": "RenterName"}),
        ("Legal", leg, "ID_RenterLegal", {"Name": "RenterLegalName"})])
    rows = {r["ID_Contracts"]: (r["RenterSurname"], r["RenterName"], r["RenterLegalName"])
            for r in out.collect()}
    assert rows == {1: ("Ivanova", "Anna", None), 2: (None, None, "LLC Seven"), 3: (None, None, None),
                    4: (None, None, None), 5: (None, None, None)}


def _back_office(spark, folder):
    """Small made-up tables with dangling keys, ids shared by both renter tables and an empty text."""
    start, end, cost = dt.date(2024, 1, 1), dt.date(2024, 12, 31), decimal.Decimal("9.50")
    rows = {
        "models": [(1, " Blade ")],
        "employees": [(1, "Petrov", "Ivan", "A1"), (2, "Sidorova", None, None)],
        "servers": [(10, "", "Riga", 1, 1, -5, cost), (11, "Pier 2", "riga ", 1, None, 7, cost), (12, "Pier 3", None, 9, 1, 7, cost),
                    (13, "Pier 4", "Oslo", 1, 2, 0, None)],
        "renterindividual": [(7, "Ivanova", "Anna")],
        "renterlegal": [(7, 'LLC "Seven"')],
        "contracts": [(1, 7, "Individual", 10, 1, 100, cost, start, end, "Active"), (2, 7, "Legal", 11, 2, 50, cost, start, None, "Active"),
                      (3, 7, "LEGAL", 12, 1, None, cost, start, end, None), (4, 7, "Legal", 99, 1, 1, cost, start, end, "Closed"),
                      (5, 7, "Legal", 10, None, 1, cost, start, end, "Closed"), (6, 8, "Individual", 10, 1, 1, None, start, end, "Closed")]}
    for name, values in rows.items():
        spark.createDataFrame(values, RENTAL_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_server_report_holds_servers_with_model_and_technician(spark, tmp_path):
    got = [tuple(r) for r in reports.server_statistics(spark, _back_office(spark, tmp_path)).collect()]
    assert got == [(10, "", "Riga", " Blade ", -5, decimal.Decimal("9.50"), "Petrov", "Ivan"),
                   (13, "Pier 4", "Oslo", " Blade ", 0, None, "Sidorova", None)]


def test_contract_report_resolves_renters_by_exact_type(spark, tmp_path):
    base = _back_office(spark, tmp_path)
    rows = {r.ID_Contracts: r for r in reports.contract_details(spark, base).collect()}
    assert {i: (r.RenterSurname, r.RenterName, r.RenterLegalName) for i, r in rows.items()} == {
        1: ("Ivanova", "Anna", None), 2: (None, None, 'LLC "Seven"'), 3: (None, None, None), 6: (None, None, None)}
    assert (rows[1].ServerAdress, rows[1].ServerCity, rows[1].SellerSurname, rows[1].SellerName,
            rows[1].SellerAccountNumber) == ("", "Riga", "Petrov", "Ivan", "A1")
    assert reports.contract_lookup(spark, base, 2).collect() == [rows[2]]
    assert reports.contract_lookup(spark, base, 4).count() == 0


def test_contract_lookup_unknown_id_is_empty(spark, tiny):
    assert reports.contract_lookup(spark, tiny, 10 ** 12).count() == 0


def test_server_report_descending_order(spark, tiny):
    ids = [r[0] for r in reports.server_statistics(spark, tiny, "descending").collect()]
    assert ids == sorted(ids, reverse=True)
    with pytest.raises(ValueError):
        reports.server_statistics(spark, tiny, "sideways")


def test_rendered_documents_hold_their_values(spark, tiny):
    docs = reports.render_rental_contracts(spark, tiny)
    details = reports.contract_details(spark, tiny)
    j = docs.join(details, "ID_Contracts")
    assert docs.count() == details.count()
    bad = j.filter(F.col("Template").isNotNull() & (
        ~F.col("Document").contains(F.col("MonthlyPayments").cast("string"))
        | ~F.col("Document").contains(F.date_format("StartDate", "yyyy-MM-dd"))))
    assert bad.count() == 0
    untemplated = j.filter(~F.col("RenterType").isin("Individual", "Legal") | F.col("RenterType").isNull())
    assert untemplated.filter(F.col("Document").isNotNull()).count() == 0
