"""Roles see their own tables and no others."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from kiln.plans import access

from .helpers import assert_matches_sql


def test_tables_of_all_roles_match_sql(spark, tiny):
    assert_matches_sql(access.tables_for_role(spark, tiny), tiny, access.TABLES_FOR_ROLE_SQL)


def test_a_role_reads_its_tables_only(spark, tiny):
    seller = access.session_for_role(spark, tiny, "  Seller ")
    assert seller.sql("SELECT * FROM contracts JOIN renterlegal ON Renter_ID = ID_RenterLegal").count() > 0
    with pytest.raises(AnalysisException):
        seller.sql("SELECT * FROM payments")
    assert access.session_for_role(spark, tiny, "MANAGER").sql("SELECT * FROM payments").count() > 0
    with pytest.raises(ValueError):
        access.session_for_role(spark, tiny, "guest")
