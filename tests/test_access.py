"""Test SQL access to the vault and its database copy (Derby, embedded in the Spark process)."""

import uuid

import pytest
from pyspark.errors import AnalysisException
from qavault.plans.access import sql
from tests.support.compare import rows_of, sha256


def test_result_preserves_order_and_reports_row_count(small_vault):
    statement = """
        WITH named AS (SELECT * FROM hub_user JOIN sat_user USING (user_hk))
        SELECT displayname FROM named WHERE user_business_key > :least ORDER BY 1 DESC;
    """
    result = sql.execute(small_vault, statement, {"least": 0})
    assert result.row_count == 3
    assert result.rows.collect() == [("Cy",), ("Bo",), ("Ann",)]


def test_parameter_binding_prevents_sql_injection(small_vault):
    statement = "SELECT * FROM sat_user WHERE displayname = :name -- one user"
    assert sql.execute(small_vault, statement, {"name": "Bo"}).row_count == 1
    # Simulate a SQL injection attempt.
    assert sql.execute(small_vault, statement, {"name": "' OR '1' = '1"}).row_count == 0


@pytest.mark.parametrize(
    "statement",
    ["SELEC 1", "SELECT absent FROM hub_user", "SELECT :unbound", "DROP VIEW hub_user"],
)
def test_invalid_queries_and_ddl_raise(small_vault, statement):
    with pytest.raises(AnalysisException):
        sql.execute(small_vault, statement)


def test_sql_sha256_matches_stored_hash_keys(small_vault):
    statement = """
        SELECT user_hk, sha256(NULL), sha256('é') FROM hub_user WHERE user_hk = sha256('-1')
    """
    assert rows_of(sql.select(small_vault, statement)) == [
        (sha256(-1), None, sha256("é"))
    ]
