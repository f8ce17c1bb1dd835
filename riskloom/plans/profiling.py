"""Field profile of the loan history, to validate an extract before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.profiling import profile_fields
from riskloom.schema import APPLICATION_FIELDS, DOUBLE_NUMERICS, INTEGER_NUMERICS, TARGET
from riskloom.sources.tables import read_loan_history


def profile_application_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_fields(read_loan_history(spark, folder))


def _profile_sql(c: str) -> str:
    text = c not in INTEGER_NUMERICS and c not in DOUBLE_NUMERICS and c != TARGET
    nans = f'count(*) FILTER (WHERE isnan("{c}"))' if c in DOUBLE_NUMERICS else "0"
    blanks = f"count(*) FILTER (WHERE regexp_full_match(\"{c}\", '[\\s\\p{{Z}}]*'))" if text else "0"
    return (f"SELECT '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS \"rows\", "
            f'CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS nulls, CAST({nans} AS BIGINT) AS nans, '
            f'CAST({blanks} AS BIGINT) AS blanks, CAST(count(DISTINCT "{c}") AS BIGINT) AS "distinct" FROM loan_history')


# Reference SQL over the table ``loan_history`` (run in DuckDB by the tests).
PROFILE_APPLICATION_FIELDS_SQL = " UNION ALL ".join(_profile_sql(c) for c in APPLICATION_FIELDS)
