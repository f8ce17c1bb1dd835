"""Dashboard and prediction-store jobs over the prediction log.

The dashboard window is the 100 newest log rows (highest ``seq``, ties by the
later ``_id``). Statistics are also offered over the whole log, per loan
purpose, and over the log collapsed to one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom import workspace
from riskloom.operators import monitoring as mon
from riskloom.schema import PREDICTION_FIELDS
from riskloom.sources import prediction_store as store
from riskloom.sources.tables import read_prediction_log_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_prediction_log_table(spark, folder)


def _window(spark: SparkSession, folder: str) -> DataFrame:
    return mon.latest_predictions(_log(spark, folder), mon.WINDOW_ROWS)


def latest_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.without_store_key(_window(spark, folder))


def recent_predictions_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.recent_predictions_view(_window(spark, folder))


def prediction_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.prediction_distribution(_window(spark, folder))


def total_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.dashboard_summary(_window(spark, folder)).select("total_predictions")


def default_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.dashboard_summary(_window(spark, folder)).select("default_rate", "default_rate_text")


def average_loan_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.dashboard_summary(_window(spark, folder)).select("average_loan_amount", "average_loan_amount_text")


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.dashboard_summary(_window(spark, folder))


def whole_log_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.dashboard_summary(_log(spark, folder))


def summary_by_loan_purpose_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.summary_by_loan_purpose(_log(spark, folder))


def upsert_predictions_by_seq_job(spark: SparkSession, folder: str) -> DataFrame:
    path = workspace.fresh_folder(spark, "upserted-store")
    store.write_upserted_store(mon.upsert_by_seq(_log(spark, folder)), path)
    return spark.read.parquet(path).select(*PREDICTION_FIELDS)


def deduplicated_log_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.dashboard_summary(mon.upsert_by_seq(_log(spark, folder)))


def read_prediction_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return mon.without_store_key(_log(spark, folder))


def append_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the log (as one scored batch) to a store that already holds it."""
    batch = mon.without_store_key(_log(spark, folder))
    path = workspace.fresh_folder(spark, "prediction-store")
    store.append_predictions(batch, path)
    store.append_predictions(batch, path)
    return store.read_predictions(spark, path)


def export_prediction_log_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    path = workspace.fresh_folder(spark, "prediction-export")
    store.export_predictions_csv(_log(spark, folder), path)
    return store.read_prediction_export(spark, path)


# --------------------------------------------------------------- reference SQL
# Plain SQL over the table ``prediction_log``; the tests run it in DuckDB.

_FIELDS = ", ".join(f'"{c}"' for c in PREDICTION_FIELDS)
_WINDOW = f'SELECT * FROM prediction_log ORDER BY seq DESC, _id DESC LIMIT {mon.WINDOW_ROWS}'


def _summary_sql(source: str) -> str:
    return (
        "SELECT CAST(count(*) AS BIGINT) AS total_predictions, "
        "CAST(count(*) FILTER (WHERE prediction = 0) AS BIGINT) AS no_default_count, "
        "CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS default_count, "
        "avg(prediction) * 100 AS default_rate, printf('%.2f%%', avg(prediction) * 100) AS default_rate_text, "
        "avg(LoanAmount) AS average_loan_amount, '$' || format('{:,.2f}', avg(LoanAmount)) AS average_loan_amount_text "
        f"FROM ({source})"
    )


_UPSERT = (f"SELECT {_FIELDS} FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY _id DESC) AS rk "
           "FROM prediction_log) WHERE rk = 1")

LATEST_PREDICTIONS_SQL = f"SELECT {_FIELDS} FROM ({_WINDOW})"
RECENT_PREDICTIONS_VIEW_SQL = f'SELECT seq, LoanID, LoanAmount, CreditScore, prediction, LoanPurpose FROM ({_WINDOW})'
PREDICTION_DISTRIBUTION_SQL = (
    "SELECT CASE prediction WHEN 0 THEN 'No Default' WHEN 1 THEN 'Default' ELSE CAST(prediction AS VARCHAR) END "
    f'AS outcome, CAST(count(*) AS BIGINT) AS "count" FROM ({_WINDOW}) WHERE prediction IS NOT NULL GROUP BY prediction'
)
DASHBOARD_REFRESH_SQL = _summary_sql(_WINDOW)
TOTAL_PREDICTIONS_SQL = f"SELECT total_predictions FROM ({DASHBOARD_REFRESH_SQL})"
DEFAULT_RATE_SQL = f"SELECT default_rate, default_rate_text FROM ({DASHBOARD_REFRESH_SQL})"
AVERAGE_LOAN_AMOUNT_SQL = f"SELECT average_loan_amount, average_loan_amount_text FROM ({DASHBOARD_REFRESH_SQL})"
WHOLE_LOG_SUMMARY_SQL = _summary_sql("SELECT * FROM prediction_log")
SUMMARY_BY_LOAN_PURPOSE_SQL = (
    'SELECT "LoanPurpose", CAST(count(*) AS BIGINT) AS total_predictions, '
    "CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS default_count, "
    "avg(prediction) * 100 AS default_rate, avg(LoanAmount) AS average_loan_amount "
    'FROM prediction_log GROUP BY "LoanPurpose"'
)
UPSERT_PREDICTIONS_BY_SEQ_SQL = _UPSERT
DEDUPLICATED_LOG_SUMMARY_SQL = _summary_sql(_UPSERT)
READ_PREDICTION_LOG_SQL = f"SELECT {_FIELDS} FROM prediction_log"
APPEND_PREDICTIONS_SQL = f"SELECT {_FIELDS} FROM prediction_log UNION ALL SELECT {_FIELDS} FROM prediction_log"
EXPORT_PREDICTION_LOG_CSV_SQL = READ_PREDICTION_LOG_SQL
