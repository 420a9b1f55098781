"""Queries that return approximate results: sketch-based aggregates and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import ledger_reports
from ledgerloom.plans import review
from ledgerloom.queries.snapshot import (
    FISCAL_YEAR_START,
    RUN,
    Snapshot,
    create_temp_warehouse,
)


def estimate_feeder_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of billed documents and payees per feeder and fiscal year."""
    return ledger_reports.estimate_feeder_documents(Snapshot(spark, folder).ledger)


def estimate_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of posted amounts per feeder and transaction code, for review thresholds."""
    return ledger_reports.estimate_amount_quantiles(
        Snapshot(spark, folder).table("ledger_lines")
    )


def predict_line_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Predict failure risk for new lines and this year's archived lines with a model trained on earlier years."""
    return review.predict_line_failure(
        create_temp_warehouse(spark, folder), RUN, FISCAL_YEAR_START
    ).report


def suggest_card_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a label for each card exception message that matches no pattern."""
    return review.suggest_card_labels(create_temp_warehouse(spark, folder), RUN).report
