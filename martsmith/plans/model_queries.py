"""Ready-made model queries: unusual balance movements, holidays likely to end, matching clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators import models
from martsmith.sources.tables import read_tables


def balance_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Daily balance movements far from the account's (or department's) usual movement."""
    t = read_tables(spark, folder, "account_balances", "accounts")
    return models.balance_anomalies(t["account_balances"], t["accounts"])


def loan_holiday_finish_model(spark: SparkSession, folder: str) -> DataFrame:
    """Open repayment holidays with the fitted probability that they end."""
    t = read_tables(spark, folder, "loan_holidays", "deal_versions")
    predictions, _ = models.holiday_finish_model(t["loan_holidays"], t["deal_versions"])
    return predictions


def client_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate client pairs with the fitted probability that they are the same client."""
    history = read_tables(spark, folder, "client_history")["client_history"]
    pairs, _ = models.client_match_model(history)
    return pairs
