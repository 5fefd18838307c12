"""Model training and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.models.anomaly import add_anomaly_scores
from cardwatch.models.features import build_transaction_features
from cardwatch.models.fraud_score import train_and_score
from cardwatch.models.segments import segment_accounts
from cardwatch.schemas import CARD_FEED, CASE_VERDICTS
from cardwatch.sources.tables import (
    materialize,
    read_table,
    read_tables,
    new_scratch_path,
)


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on resolved cases, save it with its metrics, and score all transactions.

    The last two days are excluded from training and marked ``held_out``. ``score`` is the
    predicted probability of fraud.
    """
    feed, verdicts = read_tables(spark, data_dir, CARD_FEED, CASE_VERDICTS)
    return train_and_score(feed, verdicts, new_scratch_path(spark, "fraud-model"))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction.

    Higher scores are more anomalous. This can reveal fraud patterns that existing rules and cases
    do not cover.
    """
    features = materialize(
        build_transaction_features(read_table(spark, data_dir, CARD_FEED)), "features"
    )
    return add_anomaly_scores(features).select("trans_id", "account", "score")


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a segmentation model, and assign each account to a segment.

    Accounts are clustered by activity, amounts, declines and ATM usage, so that limits can be set
    per segment.
    """
    return segment_accounts(
        read_table(spark, data_dir, CARD_FEED), new_scratch_path(spark, "segments")
    )
