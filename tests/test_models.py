from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from cardwatch.functions.times import time_literal
from cardwatch.models.anomaly import add_anomaly_scores
from cardwatch.models.features import build_transaction_features
from cardwatch.models.fraud_score import train_and_score
from cardwatch.models.segments import ACCOUNT_FEATURES, Segmentation, segment_accounts
from cardwatch.plans import learning
from cardwatch.plans.entities_sql import CURRENT_TRANSACTIONS
from cardwatch.plans.learning_sql import ACCOUNT_FEATURE_VALUES
from cardwatch.plans.patterns_sql import FRAUD_LABELS
from cardwatch.schemas import CARD_FEED, CASE_VERDICTS
from cardwatch.sources.tables import read_table, read_tables
from tests.support.sql import assert_matches_sql, run_sql
from tests.support.tables import (
    collect_multiset,
    collect_sorted_column,
    make_feed_df,
    operation,
)


def area_under_roc(scores, data_dir):
    """Compute ROC AUC: the probability that a fraudulent transaction outscores a legitimate one."""
    labelled_scores = scores.merge(run_sql(FRAUD_LABELS, data_dir).to_pandas())
    is_fraud = labelled_scores.label == 1
    ranks = labelled_scores.score.rank()
    fraud_count = is_fraud.sum()
    legitimate_count = (~is_fraud).sum()
    assert min(fraud_count, legitimate_count) >= 30
    return (ranks[is_fraud].sum() - fraud_count * (fraud_count + 1) / 2) / (
        fraud_count * legitimate_count
    )


def test_fraud_score_meets_holdout_auc_without_label_leakage(
    spark, medium_data, tmp_path
):
    feed_df, verdicts_df = read_tables(spark, medium_data, CARD_FEED, CASE_VERDICTS)
    scored_df = train_and_score(feed_df, verdicts_df, str(tmp_path / "first"))
    scores = scored_df.toPandas().sort_values("trans_id")
    auc = area_under_roc(scores[scores.held_out], medium_data)
    assert auc >= 0.75
    metrics = spark.read.parquet(str(tmp_path / "first" / "quality")).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)

    flipped_label = when(col("held_out"), 1 - col("is_fraud")).otherwise(
        col("is_fraud")
    )
    flipped_verdicts_df = verdicts_df.join(scored_df, "trans_id").withColumn(
        "is_fraud", flipped_label
    )
    retrained_scores = train_and_score(
        feed_df, flipped_verdicts_df, str(tmp_path / "second")
    ).toPandas()
    assert list(retrained_scores.sort_values("trans_id").score) == list(scores.score)


def test_unsupervised_anomaly_score_meets_auc_threshold(spark, medium_data):
    scores = learning.transaction_anomaly_scores(spark, medium_data).toPandas()
    assert area_under_roc(scores, medium_data) >= 0.75


@pytest.mark.parametrize(
    ("job", "ceiling"),
    [(learning.fraud_score_model, 1), (learning.transaction_anomaly_scores, 1000)],
)
def test_each_edge_case_transaction_gets_one_score(spark, awkward_data, job, ceiling):
    scores = job(spark, awkward_data).toPandas()
    transaction_ids = run_sql(CURRENT_TRANSACTIONS, awkward_data)[
        "trans_id"
    ].to_pylist()
    assert sorted(scores.trans_id) == sorted(transaction_ids)
    assert scores.score.between(0, ceiling).all()


def test_features_are_unaffected_by_future_rows_and_hot_key_splitting(
    spark, awkward_data, request
):
    history_df = make_feed_df(
        spark, *run_sql(CURRENT_TRANSACTIONS, awkward_data).to_pylist()
    )
    is_past = col("date") <= time_literal(datetime(2024, 3, 10, 2, 30))
    point_in_time_features = collect_multiset(
        build_transaction_features(history_df.where(is_past))
    )
    request.getfixturevalue("as_if_large")
    assert (
        collect_multiset(build_transaction_features(history_df).where(is_past))
        == point_in_time_features
    )


def test_segmentation_explains_half_the_variance_and_can_be_reloaded(
    spark, medium_data, tmp_path
):
    segmented_df = segment_accounts(
        read_table(spark, medium_data, CARD_FEED), str(tmp_path / "model")
    )
    accounts = segmented_df.toPandas()
    features = accounts[list(ACCOUNT_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residual = scaled - scaled.groupby(accounts.segment).transform("mean")
    assert set(accounts.segment) <= set(range(6))
    assert (residual**2).sum().sum() <= (scaled**2).sum().sum() / 2
    loaded_model = Segmentation.load(spark, str(tmp_path / "model"))
    assert collect_multiset(
        loaded_model.assign(segmented_df.drop("segment"))
    ) == collect_multiset(segmented_df)


def test_account_features_match_reference_sql(spark, awkward_data):
    accounts_df = learning.account_segments(spark, awkward_data).drop("segment")
    assert_matches_sql(accounts_df, ACCOUNT_FEATURE_VALUES, awkward_data)


def test_accounts_with_identical_features_form_one_segment(spark, tmp_path):
    feed_df = make_feed_df(
        spark, *(operation(trans_id=name, account=name) for name in "abc")
    )
    assert collect_sorted_column(
        segment_accounts(feed_df, str(tmp_path / "model")), "segment"
    ) == [0, 0, 0]


def test_anomaly_score_keeps_increasing_for_extreme_amounts(spark):
    amounts = [
        *range(199_901, 200_101, 2),
        3_500_001,
        2_000_000_001,
        "9999999999999999.99",
    ]
    rows = (operation(trans_id=str(a), account=str(a), amount=a) for a in amounts)
    scored_df = add_anomaly_scores(
        build_transaction_features(make_feed_df(spark, *rows))
    )
    scores = dict(scored_df.select("trans_id", "score").collect())
    assert (
        scores["200001"]
        < scores["3500001"]
        < scores["2000000001"]
        < scores[amounts[-1]]
    )
