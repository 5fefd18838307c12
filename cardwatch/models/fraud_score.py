"""Fraud scoring with a logistic regression trained on resolved cases."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, exp, isnotnull, lit
from pyspark.sql.types import MapType

from cardwatch.analytics.rule_tuning import get_fraud_labels
from cardwatch.functions.times import day_of
from cardwatch.models.features import FEATURES, build_transaction_features
from cardwatch.schemas import LONG, DOUBLE, TEXT, schema_of
from cardwatch.sources.tables import literal_table, materialize, write_table

MODEL_SCHEMA = schema_of(intercept=DOUBLE, weights=MapType(TEXT, DOUBLE))
METRICS_SCHEMA = schema_of(frauds=LONG, genuine=LONG, area_under_roc=DOUBLE)


@dataclass(frozen=True)
class FraudModel:
    """A linear model of the log odds of fraud, persisted as a single-row table."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, labelled: DataFrame, regularization: float = 0.01) -> FraudModel:
        """Fit on ``FEATURES`` and ``label``. Return a constant model if either class is missing."""
        fraud_count, genuine_count = _count_classes(labelled)
        if not (fraud_count and genuine_count):
            return cls(math.log((fraud_count + 1) / (genuine_count + 1)), {})
        train_df = labelled.select(
            "label", array_to_vector(array(*FEATURES)).alias("features")
        )
        fitted = LogisticRegression(regParam=regularization, maxIter=50, tol=1e-4).fit(
            train_df
        )
        # Round for reproducibility: the last digits depend on task completion order.
        intercept, *weights = (
            round(float(w), 6) for w in (fitted.intercept, *fitted.coefficients)
        )
        return cls(intercept, dict(zip(FEATURES, weights)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        return cls(*spark.read.schema(MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(literal_table(spark, MODEL_SCHEMA, [astuple(self)]), path)

    def score(self) -> Column:
        """Return the fraud probability as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in sorted(self.weights.items()))
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def quality(self, labelled: DataFrame) -> DataFrame:
        """Return one row with class counts and ROC AUC, which is null if either class is missing."""
        fraud_count, genuine_count = _count_classes(labelled)
        auc = None
        if fraud_count and genuine_count:
            scored = labelled.select("label", self.score().alias("score"))
            auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
                scored
            )
        return literal_table(
            labelled.sparkSession, METRICS_SCHEMA, [(fraud_count, genuine_count, auc)]
        )


def train_and_score(feed: DataFrame, verdicts: DataFrame, output_dir: str) -> DataFrame:
    """Train a model with the feed's last two days held out, then score every transaction.

    Splitting by time rather than at random keeps a fraud burst from leaking across the split. The
    model is written to ``<output_dir>/model`` and its holdout metrics to ``<output_dir>/quality``.
    """
    spark = feed.sparkSession
    holdout_start = feed.select(date_sub(F.max("extract_date"), 1)).scalar()
    features = build_transaction_features(feed).join(
        get_fraud_labels(verdicts), "trans_id", "left"
    )
    features = features.withColumn("held_out", day_of("date") >= holdout_start)
    features = materialize(features, "features")
    labelled = features.where(isnotnull("label"))

    FraudModel.train(labelled.where(~col("held_out"))).save(
        spark, f"{output_dir}/model"
    )
    model = FraudModel.load(spark, f"{output_dir}/model")
    write_table(model.quality(labelled.where("held_out")), f"{output_dir}/quality")
    return features.select("trans_id", "held_out", model.score().alias("score"))


def _count_classes(labelled: DataFrame) -> tuple[int, int]:
    return tuple(
        labelled.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    )
