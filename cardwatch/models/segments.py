"""Behavioural account segmentation using k-means on standardised features."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType

from cardwatch.functions.banking import is_decline
from cardwatch.operators.latest import get_current_transactions
from cardwatch.schemas import DOUBLE, schema_of
from cardwatch.sources.tables import literal_table, materialize, write_table

ACCOUNT_FEATURES = ("log_count", "log_amount", "decline_share", "atm_share")

# A standard deviation this small is floating-point noise on a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12
_VECTOR_TYPE = ArrayType(DOUBLE)
MODEL_SCHEMA = schema_of(
    means=_VECTOR_TYPE, deviations=_VECTOR_TYPE, centres=ArrayType(_VECTOR_TYPE)
)


def build_account_features(feed: DataFrame) -> DataFrame:
    transactions = get_current_transactions(
        feed, "account", "amount", "oper_result", "terminal_type"
    )
    mean_amount = try_divide(F.sum(F.abs("amount")).cast("double"), count("amount"))
    return (
        transactions.where(isnotnull("account"))
        .groupBy("account")
        .agg(
            log1p(count("*")).alias("log_count"),
            log1p(zeroifnull(mean_amount)).alias("log_amount"),
            (count_if(is_decline()) / count("*")).alias("decline_share"),
            (count_if(col("terminal_type") == "ATM") / count("*")).alias("atm_share"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for ``ACCOUNT_FEATURES`` and the cluster centres in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def train(
        cls, accounts: DataFrame, num_segments: int = 6, seed: int = 0
    ) -> Segmentation:
        means, stddevs = accounts.select(
            array(*(zeroifnull(F.mean(name)) for name in ACCOUNT_FEATURES)),
            array(*(zeroifnull(stddev_pop(name)) for name in ACCOUNT_FEATURES)),
        ).first()
        single_segment = cls(means, stddevs, [[0.0] * len(ACCOUNT_FEATURES)])
        if max(stddevs) <= _ZERO_VARIANCE_TOLERANCE or num_segments < 2:
            return single_segment
        points = accounts.select(
            array_to_vector(array(*single_segment.scaled())).alias("features")
        )
        fitted = KMeans(k=num_segments, seed=seed, maxIter=20, tol=0.02).fit(points)
        return cls(
            means,
            stddevs,
            sorted(centre.tolist() for centre in fitted.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        return cls(*spark.read.schema(MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(literal_table(spark, MODEL_SCHEMA, [astuple(self)]), path)

    def scaled(self) -> list[Column]:
        """Standardise the features to zero mean and unit variance. Constant features become 0."""
        return [
            (
                (col(name) - mean) / stddev
                if stddev > _ZERO_VARIANCE_TOLERANCE
                else lit(0.0)
            )
            for name, mean, stddev in zip(ACCOUNT_FEATURES, self.means, self.deviations)
        ]

    def assign(self, accounts: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest cluster centre."""

        def squared_distance(centre: Column) -> Column:
            squared_diffs = zip_with("point", centre, lambda x, y: (x - y) * (x - y))
            return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

        centres = array(*map(lit, self.centres))
        nearest_index = array_position("distances", array_min("distances")) - 1
        return (
            accounts.withColumn("point", array(*self.scaled()))
            .withColumn("distances", transform(centres, squared_distance))
            .select(*accounts.columns, nearest_index.cast("int").alias("segment"))
        )


def segment_accounts(
    feed: DataFrame, model_path: str, num_segments: int = 6
) -> DataFrame:
    """Train and save a segmentation model, and return each account's features and segment."""
    accounts = materialize(build_account_features(feed), "accounts")
    model = Segmentation.train(accounts, num_segments)
    model.save(feed.sparkSession, model_path)
    return model.assign(accounts)
