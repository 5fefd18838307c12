"""Unsupervised anomaly scoring.

Each feature's distribution is estimated with a histogram. A transaction's score is the sum, over
features, of the negative log probability of a value at least as high (Li et al., "ECOD", 2022).
Only the upper tail is scored: unusually small or infrequent purchases cause the bank no loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log,
    posexplode,
)

# Transaction counts are excluded: pooled accounts always have high volume, which is rare but benign.
ANOMALY_FEATURES = (
    "log_amount",
    "above_usual",
    "round_amount",
    "at_night",
    "at_atm",
    "undercuts_decline",
    "recent_decline_share",
    "changed_city",
    "haste",
)

_BINS_PER_UNIT = 10


def add_anomaly_scores(features: DataFrame) -> DataFrame:
    """Add a non-negative ``score`` to ``build_transaction_features`` output, scanning it twice."""
    bins = [
        greatest(floor(col(name) * _BINS_PER_UNIT), lit(0)) for name in ANOMALY_FEATURES
    ]
    binned = features.select(posexplode(array(*bins)).alias("signal", "bin"))
    feature_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(feature_window.orderBy(desc("bin")))
    tail_score = log(F.sum("count").over(feature_window) / tail_count)
    histograms = (
        binned.groupBy("signal", "bin").count().select("signal", "bin", tail_score)
    )

    # Features are ratios or logarithms, so even the largest amount needs only a few hundred bins.
    bin_scores: list[list[float]] = [[] for _ in ANOMALY_FEATURES]
    for i, bin_index, score in sorted(histograms.collect()):
        bin_scores[i] += [score] * (bin_index + 1 - len(bin_scores[i]))
    lookup = from_json(lit(str(bin_scores)), "array<array<double>>")
    feature_scores = (
        get(lookup[i], bin_index.cast("int")) for i, bin_index in enumerate(bins)
    )
    return features.withColumn("score", sum(feature_scores))
