"""Point-in-time transaction features.

To avoid data leakage, features use only the transaction and its account's history, never later rows
or verdicts. Offline evaluation therefore gives the same scores as live scoring would have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    hour,
    isnotnull,
    lag,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from cardwatch.functions.banking import is_decline
from cardwatch.functions.times import HOUR, MINUTE, SECOND, elapsed
from cardwatch.operators.latest import get_current_transactions
from cardwatch.operators.timeline import RunningSum, Timeline

FEATURES = (
    "log_amount",
    "above_usual",
    "round_amount",
    "at_night",
    "at_atm",
    "declined",
    "undercuts_decline",
    "recent_decline_share",
    "changed_city",
    "haste",
    "log_count_1h",
    "log_count_24h",
)

# Logarithms are summed as fixed-point integers so the result does not depend on partitioning.
_LOG_SCALE = 10_000
_NIGHT_END_HOUR = 6
_SECONDS_PER_DAY = 86_400


def build_transaction_features(feed: DataFrame) -> DataFrame:
    """Return ``trans_id``, ``date``, ``account`` and non-null ``FEATURES`` for each transaction."""
    transactions = get_current_transactions(
        feed, "account", "amount", "oper_result", "terminal_type", "city"
    )
    abs_amount = F.abs(col("amount").cast("double"))
    log_amount = log1p(zeroifnull(abs_amount))

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_date": lag("date").over(window),
            "last_city": lag("city").over(window),
            "last_declined": lag(when(is_decline(), col("amount"))).over(window),
        }

    running_sums = {
        "count_1h": RunningSum(lit(1), HOUR),
        "count_24h": RunningSum(lit(1), 24 * HOUR),
        "declines_20m": RunningSum(is_decline().cast("int"), 20 * MINUTE),
        "count_so_far": RunningSum(lit(1)),
        "log_amounts_so_far": RunningSum((log_amount * _LOG_SCALE).cast("long")),
    }
    history = (
        Timeline.of(
            transactions, ["account"], ["date"], ties=["trans_id"], derived_from=feed
        )
        .with_neighbours(build_lag_columns, behind=1)
        .with_running(running_sums)
    )

    row_features = {
        "log_amount": log_amount,
        "round_amount": abs_amount % 100 == 0,
        "at_night": hour("date") < _NIGHT_END_HOUR,
        "at_atm": col("terminal_type") == "ATM",
        "declined": is_decline(),
    }
    # Short gaps are normal on high-volume accounts, so normalise by the account's average gap.
    gap = elapsed(col("last_date"), col("date"), SECOND)
    mean_gap = _SECONDS_PER_DAY / col("count_24h")
    mean_log_amount = col("log_amounts_so_far") / col("count_so_far") / _LOG_SCALE
    history_features = {
        "above_usual": log_amount - mean_log_amount,
        "undercuts_decline": col("amount") < col("last_declined"),
        "recent_decline_share": col("declines_20m") / (col("count_1h") + 2),
        "changed_city": col("city") != col("last_city"),
        "haste": greatest(log((mean_gap + 60) / (gap + 60)), lit(0.0)),
        "log_count_1h": log("count_1h"),
        "log_count_24h": log("count_24h"),
    }
    has_account = isnotnull("account")
    exprs = row_features | {
        name: when(has_account, expr) for name, expr in history_features.items()
    }
    features = (zeroifnull(exprs[name].cast("double")).alias(name) for name in FEATURES)
    return history.rows.select("trans_id", "date", "account", *features)
