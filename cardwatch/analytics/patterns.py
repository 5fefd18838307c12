"""Pattern detection on the deduplicated transaction history, across extract boundaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from cardwatch.functions.banking import is_decline, is_success, money_total
from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import HOUR, MINUTE, SECOND, elapsed, interval
from cardwatch.operators import rules
from cardwatch.operators.latest import get_current_transactions
from cardwatch.operators.timeline import RunningSum, Timeline


def find_historical_hits(
    feed: DataFrame, settings: rules.RuleSettings = rules.DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Run the sequence rules on the full history and flag hits that the daily runs missed.

    A daily run misses patterns that span extracts or are interrupted by a duplicate row.
    """
    keys = ["rule_id", "trans_id"]
    history = get_current_transactions(
        feed, "account", "client", "amount", "oper_result", "city"
    )
    lagged_history = rules.with_predecessors(
        history, settings, per=(), derived_from=feed
    )
    daily_hits = rules.find_sequence_hits(
        rules.with_predecessors(feed, settings), settings
    )
    return (
        rules.find_sequence_hits(lagged_history, settings)
        .join(daily_hits.groupBy(*keys).count(), keys, "left")
        .select(
            *keys,
            "account",
            "client",
            "event_dt",
            isnull("count").alias("missed_daily"),
        )
    )


def account_velocity(feed: DataFrame) -> DataFrame:
    """Compute per-account counts and turnover over trailing windows ending at each transaction."""
    transactions = get_current_transactions(feed, "account", "amount", "oper_result")
    rolling_sums = {
        "declines_20m": RunningSum(is_decline().cast("int"), 20 * MINUTE),
        "count_1h": RunningSum(lit(1), HOUR),
        "count_24h": RunningSum(lit(1), 24 * HOUR),
        "amount_24h": RunningSum(when(is_success(), col("amount")), 24 * HOUR),
    }
    valid_rows = transactions.where(all_not_null("account"))
    timeline = _build_timeline(valid_rows, ["account"], feed).with_running(rolling_sums)
    return timeline.rows.select(
        "trans_id",
        "account",
        col("date").alias("event_dt"),
        "declines_20m",
        "count_1h",
        "count_24h",
        money_total(col("amount_24h")).alias("amount_24h"),
    )


def find_probing_runs(feed: DataFrame, min_declines: int = 2) -> DataFrame:
    """Find runs of consecutive declines with decreasing amounts that end in a success.

    Runs have no maximum length or duration. An operation continues a run if it follows a decline
    with a higher amount; otherwise it starts a new one. A running maximum forward-fills each run's
    start, so its rows can be counted without being collected.
    """
    transactions = get_current_transactions(feed, "account", "amount", "oper_result")
    operation = struct("date", "trans_id", "amount")

    def flag_run_continuation(window: WindowSpec) -> dict[str, Column]:
        prev_declined_amount = lag(when(is_decline(), col("amount"))).over(window)
        return {"undercuts": (col("amount") < prev_declined_amount).eqNullSafe(True)}

    valid_rows = transactions.where(all_not_null("account"))
    timeline = (
        Timeline.of(valid_rows, ["account"], ["date", "trans_id"], derived_from=feed)
        .with_neighbours(flag_run_continuation, behind=1)
        .where(is_decline() | (is_success() & col("undercuts")))
        .with_running(maxima={"start": when(~col("undercuts"), operation)})
    )
    runs = timeline.rows.groupBy("account", "start").agg(
        count_if(is_decline()).cast("int").alias("declines"),
        F.max(when(is_success(), operation)).alias("success"),
    )
    return runs.where(isnotnull("success") & (col("declines") >= min_declines)).select(
        "success.trans_id",
        "account",
        "declines",
        col("start.date").alias("first_dt"),
        col("success.date").alias("event_dt"),
        col("start.amount").alias("first_amount"),
        "success.amount",
        elapsed(col("start.date"), col("success.date"), MINUTE).alias("minutes"),
    )


def multi_city_hours(
    feed: DataFrame, settings: rules.RuleSettings = rules.DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Find successful transactions whose client had another in a different city in the prior hour.

    ``partners`` counts those earlier transactions across all accounts without a self-join: the
    client's total in the window minus the same-city total. To count distinct cities, each city is
    treated as active from the first transaction of a session until an hour after the last.
    """
    lookback = (settings.hop_minutes + 1) * MINUTE
    is_eligible = settings.succeeded() & all_not_null("client", "city")
    successes = get_current_transactions(feed, "client", "oper_result", "city").where(
        is_eligible
    )
    event_time = col("date")

    def flag_session_boundaries(city_window: WindowSpec) -> dict[str, Column]:
        gaps = {
            "arrives": event_time - lag(event_time).over(city_window),
            "departs": lead(event_time).over(city_window) - event_time,
        }
        return {
            name: when(gap < interval(lookback), 0).otherwise(1)
            for name, gap in gaps.items()
        }

    def detect_city_change(client_window: WindowSpec) -> dict[str, Column]:
        city_changed = lag("city").over(client_window) != col("city")
        return {
            "left_other_city": when(city_changed, lag(event_time).over(client_window))
        }

    city_timeline = (
        _build_timeline(successes.drop("oper_result"), ["client", "city"], feed)
        .with_neighbours(flag_session_boundaries, behind=1, ahead=1)
        .with_running({"here": RunningSum(lit(1), lookback)})
    )
    rolling_sums = {
        "anywhere": RunningSum(lit(1), lookback),
        "cities": RunningSum(col("arrives"), lookback, leaving=col("departs")),
    }
    client_timeline = (
        _build_timeline(city_timeline.rows, ["client"], feed)
        .with_neighbours(detect_city_change, behind=1)
        .with_running(rolling_sums, maxima={"last_partner_dt": col("left_other_city")})
    )
    return client_timeline.rows.where(col("cities") > 1).select(
        "trans_id",
        "client",
        "city",
        event_time.alias("event_dt"),
        (col("anywhere") - col("here")).alias("partners"),
        (col("cities") - 1).alias("partner_cities"),
        "last_partner_dt",
    )


def find_duplicate_charges(
    feed: DataFrame, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find successful charges repeated under a new ID with the same card, terminal, type and amount.

    A resent row keeps its ID and is harmless, whereas a duplicate charge must be refunded.
    """
    charge_keys = ["card", "terminal", "oper_type", "amount"]
    transactions = get_current_transactions(feed, *charge_keys, "oper_result")
    successes = transactions.where(is_success() & all_not_null(*charge_keys))

    def get_previous_charge(window: WindowSpec) -> dict[str, Column]:
        return {"original": lag(struct("trans_id", "date")).over(window)}

    timeline = Timeline.of(
        successes, charge_keys, ["date", "trans_id"], derived_from=feed
    )
    candidates = timeline.with_neighbours(get_previous_charge, behind=1).rows
    return candidates.where(
        col("date") - col("original.date") <= interval(max_gap)
    ).select(
        "trans_id",
        col("original.trans_id").alias("original_trans_id"),
        *charge_keys,
        col("date").alias("event_dt"),
        elapsed(col("original.date"), col("date"), SECOND).alias("seconds"),
    )


def find_successes_after_phone_change(
    feed: DataFrame, lookback: timedelta = 24 * HOUR
) -> DataFrame:
    """Find successful transactions soon after a phone number change, an account takeover signal.

    The change time is that of the first operation with the new number, which is itself eligible.
    Null and empty numbers are ignored when detecting changes.
    """
    transactions = get_current_transactions(
        feed, "client", "phone", "amount", "oper_result"
    )
    transactions = transactions.withColumn("phone", nullif("phone", lit("")))

    def get_previous_phone(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {"old_phone": last("phone", ignorenulls=True).over(preceding_window)}

    phone_changed = col("phone") != col("old_phone")
    change = when(phone_changed, struct("date", "trans_id", "old_phone", "phone"))
    valid_rows = transactions.where(all_not_null("client"))
    timeline = (
        Timeline.of(valid_rows, ["client"], ["date", "trans_id"], derived_from=feed)
        .with_neighbours(get_previous_phone, behind=1, kind=isnull("phone"))
        .with_running(maxima={"change": change})
    )
    has_recent_change = col("date") - col("change.date") < interval(lookback)
    return timeline.rows.where(is_success() & has_recent_change).select(
        "trans_id",
        "client",
        col("date").alias("event_dt"),
        "amount",
        col("change.date").alias("changed_at"),
        "change.old_phone",
        col("change.phone").alias("new_phone"),
    )


def _build_timeline(
    transactions: DataFrame, keys: list[str], feed: DataFrame
) -> Timeline:
    """Build a timeline whose running aggregates include all transactions tied on timestamp."""
    return Timeline.of(
        transactions, keys, ["date"], ties=["trans_id"], derived_from=feed
    )
