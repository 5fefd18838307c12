"""The four fraud detection rules.

Rules run on raw feed rows, including duplicates, using each row's own expiry dates. The two
sequence rules partition by account rather than card or client, and by default also by extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lag,
    last,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from cardwatch.functions.banking import DECLINE, SUCCESS
from cardwatch.functions.logic import all_of, any_of
from cardwatch.functions.times import MINUTE, elapsed, midnight
from cardwatch.operators.blacklist import with_blocked_from
from cardwatch.operators.latest import PER_EXTRACT
from cardwatch.operators.timeline import Timeline
from cardwatch.schemas import RULES
from cardwatch.sources.tables import literal_table

BAD_PASSPORT = 1
LAPSED_ACCOUNT = 2
CITY_HOP = 3
AMOUNT_PROBING = 4

# The label shown for each rule in the fraud report.
RULE_LABELS = {
    BAD_PASSPORT: "Совершение операции при просроченном или заблокированном паспорте",
    LAPSED_ACCOUNT: "Совершение операции при недействующем договоре",
    CITY_HOP: "Совершение операций в разных городах в течение одного часа",
    AMOUNT_PROBING: "Попытка подбора суммы",
}

# Break timestamp ties on every column the sequence rules read, so hits are deterministic.
SEQUENCE_ORDER = ("date", "trans_id", "oper_result", "amount", "city", "client")


@dataclass(frozen=True)
class RuleSettings:
    """Rule thresholds. Minutes are truncated, so a limit of 60 includes 60 minutes 59 seconds."""

    hop_minutes: int = 60
    probing_minutes: int = 20
    probing_declines: int = 3
    success: str = SUCCESS
    decline: str = DECLINE

    def __post_init__(self) -> None:
        if self.probing_declines < 1 or min(self.hop_minutes, self.probing_minutes) < 0:
            raise ValueError(
                "Probing needs at least one decline, and limits cannot be negative"
            )

    @property
    def longest_pattern(self) -> timedelta:
        """Exclusive upper bound on the time between a hit's first and last transactions."""
        return (max(self.hop_minutes, self.probing_minutes) + 1) * MINUTE

    def succeeded(self) -> Column:
        return col("oper_result") == self.success

    def declined(self) -> Column:
        return col("oper_result") == self.decline


DEFAULT_RULE_SETTINGS = RuleSettings()


def build_rule_lookup(spark: SparkSession) -> DataFrame:
    return literal_table(spark, RULES.schema, RULE_LABELS.items())


def rule_label(rule_id: Column) -> Column:
    labels = map_from_arrays(lit(list(RULE_LABELS)), lit(list(RULE_LABELS.values())))
    return try_element_at(labels, rule_id)


def expired_passport(
    feed: DataFrame, settings: RuleSettings = DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Return successful transactions made with an expired passport (rule 1)."""
    return feed.where(_succeeded_after("passport_valid_to", settings))


def blocked_passport(
    feed: DataFrame, blocks: DataFrame, settings: RuleSettings = DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Return successful transactions on a passport known to be blocked, with ``blocked_from``.

    ``blocks`` is the result of ``blacklist.get_blocked_passports``.
    """
    columns = ["extract_date", "trans_id", "client", "event_dt", "passport"]
    successes = feed.where(settings.succeeded()).withColumnRenamed("date", "event_dt")
    enriched = with_blocked_from(successes.select(*columns), blocks)
    is_blocked = col("event_dt") >= midnight(col("blocked_from"))
    return enriched.where(is_blocked).select(*columns, "blocked_from")


def expired_account(
    feed: DataFrame, settings: RuleSettings = DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Return successful transactions on an account whose contract has expired (rule 2)."""
    return feed.where(_succeeded_after("account_valid_to", settings))


def city_hop(
    feed: DataFrame,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
    per: Sequence[str] = PER_EXTRACT,
) -> DataFrame:
    """Find an account's consecutive successful transactions in different cities (rule 3).

    The two transactions must be at most ``settings.hop_minutes`` apart.
    """
    successes = with_predecessors(feed.where(settings.succeeded()), settings, per)
    return successes.where(is_city_hop_hit(settings)).select(
        *per,
        "account",
        "last_success.client",
        col("last_success.trans_id").alias("from_trans_id"),
        "trans_id",
        col("last_success.city").alias("from_city"),
        col("city").alias("to_city"),
        col("date").alias("event_dt"),
        _minutes_since("last_success.date").alias("minutes"),
    )


def amount_probing(
    feed: DataFrame,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
    per: Sequence[str] = PER_EXTRACT,
) -> DataFrame:
    """Find declines of decreasing amounts followed by a smaller successful transaction (rule 4).

    The whole sequence must fall within ``settings.probing_minutes``.
    """
    max_lag = settings.probing_declines
    hits = with_predecessors(feed, settings, per).where(is_probing_hit(settings))
    return hits.select(
        *per,
        "account",
        col(f"client_{max_lag}").alias("client"),
        "trans_id",
        col(f"date_{max_lag}").alias("first_dt"),
        col("date").alias("event_dt"),
        col(f"declined_amount_{max_lag}").alias("first_amount"),
        "amount",
    )


def find_fraud_hits(
    feed: DataFrame,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
    per: Sequence[str] = PER_EXTRACT,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Return the hits for all rules using a single shuffle.

    A hit takes its timestamp and ID from the last transaction in the pattern, and its client from
    the first. If ``blocks`` is given, rule 1 covers blocked passports as well as expired ones.
    """
    columns = [*per, "rule_id", "client", "event_dt", "trans_id"]
    sequence_hits = find_sequence_hits(with_predecessors(feed, settings, per), settings)
    hits = (
        find_expiry_hits(feed, settings)
        .select(*columns)
        .union(sequence_hits.select(*columns))
    )
    if blocks is None:
        return hits
    unexpired = feed.where(
        ~_succeeded_after("passport_valid_to", settings).eqNullSafe(True)
    )
    blocked = blocked_passport(unexpired, blocks, settings)
    return hits.union(blocked.withColumn("rule_id", lit(BAD_PASSPORT)).select(*columns))


def find_expiry_hits(
    feed: DataFrame, settings: RuleSettings = DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Return hits for rules 1 and 2, with ``rule_id`` and ``event_dt``.

    Runs in a single pass over a batch or streaming DataFrame.
    """
    conditions = {
        BAD_PASSPORT: _succeeded_after("passport_valid_to", settings),
        LAPSED_ACCOUNT: _succeeded_after("account_valid_to", settings),
    }
    return _explode_rule_violations(feed, conditions)


def find_sequence_hits(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_RULE_SETTINGS
) -> DataFrame:
    """Return hits for rules 3 and 4, with ``rule_id`` and ``event_dt``.

    ``transactions`` is the result of ``with_predecessors``.
    """
    conditions = {
        CITY_HOP: is_city_hop_hit(settings),
        AMOUNT_PROBING: is_probing_hit(settings),
    }
    first_client = when(
        col("rule_id") == CITY_HOP, col("last_success.client")
    ).otherwise(col(f"client_{settings.probing_declines}"))
    return _explode_rule_violations(transactions, conditions).withColumn(
        "client", first_client
    )


def with_predecessors(
    feed: DataFrame,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
    per: Sequence[str] = PER_EXTRACT,
    derived_from: DataFrame | None = None,
) -> DataFrame:
    """Return timestamped transactions with lag columns computed per account.

    Adds the struct ``last_success``, and ``date_<n>``, ``client_<n>`` and ``declined_amount_<n>``
    for the transaction at lag n. Spark prunes the columns that a caller does not use.
    """
    max_lag = settings.probing_declines

    def build_lag_cols(window: WindowSpec) -> dict[str, Column]:
        success = when(
            settings.succeeded(), struct("date", "trans_id", "city", "client")
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        declined_amount = when(settings.declined(), col("amount"))
        lag_inputs = {
            "date": "date",
            "client": "client",
            "declined_amount": declined_amount,
        }
        return {"last_success": last(success, ignorenulls=True).over(preceding)} | {
            f"{name}_{offset}": lag(value, offset).over(window)
            for name, value in lag_inputs.items()
            for offset in range(1, max_lag + 1)
        }

    keys = [*per, "account"]
    events = feed.where(isnotnull("date")).select(*keys, *SEQUENCE_ORDER)
    # A second copy of a row can break a strictly decreasing run; further copies have no effect.
    timeline = Timeline.of(
        events, keys, SEQUENCE_ORDER, derived_from=derived_from, copies_needed=2
    )
    return timeline.with_neighbours(
        build_lag_cols, behind=max_lag, kind=settings.succeeded()
    ).rows


def is_city_hop_hit(settings: RuleSettings) -> Column:
    """Return a predicate for ``with_predecessors`` rows that complete the rule 3 pattern."""
    city_changed = col("city") != col("last_success.city")
    within_time_limit = _minutes_since("last_success.date") <= settings.hop_minutes
    return settings.succeeded() & city_changed & within_time_limit


def is_probing_hit(settings: RuleSettings) -> Column:
    """Return a predicate for ``with_predecessors`` rows that complete the rule 4 pattern."""
    max_lag = settings.probing_declines
    amounts = [
        "amount",
        *(f"declined_amount_{offset}" for offset in range(1, max_lag + 1)),
    ]
    is_decreasing = all_of(
        col(later) < col(earlier) for later, earlier in pairwise(amounts)
    )
    within_time_limit = _minutes_since(f"date_{max_lag}") <= settings.probing_minutes
    return settings.succeeded() & is_decreasing & within_time_limit


def _succeeded_after(expiry_col: str, settings: RuleSettings) -> Column:
    """Match successful transactions after expiry, taken as the start of the expiry date."""
    return settings.succeeded() & (col("date") > midnight(col(expiry_col)))


def _minutes_since(start_col: str) -> Column:
    return elapsed(col(start_col), col("date"), MINUTE)


def _explode_rule_violations(df: DataFrame, conditions: dict[int, Column]) -> DataFrame:
    rule_ids = array(
        *(when(condition, rule_id) for rule_id, condition in conditions.items())
    )
    violations = df.where(any_of(conditions.values()))
    hits = violations.withColumns(
        {"rule_id": explode(rule_ids), "event_dt": col("date")}
    )
    return hits.where(isnotnull("rule_id"))
