"""Data marts over the five entity tables. Soft-deleted rows are included unless stated otherwise.

A high-volume terminal or pooled account can be the parent of a third of a table, so child-to-parent
joins are salted to handle skew. Parents are only broadcast when Spark finds them small enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    create_map,
    date_diff,
    explode,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from cardwatch.functions.banking import (
    full_name,
    is_decline,
    is_success,
    money_total,
    turnover,
)
from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import day_of, midnight
from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.schemas import FOREIGN_KEYS
from cardwatch.sources.tables import union_all


@dataclass(frozen=True)
class EntityTables:
    """The five entity tables, in the order of ``schemas.ENTITIES``."""

    terminals: DataFrame
    cards: DataFrame
    transactions: DataFrame
    accounts: DataFrame
    clients: DataFrame


def find_foreign_key_violations(tables: EntityTables) -> DataFrame:
    """Find rows with a null or dangling foreign key, and active rows with a soft-deleted parent."""
    dfs = vars(tables)
    relationships = {
        f"{child.name[:-1]}_{parent.name[:-1]}": (
            dfs[child.name],
            column,
            dfs[parent.name],
        )
        for child, column, parent in FOREIGN_KEYS
    }
    violation = (
        when(isnull("parent_key"), "no_value")
        .when(isnull("parent_flag"), "dangling")
        .when((col("child_flag") == 0) & (col("parent_flag") != 0), "deleted_parent")
    )

    def join_parent(
        name: str, child: DataFrame, foreign_key: str, parent: DataFrame
    ) -> DataFrame:
        children = child.select(lit(name), child.columns[0], foreign_key, "deleted_flg")
        children = children.toDF("link", "child_key", "parent_key", "child_flag")
        parents = parent.select(parent.columns[0], "deleted_flg").toDF(
            "parent_key", "parent_flag"
        )
        return salted_join(children, parents, ["parent_key"], "left")

    joined = union_all(join_parent(name, *args) for name, args in relationships.items())
    checked = joined.select(
        "link", "child_key", "parent_key", violation.alias("problem")
    )
    return checked.where(isnotnull("problem"))


def denormalize_transactions(tables: EntityTables) -> DataFrame:
    """Enrich every transaction with its account, client and terminal attributes.

    Cards, accounts and clients are joined first, so transactions are shuffled twice, not four times.
    """
    owners = tables.clients.select(
        col("client_id").alias("client"),
        full_name().alias("fio"),
        "passport_num",
        "phone",
    )
    accounts = tables.accounts.select("account_num", "valid_to", "client")
    cards = tables.cards.select("card_num", "account_num")
    account_details = salted_join(accounts, owners, ["client"], "left")
    card_details = salted_join(cards, account_details, ["account_num"], "left")
    enriched = salted_join(tables.transactions, card_details, ["card_num"], "left")
    hot_terminals = find_hot_keys(tables.transactions, ["terminal"])
    return salted_join(
        enriched, _get_terminal_lookup(tables), ["terminal"], "left", hot_terminals
    ).select(
        "trans_id",
        "trans_date",
        "oper_type",
        "amt",
        "oper_result",
        "card_num",
        "account_num",
        "valid_to",
        "client",
        "fio",
        "passport_num",
        "phone",
        "terminal",
        "terminal_type",
        "terminal_city",
        "deleted_flg",
    )


def turnover_rollup(tables: EntityTables) -> DataFrame:
    """Roll up transactions, declines and turnover by day, city and terminal type, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by. Transactions are pre-aggregated by
    day and terminal, so the join and the rollup's fourfold expansion only process aggregates.
    """
    daily = tables.transactions.groupBy(
        day_of("trans_date").alias("trans_day"), "terminal"
    ).agg(
        count("*").alias("transactions"),
        count_if(is_decline()).alias("declines"),
        turnover("amt").alias("success_amount"),
    )
    dimensions = ["trans_day", "terminal_city", "terminal_type"]
    depth = len(dimensions) - bit_count(grouping_id())
    enriched = daily.join(_get_terminal_lookup(tables), "terminal", "left")
    totals = enriched.rollup(*dimensions).agg(
        depth.alias("depth"),
        F.sum("transactions").alias("transactions"),
        F.sum("declines").alias("declines"),
        money_total(F.sum("success_amount")).alias("success_amount"),
    )
    return totals.select(
        "depth", *dimensions, "transactions", "declines", "success_amount"
    )


def compute_blocked_client_exposure(
    tables: EntityTables, blacklist: DataFrame
) -> DataFrame:
    """Summarize accounts, cards and post-block turnover per client with a blacklisted passport."""
    by_passport = blacklist.where(all_not_null("passport_num", "entry_dt")).groupBy(
        "passport_num"
    )
    blocked = salted_join(
        tables.clients.select(col("client_id").alias("client"), "passport_num"),
        by_passport.agg(F.min("entry_dt").alias("blocked_from")),
        ["passport_num"],
    )
    accounts = salted_join(
        tables.accounts.select("account_num", "client"), blocked, ["client"]
    )
    cards = salted_join(
        tables.cards.select("card_num", "account_num"), accounts, ["account_num"]
    )
    successes = tables.transactions.where(is_success()).select(
        "card_num", "trans_date", "amt"
    )
    is_blocked = col("trans_date") >= midnight(col("blocked_from"))
    successes = salted_join(successes, cards, ["card_num"]).where(is_blocked)
    # Union the levels, because a parent-to-child outer join cannot be salted.
    keys = ["client", "passport_num", "blocked_from"]
    null_amount = lit(None).alias("amt")
    levels = union_all(
        [
            blocked.select(*keys, lit("client").alias("level"), null_amount),
            accounts.select(*keys, lit("accounts").alias("level"), null_amount),
            cards.select(*keys, lit("cards").alias("level"), null_amount),
            successes.select(*keys, lit("successes").alias("level"), "amt"),
        ]
    )
    counts = (
        count_if(col("level") == level).alias(level)
        for level in ("accounts", "cards", "successes")
    )
    totals = levels.groupBy(*keys).agg(
        *counts, money_total(F.sum("amt")).alias("success_amount")
    )
    return totals.withColumnRenamed("client", "client_id")


def find_expiring_accounts(tables: EntityTables, days_ahead: int = 30) -> DataFrame:
    """Find active accounts whose contract or owner's passport expires soon, one row per reason.

    The as-of date is the load date of the newest account.
    """
    as_of_date = tables.accounts.select(F.max(day_of("create_dt"))).scalar()
    owners = tables.clients.select(
        col("client_id").alias("client"), "phone", "passport_valid_to"
    )
    is_active = col("deleted_flg") == 0
    expiries = create_map(
        lit("contract"), "valid_to", lit("passport"), "passport_valid_to"
    )
    accounts = tables.accounts.where(is_active).select(
        "account_num", "client", "valid_to"
    )
    expiring = (
        salted_join(accounts, owners, ["client"], "left")
        .select(
            "account_num",
            "client",
            "phone",
            explode(expiries).alias("reason", "expires_on"),
        )
        .withColumn("days_left", date_diff("expires_on", as_of_date))
        .where(col("days_left").between(0, days_ahead))
    )
    card_counts = tables.cards.where(is_active).groupBy("account_num").count()
    return expiring.join(card_counts, "account_num", "left").select(
        "account_num",
        "reason",
        "client",
        "phone",
        "expires_on",
        "days_left",
        zeroifnull("count").alias("active_cards"),
    )


def _get_terminal_lookup(tables: EntityTables) -> DataFrame:
    return tables.terminals.select(
        col("terminal_id").alias("terminal"), "terminal_type", "terminal_city"
    )
