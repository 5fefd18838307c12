"""Test control totals and archival."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardwatch.plans import loads
from cardwatch.schemas import (
    ACCOUNTS,
    CARD_FEED,
    CARDS,
    CLIENTS,
    ENTITIES,
    TERMINALS,
    TRANSACTIONS,
)
from cardwatch.sources import files
from cardwatch.sources.tables import read_table
from cardwatch.warehouse import control
from cardwatch.warehouse.archive import archive_aged_rows, archive_table
from cardwatch.warehouse.daily import merge_backlog, open_warehouse
from cardwatch.warehouse.store import Store
from tests.support.tables import (
    at,
    collect_multiset,
    collect_sorted_column,
    day,
    make_feed_df,
    operation,
    stored,
    write_data_folder,
)


def test_control_totals_reconcile_row_counts_and_amounts(spark, tmp_path):
    base_row = {
        target: operation()[source] for target, source in TRANSACTIONS.fed_from.items()
    }
    existing_rows = [
        stored(**base_row | {"trans_id": trans_id})
        for trans_id in ("cleared", "undated", "absent")
    ]
    feed = [
        operation(trans_id="cleared", amount=None),
        operation(None, trans_id="undated", amount="0.01"),
        operation("10:00", trans_id="new", amount=-2),
        *[operation("11:00", trans_id="new", amount=30)] * 2,
    ]
    data_dir = write_data_folder(
        tmp_path, {TRANSACTIONS: existing_rows, CARD_FEED: feed}
    )
    assert set(
        collect_multiset(
            loads.load_control_totals(spark, data_dir).drop("extract_date")
        )
    ) == {
        ("sent", 5, Decimal("58.01")),
        ("unusable", 1, Decimal("0.01")),
        ("superseded", 2, 28),
        ("ignored", 1, 0),
        ("carried", 2, 200),
        ("stored", 3, 230),
    }


def test_unbalanced_control_totals_abort_load(spark, tmp_path, monkeypatch):
    compute_totals = control.control_totals
    monkeypatch.setattr(
        control,
        "control_totals",
        lambda *args: compute_totals(*args).where("item <> 'sent'"),
    )
    store = Store(spark, str(tmp_path))
    feed_df = make_feed_df(spark, operation())
    with pytest.raises(control.UnbalancedLoad):
        merge_backlog(store, TRANSACTIONS, feed_df, audit=control.record_control_totals)
    assert store.read(TRANSACTIONS).isEmpty()


def test_archival_retains_active_recent_and_referenced_rows_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    keys = ("aged", "recent")
    times = {"aged": at("23:59:59.999999", on=2), "recent": at("00:00", on=3)}
    tables = {
        TRANSACTIONS: [
            *(
                stored(
                    1, trans_id=key, trans_date=times[key], card_num=key, terminal=key
                )
                for key in keys
            ),
            stored(trans_id="live", trans_date=times["aged"]),
        ],
        TERMINALS: [stored(1, terminal_id=key) for key in keys],
        CARDS: [stored(1, card_num=key, account_num=key) for key in keys],
        ACCOUNTS: [stored(1, account_num=key, client=key) for key in keys],
        CLIENTS: [
            *(stored(1, client_id=key) for key in keys),
            stored(client_id="live"),
        ],
    }
    data_dir = write_data_folder(tmp_path, tables)
    roots = [str(tmp_path / name) for name in ("warehouse", "archive")]
    open_warehouse(spark, roots[0], loads.get_initial_table_paths(data_dir))
    original_publish = files.publish

    def fail_on_warehouse_publish(spark, path, text):
        if path.startswith(roots[0]):
            raise OSError("made-up crash")
        original_publish(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish", fail_on_warehouse_publish)
        archive_aged_rows(spark, *roots, today=day(10))
    for _ in range(2):
        archive_aged_rows(spark, *roots, today=day(10))

    warehouse, archive = (Store(spark, root) for root in roots)
    for entity in ENTITIES:
        archived_df = archive.read(archive_table(entity))
        assert collect_sorted_column(archived_df, entity.id_column) == ["aged"]
        assert collect_multiset(
            archived_df.union(warehouse.read(entity))
        ) == collect_multiset(read_table(spark, data_dir, entity))
