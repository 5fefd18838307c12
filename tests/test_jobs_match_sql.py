"""Compare each job that has an exact result with its reference query in DuckDB SQL.

The edge-case tables are treated as large inputs to exercise hot key splitting and bucketing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardwatch.plans import (
    entities,
    entities_sql,
    fraud,
    fraud_sql,
    ingest,
    ingest_sql,
    investigation,
    investigation_sql,
    loads,
    loads_sql,
    marts,
    marts_sql,
    patterns,
    patterns_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from cardwatch.session import session_settings
from tests.support.plans import SIMULATE_LARGE_INPUT_CONF
from tests.support.sql import assert_matches_sql

SQL_BY_JOB = {
    loads.daily_load: loads_sql.REPORT_AFTER_FIRST_LOAD,
    loads.screened_daily_load: loads_sql.REPORT_AFTER_SCREENED_LOAD,
    loads.replay_from_empty: loads_sql.REPORT_FROM_EMPTY,
    loads.backlog_load_with_restart: loads_sql.TABLE_COUNTS,
    loads.load_control_totals: loads_sql.CONTROL_TOTALS,
    loads.warehouse_archival: loads_sql.ARCHIVED_KEYS,
    streams.stream_warehouse_load: loads_sql.REPORT_AFTER_ALL_LOADS,
    ingest.csv_extract_ingest: ingest_sql.STAGED_FEED,
    loads.blacklist_append: loads_sql.BLACKLIST_LOG,
    loads.report_listing: loads_sql.NUMBERED_REPORT,
    ingest.discover_batch_files: ingest_sql.WAITING_FILES,
    ingest.landing_folder_gate: ingest_sql.FOLDER_STATUS,
    ingest.validate_batch_pairs: ingest_sql.PAIR_STATUS,
    ingest.pending_batches: ingest_sql.PENDING_PAIRS,
    entities.latest_terminals: entities_sql.LATEST_TERMINALS,
    entities.latest_cards: entities_sql.LATEST_CARDS,
    entities.latest_transactions: entities_sql.LATEST_TRANSACTIONS,
    entities.latest_accounts: entities_sql.LATEST_ACCOUNTS,
    entities.latest_clients: entities_sql.LATEST_CLIENTS,
    entities.capture_terminal_changes: entities_sql.TERMINAL_CHANGES,
    entities.capture_card_changes: entities_sql.CARD_CHANGES,
    entities.capture_transaction_changes: entities_sql.TRANSACTION_CHANGES,
    entities.capture_account_changes: entities_sql.ACCOUNT_CHANGES,
    entities.capture_client_changes: entities_sql.CLIENT_CHANGES,
    entities.merge_terminals: entities_sql.MERGED_TERMINALS,
    entities.merge_cards: entities_sql.MERGED_CARDS,
    entities.merge_transactions: entities_sql.MERGED_TRANSACTIONS,
    entities.merge_accounts: entities_sql.MERGED_ACCOUNTS,
    entities.merge_clients: entities_sql.MERGED_CLIENTS,
    entities.merge_transactions_incremental: entities_sql.UPSERTED_TRANSACTIONS,
    entities.merge_clients_null_safe: entities_sql.MERGED_CLIENTS_NULL_SAFE,
    entities.client_version_history: entities_sql.CLIENT_VERSIONS,
    entities.client_overwrite_log: entities_sql.OVERWRITTEN_CLIENT_VALUES,
    fraud.rule_expired_passport: fraud_sql.EXPIRED_PASSPORT_HITS,
    fraud.rule_blocked_passport: fraud_sql.BLOCKED_PASSPORT_HITS,
    fraud.rule_expired_account: fraud_sql.EXPIRED_ACCOUNT_HITS,
    fraud.rule_city_hop: fraud_sql.CITY_HOP_HITS,
    fraud.rule_amount_probing: fraud_sql.PROBING_HITS,
    fraud.fraud_hits: fraud_sql.ALL_HITS,
    fraud.latest_fraud_hits: fraud_sql.LATEST_HITS,
    fraud.report_candidates: fraud_sql.REPORT_CANDIDATES,
    fraud.unreported_findings: fraud_sql.UNREPORTED_FINDINGS,
    fraud.rule_dictionary_summary: fraud_sql.RULE_YIELD,
    quality.feed_validation: quality_sql.QUARANTINE,
    quality.feed_column_profile: quality_sql.COLUMN_PROFILE,
    quality.latest_row_conflicts: quality_sql.LATEST_CONFLICTS,
    quality.extract_reconciliation: quality_sql.EXTRACT_DIFFERENCES,
    quality.extract_drift: quality_sql.EXTRACT_DRIFT,
    quality.late_arrival_profile: quality_sql.ARRIVAL_LAGS,
    quality.foreign_key_audit: quality_sql.FOREIGN_KEY_VIOLATIONS,
    marts.warehouse_wide_view: marts_sql.WIDE_TRANSACTIONS,
    marts.turnover_rollup: marts_sql.TURNOVER_ROLLUP,
    marts.blacklist_compaction: marts_sql.CONDENSED_BLACKLIST,
    marts.blacklisted_client_exposure: marts_sql.BLOCKED_CLIENT_EXPOSURE,
    marts.expiry_watchlist: marts_sql.EXPIRING_ACCOUNTS,
    patterns.history_sequence_hits: patterns_sql.HISTORY_HITS,
    patterns.client_multi_city_hour: patterns_sql.MULTI_CITY_HOURS,
    patterns.probing_runs: patterns_sql.PROBING_RUNS,
    patterns.duplicate_charges: patterns_sql.DUPLICATE_CHARGES,
    patterns.operations_after_phone_change: patterns_sql.OPERATIONS_AFTER_PHONE_CHANGE,
    patterns.rule_threshold_sweep: patterns_sql.THRESHOLD_SWEEP,
    patterns.rule_precision: patterns_sql.RULE_PRECISION,
    investigation.finding_evidence: investigation_sql.FINDING_EVIDENCE,
    investigation.retracted_hits: investigation_sql.RETRACTED_HITS,
    investigation.client_risk_profile: investigation_sql.CLIENT_PROFILES,
    investigation.terminal_risk_ranking: investigation_sql.RISKIEST_TERMINALS,
    investigation.city_hop_routes: investigation_sql.HOP_ROUTES,
    investigation.repeat_finding_streaks: investigation_sql.FINDING_STREAKS,
    patterns.account_velocity: patterns_sql.ACCOUNT_VELOCITY,
    streams.stream_landing_pairs: streams_sql.PAIR_NOTIFICATIONS,
    streams.stream_transaction_dedup: streams_sql.TRANSACTION_VERSIONS,
    streams.stream_client_upsert: streams_sql.LIVE_CLIENTS,
    streams.stream_expiry_alerts: streams_sql.EXPIRY_ALERTS,
    streams.stream_blocked_passport_alerts: streams_sql.BLOCKED_OPERATIONS,
    streams.stream_city_hop: streams_sql.CITY_HOP_ALERTS,
    streams.stream_amount_probing: streams_sql.PROBING_ALERTS,
    streams.stream_terminal_decline_windows: streams_sql.DECLINE_PERIODS,
    streams.stream_decline_sessions: streams_sql.DECLINE_SESSIONS,
    investigation.similar_clients: investigation_sql.PROBABLE_DUPLICATES,
    investigation.identity_rings: investigation_sql.IDENTITY_RINGS,
    investigation.blacklist_distance: investigation_sql.BLACKLIST_DISTANCES,
    investigation.risk_propagation: investigation_sql.PROPAGATED_RISK,
    investigation.common_points_of_purchase: investigation_sql.POINTS_OF_PURCHASE,
}


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected jobs' comparisons concurrently, since each alone leaves most cores idle."""
    data_dir = request.getfixturevalue(tables)

    def compare_with_sql(job):
        session = spark.newSession()
        with session_settings(
            session, SIMULATE_LARGE_INPUT_CONF if tables == "awkward_data" else {}
        ):
            return assert_matches_sql(job(session, data_dir), SQL_BY_JOB[job], data_dir)

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(4) as pool:
        jobs = [case["job"] for case in cases if case["tables"] == tables]
        yield {job: pool.submit(compare_with_sql, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, tables, job):
    rows_compared = comparisons[job].result()
    assert rows_compared > 0 or tables != "awkward_data"
