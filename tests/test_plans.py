"""Tests for the scans, shuffles and joins in the jobs' query plans."""

from __future__ import annotations

import re

import pytest

from cardwatch.plans import discover_jobs, entities, fraud, ingest, marts, patterns
from cardwatch.session import session_settings
from tests.support.plans import NO_BROADCAST_OR_COALESCE_CONF, get_query_plan
from tests.test_jobs_match_sql import SQL_BY_JOB


@pytest.fixture
def plan(spark, small_data):
    def get_job_plan(job):
        with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
            return get_query_plan(job(spark, small_data))

    return get_job_plan


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", "".join(re.findall("ReadSchema: (.*)", plan_text)))
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (ingest.discover_batch_files, 0),
        (fraud.rule_expired_passport, 0),
        (fraud.rule_city_hop, 1),
        (fraud.fraud_hits, 1),
        (entities.latest_clients, 1),
        (entities.capture_transaction_changes, 2),
        (patterns.account_velocity, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_job_has_expected_shuffles_and_no_python_udfs_or_expensive_operators(
    plan, job, shuffles
):
    plan_text = plan(job)
    assert plan_text.count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan_text
    )


@pytest.mark.parametrize("job", [ingest.landing_folder_gate, ingest.pending_batches])
def test_file_checks_do_not_scan_content_column(plan, job):
    assert "content" not in get_scanned_columns(plan(job))


def test_rule_prunes_columns_and_pushes_down_success_filter(plan):
    plan_text = plan(fraud.rule_expired_account)
    assert "EqualTo(oper_result,Успешно)" in plan_text
    filter_columns = {"oper_result", "date", "account_valid_to"}
    assert get_scanned_columns(plan_text) == filter_columns | {
        "extract_date",
        "trans_id",
        "account",
        "client",
    }


@pytest.mark.parametrize(
    "job",
    [
        fraud.rule_blocked_passport,
        fraud.report_candidates,
        marts.approx_amount_quantiles,
    ],
)
def test_hot_key_splitting_preserves_column_pruning_without_forcing_broadcast(
    plan, as_if_large, job
):
    plan_text = plan(job)
    assert not get_scanned_columns(plan_text) & {
        "address",
        "terminal_address",
        "card",
        "card_num",
    }
    assert "Broadcast" not in plan_text


def test_latest_rows_use_partial_window_group_limit_before_shuffle(plan):
    pre_shuffle_plan = plan(entities.latest_accounts).partition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if job not in SQL_BY_JOB]
)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_data, job
):
    assert job(spark, empty_data).collect() == []
