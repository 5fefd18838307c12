"""DuckDB reference queries for the fraud jobs. Adjacent rows are self-joined on row number."""

from __future__ import annotations

from cardwatch.plans.entities_sql import (
    CLIENT_STATES_FROM_EMPTY,
    ENTITY_STATES,
    EXTRACTS,
)

_ROW_NUMBER_SQL = """row_number() OVER (
    PARTITION BY extract_date, account
    ORDER BY date, trans_id NULLS FIRST, oper_result NULLS FIRST, amount NULLS FIRST,
             city NULLS FIRST, client NULLS FIRST)"""

NUMBERED_OPERATIONS = (
    f"SELECT *, {_ROW_NUMBER_SQL} AS n FROM card_feed WHERE date IS NOT NULL"
)

# The label used for each rule's findings in the fraud report.
RULE_DICTIONARY = """
SELECT * FROM (VALUES
    (1, 'Совершение операции при просроченном или заблокированном паспорте'),
    (2, 'Совершение операции при недействующем договоре'),
    (3, 'Совершение операций в разных городах в течение одного часа'),
    (4, 'Попытка подбора суммы')) AS rules (rule_id, event_type)
"""

EXPIRED_PASSPORT_HITS = """
SELECT extract_date, trans_id, client, date AS event_dt, passport, passport_valid_to
FROM card_feed WHERE oper_result = 'Успешно' AND date > passport_valid_to::TIMESTAMP
"""

EXPIRED_ACCOUNT_HITS = """
SELECT extract_date, trans_id, client, date AS event_dt, account, account_valid_to
FROM card_feed WHERE oper_result = 'Успешно' AND date > account_valid_to::TIMESTAMP
"""

BLOCKED_PASSPORT_HITS = """
SELECT * FROM (
    SELECT extract_date, trans_id, client, date AS event_dt, passport,
           least((SELECT min(entry_dt) FROM dwh_blacklist WHERE passport_num = f.passport),
                 (SELECT min(start_dt::DATE) FROM blacklist_feed b
                  WHERE b.passport = f.passport AND b.extract_date <= f.extract_date)
           ) AS blocked_from
    FROM card_feed f WHERE oper_result = 'Успешно')
WHERE event_dt >= blocked_from::TIMESTAMP
"""

CITY_CHANGES = f"""
WITH successes AS ({NUMBERED_OPERATIONS} AND oper_result = 'Успешно')
SELECT b.extract_date, b.account, a.client, a.trans_id AS from_trans_id, b.trans_id,
       a.city AS from_city, b.city AS to_city, b.date AS event_dt,
       date_sub('minute', a.date, b.date) AS minutes
FROM successes a JOIN successes b
  ON b.extract_date = a.extract_date AND b.account IS NOT DISTINCT FROM a.account AND b.n = a.n + 1
WHERE a.city <> b.city
"""

CITY_HOP_HITS = f"SELECT * FROM ({CITY_CHANGES}) WHERE minutes <= 60"


def decreasing_amount_runs_sql(num_declines: int) -> str:
    """Build a query for ``num_declines`` declines followed by a success, at decreasing amounts.

    No time limit is applied.
    """
    joins = "\n".join(
        f"""JOIN operations o{step}
  ON o{step}.extract_date = o0.extract_date AND o{step}.account IS NOT DISTINCT FROM o0.account
 AND o{step}.n = o0.n + {step}
 AND o{step - 1}.oper_result = 'Отказ' AND o{step}.amount < o{step - 1}.amount"""
        for step in range(1, num_declines + 1)
    )
    last_alias = f"o{num_declines}"
    return f"""
WITH operations AS ({NUMBERED_OPERATIONS})
SELECT o0.extract_date, o0.account, o0.client, {last_alias}.trans_id, o0.date AS first_dt,
       {last_alias}.date AS event_dt, o0.amount AS first_amount, {last_alias}.amount
FROM operations o0 {joins}
WHERE {last_alias}.oper_result = 'Успешно'
"""


PROBING_HITS = f"""
SELECT * FROM ({decreasing_amount_runs_sql(3)}) WHERE date_sub('minute', first_dt, event_dt) <= 20
"""

ALL_HITS = " UNION ALL ".join(
    f"SELECT extract_date, {rule_id} AS rule_id, client, event_dt, trans_id FROM ({hits_sql})"
    for rule_id, hits_sql in enumerate(
        (EXPIRED_PASSPORT_HITS, EXPIRED_ACCOUNT_HITS, CITY_HOP_HITS, PROBING_HITS),
        start=1,
    )
)

LATEST_HITS = f"""
SELECT extract_date, client, rule_id, max(event_dt) AS event_dt, count(*) AS hits
FROM ({ALL_HITS}) WHERE client IS NOT NULL GROUP BY ALL
"""


def _report_candidates_sql(
    client_states_sql: str, findings_sql: str = LATEST_HITS
) -> str:
    return f"""
SELECT extract_date, client, rule_id, event_dt, passport_num AS passport,
       last_name || ' ' || first_name || ' ' || patronymic AS fio, phone, event_type,
       run_time AS report_dt
FROM ({findings_sql}) h
JOIN ({RULE_DICTIONARY}) USING (rule_id)
JOIN ({EXTRACTS}) e USING (extract_date)
JOIN ({client_states_sql}) c ON c.step = e.step AND c.client_id = h.client
"""


def _first_seen_findings_sql(candidates_sql: str) -> str:
    return f"""
WITH candidates AS ({candidates_sql})
SELECT * FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM candidates e WHERE e.extract_date < c.extract_date
                  AND e.event_dt = c.event_dt AND e.passport = c.passport)
"""


REPORT_CANDIDATES = _report_candidates_sql(ENTITY_STATES["clients"])

UNREPORTED_FINDINGS = f"""
SELECT * FROM ({_first_seen_findings_sql(REPORT_CANDIDATES)})
ANTI JOIN dwh_report USING (event_dt, passport)
"""

FINDINGS_FROM_EMPTY = _first_seen_findings_sql(
    _report_candidates_sql(CLIENT_STATES_FROM_EMPTY)
)

SCREENED_CANDIDATES = _report_candidates_sql(
    ENTITY_STATES["clients"],
    f"""SELECT extract_date, client, rule_id, max(event_dt) AS event_dt
        FROM (({ALL_HITS}) UNION ALL BY NAME SELECT 1 AS rule_id, * FROM ({BLOCKED_PASSPORT_HITS}))
        GROUP BY ALL""",
)

RULE_YIELD = f"""
WITH all_hits AS ({ALL_HITS}), findings AS ({UNREPORTED_FINDINGS}),
days AS (SELECT DISTINCT extract_date, unnest([1, 2, 3, 4]) AS rule_id FROM card_feed)
SELECT extract_date, rule_id, event_type, count(event_dt) AS hits,
       count(DISTINCT client) AS clients, coalesce(any_value(kept), 0) AS reported
FROM days
JOIN ({RULE_DICTIONARY}) USING (rule_id)
LEFT JOIN all_hits USING (extract_date, rule_id)
LEFT JOIN (SELECT extract_date, rule_id, count(*) AS kept FROM findings GROUP BY ALL)
     USING (extract_date, rule_id)
GROUP BY ALL
"""
