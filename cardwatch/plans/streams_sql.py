"""DuckDB batch queries for the expected output of each stream once all rows have arrived."""

from cardwatch.plans.fraud_sql import ALL_HITS
from cardwatch.plans.ingest_sql import WAITING_FILES
from cardwatch.plans.patterns_sql import city_hop_hits_sql, probing_hits_sql

_ON_TIME = "SELECT * FROM card_feed WHERE trans_id IS NOT NULL AND date::DATE >= extract_date - 2"

PAIR_NOTIFICATIONS = f"""
WITH firsts AS (
    SELECT DISTINCT ON (folder, batch_date, kind) * FROM ({WAITING_FILES})
    ORDER BY modified_at, file_path)
SELECT folder, batch_date, t.file_path AS transactions_path, b.file_path AS blacklist_path,
       greatest(t.modified_at, b.modified_at) AS ready_at,
       abs(date_sub('second', t.modified_at, b.modified_at)) AS wait_seconds
FROM firsts t JOIN firsts b USING (folder, batch_date)
WHERE t.kind = 'transactions' AND b.kind = 'blacklist'
"""

TRANSACTION_VERSIONS = """
SELECT trans_id, date AS trans_date, card AS card_num, oper_type, amount AS amt, oper_result,
       terminal, min(extract_date) AS first_extract
FROM card_feed WHERE trans_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

LIVE_CLIENTS = """
SELECT DISTINCT ON (client)
       client AS client_id, last_name, first_name, patronymic, date_of_birth,
       passport AS passport_num, passport_valid_to, phone,
       min(date) OVER (PARTITION BY client) AS first_seen, date AS last_seen
FROM card_feed WHERE client IS NOT NULL AND date IS NOT NULL
ORDER BY date DESC, extract_date DESC, last_name DESC, first_name DESC, patronymic DESC,
         date_of_birth DESC, passport DESC, passport_valid_to DESC, phone DESC
"""

EXPIRY_ALERTS = f"""
SELECT DISTINCT ON (trans_id, rule_id) trans_id, rule_id, extract_date, event_dt, client
FROM ({ALL_HITS}) WHERE rule_id <= 2 AND trans_id IS NOT NULL
ORDER BY extract_date, event_dt, client NULLS FIRST
"""

BLOCKED_OPERATIONS = """
SELECT DISTINCT trans_id, date AS event_dt, passport
FROM card_feed JOIN blacklist_feed USING (passport)
WHERE oper_result = 'Успешно' AND trans_id IS NOT NULL AND start_dt::DATE <= date::DATE
"""

CITY_HOP_ALERTS = city_hop_hits_sql(f"""
SELECT DISTINCT ON (account, date, trans_id) * FROM ({_ON_TIME})
WHERE account IS NOT NULL AND oper_result = 'Успешно'
ORDER BY extract_date, city NULLS FIRST, client NULLS FIRST
""")

PROBING_ALERTS = probing_hits_sql(f"""
SELECT DISTINCT ON (account, date, trans_id) * FROM ({_ON_TIME})
WHERE account IS NOT NULL
ORDER BY extract_date, oper_result NULLS FIRST, amount NULLS FIRST, client NULLS FIRST
""")

DECLINE_PERIODS = f"""
SELECT terminal, time_bucket(INTERVAL 5 MINUTE, date) - to_minutes(back) AS period_start,
       count(*) AS declines, min(date) AS first_dt, max(date) AS last_dt
FROM (SELECT DISTINCT terminal, date, trans_id, unnest([0, 5, 10, 15]) AS back
      FROM ({_ON_TIME}) WHERE oper_result = 'Отказ' AND terminal IS NOT NULL)
GROUP BY 1, 2 HAVING declines >= 3
"""

DECLINE_SESSIONS = f"""
WITH refusals AS (
    SELECT DISTINCT card, date, trans_id FROM ({_ON_TIME})
    WHERE oper_result = 'Отказ' AND card IS NOT NULL),
starts AS (
    SELECT DISTINCT card, date AS first_dt FROM refusals d
    WHERE NOT EXISTS (SELECT 1 FROM refusals e WHERE e.card = d.card
                      AND e.date < d.date AND e.date >= d.date - INTERVAL 20 MINUTE))
SELECT d.card, first_dt, max(date) AS last_dt, count(*) AS declines
FROM refusals d ASOF JOIN starts s ON s.card = d.card AND d.date >= s.first_dt
GROUP BY ALL HAVING declines >= 3
"""
