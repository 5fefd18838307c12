"""DuckDB reference queries for the pattern jobs. Time windows use self-joins (small data only)."""

from cardwatch.plans.entities_sql import CURRENT_TRANSACTIONS
from cardwatch.plans.fraud_sql import ALL_HITS, CITY_CHANGES, decreasing_amount_runs_sql

FRAUD_LABELS = """
SELECT DISTINCT ON (trans_id) trans_id, is_fraud AS label
FROM case_verdicts WHERE is_fraud IN (0, 1) ORDER BY trans_id, case_id DESC
"""


def city_hop_hits_sql(transactions_sql: str) -> str:
    """Build the rule 3 query over deduplicated transactions, ignoring extract boundaries."""
    return f"""
SELECT account, date AS event_dt, trans_id, lag(o.client) OVER w AS client,
       lag(city) OVER w AS from_city, city AS to_city
FROM ({transactions_sql}) o WHERE oper_result = 'Успешно'
WINDOW w AS (PARTITION BY account ORDER BY date, trans_id)
QUALIFY from_city <> to_city AND date < lag(date) OVER w + INTERVAL 61 MINUTE
"""


def probing_hits_sql(transactions_sql: str) -> str:
    """Build the rule 4 query over deduplicated transactions, ignoring extract boundaries."""
    return f"""
SELECT account, date AS event_dt, trans_id, run[1].client AS client, run[1].date AS first_dt, amount
FROM (SELECT *, list(struct_pack(client, date, oper_result, amount)) OVER (
                    PARTITION BY account ORDER BY date, trans_id ROWS 3 PRECEDING) AS run
      FROM ({transactions_sql}))
WHERE [step.oper_result FOR step IN run] IS NOT DISTINCT FROM ['Отказ', 'Отказ', 'Отказ', 'Успешно']
  AND run[1].amount > run[2].amount AND run[2].amount > run[3].amount AND run[3].amount > amount
  AND date < run[1].date + INTERVAL 21 MINUTE
"""


HISTORY_HITS = f"""
WITH daily AS ({ALL_HITS})
SELECT rule_id, trans_id, account, client, event_dt,
       NOT EXISTS (SELECT 1 FROM daily d
                   WHERE d.rule_id = h.rule_id AND d.trans_id = h.trans_id) AS missed_daily
FROM (SELECT 3 AS rule_id, * FROM ({city_hop_hits_sql(CURRENT_TRANSACTIONS)})
      UNION ALL BY NAME
      SELECT 4 AS rule_id, * FROM ({probing_hits_sql(CURRENT_TRANSACTIONS)})) h
"""

MULTI_CITY_HOURS = f"""
WITH kept AS (SELECT * FROM ({CURRENT_TRANSACTIONS}) WHERE oper_result = 'Успешно')
SELECT t.trans_id, t.client, t.city, t.date AS event_dt, count(*) AS partners,
       count(DISTINCT p.city) AS partner_cities, max(p.date) AS last_partner_dt
FROM kept t JOIN kept p
  ON p.client = t.client AND p.city <> t.city
 AND p.date <= t.date AND p.date > t.date - INTERVAL 61 MINUTE
GROUP BY ALL
"""

PROBING_RUNS = f"""
WITH RECURSIVE
operations AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY date, trans_id) AS n
    FROM ({CURRENT_TRANSACTIONS})),
runs AS (
    SELECT trans_id, account, 0 AS declines, date AS first_dt, date AS event_dt,
           amount AS first_amount, amount, n
    FROM operations WHERE oper_result = 'Успешно'
    UNION ALL
    SELECT r.trans_id, r.account, r.declines + 1, o.date, r.event_dt, o.amount, r.amount, o.n
    FROM runs r JOIN operations o ON o.account = r.account AND o.n = r.n - 1
    WHERE o.oper_result = 'Отказ' AND o.amount > r.first_amount)
SELECT * EXCLUDE (n), date_sub('minute', first_dt, event_dt) AS minutes
FROM runs WHERE declines >= 2
QUALIFY declines = max(declines) OVER (PARTITION BY trans_id)
"""

ACCOUNT_VELOCITY = f"""
WITH history AS ({CURRENT_TRANSACTIONS})
SELECT t.trans_id, t.account, t.date AS event_dt,
       count(*) FILTER (p.oper_result = 'Отказ' AND p.date > t.date - INTERVAL 20 MINUTE)
           AS declines_20m,
       count(*) FILTER (p.date > t.date - INTERVAL 1 HOUR) AS count_1h,
       count(*) AS count_24h,
       coalesce(sum(p.amount) FILTER (p.oper_result = 'Успешно'), 0)::DECIMAL(28, 2) AS amount_24h
FROM history t JOIN history p
  ON p.account = t.account AND p.date <= t.date AND p.date > t.date - INTERVAL 24 HOUR
GROUP BY ALL
"""

DUPLICATE_CHARGES = f"""
WITH charges AS (SELECT * FROM ({CURRENT_TRANSACTIONS}) WHERE oper_result = 'Успешно')
SELECT DISTINCT ON (t.trans_id)
       t.trans_id, o.trans_id AS original_trans_id, card, terminal, oper_type, amount,
       t.date AS event_dt, date_sub('second', o.date, t.date) AS seconds
FROM charges t JOIN charges o USING (card, terminal, oper_type, amount)
WHERE (o.date, o.trans_id) < (t.date, t.trans_id) AND o.date >= t.date - INTERVAL 5 MINUTE
ORDER BY o.date DESC, o.trans_id DESC
"""

OPERATIONS_AFTER_PHONE_CHANGE = f"""
WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY client ORDER BY date, trans_id) AS n
    FROM ({CURRENT_TRANSACTIONS})),
changes AS (
    SELECT client, n, date AS changed_at,
           lag(phone) OVER (PARTITION BY client ORDER BY n) AS old_phone, phone AS new_phone
    FROM history WHERE phone <> '' QUALIFY old_phone <> new_phone)
SELECT trans_id, t.client, date AS event_dt, amount, changed_at, old_phone, new_phone
FROM history t ASOF JOIN changes c ON c.client = t.client AND t.n >= c.n
WHERE oper_result = 'Успешно' AND date < changed_at + INTERVAL 24 HOUR
"""

_RUNS = " UNION ALL ".join(
    f"""SELECT 4, {declines}, client, date_sub('minute', first_dt, event_dt)
        FROM ({decreasing_amount_runs_sql(declines)})""" for declines in (2, 3, 4)
)

THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT 3 AS rule_id, unnest([15, 30, 60, 120, 240]) AS max_minutes, 0 AS declines
    UNION ALL
    SELECT 4, unnest([5, 10, 20, 40]), declines FROM (SELECT unnest([2, 3, 4]) AS declines)),
patterns AS (
    SELECT 3 AS rule_id, 0 AS declines, client, minutes FROM ({CITY_CHANGES}) UNION ALL {_RUNS})
SELECT g.*, count(minutes) AS hits, count(DISTINCT client) AS clients
FROM grid g LEFT JOIN patterns p
  ON p.rule_id = g.rule_id AND p.declines = g.declines AND p.minutes <= g.max_minutes
GROUP BY ALL
"""

RULE_PRECISION = f"""
WITH labels AS ({FRAUD_LABELS})
SELECT rule_id, count(trans_id) AS flagged, count(label) AS reviewed,
       count(*) FILTER (label = 1) AS confirmed,
       confirmed / nullif(reviewed, 0) AS precision_rate,
       confirmed / (SELECT nullif(count(*), 0) FROM labels
                    WHERE label = 1 AND trans_id IN (SELECT trans_id FROM card_feed)) AS recall_rate
FROM (SELECT unnest([1, 2, 3, 4]) AS rule_id)
LEFT JOIN (SELECT DISTINCT rule_id, trans_id FROM ({ALL_HITS})) USING (rule_id)
LEFT JOIN labels USING (trans_id)
GROUP BY rule_id
"""
