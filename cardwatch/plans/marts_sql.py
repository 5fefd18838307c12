"""DuckDB reference queries for the mart jobs that produce exact results."""

WIDE_TRANSACTIONS = """
SELECT t.trans_id, t.trans_date, t.oper_type, t.amt, t.oper_result, t.card_num, c.account_num,
       a.valid_to, a.client, p.last_name || ' ' || p.first_name || ' ' || p.patronymic AS fio,
       p.passport_num, p.phone, t.terminal, m.terminal_type, m.terminal_city, t.deleted_flg
FROM dwh_transactions t
LEFT JOIN dwh_cards c ON c.card_num = t.card_num
LEFT JOIN dwh_accounts a ON a.account_num = c.account_num
LEFT JOIN dwh_clients p ON p.client_id = a.client
LEFT JOIN dwh_terminals m ON m.terminal_id = t.terminal
"""

TURNOVER_ROLLUP = """
SELECT (3 - grouping(trans_day) - grouping(terminal_city) - grouping(terminal_type))::INT AS depth,
       trans_day, terminal_city, terminal_type, count(*) AS transactions,
       count(*) FILTER (oper_result = 'Отказ') AS declines,
       coalesce(sum(amt) FILTER (oper_result = 'Успешно'), 0)::DECIMAL(28, 2) AS success_amount
FROM (SELECT *, trans_date::DATE AS trans_day FROM dwh_transactions)
LEFT JOIN dwh_terminals ON terminal_id = terminal
GROUP BY ROLLUP (trans_day, terminal_city, terminal_type)
HAVING count(*) > 0
"""

CONDENSED_BLACKLIST = """
SELECT passport_num, min(entry_dt) AS entry_dt, min(create_dt) AS first_logged,
       max(create_dt) AS last_logged, count(DISTINCT create_dt) AS batches,
       EXISTS (SELECT 1 FROM blacklist_feed WHERE passport = passport_num
               AND extract_date = (SELECT max(extract_date) FROM blacklist_feed)) AS still_listed
FROM (SELECT passport_num, entry_dt, create_dt FROM dwh_blacklist
      UNION ALL
      SELECT passport, start_dt::DATE, extract_date + INTERVAL 30 HOUR FROM blacklist_feed)
WHERE passport_num IS NOT NULL
GROUP BY passport_num
"""

BLOCKED_CLIENT_EXPOSURE = """
SELECT client_id, passport_num, blocked_from, count(DISTINCT a.account_num) AS accounts,
       count(DISTINCT c.card_num) AS cards, count(t.trans_id) AS successes,
       coalesce(sum(t.amt), 0)::DECIMAL(28, 2) AS success_amount
FROM dwh_clients
JOIN (SELECT passport_num, min(entry_dt) AS blocked_from FROM dwh_blacklist GROUP BY ALL)
     USING (passport_num)
LEFT JOIN dwh_accounts a ON a.client = client_id
LEFT JOIN dwh_cards c ON c.account_num = a.account_num
LEFT JOIN dwh_transactions t
  ON t.card_num = c.card_num AND t.oper_result = 'Успешно' AND t.trans_date::DATE >= blocked_from
WHERE blocked_from IS NOT NULL
GROUP BY ALL
"""

EXPIRING_ACCOUNTS = """
WITH live AS (
    SELECT account_num, client, phone, valid_to, passport_valid_to
    FROM dwh_accounts a LEFT JOIN dwh_clients ON client_id = client WHERE a.deleted_flg = 0),
expiries AS (
    SELECT account_num, 'contract' AS reason, client, phone, valid_to AS expires_on FROM live
    UNION ALL SELECT account_num, 'passport', client, phone, passport_valid_to FROM live)
SELECT * FROM (
    SELECT *, (expires_on - (SELECT max(create_dt)::DATE FROM dwh_accounts))::INT AS days_left,
           (SELECT count(*) FROM dwh_cards c
            WHERE c.account_num = e.account_num AND c.deleted_flg = 0) AS active_cards
    FROM expiries e)
WHERE days_left BETWEEN 0 AND 30
"""
