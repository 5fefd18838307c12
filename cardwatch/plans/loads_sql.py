"""DuckDB reference queries for the load jobs."""

from cardwatch.plans.entities_sql import ENTITY_STATES, EXTRACTS
from cardwatch.plans.fraud_sql import (
    FINDINGS_FROM_EMPTY,
    SCREENED_CANDIDATES,
    UNREPORTED_FINDINGS,
)

_REPORT_COLUMNS = "event_dt, passport, fio, phone, event_type, report_dt"

REPORT_AFTER_ALL_LOADS = f"""
SELECT * FROM dwh_report UNION ALL SELECT {_REPORT_COLUMNS} FROM ({UNREPORTED_FINDINGS})
"""

REPORT_AFTER_FIRST_LOAD = f"""
{REPORT_AFTER_ALL_LOADS} WHERE extract_date = (SELECT min(extract_date) FROM card_feed)
"""

REPORT_AFTER_SCREENED_LOAD = f"""
SELECT * FROM dwh_report
UNION ALL
SELECT {_REPORT_COLUMNS} FROM ({SCREENED_CANDIDATES})
ANTI JOIN dwh_report USING (event_dt, passport)
WHERE extract_date = (SELECT min(extract_date) FROM card_feed)
"""

REPORT_FROM_EMPTY = f"SELECT {_REPORT_COLUMNS} FROM ({FINDINGS_FROM_EMPTY})"

BLACKLIST_LOG = """
SELECT * FROM dwh_blacklist
UNION ALL
SELECT passport, start_dt::DATE, extract_date + INTERVAL 30 HOUR, NULL FROM blacklist_feed
"""

NUMBERED_REPORT = """
SELECT row_number() OVER (ORDER BY report_dt, event_dt, passport NULLS FIRST, fio NULLS FIRST,
                                   phone NULLS FIRST, event_type) AS line_no, *
FROM dwh_report
"""

_ENTITY_ROWS = " UNION ALL ".join(
    f"""SELECT step, '{table}' AS table_name, update_dt, deleted_flg
        FROM ({states_sql}) WHERE create_dt IS NOT NULL"""
    for table, states_sql in ENTITY_STATES.items()
)

TABLE_COUNTS = f"""
WITH loads AS ({EXTRACTS}),
steps AS (SELECT 0 AS step UNION ALL SELECT step FROM loads),
appended AS (
    SELECT 0 AS since, 'blacklist' AS table_name FROM dwh_blacklist
    UNION ALL SELECT step, 'blacklist' FROM blacklist_feed JOIN loads USING (extract_date)
    UNION ALL SELECT 0, 'report' FROM dwh_report
    UNION ALL SELECT step, 'report' FROM ({UNREPORTED_FINDINGS}) JOIN loads USING (extract_date)),
held AS (
    {_ENTITY_ROWS}
    UNION ALL SELECT step, table_name, NULL, 0 FROM appended JOIN steps ON step >= since),
counts AS (
    SELECT step, extract_date, table_name, count(deleted_flg) AS row_count,
           count(*) FILTER (update_dt = run_time) AS updated_rows,
           count(*) FILTER (deleted_flg <> 0) AS deleted_rows
    FROM (SELECT step, unnest({[*ENTITY_STATES, "blacklist", "report"]}) AS table_name FROM steps)
    LEFT JOIN loads USING (step)
    LEFT JOIN held USING (step, table_name)
    GROUP BY ALL)
SELECT n.extract_date AS batch_date, n.table_name, n.row_count,
       n.row_count - o.row_count AS added_rows, n.updated_rows, n.deleted_rows
FROM counts n JOIN counts o ON o.table_name = n.table_name AND o.step = n.step - 1
"""

CONTROL_TOTALS = f"""
WITH loads AS ({EXTRACTS}),
sent AS (
    SELECT extract_date, trans_id, date AS trans_date, card AS card_num, oper_type, amount AS amt,
           oper_result, terminal
    FROM card_feed),
usable AS (SELECT * FROM sent WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL),
offered AS (
    SELECT * FROM usable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY extract_date, trans_id
        ORDER BY trans_date DESC, card_num DESC, oper_type DESC, amt DESC, oper_result DESC,
                 terminal DESC)),
held AS (
    SELECT extract_date, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
    FROM ({ENTITY_STATES["transactions"]}) JOIN loads USING (step) WHERE deleted_flg = 0),
items AS (
    SELECT 'sent' AS item, * FROM sent
    UNION ALL SELECT 'unusable', * FROM (FROM sent EXCEPT ALL FROM usable)
    UNION ALL SELECT 'superseded', * FROM (FROM usable EXCEPT ALL FROM offered)
    UNION ALL SELECT 'ignored', * FROM (FROM offered EXCEPT FROM held)
    UNION ALL SELECT 'carried', * FROM (FROM held EXCEPT FROM offered)
    UNION ALL SELECT 'stored', * FROM held)
SELECT extract_date, item, count(items.item) AS row_count, coalesce(sum(amt), 0) AS total_amount
FROM (SELECT extract_date,
             unnest(['sent', 'unusable', 'superseded', 'ignored', 'carried', 'stored']) AS item
      FROM loads)
LEFT JOIN items USING (extract_date, item)
GROUP BY extract_date, item
"""

ARCHIVED_KEYS = """
WITH transactions AS (
    SELECT *, deleted_flg <> 0 AND (max(create_dt) OVER ())::DATE - trans_date::DATE > 7 AS archived
    FROM dwh_transactions),
terminals AS (
    SELECT *, deleted_flg <> 0 AND NOT EXISTS (
        FROM transactions t WHERE t.terminal = terminal_id AND NOT t.archived) AS archived
    FROM dwh_terminals),
cards AS (
    SELECT *, deleted_flg <> 0 AND NOT EXISTS (
        FROM transactions t WHERE t.card_num = c.card_num AND NOT t.archived) AS archived
    FROM dwh_cards c),
accounts AS (
    SELECT *, deleted_flg <> 0 AND NOT EXISTS (
        FROM cards c WHERE c.account_num = a.account_num AND NOT c.archived) AS archived
    FROM dwh_accounts a),
clients AS (
    SELECT *, deleted_flg <> 0 AND NOT EXISTS (
        FROM accounts a WHERE a.client = client_id AND NOT a.archived) AS archived
    FROM dwh_clients)
SELECT 'transactions' AS table_name, trans_id AS key_value, archived FROM transactions
UNION ALL SELECT 'terminals', terminal_id, archived FROM terminals
UNION ALL SELECT 'cards', card_num, archived FROM cards
UNION ALL SELECT 'accounts', account_num, archived FROM accounts
UNION ALL SELECT 'clients', client_id, archived FROM clients
"""
