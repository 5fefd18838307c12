"""DuckDB reference queries for the data quality jobs."""

from cardwatch.plans import entities_sql
from cardwatch.schemas import TEXT, TRANSACTION_SHEET

_TEXT_COLUMNS = [
    name for name, data_type in TRANSACTION_SHEET.types().items() if data_type == TEXT
]

QUARANTINE = f"""
SELECT *, concat_ws(',',
    if(list_contains([coalesce(k, '') FOR k IN [trans_id, card, account, client, terminal]], ''),
       'no_key', NULL),
    if(date IS NULL, 'no_date', NULL),
    if(amount IS NULL, 'no_amount', NULL),
    if(oper_result IN ('Успешно', 'Отказ'), NULL, 'unknown_result'),
    if({" OR ".join(f"length({name}) > 128" for name in _TEXT_COLUMNS)}, 'too_long', NULL)
) AS reasons
FROM card_feed WHERE reasons <> ''
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT extract_date, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       max(length({name if name in _TEXT_COLUMNS else "NULL::VARCHAR"}))::INT AS max_length
FROM card_feed GROUP BY extract_date""" for name in TRANSACTION_SHEET.columns)

LATEST_CONFLICTS = " UNION ALL ".join(
    f"""
SELECT extract_date, '{entity}' AS entity, key_value, latest_dt, variants
FROM (SELECT extract_date, #2 AS key_value, count(*) AS variants FROM ({latest_sql}) GROUP BY 1, 2)
JOIN (SELECT extract_date, {key} AS key_value, max(date) AS latest_dt FROM card_feed GROUP BY ALL)
     USING (extract_date, key_value)
WHERE variants > 1"""
    for entity, key, latest_sql in (
        ("terminals", "terminal", entities_sql.LATEST_TERMINALS),
        ("cards", "card", entities_sql.LATEST_CARDS),
        ("transactions", "trans_id", entities_sql.LATEST_TRANSACTIONS),
        ("accounts", "account", entities_sql.LATEST_ACCOUNTS),
        ("clients", "client", entities_sql.LATEST_CLIENTS),
    )
)

_CHANGED_COLUMNS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in ("date", "card", "oper_type", "amount", "oper_result", "terminal")
)

EXTRACT_DIFFERENCES = f"""
WITH extracts AS ({entities_sql.EXTRACTS}),
versions AS (
    SELECT * FROM card_feed JOIN extracts USING (extract_date)
    WHERE trans_id IS NOT NULL AND date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY step, trans_id
        ORDER BY date DESC, card DESC, oper_type DESC, amount DESC, oper_result DESC,
                 terminal DESC))
SELECT n.extract_date, n.trans_id, 'corrected' AS finding,
       concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
       o.amount AS old_amount, n.amount AS new_amount
FROM versions o JOIN versions n ON n.trans_id = o.trans_id AND n.step = o.step + 1
WHERE changed_columns <> ''
UNION ALL
SELECT e.extract_date, o.trans_id, 'withdrawn', NULL, o.amount, NULL
FROM versions o JOIN extracts e ON e.step = o.step + 1
ANTI JOIN versions n ON n.trans_id = o.trans_id AND n.step = e.step
WHERE o.date::DATE >= e.extract_date - 2
UNION ALL
SELECT n.extract_date, n.trans_id, 'backfilled', NULL, NULL, n.amount
FROM versions n JOIN extracts e ON e.step = n.step - 1
ANTI JOIN versions o ON o.trans_id = n.trans_id AND o.step = e.step
WHERE n.date::DATE <= e.extract_date
"""

EXTRACT_DRIFT = f"""
WITH extracts AS ({entities_sql.EXTRACTS}),
sizes AS (
    SELECT step, count(*) AS size FROM card_feed JOIN extracts USING (extract_date) GROUP BY step),
shares AS (
    SELECT step, trait, value, count(*) / sum(count(*)) OVER (PARTITION BY step, trait) AS share
    FROM (SELECT step,
                 unnest(['oper_type', 'oper_result', 'terminal_type', 'city', 'hour',
                         'amount_digits']) AS trait,
                 unnest([oper_type, oper_result, terminal_type, city, hour(date)::VARCHAR,
                         length(floor(abs(amount))::VARCHAR)::VARCHAR]) AS value
          FROM card_feed JOIN extracts USING (extract_date))
    GROUP BY step, trait, value),
compared AS (
    SELECT coalesce(n.step, o.step + 1) AS step, coalesce(n.trait, o.trait) AS trait,
           coalesce(n.value, o.value) AS value,
           coalesce(n.share, (SELECT 0.5 / size FROM sizes s WHERE s.step = o.step + 1)) AS p,
           coalesce(o.share, (SELECT 0.5 / size FROM sizes s WHERE s.step = n.step - 1)) AS q
    FROM shares n FULL JOIN shares o
      ON n.step = o.step + 1 AND n.trait = o.trait AND n.value IS NOT DISTINCT FROM o.value)
SELECT extract_date, trait, sum((p - q) * ln(p / q)) AS stability_index,
       first(value ORDER BY abs(p - q) DESC, value DESC) AS most_shifted
FROM compared JOIN extracts USING (step) WHERE step > 1 GROUP BY ALL
"""

ARRIVAL_LAGS = """
WITH arrivals AS (
    SELECT DISTINCT ON (trans_id) extract_date, (extract_date - date::DATE)::INT AS lag_days
    FROM card_feed
    WHERE trans_id IS NOT NULL AND date IS NOT NULL
      AND trans_id NOT IN (SELECT trans_id FROM dwh_transactions)
    ORDER BY trans_id, extract_date, date)
SELECT DISTINCT extract_date, lag_days,
       count(*) OVER (PARTITION BY extract_date, lag_days) AS transactions,
       cume_dist() OVER (PARTITION BY extract_date ORDER BY lag_days) AS cumulative_share
FROM arrivals
"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT '{child}_{parent}' AS link, c.{child_key} AS child_key, c.{foreign_key} AS parent_key,
       CASE WHEN c.{foreign_key} IS NULL THEN 'no_value'
            WHEN p.{parent_key} IS NULL THEN 'dangling'
            WHEN c.deleted_flg = 0 AND p.deleted_flg <> 0 THEN 'deleted_parent' END AS problem
FROM dwh_{child}s c LEFT JOIN dwh_{parent}s p ON p.{parent_key} = c.{foreign_key}
WHERE problem IS NOT NULL"""
    for child, child_key, foreign_key, parent, parent_key in (
        ("transaction", "trans_id", "card_num", "card", "card_num"),
        ("transaction", "trans_id", "terminal", "terminal", "terminal_id"),
        ("card", "card_num", "account_num", "account", "account_num"),
        ("account", "account_num", "client", "client", "client_id"),
    )
)
