"""DuckDB reference queries for the entity jobs. Merges are replayed one extract at a time."""

from __future__ import annotations

# Maps each entity table's columns to their source feed columns. The key column comes first.
_COLUMNS = {
    "terminals": {
        "terminal_id": "terminal",
        "terminal_type": "terminal_type",
        "terminal_city": "city",
        "terminal_address": "address",
    },
    "cards": {"card_num": "card", "account_num": "account"},
    "transactions": {
        "trans_id": "trans_id",
        "trans_date": "date",
        "card_num": "card",
        "oper_type": "oper_type",
        "amt": "amount",
        "oper_result": "oper_result",
        "terminal": "terminal",
    },
    "accounts": {
        "account_num": "account",
        "valid_to": "account_valid_to",
        "client": "client",
    },
    "clients": {
        "client_id": "client",
        "last_name": "last_name",
        "first_name": "first_name",
        "patronymic": "patronymic",
        "date_of_birth": "date_of_birth",
        "passport_num": "passport",
        "passport_valid_to": "passport_valid_to",
        "phone": "phone",
    },
}

EXTRACTS = """
SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS step,
       extract_date + INTERVAL 30 HOUR AS run_time
FROM (SELECT DISTINCT extract_date FROM card_feed)
"""

CURRENT_TRANSACTIONS = """
SELECT * FROM card_feed
WHERE trans_id IS NOT NULL AND date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY trans_id
    ORDER BY extract_date DESC, date DESC, card DESC, account DESC, account_valid_to DESC,
             client DESC, last_name DESC, first_name DESC, patronymic DESC, date_of_birth DESC,
             passport DESC, passport_valid_to DESC, phone DESC, oper_type DESC, amount DESC,
             oper_result DESC, terminal DESC, terminal_type DESC, city DESC, address DESC)
"""


def _latest_records_sql(table: str) -> str:
    columns = _COLUMNS[table]
    key = next(iter(columns.values()))
    return f"""
SELECT DISTINCT extract_date, {", ".join(f"f.{source} AS {name}" for name, source in columns.items())}
FROM card_feed f
WHERE f.date = (SELECT max(g.date) FROM card_feed g
                WHERE g.extract_date = f.extract_date AND g.{key} = f.{key})
"""


def _entity_states_sql(
    table: str,
    null_safe: bool = False,
    delete_missing: bool = True,
    from_empty: bool = False,
) -> str:
    """Build a query for the state of every key after each merge step.

    Step 0 is the stored table. Keys that have not been created yet have a null ``create_dt``.
    """
    columns = _COLUMNS[table]
    key, *attributes = columns
    not_equal_op = "IS DISTINCT FROM" if null_safe else "<>"

    def format_attrs(template: str, separator: str = ", ") -> str:
        return separator.join(template.format(name) for name in attributes)

    return f"""
WITH RECURSIVE
extracts AS ({EXTRACTS}),
stored AS (SELECT * FROM dwh_{table} WHERE NOT {from_empty}),
offers AS (
    SELECT * FROM (
        SELECT extract_date, f.date AS offered_at,
               {", ".join(f"f.{source} AS {name}" for name, source in columns.items())}
        FROM card_feed f)
    WHERE {key} IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY extract_date, {key} ORDER BY offered_at DESC, {format_attrs("{} DESC")})),
states AS (
    SELECT 0::BIGINT AS step, {key}, NULL::VARCHAR AS change_type, {format_attrs("{}")},
           create_dt, update_dt, deleted_flg
    FROM (SELECT {key} FROM stored UNION SELECT {key} FROM offers) LEFT JOIN stored USING ({key})
    UNION ALL
    SELECT e.step, s.{key},
           CASE WHEN o.offered_at IS NOT NULL AND s.create_dt IS NULL THEN 'new'
                WHEN o.offered_at IS NOT NULL
                     AND (s.deleted_flg <> 0 OR {format_attrs(f"(s.{{0}} {not_equal_op} o.{{0}})", " OR ")})
                     THEN 'changed'
                WHEN {delete_missing} AND o.{key} IS NULL AND s.create_dt IS NOT NULL
                     THEN 'missing' END AS outcome,
           {format_attrs("if(outcome IN ('new', 'changed'), o.{0}, s.{0})")},
           if(outcome = 'new', e.run_time, s.create_dt),
           if(outcome IN ('changed', 'missing'), e.run_time, s.update_dt),
           CASE WHEN outcome IS NULL THEN s.deleted_flg WHEN outcome = 'missing' THEN 1 ELSE 0 END
    FROM states s
    JOIN extracts e ON e.step = s.step + 1
    LEFT JOIN offers o ON o.extract_date = e.extract_date AND o.{key} = s.{key})
SELECT * FROM states
"""


def _final_state_sql(states_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (step, change_type) FROM ({states_sql})
WHERE step = (SELECT count(DISTINCT extract_date) FROM card_feed) AND create_dt IS NOT NULL
"""


def _changes_sql(table: str) -> str:
    key, *attributes = _COLUMNS[table]
    new_values = (
        f"if(n.change_type = 'missing', NULL, n.{name}) AS {name}"
        for name in attributes
    )
    return f"""
WITH replay AS ({_entity_states_sql(table)})
SELECT e.extract_date, n.{key}, n.change_type, {", ".join(new_values)}, o.create_dt, o.deleted_flg
FROM replay n
JOIN replay o ON o.{key} = n.{key} AND o.step = n.step - 1
JOIN ({EXTRACTS}) e ON e.step = n.step
WHERE n.change_type IS NOT NULL
"""


LATEST_TERMINALS = _latest_records_sql("terminals")
LATEST_CARDS = _latest_records_sql("cards")
LATEST_TRANSACTIONS = _latest_records_sql("transactions")
LATEST_ACCOUNTS = _latest_records_sql("accounts")
LATEST_CLIENTS = _latest_records_sql("clients")

TERMINAL_CHANGES = _changes_sql("terminals")
CARD_CHANGES = _changes_sql("cards")
TRANSACTION_CHANGES = _changes_sql("transactions")
ACCOUNT_CHANGES = _changes_sql("accounts")
CLIENT_CHANGES = _changes_sql("clients")

ENTITY_STATES = {table: _entity_states_sql(table) for table in _COLUMNS}
CLIENT_STATES_FROM_EMPTY = _entity_states_sql("clients", from_empty=True)

MERGED_TERMINALS = _final_state_sql(ENTITY_STATES["terminals"])
MERGED_CARDS = _final_state_sql(ENTITY_STATES["cards"])
MERGED_TRANSACTIONS = _final_state_sql(ENTITY_STATES["transactions"])
MERGED_ACCOUNTS = _final_state_sql(ENTITY_STATES["accounts"])
MERGED_CLIENTS = _final_state_sql(ENTITY_STATES["clients"])
UPSERTED_TRANSACTIONS = _final_state_sql(
    _entity_states_sql("transactions", delete_missing=False)
)
MERGED_CLIENTS_NULL_SAFE = _final_state_sql(
    _entity_states_sql("clients", null_safe=True)
)

_CLIENT_DETAILS = list(_COLUMNS["clients"])[1:]

OVERWRITTEN_CLIENT_VALUES = f"""
WITH cells AS (
    SELECT step, client_id, change_type, unnest({_CLIENT_DETAILS}) AS column_name,
           unnest([{", ".join(f"{name}::VARCHAR" for name in _CLIENT_DETAILS)}]) AS value
    FROM ({ENTITY_STATES["clients"]}))
SELECT extract_date, client_id, column_name,
       lag(value) OVER (PARTITION BY client_id, column_name ORDER BY step) AS old_value,
       value AS new_value
FROM cells LEFT JOIN ({EXTRACTS}) USING (step)
QUALIFY change_type <> 'new' AND old_value IS DISTINCT FROM new_value
"""

CLIENT_VERSIONS = """
WITH moments AS (
    SELECT *, [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport,
               passport_valid_to::VARCHAR, phone] AS details
    FROM card_feed WHERE client IS NOT NULL AND date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY client, date
        ORDER BY extract_date DESC, last_name DESC, first_name DESC, patronymic DESC,
                 date_of_birth DESC, passport DESC, passport_valid_to DESC, phone DESC)),
starts AS (
    SELECT * FROM moments
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY client ORDER BY date))
SELECT client AS client_id, (row_number() OVER w)::INT AS version_no, last_name, first_name,
       patronymic, date_of_birth, passport AS passport_num, passport_valid_to, phone,
       date AS valid_from, lead(date) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY client ORDER BY date)
"""
