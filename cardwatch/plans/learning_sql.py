"""DuckDB reference queries for the parts of the ML jobs that can be computed exactly."""

from cardwatch.plans.entities_sql import CURRENT_TRANSACTIONS

ACCOUNT_FEATURE_VALUES = f"""
SELECT account, ln(1 + count(*)) AS log_count, ln(1 + coalesce(avg(abs(amount)), 0)) AS log_amount,
       count(*) FILTER (oper_result = 'Отказ') / count(*) AS decline_share,
       count(*) FILTER (terminal_type = 'ATM') / count(*) AS atm_share
FROM ({CURRENT_TRANSACTIONS}) WHERE account IS NOT NULL GROUP BY account
"""
