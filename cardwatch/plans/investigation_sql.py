"""DuckDB reference queries for the investigation jobs. Graph queries enumerate node pairs."""

from cardwatch.plans.entities_sql import CURRENT_TRANSACTIONS, EXTRACTS
from cardwatch.plans.fraud_sql import ALL_HITS, CITY_HOP_HITS, LATEST_HITS
from cardwatch.plans.patterns_sql import FRAUD_LABELS

FINDING_EVIDENCE = f"""
SELECT extract_date, client, rule_id,
       (row_number() OVER (
            PARTITION BY extract_date, client, rule_id
            ORDER BY date DESC, trans_id DESC, account DESC, amount DESC, oper_result DESC,
                     city DESC))::INT AS recency,
       event_dt, date AS trans_date, trans_id, account, amount, oper_result, city
FROM ({LATEST_HITS})
JOIN (SELECT DISTINCT extract_date, client, date, trans_id, account, amount, oper_result, city
      FROM card_feed) USING (extract_date, client)
WHERE date <= event_dt
QUALIFY recency <= 5
"""

RETRACTED_HITS = f"""
WITH all_hits AS ({ALL_HITS}), extracts AS ({EXTRACTS})
SELECT DISTINCT later.extract_date, rule_id, client, event_dt, trans_id
FROM all_hits h JOIN extracts e USING (extract_date) JOIN extracts later ON later.step = e.step + 1
WHERE event_dt >= later.extract_date - 2 + INTERVAL 61 MINUTE
  AND NOT EXISTS (
    FROM all_hits n
    WHERE n.extract_date = later.extract_date AND n.rule_id = h.rule_id
      AND n.trans_id IS NOT DISTINCT FROM h.trans_id
      AND (h.trans_id IS NOT NULL
           OR (n.event_dt = h.event_dt AND n.client IS NOT DISTINCT FROM h.client)))
"""

POINTS_OF_PURCHASE = f"""
WITH used AS (
    SELECT * FROM ({CURRENT_TRANSACTIONS}) WHERE card IS NOT NULL AND terminal IS NOT NULL),
victims AS (
    SELECT card, min(date) AS first_fraud FROM used JOIN ({FRAUD_LABELS}) USING (trans_id)
    WHERE label = 1 GROUP BY card),
terminals AS (
    SELECT terminal, count(DISTINCT card) AS cards,
           count(DISTINCT card) FILTER (date < first_fraud) AS defrauded_cards
    FROM used LEFT JOIN victims USING (card) GROUP BY terminal),
above_usual AS MATERIALIZED (
    SELECT *, defrauded_cards / cards AS share, count(*) OVER () AS tested,
           sum(defrauded_cards) OVER () / sum(cards) OVER () AS rate
    FROM terminals QUALIFY defrauded_cards >= 2 AND defrauded_cards > cards * rate)
SELECT terminal, cards, defrauded_cards, defrauded_cards / (cards * rate) AS lift,
       (defrauded_cards - cards * rate) / sqrt(cards * rate * (1 - rate)) AS surprise,
       tested * pow(pow(rate / share, share) * pow((1 - rate) / (1 - share), 1 - share), cards)
           AS chance
FROM above_usual WHERE chance <= 0.05
"""

_RULE_EVENTS = ", ".join(
    f"""(SELECT count(DISTINCT event_dt) FROM all_hits h
         WHERE h.client = t.client AND rule_id = {rule_id}) AS rule{rule_id}_events"""
    for rule_id in (1, 2, 3, 4)
)

CLIENT_PROFILES = f"""
WITH all_hits AS ({ALL_HITS})
SELECT client, count(*) AS transactions, count(*) FILTER (oper_result = 'Отказ') AS declines,
       coalesce(sum(amount) FILTER (oper_result = 'Успешно'), 0)::DECIMAL(28, 2) AS success_amount,
       count(DISTINCT account) AS accounts, count(DISTINCT city) AS cities, max(date) AS last_seen,
       {_RULE_EVENTS}
FROM ({CURRENT_TRANSACTIONS}) t WHERE client IS NOT NULL GROUP BY client
"""

RISKIEST_TERMINALS = f"""
SELECT city,
       (rank() OVER (PARTITION BY city ORDER BY flagged DESC, transactions, terminal))::INT
           AS risk_rank,
       terminal, transactions, flagged, flagged / transactions AS flagged_share
FROM (SELECT city, terminal, count(*) AS transactions,
             count(*) FILTER (trans_id IN (SELECT trans_id FROM ({ALL_HITS}))) AS flagged
      FROM ({CURRENT_TRANSACTIONS}) GROUP BY city, terminal)
WHERE city IS NOT NULL AND terminal IS NOT NULL AND flagged > 0
QUALIFY risk_rank <= 10
"""

HOP_ROUTES = f"""
SELECT from_city, to_city, count(*) AS hops, count(DISTINCT account) AS accounts,
       min(minutes) AS min_minutes, quantile_cont(minutes, 0.5) AS median_minutes
FROM (SELECT DISTINCT ON (account, from_trans_id, trans_id, from_city, to_city) *
      FROM ({CITY_HOP_HITS}) ORDER BY minutes)
GROUP BY ALL
"""

FINDING_STREAKS = """
WITH RECURSIVE
days AS (SELECT DISTINCT passport, event_dt::DATE AS day FROM dwh_report),
streaks AS (
    SELECT passport, day AS first_day, day FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.passport = d.passport AND e.day = d.day - 1)
    UNION ALL
    SELECT s.passport, s.first_day, d.day
    FROM streaks s JOIN days d ON d.passport = s.passport AND d.day = s.day + 1)
SELECT s.passport, first_day, max(day) AS last_day, count(DISTINCT day)::INT AS streak_days,
       count(DISTINCT event_dt) AS events, count(DISTINCT event_type) AS event_types
FROM streaks s JOIN dwh_report r ON r.passport = s.passport AND r.event_dt::DATE = s.day
GROUP BY ALL HAVING streak_days >= 2
"""

# DuckDB's levenshtein counts bytes, so first map each name pair to its own single-byte alphabet.
PROBABLE_DUPLICATES = """
WITH people AS (
    SELECT client_id, passport_num, date_of_birth, lower(trim(first_name, ' ')) AS given,
           regexp_extract_all(lower(trim(last_name, ' ')), '(?s).') AS letters
    FROM dwh_clients),
pairs AS (
    SELECT a.client_id AS client_a, b.client_id AS client_b, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet,
           coalesce(a.passport_num = b.passport_num, false) AS same_passport
    FROM people a JOIN people b USING (date_of_birth, given) WHERE a.client_id < b.client_id)
SELECT * FROM (
    SELECT client_a, client_b,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')
           )::INT AS edits,
           same_passport
    FROM pairs WHERE one IS NOT NULL AND other IS NOT NULL)
WHERE edits <= 2
"""

_LINKS = """
SELECT a.client_id AS one, b.client_id AS other
FROM dwh_clients a JOIN dwh_clients b ON a.passport_num = b.passport_num AND a.passport_num <> ''
UNION
SELECT a.client_id, b.client_id
FROM dwh_clients a JOIN dwh_clients b ON a.phone = b.phone AND a.phone <> ''
"""

IDENTITY_RINGS = f"""
WITH RECURSIVE links AS ({_LINKS}),
reach AS (
    SELECT * FROM links
    UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other)
SELECT one AS client_id, min(other) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (passport_num IN (SELECT passport FROM dwh_report)) AS reported_members
FROM reach JOIN dwh_clients c ON c.client_id = other
GROUP BY one HAVING ring_size > 1
"""

BLACKLIST_DISTANCES = f"""
WITH RECURSIVE links AS ({_LINKS}),
reached (client_id, hops, nearest_source) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM dwh_clients
    WHERE passport_num <> '' AND passport_num IN (SELECT passport_num FROM dwh_blacklist)
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links ON one = client_id
    WHERE other NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY other)
SELECT * FROM reached
"""

PROPAGATED_RISK = """
WITH RECURSIVE
edges AS (SELECT DISTINCT client, terminal FROM card_feed
          WHERE client IS NOT NULL AND terminal IS NOT NULL),
arcs AS (
    SELECT 'client' AS node_type, client AS node_id, terminal AS neighbour FROM edges
    UNION ALL SELECT 'terminal', terminal, client FROM edges),
sources AS (
    SELECT client FROM edges
    INTERSECT SELECT client FROM card_feed WHERE passport IN (SELECT passport FROM dwh_report)),
nodes AS (
    SELECT node_type, node_id, count(*) AS degree,
           if(node_type = 'client' AND node_id IN (SELECT client FROM sources),
              1 / (SELECT count(*) FROM sources), 0)::DOUBLE AS seed
    FROM arcs GROUP BY node_type, node_id),
scores AS (
    SELECT 0 AS step, node_type, node_id, degree, seed AS score FROM nodes
    UNION ALL
    SELECT s.step + 1, n.node_type, n.node_id, n.degree,
           0.15 * any_value(n.seed) + 0.85 * sum(s.score / s.degree)
    FROM nodes n
    JOIN arcs a USING (node_type, node_id)
    JOIN scores s ON s.node_id = a.neighbour AND s.node_type <> n.node_type
    WHERE s.step < 10 GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
"""
