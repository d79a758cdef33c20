"""Reference SQL (DuckDB dialect) stating what the jobs for investigators and the gateway return."""

from txnrisk.plans.reference_sql import HOLDOUT_CTE, SILVER_CTE

_CURRENT = f"""{SILVER_CTE},
current AS (SELECT *, regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g') AS customer FROM silver
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST) = 1)"""

GATEWAY_FEATURES = f"""WITH {SILVER_CTE},
aged AS (
  SELECT *, max(transaction_timestamp) OVER () AS as_of,
    floor(epoch(max(transaction_timestamp) OVER ())) - floor(epoch(transaction_timestamp)) AS age,
    row_number() OVER (PARTITION BY customer_id ORDER BY transaction_timestamp DESC, transaction_id DESC, ingested_at DESC NULLS LAST) AS n
  FROM silver)
SELECT customer_id, as_of, count(*) FILTER (age <= 3600) AS velocity_1h, count(*) FILTER (age <= 86400) AS velocity_24h,
  date_sub('minute', max(transaction_timestamp), as_of) AS time_since_last_txn,
  avg(amount_clean) FILTER (n <= 10) AS recent_mean_amount, max(transaction_timestamp) AS last_transaction_timestamp
FROM aged GROUP BY customer_id, as_of"""

COMPROMISED_MERCHANTS = f"""WITH {_CURRENT},
known AS (SELECT *, min(transaction_timestamp) FILTER (is_fraud = 1) OVER (PARTITION BY customer) AS first_fraud
  FROM current WHERE is_fraud IN (0, 1)),
exposed AS (
  SELECT merchant_name,
    count(DISTINCT customer) FILTER (is_fraud = 0 AND transaction_timestamp < first_fraud) AS exposed_victims,
    count(DISTINCT customer) FILTER (first_fraud IS NULL) AS exposed_others,
    exposed_victims / NULLIF((SELECT count(DISTINCT customer) FROM known WHERE first_fraud IS NOT NULL), 0) AS victim_share,
    exposed_others / NULLIF((SELECT count(DISTINCT customer) FROM known WHERE first_fraud IS NULL), 0) AS other_share
  FROM known WHERE merchant_name IS NOT NULL GROUP BY merchant_name)
SELECT *, victim_share / NULLIF(other_share, 0) AS lift FROM exposed"""

WATCHLIST_REVIEW = f"""WITH {_CURRENT},
listed AS (
  SELECT DISTINCT 'bad_ips' AS watchlist, ip_address AS value FROM bad_ips
  UNION SELECT 'drop_houses', address FROM drop_houses UNION SELECT 'target_bins', card_bin FROM target_bins),
used AS (
  SELECT 'bad_ips' AS watchlist, ip_address AS value, * FROM current
  UNION ALL SELECT 'drop_houses', shipping_address, * FROM current UNION ALL SELECT 'target_bins', card_bin, * FROM current),
met AS (
  SELECT watchlist, value, count(*) AS transactions, count(DISTINCT customer) AS customers, count(*) FILTER (is_fraud = 1) AS frauds,
    coalesce(sum(amount_clean) FILTER (is_fraud = 1), 0) AS fraud_amount, max(transaction_timestamp) AS last_seen
  FROM used WHERE value IS NOT NULL GROUP BY watchlist, value)
SELECT watchlist, value, l.watchlist IS NOT NULL AS listed, coalesce(transactions, 0) AS transactions, coalesce(customers, 0) AS customers,
  coalesce(frauds, 0) AS frauds, coalesce(fraud_amount, 0) AS fraud_amount, last_seen
FROM met FULL JOIN (SELECT *, 1 AS one FROM listed WHERE value IS NOT NULL) l USING (watchlist, value)
WHERE l.one = 1 OR frauds > 0"""

FRAUD_RING_MEMBERS = f"""WITH RECURSIVE {HOLDOUT_CTE},
uses AS (SELECT DISTINCT customer_key, 'device' AS kind, device_id AS value FROM prep WHERE device_id IS NOT NULL
  UNION SELECT DISTINCT customer_key, 'ip', ip_address FROM prep WHERE ip_address IS NOT NULL),
shared AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY kind, value) > 1),
links AS (SELECT DISTINCT a.customer_key AS a, b.customer_key AS b FROM shared a JOIN shared b USING (kind, value)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
members AS (SELECT a AS customer_key, min(b) AS ring_id FROM reached GROUP BY a),
totals AS (
  SELECT ring_id, count(DISTINCT customer_key) AS ring_customers, count(*) AS ring_transactions,
    count(*) FILTER (is_fraud = 1) AS ring_frauds, sum(amount_clean) AS ring_amount
  FROM prep JOIN members USING (customer_key) GROUP BY ring_id)
SELECT customer_key, ring_id, (SELECT count(*) FROM shared s WHERE s.customer_key = m.customer_key) AS shared_identifiers,
  ring_customers, ring_transactions, ring_frauds, ring_amount
FROM members m JOIN totals USING (ring_id)"""
