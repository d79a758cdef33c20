"""Reference SQL (DuckDB dialect) stating what each job returns.

These are independent, single-machine statements of the same results, used by
the test-suite to check the Spark jobs on small inputs. They read views named
after the input tables (raw_transactions, model_outputs, bad_ips, drop_houses,
target_bins). Doubles are compared with a tolerance.
"""

# White-space trim and title case, as DuckDB expressions over a column.
def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _title(c: str) -> str:
    return (
        f"array_to_string(list_transform(range(1, length({c}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR NOT regexp_matches(substr({c}, i - 1, 1), '[\\p{{L}}\\p{{M}}\\p{{N}}]') "
        f"THEN upper(substr({c}, i, 1)) ELSE lower(substr({c}, i, 1)) END), '')"
    )


def _money(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9.]', '', 'g'), '') AS DOUBLE)"


def _event_time(c: str) -> str:
    return f"""COALESCE(
  CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
       THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
       THEN try_strptime({c}, '%m/%d/%Y %H:%M') END,
  CASE WHEN regexp_full_match({c}, '\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}} \\d{{2}}:\\d{{2}} [AaPp][Mm]')
       THEN try_strptime({c}, '%d-%b-%Y %I:%M %p') END,
  CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{1,6}}')
       THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%f') END,
  CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
       THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S') END)"""


def _stamp(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


_COUNTRY = """CASE upper({k})
  WHEN 'USA' THEN 'USA' WHEN 'US' THEN 'USA' WHEN 'UNITED STATES' THEN 'USA' WHEN 'U.S.A' THEN 'USA'
  WHEN 'UK' THEN 'UK' WHEN 'GB' THEN 'UK' WHEN 'UNITED KINGDOM' THEN 'UK'
  WHEN 'IND' THEN 'IND' WHEN 'IN' THEN 'IND' WHEN 'INDIA' THEN 'IND'
  WHEN 'CAN' THEN 'CAN' WHEN 'CA' THEN 'CAN' WHEN 'CANADA' THEN 'CAN'
  WHEN 'RU' THEN 'RU' WHEN 'RUS' THEN 'RU' WHEN 'RUSSIA' THEN 'RU'
  WHEN 'CH' THEN 'CH' WHEN 'CHE' THEN 'CH' WHEN 'SWITZERLAND' THEN 'CH'
  ELSE upper({k}) END"""

NAME_CONTACT_COLUMNS = f"""
  {_title(_trim("concat_ws(' ', coalesce(" + _trim("first_name") + ", ''), coalesce(" + _trim("last_name") + ", ''))"))} AS full_name,
  CASE WHEN lower({_trim("email_address")}) IN ('n/a', 'null', 'none') THEN NULL ELSE lower({_trim("email_address")}) END AS email_address,
  CASE WHEN {_trim("phone_number")} IN ('n/a', 'null') THEN NULL ELSE {_trim("phone_number")} END AS phone_number"""

AMOUNT_COLUMNS = f"""
  {_money("amount_raw")} AS amount_clean,
  {_money("current_balance_raw")} AS balance_clean"""

CODE_COLUMNS = f"""
  upper({_trim("currency_code")}) AS currency_code,
  lower({_trim("transaction_type")}) AS transaction_type,
  lower({_trim("transaction_status")}) AS transaction_status,
  {_COUNTRY.format(k=_trim("merchant_country"))} AS merchant_country,
  upper({_trim("card_network")}) AS card_network,
  lower({_trim("channel")}) AS channel,
  lower({_trim("entry_mode")}) AS entry_mode,
  upper({_trim("cvv_response_code")}) AS cvv_response_code,
  upper({_trim("avs_response")}) AS avs_response,
  {_trim("auth_response_code")} AS auth_response_code,
  lower({_trim("three_d_secure_status")}) AS three_d_secure_status"""

TIME_COLUMNS = f"""
  {_event_time("transaction_timestamp")} AS transaction_timestamp,
  {_stamp("account_creation_date")} AS account_creation_date,
  {_stamp("ingested_at")} AS ingested_at,
  TRY_CAST(is_fraud AS BIGINT) AS is_fraud"""

SILVER_NAMES_CONTACTS = f"SELECT transaction_id, ingested_at, {NAME_CONTACT_COLUMNS} FROM raw_transactions"
SILVER_AMOUNTS = f"SELECT transaction_id, ingested_at, {AMOUNT_COLUMNS} FROM raw_transactions"
SILVER_CODES = f"SELECT transaction_id, ingested_at, {CODE_COLUMNS} FROM raw_transactions"
SILVER_TIMES = f"SELECT transaction_id, {TIME_COLUMNS} FROM raw_transactions"

_CLEAN = f"""
  SELECT transaction_id, {NAME_CONTACT_COLUMNS}, {AMOUNT_COLUMNS}, {CODE_COLUMNS}, {TIME_COLUMNS},
         billing_zip, shipping_zip, billing_address, shipping_address, card_bin, card_last4,
         card_type, merchant_id, merchant_name, merchant_category_code, ip_address, user_agent,
         device_id, customer_id, attack_type
  FROM raw_transactions"""

SILVER_COLUMN_LIST = """transaction_id, full_name, email_address, phone_number, amount_clean,
  balance_clean, currency_code, transaction_type, transaction_status, merchant_country, billing_zip,
  shipping_zip, billing_address, shipping_address, card_bin, card_last4, card_network, card_type,
  merchant_id, merchant_name, merchant_category_code, ip_address, user_agent, device_id, channel,
  entry_mode, cvv_response_code, avs_response, auth_response_code, three_d_secure_status,
  transaction_timestamp, account_creation_date, customer_id, attack_type, is_fraud, ingested_at"""

SILVER_CTE = f"""silver AS (
  SELECT {SILVER_COLUMN_LIST} FROM ({_CLEAN})
  WHERE amount_clean IS NOT NULL AND transaction_timestamp IS NOT NULL)"""

SILVER_REBUILD = f"WITH {SILVER_CTE} SELECT * FROM silver"

SILVER_REJECTS = f"""
SELECT transaction_id, ingested_at, amount_raw, transaction_timestamp,
  CASE WHEN a IS NULL AND t IS NULL THEN 'both' WHEN a IS NULL THEN 'amount' ELSE 'timestamp' END AS reject_reason
FROM (SELECT *, {_money("amount_raw")} AS a, {_event_time("transaction_timestamp")} AS t FROM raw_transactions)
WHERE a IS NULL OR t IS NULL"""

HIGH_WATER_NEW_ROWS = f"""
SELECT * FROM raw_transactions
WHERE {_stamp("ingested_at")} > TIMESTAMP '2026-09-15 01:30:00'"""

_ROW_FEATURES = """
  date_sub('minute', account_creation_date, transaction_timestamp) AS account_age_minutes,
  CAST(hour(transaction_timestamp) AS BIGINT) AS hour_of_day,
  CAST(dayofweek(transaction_timestamp) + 1 AS BIGINT) AS day_of_week,
  CASE WHEN balance_clean <> 0 THEN amount_clean / balance_clean END AS amount_to_balance_ratio,
  ln(greatest(amount_clean, 1.0)) AS log_amount,
  CAST(billing_zip <> shipping_zip AS BIGINT) AS zip_mismatch,
  CAST(merchant_country IN ('RU', 'CH') AS BIGINT) AS is_high_risk_country,
  CAST(date_sub('minute', account_creation_date, transaction_timestamp) < 4320 AS BIGINT) AS is_fresh_account"""

GOLD_ROW_FEATURES = f"""WITH {SILVER_CTE}
SELECT transaction_id, ingested_at, {_ROW_FEATURES} FROM silver"""

_SEC = "CAST(floor(epoch(transaction_timestamp)) AS BIGINT)"
_CUST_ORDER = "PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id, ingested_at NULLS FIRST"

_HISTORY = f"""
  count(*) OVER (PARTITION BY customer_id ORDER BY {_SEC} RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) - 1 AS velocity_1h,
  count(*) OVER (PARTITION BY customer_id ORDER BY {_SEC} RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) - 1 AS velocity_24h,
  date_sub('minute', lag(transaction_timestamp) OVER ({_CUST_ORDER}), transaction_timestamp) AS time_since_last_txn,
  amount_clean / NULLIF(avg(amount_clean) OVER ({_CUST_ORDER} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0) AS avg_amount_deviation,
  count(*) OVER (PARTITION BY device_id ORDER BY {_SEC} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS device_risk_score"""

CUSTOMER_VELOCITY = f"""WITH {SILVER_CTE}
SELECT transaction_id, ingested_at, customer_id, transaction_timestamp,
  count(*) OVER (PARTITION BY customer_id ORDER BY {_SEC} RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) - 1 AS velocity_1h,
  count(*) OVER (PARTITION BY customer_id ORDER BY {_SEC} RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) - 1 AS velocity_24h
FROM silver"""

CUSTOMER_RECENCY_DEVIATION = f"""WITH {SILVER_CTE}
SELECT transaction_id, ingested_at, customer_id, transaction_timestamp,
  date_sub('minute', lag(transaction_timestamp) OVER ({_CUST_ORDER}), transaction_timestamp) AS time_since_last_txn,
  amount_clean / NULLIF(avg(amount_clean) OVER ({_CUST_ORDER} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0) AS avg_amount_deviation
FROM silver"""

DEVICE_HISTORY_COUNT = f"""WITH {SILVER_CTE}
SELECT transaction_id, ingested_at, device_id, transaction_timestamp,
  count(*) OVER (PARTITION BY device_id ORDER BY {_SEC} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS device_risk_score
FROM silver"""

_FLAGS = """
  CAST(coalesce(user_agent = 'python-requests/2.26.0', false) AS BIGINT) AS is_bot_agent,
  CAST(ip_address IN (SELECT ip_address FROM bad_ips WHERE ip_address IS NOT NULL) AND ip_address IS NOT NULL AS BIGINT) AS is_bad_ip,
  CAST(shipping_address IN (SELECT address FROM drop_houses WHERE address IS NOT NULL) AND shipping_address IS NOT NULL AS BIGINT) AS is_drop_house,
  CAST(card_bin IN (SELECT card_bin FROM target_bins WHERE card_bin IS NOT NULL) AND card_bin IS NOT NULL AND amount_clean < 5 AS BIGINT) AS is_bin_attack,
  CAST(hour(transaction_timestamp) BETWEEN 0 AND 5 AS BIGINT) AS is_midnight_ghost"""

WATCHLIST_FLAGS = f"""WITH {SILVER_CTE}
SELECT transaction_id, ingested_at, {_FLAGS} FROM silver"""

_DECISION = """CASE
    WHEN is_bot_agent = 1 OR is_bad_ip = 1 OR is_drop_house = 1 OR is_bin_attack = 1 THEN 'DEFCON 1: CRITICAL BLOCK'
    WHEN zip_mismatch = 1 OR is_midnight_ghost = 1 THEN 'DEFCON 2: REQUIRE OTP'
    WHEN amount_clean > 2500 THEN 'DEFCON 3: MANUAL REVIEW'
    ELSE 'DEFCON 4: CLEAR' END"""

GOLD_CTE = f"""{SILVER_CTE},
gold_parts AS (SELECT *, {_ROW_FEATURES}, {_HISTORY}, {_FLAGS} FROM silver),
gold AS (SELECT *, {_DECISION} AS sql_baseline_flag FROM gold_parts)"""

GOLD_REBUILD = f"WITH {GOLD_CTE} SELECT * FROM gold"

BASELINE_DECISION = f"""WITH {GOLD_CTE}
SELECT transaction_id, ingested_at, amount_clean, sql_baseline_flag FROM gold"""

BASELINE_DECISION_SUMMARY = f"""WITH {GOLD_CTE}
SELECT sql_baseline_flag, count(*) AS transactions, sum(amount_clean) AS amount,
  count(*) FILTER (WHERE is_fraud = 1) AS frauds,
  coalesce(sum(amount_clean) FILTER (WHERE is_fraud = 1), 0.0) AS fraud_amount
FROM gold GROUP BY sql_baseline_flag"""

IP_ADDRESS_HASH = f"""WITH {SILVER_CTE}
SELECT transaction_id, ingested_at, ip_address, sha256(ip_address) AS secure_ip_hash FROM silver"""

CONTACT_PII_MASK = f"""WITH {SILVER_CTE}
SELECT transaction_id, ingested_at,
  regexp_replace(email_address, '^([^@])[^@]*@', '\\1***@') AS email_masked,
  CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 4
       THEN '****' || right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 4) ELSE phone_number END AS phone_masked
FROM silver"""

CUSTOMER_PAST_AMOUNT_STATS = f"""WITH {SILVER_CTE}
SELECT transaction_id, ingested_at, customer_id, transaction_timestamp,
  count(amount_clean) OVER w AS past_count,
  avg(amount_clean) OVER w AS past_mean,
  stddev_samp(amount_clean) OVER w AS past_std,
  median(amount_clean) OVER w AS past_median
FROM silver
WINDOW w AS ({_CUST_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

THREAT_VECTOR_VOLUME = f"""WITH {SILVER_CTE}
SELECT attack_type, 0::BIGINT AS is_total, count(*) AS transactions, sum(amount_clean) AS amount,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds
FROM silver GROUP BY attack_type
UNION ALL
SELECT NULL, 1, count(*), sum(amount_clean), count(*) FILTER (WHERE is_fraud = 1) FROM silver"""

GEO_CATEGORY_RISK = f"""WITH {SILVER_CTE}
SELECT merchant_country, merchant_category_code,
  CAST(grouping(merchant_country) * 2 + grouping(merchant_category_code) AS BIGINT) AS grouping_level,
  count(*) AS transactions, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
  count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate, sum(amount_clean) AS amount
FROM silver GROUP BY CUBE (merchant_country, merchant_category_code)"""

HOLDOUT_CTE = f"""{GOLD_CTE},
cut AS (SELECT max(transaction_timestamp) - INTERVAL 360 HOUR AS cutoff FROM gold),
split AS (SELECT gold.*, cutoff,
                 CASE WHEN transaction_timestamp < cutoff THEN 'train' ELSE 'holdout' END AS split
          FROM gold CROSS JOIN cut),
prep AS (SELECT * REPLACE (coalesce(amount_clean, 0.0) AS amount_clean,
                           coalesce(balance_clean, 0.0) AS balance_clean,
                           coalesce(account_age_minutes, 0) AS account_age_minutes),
                {_trim("customer_id")} AS customer_key
         FROM split WHERE split = 'holdout')"""

TEMPORAL_SPLIT = f"""WITH {HOLDOUT_CTE}
SELECT transaction_id, ingested_at, transaction_timestamp, cutoff, split FROM split"""

TRAINING_SET = f"""WITH {HOLDOUT_CTE}
SELECT is_fraud, currency_code, transaction_type, merchant_category_code, merchant_country, card_network,
  card_type, channel, entry_mode, amount_clean, balance_clean, account_age_minutes, amount_to_balance_ratio,
  hour_of_day, day_of_week, zip_mismatch, is_fresh_account, velocity_1h, velocity_24h, time_since_last_txn,
  avg_amount_deviation, device_risk_score
FROM split WHERE split = 'train' AND is_fraud IS NOT NULL AND amount_clean IS NOT NULL AND balance_clean IS NOT NULL"""

CLASS_WEIGHTS = f"""WITH t AS ({TRAINING_SET}),
c AS (SELECT is_fraud, count(*) AS class_rows FROM t GROUP BY is_fraud)
SELECT is_fraud, class_rows,
  (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * class_rows) AS weight FROM c"""

_W = "PARTITION BY customer_key ORDER BY transaction_timestamp, transaction_id, ingested_at NULLS FIRST"
_PAST = f"({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_RUN = f"({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

LOW_SAMPLE_CUSTOMERS = f"""WITH {HOLDOUT_CTE}
SELECT transaction_id, ingested_at, customer_key, transaction_timestamp,
  count(*) OVER (PARTITION BY customer_key) AS rows_in_window,
  CAST(count(*) OVER (PARTITION BY customer_key) < 3 AS BIGINT) AS stat_low_sample_size
FROM prep"""

DETECTOR_CTE = f"""{HOLDOUT_CTE},
w1 AS (
  SELECT *,
    count(*) OVER (PARTITION BY customer_key) AS rows_in_window,
    row_number() OVER ({_W}) AS rn,
    quantile_cont(amount_clean, 0.25) OVER {_PAST} AS q1,
    quantile_cont(amount_clean, 0.75) OVER {_PAST} AS q3,
    avg(amount_clean) OVER {_PAST} AS m_past,
    stddev_samp(amount_clean) OVER {_PAST} AS s_past,
    quantile_cont(amount_clean, 0.5) OVER {_PAST} AS med_past,
    list(amount_clean) OVER {_RUN} AS run_list,
    count(*) OVER (PARTITION BY customer_key ORDER BY epoch_us(transaction_timestamp)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 3600000000 PRECEDING) AS old_cnt,
    first_value(transaction_timestamp) OVER {_RUN} AS first_ts,
    lag(transaction_timestamp) OVER ({_W}) AS prev_ts,
    avg(hour(transaction_timestamp)) OVER {_PAST} AS h_mean,
    stddev_samp(hour(transaction_timestamp)) OVER {_PAST} AS h_std,
    avg(balance_clean) OVER {_PAST} AS mb_past,
    lag(merchant_name) OVER ({_W}) AS prev_merchant
  FROM prep),
w2 AS (SELECT *, abs(amount_clean - med_past) AS dev FROM w1),
w3 AS (SELECT *, quantile_cont(dev, 0.5) OVER {_PAST} AS mad FROM w2),
det AS (
  SELECT *,
    CAST(rows_in_window > 2 AND q1 IS NOT NULL AND amount_clean > q3 + 1.5 * (q3 - q1) AS BIGINT) AS stat_is_iqr_anomaly,
    CASE WHEN s_past > 0 THEN (amount_clean - m_past) / s_past ELSE 0.0 END AS stat_zscore,
    CASE WHEN med_past IS NOT NULL AND mad > 0 THEN 0.6745 * (amount_clean - med_past) / mad ELSE 0.0 END AS stat_modified_zscore,
    len(list_filter(run_list, lambda v: v <= amount_clean)) / rn AS stat_amount_percentile,
    rn - old_cnt AS stat_txns_last_1h,
    greatest(greatest(rn - 1, 0.01) / greatest(CASE WHEN rn > 2 THEN (epoch_us(prev_ts) - epoch_us(first_ts)) / 3.6e9 ELSE 0 END, 1.0), 0.01) AS lam,
    CASE WHEN h_std > 0 THEN abs(hour(transaction_timestamp) - h_mean) / h_std ELSE 0.0 END AS stat_hour_deviation,
    CASE WHEN merchant_name IS NULL THEN NULL ELSE coalesce(prev_merchant, 'FIRST_TXN') || ' -> ' || merchant_name END AS behavior_path,
    coalesce(m_past, amount_clean) AS ua, coalesce(mb_past, balance_clean) AS ub
  FROM w3),
det2 AS (
  SELECT *,
    CASE WHEN stat_txns_last_1h > lam
      THEN list_sum(list_transform(range(stat_txns_last_1h, stat_txns_last_1h + 200 + CAST(ceil(10 * sqrt(lam)) AS BIGINT)),
                                   lambda j: exp(-lam + j * ln(lam) - lgamma(j + 1))))
      ELSE 1 - list_sum(list_transform(range(0, stat_txns_last_1h), lambda j: exp(-lam + j * ln(lam) - lgamma(j + 1))))
    END AS p_raw,
    (amount_clean * ua + balance_clean * ub)
      / CASE WHEN sqrt(amount_clean ^ 2 + balance_clean ^ 2) * sqrt(ua ^ 2 + ub ^ 2) = 0 THEN 1
             ELSE sqrt(amount_clean ^ 2 + balance_clean ^ 2) * sqrt(ua ^ 2 + ub ^ 2) END AS stat_cosine_similarity
  FROM det)"""

_OUT = "transaction_id, ingested_at, customer_key, transaction_timestamp"

AMOUNT_IQR_OUTLIERS = f"WITH {DETECTOR_CTE} SELECT {_OUT}, amount_clean, stat_is_iqr_anomaly FROM det2"
AMOUNT_ZSCORE = f"""WITH {DETECTOR_CTE} SELECT {_OUT}, amount_clean, stat_zscore,
  CAST(abs(stat_zscore) > 3 AS BIGINT) AS stat_is_zscore_anomaly FROM det2"""
AMOUNT_MAD_SCORE = f"""WITH {DETECTOR_CTE} SELECT {_OUT}, amount_clean, stat_modified_zscore,
  CAST(abs(stat_modified_zscore) > 3.5 AS BIGINT) AS stat_is_mad_anomaly FROM det2"""
AMOUNT_RUNNING_PERCENTILE = f"""WITH {DETECTOR_CTE} SELECT {_OUT}, amount_clean, stat_amount_percentile,
  CAST(stat_amount_percentile > 0.98 AS BIGINT) AS stat_is_top_percentile FROM det2"""
BURST_VELOCITY_1H = f"""WITH {DETECTOR_CTE} SELECT {_OUT}, stat_txns_last_1h,
  CAST(stat_txns_last_1h >= 5 AS BIGINT) AS stat_is_velocity_anomaly FROM det2"""
POISSON_BURST = f"""WITH {DETECTOR_CTE} SELECT {_OUT}, stat_txns_last_1h,
  least(greatest(p_raw, 0.0), 1.0) AS stat_poisson_pvalue,
  CAST(least(greatest(p_raw, 0.0), 1.0) < 0.01 AS BIGINT) AS stat_is_poisson_anomaly FROM det2"""
ODD_HOUR_DEVIATION = f"""WITH {DETECTOR_CTE} SELECT {_OUT}, stat_hour_deviation,
  CAST(hour(transaction_timestamp) <= 5 AND stat_hour_deviation > 2 AS BIGINT) AS stat_is_odd_hour FROM det2"""
SPEND_COSINE_SIMILARITY = f"WITH {DETECTOR_CTE} SELECT {_OUT}, stat_cosine_similarity FROM det2"

STRUCTURING_AMOUNTS = f"""WITH {HOLDOUT_CTE}
SELECT {_OUT}, amount_clean,
  CAST(CAST(round_even(amount_clean, 0) AS BIGINT) % 100 = 0 AS BIGINT) AS stat_is_round_amount,
  CAST(CAST(round_even(amount_clean, 0) AS BIGINT) % 1000 BETWEEN 990 AND 999
       OR CAST(round_even(amount_clean, 0) AS BIGINT) % 500 BETWEEN 490 AND 499 AS BIGINT) AS stat_is_structuring
FROM prep"""

RARE_MERCHANT_PATHS = f"""WITH {DETECTOR_CTE},
pc AS (SELECT behavior_path, count(*) AS path_count FROM det2 WHERE behavior_path IS NOT NULL GROUP BY 1)
SELECT {_OUT}, det2.behavior_path, pc.path_count,
  CAST(coalesce(pc.path_count < 5, false) AS BIGINT) AS stat_is_rare_behavior_path
FROM det2 LEFT JOIN pc ON det2.behavior_path = pc.behavior_path"""

BENFORD_HIGH_DIGITS = f"""WITH {HOLDOUT_CTE},
d AS (SELECT *, CASE WHEN amount_clean > 0
        THEN CAST(regexp_extract(printf('%.17e', amount_clean), '[1-9]', 0) AS INTEGER) ELSE 0 END AS fd FROM prep),
r AS (SELECT *, avg(CASE WHEN fd IN (7, 8, 9) THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY customer_key) AS stat_benford_hi_ratio FROM d)
SELECT {_OUT}, amount_clean, stat_benford_hi_ratio, CAST(stat_benford_hi_ratio > 0.5 AS BIGINT) AS stat_is_benford_anomaly FROM r"""

CATEGORY_ENTROPY = f"""WITH {HOLDOUT_CTE},
pc AS (SELECT customer_key, merchant_category_code, count(*) AS c FROM prep
       WHERE merchant_category_code IS NOT NULL GROUP BY 1, 2),
pe AS (SELECT customer_key, round(-sum(p * log2(p + 1e-9)), 9) AS e
       FROM (SELECT customer_key, c / sum(c) OVER (PARTITION BY customer_key) AS p FROM pc) GROUP BY 1),
rows_e AS (SELECT prep.*, coalesce(pe.e, 0.0) AS stat_behavior_entropy FROM prep LEFT JOIN pe USING (customer_key)),
thr AS (SELECT quantile_cont(stat_behavior_entropy, 0.95) AS t FROM rows_e)
SELECT {_OUT}, merchant_category_code, stat_behavior_entropy,
  CAST(stat_behavior_entropy > t AS BIGINT) AS stat_is_high_entropy FROM rows_e CROSS JOIN thr"""

SHARED_DEVICE_IP_RINGS = f"""WITH {HOLDOUT_CTE},
dv AS (SELECT device_id, count(DISTINCT customer_id) AS n FROM prep WHERE device_id IS NOT NULL GROUP BY 1),
ip AS (SELECT ip_address, count(DISTINCT customer_id) AS n FROM prep WHERE ip_address IS NOT NULL GROUP BY 1)
SELECT {_OUT}, prep.device_id, prep.ip_address, dv.n AS stat_device_shared_users, ip.n AS stat_ip_shared_users,
  CAST(coalesce(dv.n >= 8, false) OR coalesce(ip.n >= 8, false) AS BIGINT) AS stat_is_fraud_ring
FROM prep LEFT JOIN dv ON prep.device_id = dv.device_id LEFT JOIN ip ON prep.ip_address = ip.ip_address"""

_POSITIVE = """coalesce((list_filter(predicted_is_fraud_probs, lambda e: e.label = 1))[1].prob,
  CASE WHEN len(list_filter(predicted_is_fraud_probs, lambda e: e.label = 1)) > 0 THEN NULL ELSE 0.0 END, 0.0)"""

POSITIVE_PROBABILITY = f"""
SELECT transaction_id, model_name, predicted_at, {_POSITIVE} AS ai_fraud_score FROM model_outputs"""

SCORES_CTE = f"""{HOLDOUT_CTE},
best AS (SELECT transaction_id, max({_POSITIVE}) AS s FROM model_outputs GROUP BY 1),
scores AS (SELECT prep.*, coalesce(best.s, 0.0) AS ai_fraud_score FROM prep LEFT JOIN best USING (transaction_id))"""

SCORE_QUANTILE_THRESHOLD = f"""WITH {SCORES_CTE}
SELECT unnest([0.80, 0.85, 0.90, 0.93, 0.95, 0.97, 0.99]) AS q,
       unnest(quantile_cont(ai_fraud_score, [0.80, 0.85, 0.90, 0.93, 0.95, 0.97, 0.99])) AS threshold
FROM scores"""

SCORE_SUMMARY = f"""WITH {SCORES_CTE}
SELECT count(ai_fraud_score) AS score_count, avg(ai_fraud_score) AS score_mean,
  stddev_samp(ai_fraud_score) AS score_std, min(ai_fraud_score) AS score_min,
  quantile_cont(ai_fraud_score, 0.25) AS score_p25, quantile_cont(ai_fraud_score, 0.5) AS score_p50,
  quantile_cont(ai_fraud_score, 0.75) AS score_p75, max(ai_fraud_score) AS score_max FROM scores"""

THRESHOLD_SWEEP = f"""WITH {SCORES_CTE},
th AS (SELECT unnest([0.85, 0.90, 0.93, 0.95, 0.97]) AS q,
              unnest(quantile_cont(ai_fraud_score, [0.85, 0.90, 0.93, 0.95, 0.97])) AS threshold FROM scores),
f AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS frauds FROM scores)
SELECT q, threshold,
  count(*) FILTER (WHERE ai_fraud_score >= threshold) AS flagged,
  count(*) FILTER (WHERE ai_fraud_score >= threshold AND is_fraud = 1) AS caught,
  CASE WHEN any_value(frauds) > 0 THEN count(*) FILTER (WHERE ai_fraud_score >= threshold AND is_fraud = 1) / any_value(frauds) END AS recall,
  CASE WHEN count(*) FILTER (WHERE ai_fraud_score >= threshold) > 0
       THEN count(*) FILTER (WHERE ai_fraud_score >= threshold AND is_fraud = 1) / count(*) FILTER (WHERE ai_fraud_score >= threshold) END AS precision
FROM th CROSS JOIN scores CROSS JOIN f GROUP BY q, threshold"""

# Increments into empty tables append every silver row with a parseable ingest stamp.
SILVER_INCREMENT = f"WITH {SILVER_CTE} SELECT * FROM silver WHERE ingested_at IS NOT NULL"
GOLD_INCREMENT = f"WITH {GOLD_CTE} SELECT * FROM gold WHERE ingested_at IS NOT NULL"
