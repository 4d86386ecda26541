"""What the quality jobs return with their default arguments, stated in DuckDB SQL. The tests compare the two."""

NOW = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

_UPPER_CURRENCY = r"upper(regexp_replace(currency, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))"
CURRENCY_STD = f"if({_UPPER_CURRENCY} = 'NTD', 'TWD', {_UPPER_CURRENCY})"

ARRIVAL_NO = """(1 + (ingestion_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00')::INT
                   + (ingestion_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00')::INT)"""

RULE_NAMES = """(VALUES
    ('R001', 'Required fields not null'), ('R002', 'Amount within valid range'), ('R003', 'Currency in allowlist'),
    ('R004', 'Transaction time not in future'), ('R005', 'Account FK exists'), ('R006', 'Channel FK exists'),
    ('R007', 'Merchant FK exists for card purchase'), ('R008', 'No duplicate txn_id+source in batch')
) names(rule_id, rule_name)"""

# Thousandths, rounded half up from millionths that are rounded half up.
FAIL_PER_MILLE = "(((2000000 * fail_cnt + total_cnt) // (2 * total_cnt) + 500) // 1000)"


def validated_rows_sql(
    rows: str = "raw_transactions", batch: str = "1", known: str = "true"
) -> str:
    """A subquery of ``rows`` with the standard verdicts, where the expression ``batch`` tells batches apart.

    Only the master rows that meet the condition ``known`` count.
    """
    return f"""(
    SELECT *, 'R00' || list_position([r001, r002, r003, r004, r005, r006, r007, r008], false) AS rule_id
    FROM (
        SELECT *, {batch} AS batch, {CURRENCY_STD} AS currency_std,
            txn_id IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL AND account_id IS NOT NULL
                AND channel_id IS NOT NULL AND source_system IS NOT NULL AS r001,
            (amount > 0 AND amount < 5000000) IS TRUE AS r002,
            ({CURRENCY_STD} IN ('TWD', 'USD', 'JPY', 'EUR')) IS TRUE AS r003,
            (txn_time <= {NOW}) IS TRUE AS r004,
            (account_id IN (SELECT account_id FROM raw_accounts WHERE {known})) IS TRUE AS r005,
            (channel_id IN (SELECT channel_id FROM raw_channels WHERE {known})) IS TRUE AS r006,
            (source_system = 'CC' OR txn_type = 'purchase') IS NOT TRUE
                OR (merchant_id IN (SELECT merchant_id FROM raw_merchants WHERE {known})) IS TRUE AS r007,
            count(*) OVER (PARTITION BY txn_id, source_system, {batch}) = 1 AS r008
        FROM {rows}))"""


def clean(rows: str = "raw_transactions", batch: str = "1") -> str:
    return f"(SELECT * FROM {validated_rows_sql(rows, batch)} WHERE rule_id IS NULL)"


def rule_counts_sql(batch: str = "1") -> str:
    """A subquery with the rows, failures and first failures of each batch and standard rule."""
    return f"""(
    SELECT batch, rule_id, rule_name, count(*) AS total_cnt, count(*) FILTER (NOT passed) AS fail_cnt,
           count(*) FILTER (first_failed = rule_id) AS first_cnt
    FROM (SELECT batch, j.rule_id AS first_failed, 'R00' || unnest(range(1, 9)) AS rule_id,
                 unnest([r001, r002, r003, r004, r005, r006, r007, r008]) AS passed
          FROM {validated_rows_sql(batch=batch)} j)
    JOIN {RULE_NAMES} USING (rule_id)
    GROUP BY ALL)"""


def newest(master: str, key: str, per: str = "NULL") -> str:
    """A subquery with the winning version of each non-null ``key`` and value of ``per``."""
    return f"""(
    SELECT * FROM {master} version WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key}, {per} ORDER BY ingestion_time DESC, version) = 1)"""


DQ_RULE_FLAGS_SQL = f"""
SELECT txn_id, source_system, txn_time, amount, account_id, r001, r002, r003, r004, r005, r006, r007, r008, rule_id
FROM {validated_rows_sql()}
"""

DQ_CUSTOM_RULES_SQL = f"""
WITH verdicts AS (
    SELECT t.source_system,
           [(t.customer_id IN (SELECT customer_id FROM raw_customers)) IS TRUE, (t.customer_id = a.customer_id) IS TRUE,
            (a.status = 'active') IS TRUE, t.merchant_id IS NULL OR (m.status = 'active') IS TRUE] AS passed
    FROM raw_transactions t
    LEFT JOIN {newest("raw_accounts", "account_id")} a ON a.account_id = t.account_id
    LEFT JOIN {newest("raw_merchants", "merchant_id")} m ON m.merchant_id = t.merchant_id
)
SELECT source_system, 'C00' || n AS rule_id, count(*) AS total_cnt, count(*) FILTER (NOT passed[n]) AS fail_cnt,
       count(*) FILTER (list_position(passed, false) = n) AS first_cnt
FROM (SELECT *, unnest(range(1, 5)) AS n FROM verdicts)
GROUP BY source_system, n
"""

DQ_RULE_OVERLAP_SQL = f"""
SELECT coalesce(array_to_string(failed, ','), '') AS failed_rules, len(failed)::INT AS rule_cnt, count(*) AS row_cnt,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT amount, ['R00' || n FOR n IN range(1, 9) IF NOT [r001, r002, r003, r004, r005, r006, r007, r008][n]]
             AS failed
      FROM {validated_rows_sql()})
GROUP BY failed
"""

DQ_DAILY_SPIKES_SQL = f"""
WITH days AS (
    SELECT source_system, ingestion_time::DATE AS ingestion_day, count(*) AS row_cnt, count(rule_id) AS bad_cnt
    FROM {validated_rows_sql(batch="run_id")} GROUP BY ALL
)
SELECT d.source_system, d.ingestion_day, d.row_cnt, d.bad_cnt, d.bad_cnt / d.row_cnt AS bad_rate,
       sum(b.bad_cnt) / sum(b.row_cnt) AS baseline_rate,
       (d.bad_cnt >= 5 AND d.bad_cnt * sum(b.row_cnt) > 3 * sum(b.bad_cnt) * d.row_cnt) IS TRUE AS is_spike
FROM days d
LEFT JOIN days b
    ON b.source_system IS NOT DISTINCT FROM d.source_system AND d.ingestion_day - b.ingestion_day BETWEEN 1 AND 7
GROUP BY d.source_system, d.ingestion_day, d.row_cnt, d.bad_cnt
"""

CONSTRAINT_CHECK_SQL = """
WITH checks(constraint_name, checked_rows, violating_rows) AS (
    SELECT 'txn_key_not_null', count(*), count(*) FILTER (txn_id IS NULL OR source_system IS NULL) FROM raw_transactions
    UNION ALL
    SELECT 'txn_key_unique', count(*), count(txn_id || source_system) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY txn_id, source_system) AS copies FROM raw_transactions)
    UNION ALL
    SELECT 'account_id_not_null', count(*), count(*) - count(account_id) FROM raw_accounts
    UNION ALL
    SELECT 'account_id_unique', count(*), count(account_id) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY account_id) AS copies FROM raw_accounts)
    UNION ALL
    SELECT 'account_owner_exists', count(*),
           (SELECT count(customer_id) FROM raw_accounts ANTI JOIN raw_customers USING (customer_id))
    FROM raw_accounts
    UNION ALL
    SELECT 'fact_key_unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY txn_id, source_system) AS copies FROM fact_transactions)
    UNION ALL
    SELECT 'fact_account_exists', count(*),
           (SELECT count(account_sk) FROM fact_transactions ANTI JOIN dim_account USING (account_sk))
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_run_exists', count(*),
           (SELECT count(run_id) FROM fact_transactions ANTI JOIN etl_run_log USING (run_id))
    FROM fact_transactions
)
SELECT *, violating_rows = 0 AS accepted FROM checks
"""

_RAW_TABLES = (
    "raw_transactions",
    "raw_customers",
    "raw_accounts",
    "raw_merchants",
    "raw_channels",
)
_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
    for table in _RAW_TABLES
)
_COLUMN_METADATA = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE {table})"
    for table in _RAW_TABLES
)
RAW_COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_cnt,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_cnt, count(cell) AS distinct_cnt,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_cnt,
       if(is_text, coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0), NULL)::BIGINT AS blank_cnt,
       if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM ({_COLUMN_METADATA}) LEFT JOIN (SELECT *, count(*) AS n FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
"""

FIRST_AND_LAST_SEEN = (
    "min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen"
)

CURRENCY_SPELLINGS_SQL = f"""
SELECT source_system, currency, {CURRENCY_STD} AS currency_std,
       CASE WHEN currency IN ('TWD', 'USD', 'JPY', 'EUR') THEN 'valid'
            WHEN currency_std IN ('TWD', 'USD', 'JPY', 'EUR') THEN 'repaired' ELSE 'rejected' END AS outcome,
       count(*) AS row_cnt, {FIRST_AND_LAST_SEEN}
FROM raw_transactions GROUP BY source_system, currency
"""

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}_id' AS column_name, *,
           (SELECT min({entity}_id) FROM raw_{entity}s
            WHERE upper(trim({entity}_id, ' ')) = upper(trim(orphan_id, ' '))) AS suggested_id
    FROM (SELECT {entity}_id AS orphan_id, count(*) AS row_cnt, {FIRST_AND_LAST_SEEN}
          FROM raw_transactions ANTI JOIN raw_{entity}s USING ({entity}_id)
          WHERE {entity}_id IS NOT NULL GROUP BY ALL)"""
    for entity in ("account", "customer", "channel", "merchant")
)

DUPLICATE_KEY_GROUPS_SQL = f"""
SELECT txn_id, source_system, count(*) AS copy_cnt, count(DISTINCT run_id) AS delivery_cnt,
       count(DISTINCT (txn_time, amount, currency, account_id, customer_id, channel_id, merchant_id, txn_type, status))
           AS variant_cnt,
       if(variant_cnt = 1, 'copy', 'conflict') AS kind, {FIRST_AND_LAST_SEEN}
FROM raw_transactions GROUP BY txn_id, source_system HAVING copy_cnt > 1
"""

DUPLICATE_SUSPECT_GROUPS_SQL = """
SELECT account_id, txn_time, amount, count(*) AS row_cnt, count(DISTINCT (txn_id, source_system)) AS key_cnt,
       (amount::DECIMAL(28, 2) * (key_cnt - 1))::DECIMAL(28, 2) AS excess_amount, min(txn_id) AS first_txn_id
FROM raw_transactions GROUP BY account_id, txn_time, amount HAVING row_cnt > 1
"""

NEAR_DUPLICATE_PAYMENTS_SQL = """
SELECT txn_id, source_system, account_id, txn_time, amount,
       count(*) OVER earlier AS earlier_cnt, max(txn_time) OVER earlier AS previous_time
FROM raw_transactions
WHERE account_id IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL
WINDOW earlier AS (PARTITION BY account_id, amount ORDER BY epoch_us(txn_time)
                   RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING)
QUALIFY earlier_cnt > 0
"""

QUARANTINE_RECHECK_SQL = f"""
SELECT txn_id, source_system, run_id, amount, ingestion_time,
       CASE WHEN account > ingestion_time THEN 'R005' WHEN channel > ingestion_time THEN 'R006' ELSE 'R007' END
           AS rule_id,
       greatest(account, channel, merchant) AS releasable_at
FROM (
    SELECT *,
           (SELECT min(m.ingestion_time) FROM raw_accounts m WHERE m.account_id = t.account_id) AS account,
           (SELECT min(m.ingestion_time) FROM raw_channels m WHERE m.channel_id = t.channel_id) AS channel,
           if(source_system = 'CC' OR txn_type = 'purchase',
              (SELECT min(m.ingestion_time) FROM raw_merchants m WHERE m.merchant_id = t.merchant_id), NULL) AS merchant
    FROM {clean(batch="run_id")} t)
WHERE releasable_at > ingestion_time
"""

LAYER_RECONCILIATION_SQL = f"""
WITH fates AS (
    SELECT *, CASE WHEN rule_id IS NOT NULL THEN 'quarantined'
                   WHEN row_number() OVER (PARTITION BY txn_id, source_system, rule_id
                                           ORDER BY arrived DESC, run_id DESC) = 1 THEN 'live'
                   ELSE 'superseded' END AS fate
    FROM (SELECT *, min(ingestion_time) OVER (PARTITION BY run_id) AS arrived FROM {validated_rows_sql(batch="run_id")})
)
SELECT run_id, source_system, count(*) AS raw_cnt,
       count(*) FILTER (fate = 'quarantined') AS quarantined_cnt,
       count(*) FILTER (fate = 'superseded') AS superseded_cnt,
       count(*) FILTER (fate = 'live') AS live_cnt,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS raw_amount,
       coalesce(sum(amount) FILTER (fate = 'quarantined'), 0)::DECIMAL(28, 2) AS quarantined_amount,
       coalesce(sum(amount) FILTER (fate = 'superseded'), 0)::DECIMAL(28, 2) AS superseded_amount,
       coalesce(sum(amount) FILTER (fate = 'live'), 0)::DECIMAL(28, 2) AS live_amount
FROM fates GROUP BY run_id, source_system
"""

WATERMARK_SKIPPED_ROWS_SQL = """
WITH marks AS (
    SELECT run_id, max(max(txn_time)) OVER earlier AS watermark,
           max(max(txn_time) FILTER (txn_time <= ingestion_time)) OVER earlier AS safe_watermark
    FROM raw_transactions GROUP BY run_id
    WINDOW earlier AS (ORDER BY min(ingestion_time), run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run_id, count(*) AS row_cnt,
       watermark, count(watermark) FILTER ((txn_time > watermark) IS NOT TRUE) AS skipped_cnt,
       safe_watermark, count(safe_watermark) FILTER ((txn_time > safe_watermark) IS NOT TRUE) AS safe_skipped_cnt
FROM raw_transactions JOIN marks USING (run_id) GROUP BY run_id, watermark, safe_watermark
"""

_ACCOUNT_VERSIONS = newest("raw_accounts", "account_id", per="ingestion_time")

ACCOUNT_CHANGE_LOG_SQL = " UNION ALL ".join(
    f"""
    SELECT account_id, ingestion_time AS changed_at, '{name}' AS column_name, lag({name}) OVER history AS old_value,
           {name} AS new_value, run_id
    FROM {_ACCOUNT_VERSIONS}
    WINDOW history AS (PARTITION BY account_id ORDER BY ingestion_time)
    QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in ("customer_id", "account_type", "status")
)

DIM_ACCOUNT_DRIFT_SQL = f"""
SELECT account_id,
       CASE WHEN account_sk IS NULL THEN 'missing' WHEN run_id IS NULL THEN 'orphaned'
            WHEN (d.customer_id, d.account_type, d.status) IS DISTINCT FROM (m.customer_id, m.account_type, m.status)
                THEN 'stale' END AS finding,
       d.status AS stored_status, m.status AS master_status,
       finding <> 'orphaned' AND (account_id IN (SELECT account_id FROM raw_transactions)) IS TRUE AS next_load_repairs
FROM dim_account d FULL JOIN {newest("raw_accounts", "account_id")} m USING (account_id)
WHERE finding IS NOT NULL
"""

ACCOUNT_STATUS_AT_TXN_TIME_SQL = f"""
SELECT txn_id, t.source_system, t.account_id, txn_time, amount, v.ingestion_time AS version_time,
       v.status AS account_status, v.customer_id AS owner_id
FROM raw_transactions t
ASOF LEFT JOIN {_ACCOUNT_VERSIONS} v ON v.account_id = t.account_id AND t.txn_time >= v.ingestion_time
"""
