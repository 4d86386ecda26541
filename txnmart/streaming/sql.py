"""DuckDB reference queries that the tests compare with each streaming job's final output under default arguments."""

from txnmart.plans.sql import KEY_AND_MEASURES, LATEST_CLEAN_ROWS, NAME_STD
from txnmart.quality.sql import (
    ARRIVAL_NO,
    FIRST_AND_LAST_SEEN,
    validated_rows_sql,
    newest,
)
from txnmart.reports.sql import FAIL_RATE, TOTAL_AMOUNT

STREAM_ETL_SQL = f"""
WITH incoming AS {LATEST_CLEAN_ROWS}
SELECT {KEY_AND_MEASURES}, batch AS batch_no FROM incoming
UNION ALL SELECT {KEY_AND_MEASURES}, NULL FROM fact_transactions ANTI JOIN incoming USING (txn_id, source_system)
"""

STREAM_ETL_RESTART_SQL = f"""
SELECT batch AS batch_no, 1::BIGINT AS log_rows, 'success' AS status, count(*) AS stg_rows,
       count(rule_id) AS quarantine_rows, 8::BIGINT AS dq_rows, coalesce(any_value(live), 0) AS fact_rows
FROM {validated_rows_sql(batch=ARRIVAL_NO)} LEFT JOIN (SELECT batch, count(*) AS live FROM {LATEST_CLEAN_ROWS} GROUP BY ALL) USING (batch)
GROUP BY batch
"""

STREAM_QUARANTINE_SQL = f"""
SELECT rule_id, txn_id, txn_time, amount, currency, account_id, customer_id, channel_id, merchant_id, txn_type, status,
       source_system, ingestion_time, run_id
FROM {validated_rows_sql()} WHERE rule_id <> 'R008'
"""

STREAM_DAILY_KPI_SQL = f"""
SELECT date_trunc('day', txn_time) AS day, source_system, count(*) AS txn_cnt, {TOTAL_AMOUNT}, {FAIL_RATE}
FROM {validated_rows_sql()} WHERE rule_id IS NULL OR rule_id = 'R008' GROUP BY ALL
"""

STREAM_DUPLICATE_SUSPECTS_SQL = f"""
SELECT account_id, txn_time, amount, count(*) AS row_cnt, {FIRST_AND_LAST_SEEN}
FROM raw_transactions WHERE account_id IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL HAVING row_cnt > 1
"""

# The streamed customer dimension, excluding surrogate keys because newly assigned values are arbitrary.
STREAMED_CUSTOMER_ATTRIBUTES_SQL = f"""
SELECT customer_id, {NAME_STD} AS name_std, risk_level, ingestion_time AS version_time
FROM {newest("raw_customers", "customer_id")}
UNION ALL SELECT customer_id, name_std, risk_level, NULL FROM dim_customer ANTI JOIN raw_customers USING (customer_id)
"""
