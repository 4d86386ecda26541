"""What the jobs on sources and sinks return with their default arguments, in DuckDB SQL. The tests compare the two."""

from txnmart.plans.sql import ROWS_PAST_WATERMARK
from txnmart.quality.sql import NOW

_RAW_ID_COLUMNS = {
    "transactions": "txn_id",
    "customers": "customer_id",
    "accounts": "account_id",
    "merchants": "merchant_id",
    "channels": "channel_id",
}
_PERSISTENT_TABLE_NAMES = {
    **{f"raw_{table}": f"raw.{table}" for table in _RAW_ID_COLUMNS},
    **{
        f"dim_{entity}": f"mart.dim_{entity}"
        for entity in ("customer", "account", "merchant", "channel")
    },
    "fact_transactions": "mart.fact_transactions",
    "etl_state": "meta.etl_state",
    "etl_run_log": "meta.etl_run_log",
}

_IMPORTED_TABLE_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM (DESCRIBE {export}))::INT AS column_cnt,
               count(*) AS row_cnt FROM {export}"""
    for export, name in _PERSISTENT_TABLE_NAMES.items()
)
WAREHOUSE_SETUP_SQL = f"""
{_IMPORTED_TABLE_STATS_SQL}
UNION ALL VALUES ('stg.transactions', 14, 0), ('meta.dq_results', 7, 0), ('meta.quarantine_transactions', 16, 0)
"""

RAW_LAYER_APPEND_SQL = " UNION ALL ".join(
    f"""SELECT 'raw_{table}' AS table_name, run_id, count(*) AS row_cnt, count(*) - count({key}) AS null_id_cnt,
               min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion
        FROM raw_{table} GROUP BY run_id"""
    for table, key in _RAW_ID_COLUMNS.items()
)

RAW_LAYER_RESET_SQL = " UNION ALL ".join(
    f"""SELECT '{export}' AS table_name, count(*) AS rows_before,
               if(table_name LIKE 'raw%', 0, count(*)) AS rows_after_reset, count(*) AS rows_after_reload
        FROM {export}""" for export in _PERSISTENT_TABLE_NAMES
)

PARAMETERIZED_EXTRACT_SQL = f"""
SELECT * FROM raw_transactions
WHERE source_system = 'CC' AND txn_time > TIMESTAMPTZ '2026-02-01 00:00:00+00' AND txn_time <= {NOW}
"""

DATABASE_ROUND_TRIP_SQL = f"SELECT * FROM {ROWS_PAST_WATERMARK}"

CONFORM_EVENT_FEED_SQL = f"""
SELECT '00000000-0000-4000-8000-000000000001' AS run_id, printf('T%012d', event_id) AS txn_id,
       ts AT TIME ZONE 'UTC' AS txn_time, try_cast(value::VARCHAR AS DECIMAL(18, 2)) AS amount,
       NULL::VARCHAR AS currency_std, printf('A%010d', user_id) AS account_id, printf('C%08d', user_id) AS customer_id,
       NULL::VARCHAR AS channel_id, NULL::VARCHAR AS merchant_id, event_type AS txn_type, NULL::VARCHAR AS status,
       NULL::VARCHAR AS source_system, false AS is_duplicate_suspect, {NOW} AS created_at
FROM events
"""
