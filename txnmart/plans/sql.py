"""DuckDB reference queries that the tests compare with the load jobs and drills, run with default arguments.

Newly generated run ids and surrogate keys are arbitrary, so the queries omit them.
"""

from txnmart.quality.sql import (
    ARRIVAL_NO,
    CURRENCY_STD,
    FAIL_PER_MILLE,
    NOW,
    RULE_NAMES,
    clean,
    validated_rows_sql,
    newest,
    rule_counts_sql,
)

_RUN_ID = "'00000000-0000-4000-8000-000000000001'"
_ENTITIES = ("account", "customer", "channel", "merchant")
_PASSTHROUGH_COLUMNS = (
    "account_id, customer_id, channel_id, merchant_id, txn_type, status, source_system"
)

KEY_AND_MEASURES = (
    "txn_id, source_system, txn_time, amount, currency_std, txn_type, status"
)
NAME_STD = r"trim(regexp_replace(coalesce(name, ''), '[\t-\r ]+', ' ', 'g'), ' ')"
WATERMARK = (
    "(SELECT max(last_watermark) FROM etl_state WHERE pipeline_name = 'transactions')"
)
ROWS_PAST_WATERMARK = f"(SELECT * FROM raw_transactions WHERE {WATERMARK} IS NULL OR txn_time > {WATERMARK})"

# The latest clean row for each key, with each ingestion batch validated separately.
LATEST_CLEAN_ROWS = f"""(
    SELECT * FROM {clean(batch=ARRIVAL_NO)} QUALIFY batch = max(batch) OVER (PARTITION BY txn_id, source_system))"""


def _fact_count_sql(batch: str) -> str:
    return f"""(SELECT count(*) FROM (
        SELECT txn_id, source_system FROM fact_transactions UNION SELECT txn_id, source_system FROM {clean(batch)}))"""


def _known_ids_sql(*tables: str) -> str:
    """Build a select list that nulls each id not found in any of ``tables``, given as table name templates."""

    def build_id_expr(entity: str) -> str:
        ids_subquery = " UNION ".join(
            f"SELECT {entity}_id FROM {table.format(entity)}" for table in tables
        )
        return (
            f"if(t.{entity}_id IN ({ids_subquery}), t.{entity}_id, NULL) AS {entity}_id"
        )

    return ", ".join(map(build_id_expr, _ENTITIES))


def _dimension_merge_sql(entity: str, attributes: str) -> str:
    key = f"{entity}_id"
    return f"""
    WITH incoming AS (
        SELECT {key}, {attributes}, {NOW} AS updated_at
        FROM {newest(f"raw_{entity}s", key)} SEMI JOIN raw_transactions USING ({key}))
    SELECT * FROM incoming
    UNION ALL SELECT * EXCLUDE ({entity}_sk) FROM dim_{entity} ANTI JOIN incoming USING ({key})"""


CUSTOMER_ATTRIBUTES_SQL = _dimension_merge_sql(
    "customer", f"{NAME_STD} AS name_std, risk_level"
)
ACCOUNT_ATTRIBUTES_SQL = _dimension_merge_sql(
    "account", "customer_id, account_type, status"
)
MERCHANT_ATTRIBUTES_SQL = _dimension_merge_sql("merchant", "merchant_name, mcc, status")
CHANNEL_ATTRIBUTES_SQL = _dimension_merge_sql("channel", "channel_name, channel_type")

FULL_RUN_FIGURES_SQL = f"""
SELECT 'success' AS status, count(*) AS rows_raw, count(*) AS rows_stg, count(*) - count(rule_id) AS rows_mart,
       count(rule_id) AS rows_quarantine, NULL::TIMESTAMPTZ AS watermark_start, max(txn_time) AS watermark_end,
       {_fact_count_sql("raw_transactions")} AS fact_rows, {WATERMARK} AS last_watermark
FROM {validated_rows_sql()}
"""

ETL_FIRST_LOAD_SQL = (
    f"SELECT {KEY_AND_MEASURES}, {_known_ids_sql('raw_{}s')} FROM {clean()} t"
)

_STORED_IDS = ", ".join(
    f"(SELECT {e}_id FROM dim_{e} d WHERE d.{e}_sk = f.{e}_sk)" for e in _ENTITIES
)
ETL_INCREMENTAL_RUN_SQL = f"""
WITH incoming AS {clean(ROWS_PAST_WATERMARK)}
SELECT {KEY_AND_MEASURES}, {_known_ids_sql("raw_{}s", "dim_{}")}, true AS loaded FROM incoming t
UNION ALL
SELECT {KEY_AND_MEASURES}, {_STORED_IDS}, false
FROM fact_transactions f ANTI JOIN incoming USING (txn_id, source_system)
"""

STAGING_LOAD_SQL = f"""
SELECT {_RUN_ID} AS run_id, txn_id, txn_time, amount, {CURRENCY_STD} AS currency_std, {_PASSTHROUGH_COLUMNS},
       count(*) OVER (PARTITION BY account_id, txn_time, amount) > 1 AS is_duplicate_suspect, {NOW} AS created_at
FROM raw_transactions
"""

DQ_RULE_RESULTS_SQL = f"""
SELECT {_RUN_ID} AS run_id, rule_id, rule_name, total_cnt, fail_cnt,
       ({FAIL_PER_MILLE} * 0.001)::DECIMAL(6, 3) AS fail_ratio, {NOW} AS created_at
FROM {rule_counts_sql()}
"""

QUARANTINE_LOAD_SQL = f"""
SELECT {_RUN_ID} AS run_id, rule_id, rule_name AS fail_reason, txn_id, txn_time, amount, currency_std AS currency,
       {_PASSTHROUGH_COLUMNS}, NULL::TIMESTAMPTZ AS ingestion_time, {NOW} AS created_at
FROM {validated_rows_sql()} JOIN {RULE_NAMES} USING (rule_id)
"""

_SURROGATE_KEYS = ", ".join(
    f"(SELECT {e}_sk FROM dim_{e} d WHERE d.{e}_id = t.{e}_id) AS {e}_sk"
    for e in _ENTITIES
)
FACT_UPSERT_SQL = f"""
WITH incoming AS {clean()}
SELECT txn_id, source_system, txn_time, amount, currency_std, {_SURROGATE_KEYS}, txn_type, status,
       {_RUN_ID} AS run_id, {NOW} AS created_at
FROM incoming t
UNION ALL SELECT * FROM fact_transactions ANTI JOIN incoming USING (txn_id, source_system)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(f.txn_id IS NOT NULL AND t.{name} IS DISTINCT FROM f.{name}, '{name}', NULL)"
    for name in ("txn_time", "amount", "currency_std", "txn_type", "status")
)
FACT_CHANGE_PREVIEW_SQL = f"""
SELECT t.txn_id, t.source_system,
       CASE WHEN f.txn_id IS NULL THEN 'insert' WHEN concat_ws(',', {_CHANGED_COLUMNS}) = '' THEN 'same' ELSE 'update' END
           AS change_type,
       concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns, f.amount AS old_amount, t.amount AS new_amount,
       f.run_id AS old_run_id
FROM {clean()} t LEFT JOIN fact_transactions f ON f.txn_id = t.txn_id AND f.source_system = t.source_system
"""

PURGE_RUN_SQL = """
SELECT * FROM fact_transactions
ANTI JOIN (SELECT run_id FROM fact_transactions GROUP BY run_id ORDER BY count(run_id) DESC, run_id LIMIT 1)
USING (run_id)
"""

RUN_LOG_RECOVERY_SQL = f"""
SELECT * FROM etl_run_log WHERE status NOT IN ('running', 'failed')
UNION ALL
SELECT * REPLACE ('failed' AS status, {NOW} AS end_time, 'stopped' AS error_message)
FROM etl_run_log log WHERE log.status = 'running'
UNION ALL
SELECT run_id, pipeline_name, {NOW}, NULL, 'running', NULL, NULL, 0, 0, 0, 0, NULL, created_at
FROM etl_run_log WHERE status = 'failed'
"""


def _successive_batch_sql(number: int) -> tuple[str, str]:
    """Build the SQL for a run's starting watermark and for its input rows."""
    start = (
        f"(SELECT watermark_end FROM run{number - 1})"
        if number > 1
        else "NULL::TIMESTAMPTZ"
    )
    return (
        start,
        f"(FROM raw_transactions WHERE {ARRIVAL_NO} <= {number} AND ({start} IS NULL OR txn_time > {start}))",
    )


def _point_in_time_validation_sql(batches: list[str]) -> str:
    """Build SQL that validates each batch against the master data available when it was ingested."""
    numbered_batches = enumerate(batches, start=1)
    return " UNION ALL ".join(
        f"FROM {validated_rows_sql(batch_sql, str(batch_no), f'{ARRIVAL_NO} <= {batch_no}')}"
        for batch_no, batch_sql in numbered_batches
    )


def _successive_run_sql(number: int) -> str:
    start, batch = _successive_batch_sql(number)
    return f"""run{number} AS MATERIALIZED (
        SELECT {number} AS run_no, 'success' AS status, {start} AS watermark_start,
               coalesce(max(txn_time), {start}) AS watermark_end, count(*) AS rows_raw,
               count(*) - count(rule_id) AS rows_mart, count(rule_id) AS rows_quarantine
        FROM {validated_rows_sql(batch)})"""


ETL_SUCCESSIVE_RUNS_SQL = f"""
WITH {", ".join(map(_successive_run_sql, (1, 2, 3, 4)))}
FROM run1 UNION ALL FROM run2 UNION ALL FROM run3 UNION ALL FROM run4
"""

ETL_INGESTION_CURSOR_RUNS_SQL = (
    f"SELECT {KEY_AND_MEASURES}, batch AS run_no FROM {LATEST_CLEAN_ROWS}"
)

ETL_RESET_STATE_RUN_SQL = """
SELECT unnest([1, 2]) AS run_no, pipeline_name, last_watermark, (SELECT count(*) FROM raw_transactions) AS rows_raw
FROM etl_state WHERE pipeline_name <> 'transactions'
UNION ALL SELECT 2, 'transactions', max(txn_time), count(*) FROM raw_transactions HAVING count(*) > 0
"""

ETL_REPLAY_RUN_SQL = f"""
SELECT unnest([1, 2]) AS attempt, count(*) AS stg_rows, count(*) - count(rule_id) AS run_fact_rows,
       count(rule_id) AS quarantine_rows, if(count(*) > 0, 8, 0)::BIGINT AS dq_rows, 1::BIGINT AS log_rows,
       {_fact_count_sql(ROWS_PAST_WATERMARK)} AS fact_rows, coalesce(max(txn_time), {WATERMARK}) AS last_watermark
FROM {validated_rows_sql(ROWS_PAST_WATERMARK)}
"""

ETL_FAILURE_RESTART_SQL = f"""
WITH batch AS {validated_rows_sql(ROWS_PAST_WATERMARK)}
SELECT 1 AS attempt, 'failed' AS status, 4000 AS error_length, 0::BIGINT AS rows_raw, 0::BIGINT AS rows_mart,
       count(rule_id) AS quarantine_rows, (SELECT count(*) FROM fact_transactions) AS fact_rows,
       {WATERMARK} AS last_watermark
FROM batch
UNION ALL
SELECT 2, 'success', NULL, count(*), count(*) - count(rule_id), count(rule_id), {_fact_count_sql(ROWS_PAST_WATERMARK)},
       coalesce(max(txn_time), {WATERMARK})
FROM batch
"""

ETL_DATABASE_RUNS_SQL = f"""
WITH {", ".join(map(_successive_run_sql, (1, 2)))}, batches AS (
    SELECT *, count(*) OVER (PARTITION BY batch) AS rows_raw
    FROM ({_point_in_time_validation_sql([_successive_batch_sql(number)[1] for number in (1, 2, 3)])})
), customers AS (
    SELECT customer_id AS id, min({ARRIVAL_NO}) AS known_from FROM raw_customers GROUP BY ALL
)
SELECT {KEY_AND_MEASURES}, if(known_from <= batch, id, NULL) AS customer_id, batch AS run_no, rows_raw
FROM batches LEFT JOIN customers ON id = customer_id
WHERE rule_id IS NULL QUALIFY batch = max(batch) OVER (PARTITION BY txn_id, source_system)
"""

ETL_QUARANTINE_RELEASE_SQL = f"""
WITH verdicts AS (
    SELECT *, (r001 AND r002 AND r003 AND r004 AND r008 AND account_id IN (SELECT account_id FROM raw_accounts)
        AND channel_id IN (SELECT channel_id FROM raw_channels)
        AND (r007 OR merchant_id IN (SELECT merchant_id FROM raw_merchants))) IS TRUE AS passes_now
    FROM ({_point_in_time_validation_sql([f"(FROM raw_transactions WHERE {ARRIVAL_NO} = {number})" for number in (1, 2, 3)])})
), fact AS (
    SELECT txn_id, source_system, max(batch) AS last_batch, arg_max(amount, batch) AS fact_amount
    FROM verdicts WHERE passes_now GROUP BY ALL
)
SELECT batch AS run_no, txn_id, source_system, amount,
       CASE WHEN NOT passes_now THEN 'held' WHEN batch < last_batch THEN 'superseded' ELSE 'released' END AS outcome,
       fact_amount
FROM verdicts LEFT JOIN fact USING (txn_id, source_system) WHERE rule_id IS NOT NULL
"""

ETL_RUN_ROLLBACK_SQL = f"""
WITH versions AS (
    SELECT *, max(batch) OVER (PARTITION BY txn_id, source_system) = 2 AS restored
    FROM (SELECT {KEY_AND_MEASURES}, batch FROM {clean(batch=ARRIVAL_NO)}
          UNION ALL SELECT {KEY_AND_MEASURES}, 0 FROM fact_transactions)
)
SELECT {KEY_AND_MEASURES}, nullif(batch, 0) AS run_no, restored
FROM versions WHERE batch <> 2 QUALIFY batch = max(batch) OVER (PARTITION BY txn_id, source_system)
"""

RUN_REFERENCE_GUARD_SQL = f"""
WITH findings AS (SELECT if(count(*) > 0, 8, 0)::BIGINT AS results, count(rule_id) AS bad FROM {validated_rows_sql()})
SELECT action_no, [results = 0, bad = 0, true, true, true, results = 0][action_no] AS accepted,
       (SELECT count(*) FROM etl_run_log) + (action_no IN (3, 4, 5) OR action_no = 6 AND results > 0)::INT AS log_rows,
       if(action_no >= 4, results, 0) AS dq_rows, if(action_no >= 5, bad, 0) AS quarantine_rows
FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS action_no, * FROM findings)
"""

REPLAY_SAFETY_REPORT_SQL = """
WITH runs AS (FROM etl_run_log WHERE status = 'success'), in_range AS (
    SELECT runs.run_id, txn_id, source_system FROM runs JOIN raw_transactions
    ON txn_time <= watermark_end AND (txn_time > watermark_start) IS NOT FALSE
        OR coalesce(txn_time, watermark_start) IS NULL
), lost AS (
    FROM fact_transactions ANTI JOIN in_range USING (run_id, txn_id, source_system)
)
SELECT *, range_rows >= rows_raw AND lost_facts = 0 AS replayable FROM (
    SELECT run_id, pipeline_name, coalesce(runs.rows_raw, 0) AS rows_raw,
           (SELECT count(*) FROM in_range WHERE run_id = runs.run_id) AS range_rows,
           (SELECT count(*) FROM fact_transactions WHERE run_id = runs.run_id) AS fact_rows,
           (SELECT count(*) FROM lost WHERE run_id = runs.run_id) AS lost_facts
    FROM runs)
"""

CUSTOMER_PERIODS_SQL = f"""
WITH openings AS (
    SELECT customer_id, {NAME_STD} AS name_std, risk_level, ingestion_time AS valid_from
    FROM {newest("raw_customers", "customer_id", per="ingestion_time")}
    QUALIFY [name_std, risk_level] IS DISTINCT FROM
        lag([name_std, risk_level]) OVER (PARTITION BY customer_id ORDER BY ingestion_time)
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
"""
